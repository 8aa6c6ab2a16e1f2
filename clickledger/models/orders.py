"""Deduplicate purchases into orders, so that receipt page reloads are not counted again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholders that tracking tags send when there is no transaction id.
_MISSING_TRANSACTION_IDS = ("", "(not set)")

_DEDUPLICATION_ORDER = (
    "purchase_timestamp",
    "purchase_event_id",
    "purchase_date",
    "transaction_id",
    "purchase_revenue",
)
_COLUMNS = (
    "purchase_event_id",
    "transaction_id",
    "purchase_date",
    "purchase_timestamp",
    "user_pseudo_id",
    "purchase_revenue",
    "first_click_channel",
    "last_click_channel",
)


def valid_transaction_id() -> Column:
    """Return ``transaction_id`` with placeholder values replaced by null."""
    return F.when(
        ~F.col("transaction_id").isin(*_MISSING_TRANSACTION_IDS),
        F.col("transaction_id"),
    )


def distinct_orders(attribution: DataFrame) -> DataFrame:
    """Return the earliest attribution row per order, with the order's row count as ``copies``.

    Purchases are deduplicated by transaction id, falling back to the purchase event id. A purchase
    with neither is treated as a separate order.
    """
    transaction_id = valid_transaction_id()
    event_id = F.when(transaction_id.isNull(), F.col("purchase_event_id"))
    keyed = attribution.withColumns(
        {"_transaction": transaction_id, "_event": event_id}
    )
    has_no_key = F.expr("_transaction IS NULL AND _event IS NULL")

    nulls_last = ", ".join(
        f"{column} IS NULL, {column}" for column in _DEDUPLICATION_ORDER
    )
    orders = (
        keyed.filter(~has_no_key)
        .groupBy("_transaction", "_event")
        .agg(
            F.min_by(F.struct(*_COLUMNS), F.expr(f"struct({nulls_last})")).alias(
                "earliest"
            ),
            F.count("*").alias("copies"),
        )
        .select("earliest.*", "copies")
    )
    return orders.union(keyed.filter(has_no_key).selectExpr(*_COLUMNS, "1L AS copies"))
