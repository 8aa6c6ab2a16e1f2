"""Purchase events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.identifiers import USER_KEY, event_key
from clickledger.operators.ordered import with_row_number

IS_PURCHASE = "event_name = 'purchase'"

_COLUMNS = (
    "event_date",
    "event_timestamp",
    USER_KEY,
    "ga_session_id",
    "event_bundle_sequence_id",
    "transaction_id",
    "purchase_revenue",
    "total_item_quantity",
)

# Sort a user's purchases by timestamp, bundle and transaction id. The other columns break ties.
_SORT_ORDER = (
    "event_timestamp",
    "event_bundle_sequence_id",
    "_receipt",
    "event_date",
    "ga_session_id",
    "transaction_id",
    "purchase_revenue",
    "total_item_quantity",
)


def extract_purchases(events: DataFrame) -> DataFrame:
    """Select purchases from unpacked events and add ``purchase_event_id``. Duplicates are kept."""
    return events.filter(IS_PURCHASE).select(
        event_key().alias("purchase_event_id"), *_COLUMNS
    )


def number_purchases(purchases: DataFrame) -> DataFrame:
    """Add ``user_purchase_number``, numbering each user's purchases chronologically from 1."""
    keyed = purchases.withColumn("_receipt", F.expr("coalesce(transaction_id, '')"))
    return with_row_number(keyed, "user_purchase_number", [USER_KEY], _SORT_ORDER).drop(
        "_receipt"
    )
