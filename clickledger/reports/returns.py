"""Return on ad spend (ROAS) and attributed revenue net of refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import TRAFFIC_COLUMNS, fill_missing_traffic
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import DAY
from clickledger.functions.totals import purchase_totals, total
from clickledger.models.attribution import (
    CLICK_MODELS,
    EVENT_MICROS,
    LOOKBACK_DAYS,
    click_measures,
    lookback_micros,
    aggregate_journeys,
    touch_struct,
)
from clickledger.models.orders import valid_transaction_id
from clickledger.operators.trailing import Measure, with_trailing_aggregates
from clickledger.reports.multi_touch import END_SHARE, HALF_LIFE_DAYS
from clickledger.storage.scratch import materialize

MODELS = (*CLICK_MODELS, "chronological_last_click", "linear", "time_decay", "position")
UNMATCHED = "unmatched"
# ROAS is null for costs below half a cent, e.g. when a credit note cancels a day's charges.
MIN_COST = 0.005

_METRICS = ("purchases", "revenue")
_SPEND_KEY = ("event_date", *TRAFFIC_COLUMNS)
# Base share per touchpoint in the position model; the first and last get the rest separately.
_MIDDLE_SHARE = (
    f"if(length > 2, double(1 - 2 * {END_SHARE}) / (length - 2), 1 / length)"
)


def return_on_spend(
    purchases: DataFrame,
    touchpoints: DataFrame,
    costs: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute ROAS (credited revenue divided by cost) per model, campaign and spend date.

    Credit uses the touchpoint date rather than the purchase date, to align with the spend that
    drove it. Every model has a row for each day and campaign that was billed or is in any journey.
    All six share one backward pass from the purchases and one forward pass from the touchpoints.
    """
    touches = materialize(touchpoints.drop("touchpoint_id"))
    half_life = HALF_LIFE_DAYS * DAY
    measures = click_measures() | {
        "final": Measure("max", touch_struct()),
        "length": Measure("sum", "1"),
        "faded": Measure("sum", "1", half_life),
    }
    grouped_purchases = purchases.groupBy(USER_KEY, "event_timestamp").agg(
        *purchase_totals()
    )
    journeys = materialize(
        aggregate_journeys(grouped_purchases, touches, measures, lookback_days).filter(
            "length > 0"
        )
    )
    credit_measures = {}
    for metric in _METRICS:
        credit_measures[f"linear_{metric}"] = Measure("sum", f"{metric} / length")
        credit_measures[f"time_decay_{metric}"] = Measure(
            "sum", f"{metric} / faded", half_life
        )
        credit_measures[f"position_{metric}"] = Measure(
            "sum", f"{metric} * {_MIDDLE_SHARE}"
        )
    window_micros = lookback_micros(lookback_days)
    touch_credit = with_trailing_aggregates(
        touches,
        journeys,
        credit_measures,
        [USER_KEY],
        f"-{EVENT_MICROS}",
        window_micros,
    )
    credit_and_costs = (
        touch_credit.filter("linear_purchases > 0")
        .select(*_SPEND_KEY, *credit_measures)
        .unionByName(_single_touch_credit(journeys), allowMissingColumns=True)
        .unionByName(
            costs.withColumnRenamed("cost_date", "event_date"), allowMissingColumns=True
        )
    )
    stack_args = ", ".join(
        f"'{model}', {model}_purchases, {model}_revenue" for model in MODELS
    )
    sum_columns = [
        "cost",
        *(f"{model}_{metric}" for model in MODELS for metric in _METRICS),
    ]
    return (
        credit_and_costs.groupBy(
            "event_date",
            *(fill_missing_traffic(field).alias(field) for field in TRAFFIC_COLUMNS),
        )
        .agg(*(total(name).alias(name) for name in sum_columns))
        .selectExpr(
            "*", f"stack({len(MODELS)}, {stack_args}) AS (model, purchases, revenue)"
        )
        .selectExpr(
            "model",
            "event_date AS spend_date",
            *TRAFFIC_COLUMNS,
            "purchases AS credited_purchases",
            "revenue AS credited_revenue",
            "cost",
            f"if(cost < {MIN_COST}D, NULL, revenue / cost) AS return_on_spend",
        )
    )


def _single_touch_credit(journeys: DataFrame) -> DataFrame:
    """Compute the credit for each journey's first click, last click and final touchpoint."""
    unpivot_expr = "stack(3, 'first', first_click, 'final', final, 'last', last_click) AS (role, touch)"
    weights = {
        "first_click": "double(role = 'first')",
        "last_click": "double(role = 'last')",
        "chronological_last_click": "double(role = 'final')",
        "position": f"if(role != 'last' AND length > 2, {END_SHARE}D - {_MIDDLE_SHARE}, 0)",
    }
    return (
        journeys.withColumn("last_click", F.col("last_click").dropFields("preferred"))
        .selectExpr(*_METRICS, "length", unpivot_expr)
        .selectExpr(
            *(f"touch.{field}" for field in _SPEND_KEY),
            *(
                f"{weight} * {metric} AS {model}_{metric}"
                for model, weight in weights.items()
                for metric in _METRICS
            ),
        )
    )


def net_revenue(orders: DataFrame, raw_refunds: DataFrame) -> DataFrame:
    """Compute gross, refunded and net revenue per click model and channel from ``distinct_orders``.

    Refunds are deduplicated to the latest record per ID. Each is deducted from the channel credited
    with its order, regardless of when or by whom it was requested. Refunds without a matching order
    are reported as ``unmatched``.
    """
    refunds = (
        raw_refunds.groupBy("refund_id")
        .agg(F.expr("max(struct(refunded_at, refund_value, transaction_id)) AS latest"))
        .select("latest.*")
        .groupBy(valid_transaction_id().alias("number"))
        .agg(F.count("*").alias("refunds"), total("refund_value").alias("refunded"))
    )
    keyed_orders = orders.withColumns(
        {"number": valid_transaction_id(), "is_order": F.lit(True)}
    )
    # Orders with a null join key bypass the join: they cannot match and would skew one partition.
    orders_and_refunds = (
        keyed_orders.filter("number IS NOT NULL")
        .join(refunds, "number", "full")
        .unionByName(keyed_orders.filter("number IS NULL"), allowMissingColumns=True)
    )
    stack_args = ", ".join(
        f"'{m}', coalesce({m}_channel, '{UNMATCHED}')" for m in CLICK_MODELS
    )
    return (
        orders_and_refunds.selectExpr(
            "*", f"stack({len(CLICK_MODELS)}, {stack_args}) AS (model, channel)"
        )
        .groupBy("model", "channel")
        .agg(
            F.count("is_order").alias("orders"),
            F.expr("count_if(is_order AND refunds > 0) AS refunded_orders"),
            total("refunds").alias("refunds"),
            total("purchase_revenue").alias("gross_revenue"),
            total("refunded").alias("refunded_revenue"),
        )
        .withColumn("net_revenue", F.expr("gross_revenue - refunded_revenue"))
    )
