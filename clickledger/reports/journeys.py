"""Purchase journey statistics, conversion paths and reasons for unattributed purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.channels import CHANNELS, DIRECT, UNATTRIBUTED
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import micros_between
from clickledger.functions.totals import approx_percentiles, purchase_totals
from clickledger.models.attribution import (
    CLICK_MODELS,
    IS_ATTRIBUTED,
    LOOKBACK_DAYS,
    click_measures,
    aggregate_journeys,
    touch_columns,
    touch_struct,
)
from clickledger.models.touchpoints import (
    mark_run_starts,
    deduplicate_views,
    extract_tagged_views,
)
from clickledger.operators.lookup import Lookup
from clickledger.operators.trailing import Measure
from clickledger.storage.scratch import materialize

_PURCHASE_COLUMNS = (
    "purchase_event_id",
    "event_timestamp AS purchase_timestamp",
    "purchase_revenue",
)


def get_final_touchpoints(
    purchases: DataFrame, touchpoints: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each purchase's final touchpoint, including direct, and its last-click channel."""
    measures = click_measures() | {"final": Measure("max", touch_struct())}
    return (
        aggregate_journeys(purchases, touchpoints, measures, lookback_days)
        .selectExpr(
            *_PURCHASE_COLUMNS,
            *touch_columns("final", prefix=""),
            f"coalesce(last_click.channel, '{UNATTRIBUTED}') AS last_click_channel",
        )
        .withColumnRenamed("timestamp", "touch_timestamp")
    )


def describe_journeys(
    purchases: DataFrame, touchpoints: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each purchase's touchpoint and channel counts and time since first and last click."""
    channel_counts = {
        name: Measure("sum", f"int(channel = '{name}')") for name in CHANNELS
    }
    measures = channel_counts | click_measures(order=["event_timestamp"], fields=[])
    return (
        aggregate_journeys(purchases, touchpoints, measures, lookback_days)
        .fillna(0, list(CHANNELS))
        .select(
            *(F.expr(column) for column in _PURCHASE_COLUMNS),
            F.expr(" + ".join(CHANNELS)).alias("touchpoints"),
            F.col(DIRECT).alias("direct_touchpoints"),
            F.expr(" + ".join(f"bigint({name} > 0)" for name in CHANNELS)).alias(
                "channels"
            ),
            *(
                micros_between(f"{model}.event_timestamp", "event_timestamp").alias(
                    f"micros_since_{model}"
                )
                for model in CLICK_MODELS
            ),
        )
    )


def count_paths(
    purchases: DataFrame, touchpoints: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate purchases and revenue by path: a journey's channels in order of first touch."""
    first_touches = {
        name: Measure("min", f"if(channel = '{name}', {touch_struct()}, NULL)")
        for name in CHANNELS
    }
    path_expr = f"array_join(sort_array(array({', '.join(CHANNELS)})).channel, ' > ')"
    # Five channels yield at most 326 paths, so an unpartitioned window is safe.
    total_purchases = F.sum("purchases").over(Window.partitionBy())
    return (
        aggregate_journeys(purchases, touchpoints, first_touches, lookback_days)
        .groupBy(
            F.expr(f"coalesce(nullif({path_expr}, ''), '{UNATTRIBUTED}')").alias("path")
        )
        .agg(*purchase_totals())
        .withColumn("purchase_share", F.col("purchases") / total_purchases)
    )


def explain_unattributed(
    purchases: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate unattributed purchases and revenue by date and reason.

    The first matching reason is used: ``no_user``; ``run_began_too_early``, if the lookback window
    has tagged views but all continue an older touchpoint; ``touch_too_old``; ``no_earlier_touch``.
    """
    views = mark_run_starts(
        deduplicate_views(extract_tagged_views(events.filter(F.isnotnull(USER_KEY))))
    )
    views = materialize(views.select(USER_KEY, "event_timestamp", "starts_run"))
    first_views = Lookup(
        views.groupBy(USER_KEY).agg(F.min("event_timestamp").alias("first_at")),
        [USER_KEY],
    )
    # Null if the lookback window has no views, and false if none of them starts a run.
    measures = {"touched": Measure("max", "starts_run")}
    purchases = purchases.select(
        USER_KEY, "event_date", "event_timestamp", "purchase_revenue"
    )
    journeys = aggregate_journeys(purchases, views, measures, lookback_days)
    unattributed = materialize(journeys.filter("touched IS NOT TRUE"))
    reason = f"""
        CASE
            WHEN {USER_KEY} IS NULL THEN 'no_user'
            WHEN touched IS NOT NULL THEN 'run_began_too_early'
            WHEN first_at < event_timestamp THEN 'touch_too_old'
            ELSE 'no_earlier_touch'
        END
    """
    return (
        first_views.join(unattributed, "left")
        .groupBy(
            F.col("event_date").alias("purchase_date"), F.expr(reason).alias("reason")
        )
        .agg(*purchase_totals())
    )


def purchase_lags(attribution: DataFrame) -> DataFrame:
    """Estimate percentiles of the time from first click to purchase, per first-click channel."""
    lag = micros_between("first_click_timestamp", "purchase_timestamp")
    return (
        attribution.filter(IS_ATTRIBUTED)
        .groupBy("first_click_channel")
        .agg(
            F.count("*").alias("purchases"),
            *approx_percentiles(lag, (50, 90, 99), "micros"),
        )
    )
