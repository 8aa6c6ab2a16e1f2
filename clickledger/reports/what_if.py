"""What-if reports on how attribution varies by model, lookback window, channel rules or data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.channels import (
    STANDARD_RULES,
    UNATTRIBUTED,
    ChannelRule,
    acquisition_channel,
)
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import DAY
from clickledger.functions.totals import purchase_totals, total
from clickledger.models.attribution import (
    EVENT_MICROS,
    IS_ATTRIBUTED,
    click_measures,
    attribute_clicks,
    flatten_clicks,
)
from clickledger.models.marts import compare_models
from clickledger.models.purchases import (
    IS_PURCHASE,
    extract_purchases,
    number_purchases,
)
from clickledger.models.touchpoints import extract_touchpoints, filter_journey_events
from clickledger.operators.lookup import Lookup
from clickledger.operators.trailing import with_trailing_aggregates
from clickledger.storage.scratch import materialize


def shift_matrix(attribution: DataFrame) -> DataFrame:
    """Aggregate attributed purchases and revenue by first and last channel (at most 25 pairs)."""
    first_channel_total = F.sum("purchases").over(
        Window.partitionBy("first_click_channel")
    )
    return (
        attribution.filter(IS_ATTRIBUTED)
        .groupBy("first_click_channel", "last_click_channel")
        .agg(*purchase_totals())
        .withColumn("share_of_first", F.col("purchases") / first_channel_total)
    )


def compare_lookbacks(
    purchases: DataFrame,
    touchpoints: DataFrame,
    lookbacks: Sequence[int] = (1, 7, 14, 30),
) -> DataFrame:
    """Compare first- and last-click credit per channel for each lookback (in days) in one pass."""
    if min(lookbacks) <= 0:
        raise ValueError(f"every lookback must be at least one day: {lookbacks}")
    lookback_days = F.explode(F.lit(sorted(set(lookbacks))))
    journeys = with_trailing_aggregates(
        purchases.withColumn("lookback_days", lookback_days),
        touchpoints.withColumn("lookback_days", lookback_days),
        click_measures(),
        key=[USER_KEY, "lookback_days"],
        time=EVENT_MICROS,
        span=f"lookback_days * {DAY}",
    )
    return compare_models(flatten_clicks(journeys), ["channel"], per=["lookback_days"])


def credit_with_rules(
    events: DataFrame, extra_rules: Sequence[ChannelRule]
) -> DataFrame:
    """Compare first- and last-click credit per channel with additional channel rules.

    ``extra_rules`` take precedence over the standard rules. Channels determine run boundaries, so
    touchpoints are rebuilt rather than relabelled.
    """
    touchpoints = extract_touchpoints(events, [*extra_rules, *STANDARD_RULES])
    return compare_models(
        attribute_clicks(extract_purchases(events), touchpoints), ["channel"]
    )


def credit_by_buyer_type(purchases: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Compare both models' credit per channel for ``new``, ``repeat`` and ``unknown`` buyers."""
    buyer_type_sql = f"""
        CASE
            WHEN {USER_KEY} IS NULL THEN 'unknown'
            WHEN user_purchase_number = 1 THEN 'new'
            ELSE 'repeat'
        END AS buyer_type
    """
    classified_purchases = number_purchases(purchases).selectExpr(
        USER_KEY, "event_timestamp", "purchase_revenue", buyer_type_sql
    )
    attribution = attribute_clicks(materialize(classified_purchases), touchpoints)
    return compare_models(attribution, ["channel"], per=["buyer_type"])


def credit_with_fallback(export: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Compute last-click credit per channel, falling back to the user's acquisition channel.

    The fallback applies to purchases with no click. ``basis`` records where the channel came from:
    ``touchpoint``, ``acquisition`` or ``none``.
    """
    purchases = export.filter(IS_PURCHASE).select(
        USER_KEY,
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        "ecommerce.purchase_revenue",
        acquisition_channel().alias("acquired_by"),
    )
    credit_sql = f"""
        CASE
            WHEN {IS_ATTRIBUTED} THEN array('touchpoint', last_click_channel)
            WHEN acquired_by IS NOT NULL THEN array('acquisition', acquired_by)
            ELSE array('none', '{UNATTRIBUTED}')
        END
    """
    return (
        attribute_clicks(purchases, touchpoints)
        .groupBy(
            F.expr(credit_sql)[0].alias("basis"), F.expr(credit_sql)[1].alias("channel")
        )
        .agg(*purchase_totals())
    )


def restate_with_late_events(events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Compare last-click purchases and revenue per date and channel before and after late events.

    Attribution is recomputed only for users with a late event; all others keep their results.
    """
    on_time = materialize(filter_journey_events(events))
    late = filter_journey_events(late_events)
    affected = Lookup(
        late.select(USER_KEY, F.lit(True).alias("is_touched")).distinct(), [USER_KEY]
    )
    merged_events = affected.matching(on_time).union(late)
    flagged_purchases = affected.join(extract_purchases(on_time), "left")
    original = attribute_clicks(flagged_purchases, extract_touchpoints(on_time))
    restated = attribute_clicks(
        extract_purchases(merged_events), extract_touchpoints(merged_events)
    )

    def select_with_flags(df: DataFrame, before_sql: str, after_sql: str) -> DataFrame:
        return df.selectExpr(
            "event_date AS purchase_date",
            "last_click_channel AS channel",
            "purchase_revenue",
            f"{before_sql} AS in_before",
            f"{after_sql} AS in_after",
        )

    in_before = F.col("in_before")
    in_after = F.col("in_after")
    return (
        select_with_flags(original, before_sql="true", after_sql="is_touched IS NULL")
        .union(select_with_flags(restated, before_sql="false", after_sql="true"))
        .groupBy("purchase_date", "channel")
        .agg(
            F.count_if(in_before).alias("purchases_before"),
            F.count_if(in_after).alias("purchases_after"),
            (F.count_if(in_after) - F.count_if(in_before)).alias("purchases_change"),
            total("purchase_revenue", in_before).alias("revenue_before"),
            total("purchase_revenue", in_after).alias("revenue_after"),
        )
    )
