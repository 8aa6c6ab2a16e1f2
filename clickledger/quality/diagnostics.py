"""Diagnostic reports that help analysts validate the assumptions behind attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import (
    TRAFFIC_COLUMNS,
    has_acquisition_source,
    has_traffic_params,
    fill_missing_traffic,
)
from clickledger.functions.identifiers import SESSION_KEY, USER_KEY
from clickledger.functions.instants import MINUTE, shard_date, utc_date
from clickledger.functions.totals import purchase_totals
from clickledger.models.attribution import (
    EVENT_MICROS,
    LOOKBACK_DAYS,
    click_measures,
    lookback_micros,
    aggregate_journeys,
)
from clickledger.models.purchases import IS_PURCHASE
from clickledger.models.sessions import group_by_session
from clickledger.models.staging import unpack_params
from clickledger.models.touchpoints import (
    mark_run_starts,
    deduplicate_views,
    extract_tagged_views,
)
from clickledger.operators.trailing import Measure, with_trailing_aggregates
from clickledger.sources.schemas import EVENT_FIELDS
from clickledger.storage.scratch import materialize

_MODEL_LABELS = {"first_click": "First Click", "last_click": "Last Click"}


def totals_per_model(attribution: DataFrame) -> DataFrame:
    """Return attributed purchases and revenue per model; the models' totals must match.

    Revenue is null if there is none to sum.
    """
    totals_sql = ", ".join(
        f"struct('{label}', count({model}_timestamp), "
        f"sum(if({model}_timestamp IS NULL, NULL, purchase_revenue)))"
        for model, label in _MODEL_LABELS.items()
    )
    return attribution.agg(F.expr(f"array({totals_sql}) AS totals")).selectExpr(
        "inline(totals) AS (attribution_model, purchases, revenue)"
    )


def compare_clicks(attribution: DataFrame) -> DataFrame:
    """Count purchases whose first and last clicks differ in traffic values or share a timestamp.

    The two conditions are counted separately.
    """
    traffic_differs = " OR ".join(
        f"first_click_{field} != last_click_{field}" for field in TRAFFIC_COLUMNS
    )
    return attribution.selectExpr(
        "count(*) AS total_purchases",
        f"count_if({traffic_differs}) AS purchases_with_different_first_last",
        "count_if(first_click_timestamp = last_click_timestamp) AS purchases_with_same_timestamp",
    )


def count_untagged_sessions(export: DataFrame) -> DataFrame:
    """Count sessions with no tagged event, split by whether the user has an acquisition source."""
    sessions = group_by_session(unpack_params(export)).agg(
        F.bool_or(has_traffic_params()).alias("tagged"),
        F.bool_or(has_acquisition_source()).alias("acquired"),
    )
    return sessions.selectExpr(
        "count(*) AS sessions",
        "count_if(NOT tagged) AS sessions_without_event_attribution",
        "count_if(NOT tagged AND acquired) AS sessions_with_user_source_fallback",
        "count_if(NOT tagged AND NOT acquired) AS sessions_without_any_source",
    )


def count_touchpoint_sessions(touchpoints: DataFrame) -> DataFrame:
    """Count touchpoints, their distinct non-null session keys, and their null session ids."""
    return touchpoints.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(*SESSION_KEY).alias("distinct_user_sessions"),
        F.count_if(F.isnull("ga_session_id")).alias("null_session_ids"),
    )


def count_inconsistent_sessions(events: DataFrame) -> DataFrame:
    """Count sessions in which the user's acquisition source, medium or campaign changes."""
    # Comparing min and max avoids the row expansion that three distinct counts would cause.
    sessions = group_by_session(events).agg(
        *(
            F.expr(f"min(traffic_{field}) != max(traffic_{field}) AS {field}")
            for field in TRAFFIC_COLUMNS
        )
    )
    return sessions.selectExpr(
        "count(*) AS total_sessions",
        f"count_if({' OR '.join(TRAFFIC_COLUMNS)}) AS sessions_with_multiple_traffic_values",
        *(
            f"count_if({field}) AS sessions_multiple_{field}s"
            for field in TRAFFIC_COLUMNS
        ),
    )


def audit_channel_mapping(events: DataFrame) -> DataFrame:
    """List each raw source and medium pair with its mapped channel and traffic counts."""
    return (
        mark_run_starts(deduplicate_views(extract_tagged_views(events)))
        .groupBy("source", "medium", "channel")
        .agg(
            F.sum("copies").alias("page_views"),
            F.count_if("starts_run").alias("touchpoints"),
            F.count_distinct(USER_KEY).alias("users"),
        )
    )


def find_heavy_users(events: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the user ids that account for at least ``1 / one_in`` of events with a user id.

    Counts are exact despite the column name: with map-side aggregation, a hot key shuffles only
    one row per task.
    """
    counts = (
        events.filter(F.isnotnull(USER_KEY))
        .groupBy(USER_KEY)
        .agg(F.count("*").alias("approx_events"))
    )
    total_events = counts.agg(F.sum("approx_events")).scalar()
    return counts.withColumn("total_events", total_events).filter(
        f"approx_events * {one_in} >= total_events"
    )


def measure_heavy_user_credit(
    attribution: DataFrame, events: DataFrame, one_in: int = 500
) -> DataFrame:
    """Return each channel's last-click credit and the share that comes from heavy user ids.

    A shared id mixes the journeys of unrelated visitors, so a high share makes the credit unreliable.
    """
    # At most `one_in` users can reach the threshold, which bounds the broadcast size.
    heavy_users = F.broadcast(find_heavy_users(events, one_in))
    return (
        attribution.join(heavy_users, USER_KEY, "left")
        .groupBy(F.col("last_click_channel").alias("channel"))
        .agg(
            *purchase_totals(),
            *purchase_totals("heavy_user_", F.isnotnull("approx_events")),
        )
        .withColumn("heavy_user_share", F.expr("heavy_user_purchases / purchases"))
    )


def find_last_minute_referrers(
    purchases: DataFrame,
    touchpoints: DataFrame,
    minutes: int = 2,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each referrer's last-click credit and the share taken just before the purchase.

    Payment and sign-in pages redirect buyers back just before they purchase, and so get credit
    for traffic they did not acquire. A purchase counts as last-minute if another channel would have
    had the last click without the referrals in the preceding ``minutes``. A source with a high
    share needs its own channel rule.
    """
    materialized_touchpoints = materialize(touchpoints)
    last_click = click_measures()["last_click"]
    measures = {
        "winner": last_click,
        "rival": Measure("max", f"if(channel = 'referral', NULL, {last_click.value})"),
    }
    journeys = aggregate_journeys(
        purchases, materialized_touchpoints, measures, lookback_days
    )
    referral_purchases = materialize(journeys.filter("winner.channel = 'referral'"))
    with_earlier_referral = with_trailing_aggregates(
        referral_purchases.withColumn(
            "at", F.expr(f"{EVENT_MICROS} - {minutes * MINUTE}")
        ),
        materialized_touchpoints.filter("channel = 'referral'").withColumn(
            "at", F.expr(EVENT_MICROS)
        ),
        {"earlier_referral": last_click},
        [USER_KEY],
        time="at",
        span=lookback_micros(lookback_days) - minutes * MINUTE,
    )
    is_last_minute = F.expr("greatest(rival, earlier_referral).channel != 'referral'")
    return (
        with_earlier_referral.groupBy(
            fill_missing_traffic("winner.source").alias("source")
        )
        .agg(*purchase_totals(), *purchase_totals("last_minute_", is_last_minute))
        .withColumn("last_minute_share", F.expr("last_minute_purchases / purchases"))
    )


def measure_shard_lateness(staged_events: DataFrame, time_zone: str) -> DataFrame:
    """Count events and purchases by the number of days between their local date and shard date.

    A date-range rebuild misses events in shards after its end date; this shows how far to extend
    it. Shards use the shop's local date, so ``time_zone`` is the shop's region id or UTC offset.
    """
    local_date = utc_date(F.from_utc_timestamp("event_timestamp", time_zone))
    days_late = F.datediff(shard_date("event_date"), local_date)
    return staged_events.groupBy(days_late.alias("days_late")).agg(
        F.count("*").alias("events"), *purchase_totals(where=F.expr(IS_PURCHASE))
    )


def find_conflicting_duplicates(log: DataFrame) -> DataFrame:
    """Return streamed events with conflicting duplicates, and comma-separated ``changed_fields``.

    Loads keep the first batch for an id while reads keep its latest record, so the result for
    these events depends on how they arrived.
    """
    changed_fields_sql = ", ".join(
        f"if(min(struct({field})) != max(struct({field})), '{field}', NULL)"
        for field in EVENT_FIELDS
        if field != "event_id"
    )
    events = log.groupBy("event_id").agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.expr(f"concat_ws(', ', {changed_fields_sql})").alias("changed_fields"),
    )
    return events.filter("changed_fields != ''")


def profile_params(events: DataFrame) -> DataFrame:
    """Profile the frequency and value types of every observed parameter key, per date.

    Counts are zero-filled on dates where a key is absent, which reveals renamed keys.
    """
    is_first = "array_position(keys, param.key) = place + 1"
    is_repeated = "array_contains(slice(keys, place + 2, size(keys)), param.key)"
    conditions = {
        "events_with_key": is_first,
        "events_with_repeat": f"{is_first} AND {is_repeated}",
        "text_values": "param.value.string_value IS NOT NULL",
        "int_values": "param.value.int_value IS NOT NULL",
    }
    key_counts = materialize(
        events.selectExpr("event_date", "event_params", "event_params.key AS keys")
        .selectExpr(
            "event_date", "keys", "posexplode_outer(event_params) AS (place, param)"
        )
        .groupBy("event_date", F.col("param.key").alias("param_key"))
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS events_opened"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
    )
    daily_counts = key_counts.groupBy("event_date").agg(
        F.sum("events_opened").alias("day_events")
    )
    # The collected list has one entry per date, so it stays small.
    calendar = daily_counts.agg(
        F.collect_list(F.struct("event_date", "day_events"))
    ).scalar()
    keys = key_counts.filter("param_key IS NOT NULL").select("param_key").distinct()
    return (
        keys.withColumn("calendar", calendar)
        .selectExpr("param_key", "inline(calendar)")
        .join(key_counts.drop("events_opened"), ["event_date", "param_key"], "left")
        .fillna(0, list(conditions))
    )
