"""Monitors to run on a schedule. Each returns a column or rows to alert on."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.instants import (
    MINUTE,
    SECOND,
    micros_between,
    period_index,
    shard_date,
    utc_date,
)
from clickledger.functions.totals import approx_percentiles, total


def check_freshness(
    export: DataFrame,
    daily: DataFrame,
    log: DataFrame,
    today: date,
    allowed_days: int = 1,
) -> DataFrame:
    """Report how far the export, daily mart and log lag behind ``today``; empty tables are stale."""
    latest_dates = {
        "export": export.agg(shard_date(F.max("event_date"))),
        "daily_mart": daily.agg(shard_date(F.max("purchase_date"))),
        "event_log": log.agg(utc_date(F.max("ingested_at"))),
    }
    return (
        reduce(
            DataFrame.union,
            (df.select(F.lit(name), "*") for name, df in latest_dates.items()),
        )
        .toDF("dataset", "newest_date")
        .withColumn("days_behind", F.datediff(F.lit(today.isoformat()), "newest_date"))
        .withColumn("stale", F.expr(f"coalesce(days_behind > {allowed_days}, true)"))
    )


def monitor_unattributed_share(daily: DataFrame, spike_points: int = 10) -> DataFrame:
    """Return the daily unattributed share, flagging rises over ``spike_points`` percentage points.

    Each day is compared only with the previous calendar day. The comparison cross-multiplies
    integers, so floating-point error cannot flag a rise of exactly the threshold as a ``spike``.
    """
    # The daily mart has one row per day, so an unpartitioned window is cheap.
    previous_day_window = Window.orderBy(
        F.unix_date(shard_date("purchase_date"))
    ).rangeBetween(-1, -1)
    with_previous_day = daily.withColumns(
        {
            f"{prefix}_before": F.sum(f"{prefix}_purchases")
            .over(previous_day_window)
            .cast("decimal(17)")
            for prefix in ("total", "unattributed")
        }
    )
    increase = (
        "unattributed_purchases * total_before - unattributed_before * total_purchases"
    )
    threshold = f"{spike_points} * total_before * total_purchases"
    return with_previous_day.selectExpr(
        "purchase_date",
        "total_purchases",
        "unattributed_purchases",
        "unattributed_purchases / total_purchases AS unattributed_share",
        "double(unattributed_before) / double(total_before) AS previous_share",
        f"coalesce(100 * ({increase}) > {threshold}, false) AS spike",
    )


def reconcile_revenue(
    attribution: DataFrame, daily: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return each mart's revenue totals, with a ``balanced`` flag for whether they reconcile.

    The daily total must match both the attribution total and each click revenue total plus
    unattributed revenue. The tolerance is half a cent or a relative 1e-9 for floating-point error,
    whichever is larger.
    """
    revenue_dfs = [
        attribution.selectExpr("purchase_revenue AS attribution_revenue"),
        daily.selectExpr(
            "total_revenue AS daily_total_revenue",
            "first_click_revenue AS daily_first_click_revenue",
            "unattributed_revenue AS daily_unattributed_revenue",
        ),
        summary.selectExpr(
            "first_click_revenue AS summary_first_click_revenue",
            "last_click_revenue AS summary_last_click_revenue",
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), revenue_dfs
    )
    total_exprs = ["attribution_revenue"] + [
        f"{name} + daily_unattributed_revenue"
        for name in combined.columns
        if "_click_" in name
    ]
    max_diff = f"greatest({', '.join(f'abs({expr} - daily_total_revenue)' for expr in total_exprs)})"
    return combined.agg(
        *(total(name).alias(name) for name in combined.columns)
    ).withColumn(
        "balanced",
        F.expr(f"{max_diff} <= greatest(5e-3, 1e-9 * abs(daily_total_revenue))"),
    )


def find_stalls(log: DataFrame, minutes: int = 30) -> DataFrame:
    """Return ingestion gaps longer than ``minutes``, with the row count of the following load.

    Loads are grouped into time buckets as long as the threshold. A stall cannot fit inside a
    bucket, so only each bucket's first and last loads are compared. By default that leaves at most
    48 rows per day to sort, regardless of load frequency.
    """
    threshold = minutes * MINUTE
    buckets = (
        log.groupBy("ingested_at")
        .count()
        .groupBy(period_index("ingested_at", threshold))
        .agg(
            F.min("ingested_at").alias("resumed_at"),
            F.min_by("count", "ingested_at").alias("backlog_rows"),
            F.max("ingested_at").alias("last_load"),
        )
    )
    gap = micros_between("stalled_at", "resumed_at")
    return (
        buckets.withColumn(
            "stalled_at", F.lag("last_load").over(Window.orderBy("resumed_at"))
        )
        .filter(gap > threshold)
        .select(
            "stalled_at",
            "resumed_at",
            (gap / SECOND).alias("gap_seconds"),
            "backlog_rows",
        )
    )


def estimate_first_load_delays(log: DataFrame) -> DataFrame:
    """Return approximate percentiles of the latency from event to first ingestion, per UTC day."""
    delay = micros_between("event_timestamp", "ingested_at")
    return (
        log.groupBy("event_id")
        .agg(F.min(F.struct("ingested_at", "event_timestamp")).alias("first_copy"))
        .select("first_copy.*")
        .groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count("*").alias("events"),
            *approx_percentiles(delay, (50, 95, 99), "micros"),
        )
    )
