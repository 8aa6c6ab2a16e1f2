"""Marketing reach: distinct user and session counts estimated with HyperLogLog sketches.

A sketch has a fixed size and merges losslessly, so the largest campaign costs no more to shuffle
than any other, and daily sketches can be merged for any period without rescanning the events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.channels import TRAFFIC_COLUMNS
from clickledger.functions.identifiers import SESSION_KEY, USER_KEY
from clickledger.functions.instants import shard_date

# 2 ** 13 registers: a standard error near 1%, and almost exact counts up to several hundred.
SKETCH_PRECISION = 13


def campaign_reach(touchpoints: DataFrame) -> DataFrame:
    """Count touchpoints and estimate distinct users and sessions per source, medium and campaign.

    Touchpoints without a user ID are excluded.
    """
    return (
        touchpoints.filter(F.isnotnull(USER_KEY))
        .groupBy(*TRAFFIC_COLUMNS)
        .agg(
            F.count("*").alias("touchpoints"),
            F.hll_sketch_estimate(_hll_sketch(USER_KEY)).alias("approx_users"),
            F.hll_sketch_estimate(_hll_sketch(*SESSION_KEY)).alias("approx_sessions"),
        )
    )


def store_daily_sketches(touchpoints: DataFrame, path: str) -> DataFrame:
    """Write a touchpoint count and a user sketch per date and channel to a new table."""
    sketches = (
        touchpoints.filter(F.isnotnull(USER_KEY))
        .groupBy("event_date", "channel")
        .agg(
            F.count("*").alias("touchpoints"),
            _hll_sketch(USER_KEY).alias("user_sketch"),
        )
    )
    sketches.write.parquet(path)
    return touchpoints.sparkSession.read.schema(sketches.schema).parquet(path)


def rolling_reach(sketches: DataFrame, window_days: int = 14) -> DataFrame:
    """Compute each channel's rolling touchpoints and users over ``window_days`` calendar days."""
    day_number = F.unix_date(shard_date("event_date"))
    window = (
        Window.partitionBy("channel")
        .orderBy(day_number)
        .rangeBetween(1 - window_days, 0)
    )
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("user_sketch").over(window))
    return sketches.select(
        "event_date",
        "channel",
        F.sum("touchpoints").over(window).alias(f"touchpoints_{window_days}d"),
        approx_users.alias(f"approx_users_{window_days}d"),
    )


def _hll_sketch(*columns: str) -> Column:
    # Hash first to support multiple columns and count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_PRECISION)
