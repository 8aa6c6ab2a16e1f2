"""Touchpoint paths (trails): each user's touchpoints, split at each of their purchases.

Journeys exist only for purchases. Paths also cover non-converting visitors, which models need in
order to distinguish channels that convert from channels that are merely common. Touchpoints that
share the same next purchase form a *converted* path, and those after a user's last purchase form
an *open* path. No lookback window applies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.channels import CHANNELS
from clickledger.functions.identifiers import USER_KEY
from clickledger.models.touchpoints import TOUCH_ORDER
from clickledger.operators.ordered import with_lag, with_running_aggregate

START = "start"
PURCHASE = "purchase"
EXIT = "exit"

# A purchase sorts before touchpoints with the same timestamp, which belong to the next path.
TIMELINE_ORDER = ("event_timestamp", "is_touch", *TOUCH_ORDER[1:])


def build_user_timeline(touchpoints: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union touchpoints and distinct purchase times for non-null users, flagged by ``is_touch``."""
    purchase_times = purchases.select(USER_KEY, "event_timestamp").distinct()
    return (
        touchpoints.withColumn("is_touch", F.lit(True))
        .unionByName(
            purchase_times.withColumn("is_touch", F.lit(False)),
            allowMissingColumns=True,
        )
        .filter(F.isnotnull(USER_KEY))
    )


def assign_paths(timeline: DataFrame, ranges: str | None = None) -> DataFrame:
    """Return touchpoints with ``converted_at``: the next purchase time, or null for open paths."""
    with_purchase_time = timeline.withColumn(
        "_bought_at", F.expr("if(is_touch, NULL, event_timestamp)")
    )
    paths = with_running_aggregate(
        with_purchase_time,
        "converted_at",
        F.min,
        "_bought_at",
        [USER_KEY],
        TIMELINE_ORDER,
        backwards=True,
        ranges=ranges,
    )
    return paths.filter("is_touch").drop("_bought_at", "is_touch")


def count_paths_by_channel_set(timeline: DataFrame) -> DataFrame:
    """Count total and converted paths per channel set (one flag per channel, at most 32 rows)."""
    return (
        assign_paths(timeline)
        .groupBy(USER_KEY, "converted_at")
        .agg(
            *(
                F.expr(f"any(channel = '{channel}') AS {channel}")
                for channel in CHANNELS
            )
        )
        .groupBy(*CHANNELS)
        .agg(
            F.count("*").alias("trails"),
            F.count("converted_at").alias("converted_trails"),
        )
    )


def count_path_steps(timeline: DataFrame, state: Column) -> DataFrame:
    """Count transitions from each touchpoint ``state`` to the next state or the end of the path.

    Returns ``state``, ``next_state``, ``converts`` and ``steps``. At the end of a path,
    ``next_state`` is null and ``converts`` indicates whether it ended in a purchase.
    """
    with_state = timeline.withColumn(
        "_here", F.struct("is_touch", F.when(F.col("is_touch"), state).alias("state"))
    )
    return (
        with_lag(
            with_state, "_next", "_here", [USER_KEY], TIMELINE_ORDER, backwards=True
        )
        .filter("is_touch")
        .selectExpr(
            "_here.state",
            "_next.state AS next_state",
            "_next.is_touch <=> false AS converts",
        )
        .groupBy("state", "next_state", "converts")
        .agg(F.count("*").alias("steps"))
    )


def count_transitions(timeline: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities for the start, channel, purchase and exit states.

    A touchpoint starts a path unless it has an incoming transition. Each transition therefore adds
    one start to its source channel and subtracts one from its target, which avoids a second pass.
    """
    terminal_state_sql = f"if(converts, '{PURCHASE}', '{EXIT}')"
    transitions_sql = f"""
        stack(3,
            state, coalesce(next_state, {terminal_state_sql}), steps,
            '{START}', state, steps,
            '{START}', next_state, -steps
        ) AS (from_state, to_state, steps)
    """
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_state"))
    return (
        count_path_steps(timeline, F.col("channel"))
        .selectExpr(transitions_sql)
        .groupBy("from_state", "to_state")
        .agg(F.sum("steps").alias("transitions"))
        .filter("transitions > 0")
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )
