"""Session conversion funnels and cohort revenue reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.identifiers import SESSION_KEY, USER_KEY
from clickledger.functions.instants import WEEK, floor_div, micros_between, utc_date
from clickledger.functions.totals import total
from clickledger.models.purchases import IS_PURCHASE
from clickledger.models.sessions import group_by_session, entry_channel
from clickledger.operators.lookup import Lookup
from clickledger.storage.scratch import materialize


def funnel_by_channel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach item view, cart, checkout and purchase, per entry channel.

    The steps must occur in that order, ties allowed. To avoid sorting each session, take the first
    cart at or after its first item view, and the last checkout at or before its last purchase.
    The funnel is complete if and only if that cart is no later than that checkout.
    """
    sessions = materialize(
        group_by_session(events).agg(
            entry_channel(),
            _aggregate_event_time("min", "view_item").alias("first_view"),
            _aggregate_event_time("max", "add_to_cart").alias("last_cart"),
            _aggregate_event_time("max", "purchase").alias("last_purchase"),
        )
    )
    reached_cart = "last_cart >= first_view"
    mid_funnel_events = events.filter("event_name IN ('add_to_cart', 'begin_checkout')")
    steps = materialize(
        mid_funnel_events.select(*SESSION_KEY, "event_name", "event_timestamp")
    )
    first_cart = _aggregate_event_time(
        "min", "add_to_cart", "event_timestamp >= first_view"
    )
    last_converted_checkout = _aggregate_event_time(
        "max", "begin_checkout", "event_timestamp <= last_purchase"
    )
    upper_funnel = sessions.selectExpr(
        "entry_channel",
        "true AS sessions",
        "first_view IS NOT NULL AS viewed",
        f"{reached_cart} AS carted",
    )
    lower_funnel = group_by_session(
        Lookup(sessions.filter(reached_cart), SESSION_KEY).join(steps)
    ).agg(
        F.first("entry_channel").alias("entry_channel"),
        (first_cart <= _aggregate_event_time("max", "begin_checkout")).alias(
            "checked_out"
        ),
        (first_cart <= last_converted_checkout).alias("purchased"),
    )
    step_columns = ("sessions", "viewed", "carted", "checked_out", "purchased")
    return (
        upper_funnel.unionByName(lower_funnel, allowMissingColumns=True)
        .groupBy("entry_channel")
        .agg(*(F.count_if(name).alias(name) for name in step_columns))
        .withColumn("completion_share", F.expr("purchased / sessions"))
    )


def summarize_cohorts(staged: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue by age in weeks, with cohorts by first-touch week and medium.

    A user's medium comes from their earliest event. Every cohort has a row at age 0.
    """
    cohort_keys = ["cohort_week", "traffic_medium"]
    acquisitions = (
        staged.filter(F.isnotnull(USER_KEY))
        .groupBy(USER_KEY)
        .agg(
            F.min("user_first_touch_timestamp").alias("started_at"),
            F.min(F.struct("event_timestamp", "traffic_medium")).alias("earliest"),
        )
        .filter("started_at IS NOT NULL")
        .select(USER_KEY, "started_at", "earliest.traffic_medium")
        .withColumn("cohort_week", F.trunc(utc_date("started_at"), "week"))
    )
    users = Lookup(acquisitions, [USER_KEY])
    age_weeks = F.greatest(
        floor_div(micros_between("started_at", "event_timestamp"), WEEK), F.lit(0)
    )
    user_revenue = (
        users.join(staged.filter(IS_PURCHASE).drop("traffic_medium"))
        .groupBy(*cohort_keys, age_weeks.cast("int").alias("age_weeks"), USER_KEY)
        .agg(total("purchase_revenue").alias("revenue"))
    )
    members = users.table.selectExpr(*cohort_keys, "0 AS age_weeks", "true AS joins")
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("age_weeks")
    cohort_size = F.sum("joined").over(cohort_window)
    cumulative_revenue = F.sum("revenue").over(cohort_window)
    return (
        user_revenue.unionByName(members, allowMissingColumns=True)
        .groupBy(*cohort_keys, "age_weeks")
        .agg(
            F.count("joins").alias("joined"),
            F.count(USER_KEY).alias("buyers"),
            total("revenue").alias("revenue"),
        )
        .select(
            *cohort_keys,
            "age_weeks",
            cohort_size.alias("cohort_users"),
            "buyers",
            "revenue",
            (cumulative_revenue / cohort_size).alias("cumulative_revenue_per_user"),
        )
    )


def _aggregate_event_time(
    agg_func: str, event_name: str, condition: str = "true"
) -> Column:
    predicate = f"event_name = '{event_name}' AND {condition}"
    return F.expr(f"{agg_func}(if({predicate}, event_timestamp, NULL))")
