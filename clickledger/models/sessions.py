"""Session aggregates. Sessions are defined by session id and never split on idle time or date."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickledger.functions.channels import classify_channel, fill_missing_channel
from clickledger.functions.identifiers import SESSION_KEY
from clickledger.functions.totals import purchase_totals
from clickledger.models.purchases import IS_PURCHASE
from clickledger.models.touchpoints import IS_PAGE_VIEW, TOUCH_ORDER, is_tagged_view


def group_by_session(events: DataFrame) -> GroupedData:
    """Group events by session, dropping those with no session id. Null users count as one user."""
    return events.filter("ga_session_id IS NOT NULL").groupBy(*SESSION_KEY)


def entry_channel() -> Column:
    """Return an aggregate for the channel of a session's first touchpoint, or ``unattributed``.

    The first tagged view is always a touchpoint, so there is no need to detect channel runs.
    """
    view = F.struct(*TOUCH_ORDER, classify_channel().alias("channel"))
    return fill_missing_channel(F.min(F.when(is_tagged_view(), view))["channel"]).alias(
        "entry_channel"
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time span, activity, revenue and entry channel."""
    return group_by_session(events).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(F.expr(IS_PAGE_VIEW)).alias("page_views"),
        *purchase_totals(where=F.expr(IS_PURCHASE)),
        entry_channel(),
    )
