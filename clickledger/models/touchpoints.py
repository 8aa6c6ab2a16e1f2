"""Marketing touchpoints: the page views at which a session's channel changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import (
    STANDARD_RULES,
    TRAFFIC_COLUMNS,
    ChannelRule,
    classify_channel,
    has_traffic_params,
)
from clickledger.functions.identifiers import SESSION_KEY, USER_KEY, event_key
from clickledger.functions.instants import HOUR
from clickledger.models.purchases import IS_PURCHASE
from clickledger.operators.ordered import groups_fit_ranges, with_lag

PAGE_VIEW = "page_view"
IS_PAGE_VIEW = f"event_name = '{PAGE_VIEW}'"
_STARTS_RUN = "channel IS DISTINCT FROM _before"
# Null timestamps sort first, so they get a sentinel bucket that precedes every real hour.
_HOUR_BUCKET = f"coalesce(unix_micros(event_timestamp) DIV {HOUR}, {-(2**62)})"

# Sort order for a user's export touchpoints. Events often share a timestamp, so every
# distinguishing column is used as a tiebreaker to keep results independent of input row order.
TOUCH_ORDER = (
    "event_timestamp",
    "event_bundle_sequence_id",
    "ga_session_id",
    *TRAFFIC_COLUMNS,
    "event_date",
)


def is_tagged_view() -> Column:
    """Return whether a flattened event is a page view with a session id and any traffic value."""
    return (
        F.expr(f"{IS_PAGE_VIEW} AND ga_session_id IS NOT NULL") & has_traffic_params()
    )


def filter_journey_events(events: DataFrame) -> DataFrame:
    """Filter unpacked events to the purchases and tagged views needed for attribution."""
    return events.filter(F.expr(IS_PURCHASE) | is_tagged_view()).drop(
        "user_first_touch_timestamp",
        "traffic_source",
        "traffic_medium",
        "traffic_campaign",
    )


def extract_tagged_views(
    events: DataFrame, rules: Sequence[ChannelRule] = STANDARD_RULES
) -> DataFrame:
    """Return the tagged views (touchpoint candidates) with their ``channel``."""
    return events.filter(is_tagged_view()).withColumn(
        "channel", classify_channel(rules=rules)
    )


def get_latest_views(
    views: DataFrame, order_by: Sequence[str] = TOUCH_ORDER, per: Sequence[str] = ()
) -> DataFrame:
    """Return each session's latest tagged view, overall or for each ``per`` period.

    This is the only view needed to detect later channel runs.
    """
    fields = [
        name
        for name in dict.fromkeys([*order_by, *TRAFFIC_COLUMNS])
        if name not in SESSION_KEY
    ]
    latest = views.groupBy(*SESSION_KEY, *per).agg(
        F.max(F.struct(*fields)).alias("view")
    )
    return latest.selectExpr(
        *SESSION_KEY, *per, "view.*", f"'{PAGE_VIEW}' AS event_name"
    )


def deduplicate_views(views: DataFrame) -> DataFrame:
    """Deduplicate the export's tagged views, recording each view's row count as ``copies``.

    Only one duplicate can start a run, and range partitioning cannot split identical rows, so
    they are deduplicated before windowing to avoid skew.
    """
    return views.groupBy(USER_KEY, *TOUCH_ORDER, "channel").agg(
        F.expr("count(*) AS copies")
    )


def mark_run_starts(views: DataFrame) -> DataFrame:
    """Add ``starts_run``, which flags a session's first tagged view and each channel change."""
    lagged = with_lag(views, "_before", "channel", SESSION_KEY, TOUCH_ORDER)
    return lagged.withColumn("starts_run", F.expr(_STARTS_RUN)).drop("_before")


def filter_run_starts(
    views: DataFrame, order_by: Sequence[str] = TOUCH_ORDER, ranges: str | None = None
) -> DataFrame:
    """Keep only each session's first tagged view and the views that change its channel."""
    return with_lag(
        views,
        "_before",
        "channel",
        SESSION_KEY,
        order_by,
        keep=_STARTS_RUN,
        ranges=ranges,
    ).drop("_before")


def has_no_hourly_skew(events: DataFrame) -> bool:
    """Check that each user's hourly page views fit one task, without reading event parameters."""
    return groups_fit_ranges(
        events.filter(IS_PAGE_VIEW), [USER_KEY, F.expr(_HOUR_BUCKET)]
    )


def extract_touchpoints(
    events: DataFrame,
    rules: Sequence[ChannelRule] = STANDARD_RULES,
    hourly: bool | None = None,
) -> DataFrame:
    """Return the first view of each run of same-channel page views in a session.

    ``hourly`` partitions sessions by hour, which takes two shuffles. Sampled range partitioning
    takes four, but also splits bursts within an hour. Both give the same result; by default the
    page views are counted first to choose a strategy.
    """
    views = extract_tagged_views(events, rules)
    if hourly is None:
        hourly = has_no_hourly_skew(events)
    if hourly:
        run_starts = filter_run_starts(
            views.withColumn("_hour", F.expr(_HOUR_BUCKET)), ranges="_hour"
        )
    else:
        run_starts = filter_run_starts(deduplicate_views(views))
    return run_starts.select(
        event_key().alias("touchpoint_id"),
        "event_date",
        "event_timestamp",
        USER_KEY,
        "ga_session_id",
        "event_bundle_sequence_id",
        *TRAFFIC_COLUMNS,
        "channel",
    )
