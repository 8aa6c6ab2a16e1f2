"""Models for the live feed, whose log can contain duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import TRAFFIC_COLUMNS
from clickledger.functions.identifiers import SESSION_KEY, USER_KEY
from clickledger.models.attribution import CLICK_MODELS, LOOKBACK_DAYS, attribute_clicks
from clickledger.models.purchases import IS_PURCHASE
from clickledger.models.touchpoints import (
    TOUCH_ORDER,
    filter_run_starts,
    extract_tagged_views,
)
from clickledger.sources.schemas import EVENT_FIELDS, LOG_FIELDS

FEED_ORDER = ("event_timestamp", "event_id")

# Export touchpoints have no event id, so they sort before feed touchpoints on timestamp ties.
_POOLED_ORDER = (*FEED_ORDER, *TOUCH_ORDER[1:])

_PAYLOAD_COLUMNS = [name for name in EVENT_FIELDS if name != "event_id"]


def deduplication_order() -> Column:
    """Return a struct sort key whose maximum identifies the record to keep among duplicates.

    The latest ``ingested_at`` takes precedence. Ties are broken by the payload columns, so the
    result never depends on row order.
    """
    return F.struct("ingested_at", *_PAYLOAD_COLUMNS)


def latest_copies(log: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the most recently ingested record for each event id, plus any named aggregates.

    Uses an aggregation, so heavily duplicated ids are partially aggregated before the shuffle, and
    streaming DataFrames are supported too.
    """
    latest = log.groupBy("event_id").agg(
        F.max(deduplication_order()).alias("copy"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return latest.selectExpr("*", "copy.*").selectExpr(*LOG_FIELDS, *extra_aggs)


def extract_feed_touchpoints(events: DataFrame) -> DataFrame:
    """Extract touchpoints (channel changes within a session) from deduplicated live events."""
    run_starts = filter_run_starts(extract_tagged_views(events), FEED_ORDER)
    return run_starts.select(
        "event_id", "event_timestamp", *SESSION_KEY, *TRAFFIC_COLUMNS, "channel"
    )


def attribute_feed_purchases(
    events: DataFrame,
    touchpoints: DataFrame,
    export_touchpoints: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute first-click and last-click attribution for purchases in deduplicated live events.

    ``touchpoints`` come from the feed. If ``export_touchpoints`` is given, journeys also include
    history that only the export recorded.
    """
    order = FEED_ORDER
    if export_touchpoints is not None:
        touchpoints = touchpoints.unionByName(
            export_touchpoints, allowMissingColumns=True
        )
        order = _POOLED_ORDER
    attributed = attribute_clicks(
        events.filter(IS_PURCHASE), touchpoints, lookback_days, order
    )
    return attributed.selectExpr(
        "event_id",
        "event_timestamp AS purchase_timestamp",
        USER_KEY,
        "event_value AS purchase_revenue",
        *(column for column in attributed.columns if column.startswith(CLICK_MODELS)),
    )
