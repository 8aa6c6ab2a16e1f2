"""Query entry points that run each model against a dataset directory."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from clickledger.dataset import Dataset
from clickledger.functions.identifiers import USER_KEY
from clickledger.models.attribution import (
    CLICK_MODELS,
    LOOKBACK_DAYS,
    attribute_purchases,
)
from clickledger.models.feed import attribute_feed_purchases, extract_feed_touchpoints
from clickledger.models.identity import IdentityGraph, attribute_across_browsers
from clickledger.models.marts import summarize_channels, summarize_days
from clickledger.models.orders import distinct_orders
from clickledger.models.purchases import number_purchases
from clickledger.models.sessions import summarize_sessions
from clickledger.models.staging import unpack_params
from clickledger.models.trails import count_transitions
from clickledger.storage.scratch import materialize
from clickledger.storage.warehouse import ATTRIBUTION, DAILY, SUMMARY


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flattened export as a view, and return it with its main parameters unpacked."""
    return unpack_params(
        _publish_table("staged_events", Dataset(spark, data_dir).staged)
    )


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every purchase event with an id and a per-user sequence number."""
    return _publish_table(
        "purchase_events", number_purchases(Dataset(spark, data_dir).purchases)
    )


def touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the page views that set or change a session's channel."""
    return _publish_table("touchpoints", Dataset(spark, data_dir).touchpoints)


def purchase_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Write each purchase with its first click and last non-direct click in the lookback window."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    attribution = attribute_purchases(
        dataset.purchases, dataset.touchpoints, lookback_days
    )
    warehouse.replace(ATTRIBUTION, attribution)
    return warehouse.read(ATTRIBUTION)


def attribution_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily total, per-model and unattributed purchases and revenue, plus channel shifts."""
    warehouse = Dataset(spark, data_dir).store_attribution()
    warehouse.replace(DAILY, summarize_days(warehouse.read(ATTRIBUTION)))
    return warehouse.read(DAILY).orderBy("purchase_date")


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each click model's totals by channel, source, medium and campaign."""
    warehouse = Dataset(spark, data_dir).store_attribution()
    warehouse.replace(SUMMARY, summarize_channels(warehouse.read(ATTRIBUTION)))
    return warehouse.read(SUMMARY)


def latest_streamed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated event log, keeping the most recently ingested row per event."""
    return _publish_table(
        "latest_streamed_events", Dataset(spark, data_dir).latest_events
    )


def purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first purchase event per order, with its channels and number of copies."""
    return distinct_orders(materialize(Dataset(spark, data_dir).attribution))


def live_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute live feed purchases using touchpoints from both the feed and the export."""
    dataset = Dataset(spark, data_dir)
    events = dataset.latest_events
    attribution = attribute_feed_purchases(
        events, extract_feed_touchpoints(events), dataset.touchpoints
    )
    model_fields = product(CLICK_MODELS, ("channel", "campaign", "timestamp"))
    return attribution.select(
        "event_id",
        "purchase_timestamp",
        USER_KEY,
        "purchase_revenue",
        *map("_".join, model_fields)
    )


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's start and end times, activity and entry channel."""
    return summarize_sessions(Dataset(spark, data_dir).events)


def channel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the channel transitions along paths that end in a purchase or an exit."""
    return count_transitions(Dataset(spark, data_dir).timeline)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each browser id to a person using shared sign-ins."""
    return IdentityGraph(Dataset(spark, data_dir).staged).browsers()


def stitched_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases across a person's browsers, alongside the single-browser last click."""
    dataset = Dataset(spark, data_dir)
    return attribute_across_browsers(
        dataset.purchases, dataset.touchpoints, IdentityGraph(dataset.staged)
    )


def _publish_table(view_name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
