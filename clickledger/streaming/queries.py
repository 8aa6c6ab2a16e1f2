"""Queries that run each streaming job on the data available in a dataset directory, then stop."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.dataset import (
    EXPORT_TABLE,
    INCOMING_TABLE,
    LOG_TABLE,
    ALL_EXPORT_TABLES_GLOB,
    Dataset,
)
from clickledger.plans.incremental import IncrementalMarts
from clickledger.storage.files import Folder
from clickledger.storage.warehouse import DAILY
from clickledger.streaming.ingest import start_ingest_stream
from clickledger.streaming.live_table import LiveTable
from clickledger.streaming.marts import follow_export
from clickledger.streaming.revisions import (
    LiveAttribution,
    LiveChannelHours,
    LiveTouchpoints,
)
from clickledger.streaming.summaries import LiveEvents, LiveIngestHealth, LiveSessions


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending batches into a copy of the log, skipping existing ids, and return the copy."""
    dataset = Dataset(spark, data_dir)
    log = dataset.copy_log()
    start_ingest_stream(
        dataset.path(INCOMING_TABLE), log, dataset.scratch_path("progress")
    ).awaitTermination()
    return log.read()


def stream_export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export and its late-arriving data into the marts, and return the daily mart."""
    dataset = Dataset(spark, data_dir)
    marts = IncrementalMarts(dataset.new_warehouse())
    # Size micro-batches to the export, so later files are merged incrementally without a rebuild.
    batch_bytes = Folder(spark, dataset.path(EXPORT_TABLE)).size()
    follow_export(
        dataset.path(ALL_EXPORT_TABLES_GLOB), marts, batch_bytes=batch_bytes
    ).awaitTermination()
    return marts.warehouse.read(DAILY)


def stream_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live events by latest ingestion time, and count the copies of each."""
    return _run_until_caught_up(LiveEvents, spark, data_dir)


def stream_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live feed's touchpoints, recomputing sessions with late or updated events."""
    return _run_until_caught_up(LiveTouchpoints, spark, data_dir)


def stream_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain first- and last-click purchase attribution, updating it for late touchpoints."""
    return _run_until_caught_up(LiveAttribution, spark, data_dir)


def stream_channel_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain deduplicated event, purchase and revenue totals per hour and channel."""
    return _run_until_caught_up(LiveChannelHours, spark, data_dir)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a summary of each live session, including whether its cart is still open."""
    return _run_until_caught_up(LiveSessions, spark, data_dir)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the feed's volume, latency and null counts per ingestion hour."""
    return _run_until_caught_up(LiveIngestHealth, spark, data_dir)


def _run_until_caught_up(
    table_cls: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    table = table_cls(spark, dataset.scratch_path("live"))
    table.follow(dataset.path(LOG_TABLE)).awaitTermination()
    return table.read()
