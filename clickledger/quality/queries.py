"""Query entry points that run each data test, diagnostic and monitor on a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickledger.dataset import Dataset
from clickledger.models.attribution import attribute_purchases
from clickledger.plans.reports import refresh_reports
from clickledger.quality import checks, diagnostics, monitors
from clickledger.quality.tagging import detect_tagging_breaks
from clickledger.storage.scratch import materialize
from clickledger.storage.warehouse import ATTRIBUTION, DAILY, SUMMARY


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard not-null, uniqueness and accepted-value tests and list every result."""
    return checks.run_checks(_build_models_under_test(Dataset(spark, data_dir)))


def null_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamp and user of every row that fails a not-null test."""
    return checks.find_null_failures(_build_models_under_test(Dataset(spark, data_dir)))


def unique_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every id that fails a uniqueness test, and how often it occurs."""
    return checks.find_unique_failures(
        _build_models_under_test(Dataset(spark, data_dir))
    )


def model_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the purchases and revenue attributed by each click model; the totals must match."""
    return diagnostics.totals_per_model(Dataset(spark, data_dir).attribution)


def first_last_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases whose first-click and last-click attribution differ."""
    return diagnostics.compare_clicks(Dataset(spark, data_dir).attribution)


def session_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count untagged sessions, and how many can fall back to the user's acquisition source."""
    return diagnostics.count_untagged_sessions(Dataset(spark, data_dir).export)


def session_touchpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of touchpoints with the number of sessions that they come from."""
    return diagnostics.count_touchpoint_sessions(Dataset(spark, data_dir).touchpoints)


def session_traffic_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions during which the user's acquisition values change."""
    return diagnostics.count_inconsistent_sessions(Dataset(spark, data_dir).events)


def channel_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw source and medium pair with its channel, to find mistagged links."""
    return diagnostics.audit_channel_mapping(Dataset(spark, data_dir).events)


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user ids with abnormally high event counts, such as crawlers and shared fallback ids."""
    return diagnostics.find_heavy_users(Dataset(spark, data_dir).export)


def heavy_user_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of each channel's last-click credit comes from crawlers and shared ids."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.measure_heavy_user_credit(dataset.attribution, dataset.export)


def last_minute_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrers, such as payment pages, that take the last click just before a purchase."""
    dataset = Dataset(spark, data_dir)
    return diagnostics.find_last_minute_referrers(
        dataset.purchases, dataset.touchpoints
    )


def shard_lateness(
    spark: SparkSession, data_dir: str, time_zone: str = "-05:00"
) -> DataFrame:
    """Count events by how many days late they arrived, to size a date-range rebuild."""
    return diagnostics.measure_shard_lateness(
        Dataset(spark, data_dir).staged, time_zone
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the streamed events with conflicting duplicates, and the fields that differ."""
    return diagnostics.find_conflicting_duplicates(Dataset(spark, data_dir).log)


def event_param_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each parameter key per day to detect renames, type changes and duplicate keys."""
    return diagnostics.profile_params(Dataset(spark, data_dir).export)


def freshness_check(
    spark: SparkSession, data_dir: str, today: date = date(2024, 4, 3)
) -> DataFrame:
    """Flag the export, the daily mart or the log if it lags more than a day behind ``today``."""
    dataset = Dataset(spark, data_dir)
    return monitors.check_freshness(dataset.export, dataset.daily, dataset.log, today)


def unattributed_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which the unattributed share rises by more than ten percentage points."""
    return monitors.monitor_unattributed_share(Dataset(spark, data_dir).daily)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three marts and check that their revenue totals reconcile."""
    warehouse = Dataset(spark, data_dir).store_attribution()
    refresh_reports(warehouse)
    return monitors.reconcile_revenue(
        *map(warehouse.read, (ATTRIBUTION, DAILY, SUMMARY))
    )


def ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event log's ingestion gaps longer than 30 minutes."""
    return monitors.find_stalls(Dataset(spark, data_dir).log)


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of first-ingestion latency for streamed events."""
    return monitors.estimate_first_load_delays(Dataset(spark, data_dir).log)


def tagging_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day against its recent baseline: normal, traffic shift or broken tagging."""
    dataset = Dataset(spark, data_dir)
    return detect_tagging_breaks(dataset.staged, dataset.touchpoints)


def _build_models_under_test(dataset: Dataset) -> dict[str, DataFrame]:
    # No test covers the purchase number, so skip computing it.
    purchases = materialize(dataset.purchases)
    touchpoints = materialize(dataset.touchpoints)
    return {
        "staged_events": dataset.staged,
        "purchase_events": purchases,
        "touchpoints": touchpoints,
        "latest_streamed_events": dataset.latest_events,
        "purchase_attribution": attribute_purchases(purchases, touchpoints),
    }
