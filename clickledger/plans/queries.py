"""Query entry points that run each batch job against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.dataset import (
    EXPORT_TABLE,
    LATE_EXPORT_TABLE,
    LOG_TABLE,
    ALL_EXPORT_TABLES_GLOB,
    Dataset,
)
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.totals import total
from clickledger.models.purchases import IS_PURCHASE
from clickledger.plans.build import Project
from clickledger.plans.dashboard import Dashboard
from clickledger.plans.date_range import rebuild_dates
from clickledger.plans.gate import publish_if_valid
from clickledger.plans.incremental import IncrementalMarts
from clickledger.plans.release import build_and_promote_release, get_release_status
from clickledger.plans.reports import refresh_reports
from clickledger.plans.sampling import write_user_sample
from clickledger.quality.checks import STANDARD_SUITE, STRUCTURAL_SUITE
from clickledger.sources.event_log import EventLog
from clickledger.sources.literal import create_local_df
from clickledger.storage.warehouse import ATTRIBUTION, DAILY

_RELEASES_SCHEMA = """
    release_number INT, tests LONG, failed_tests LONG, failures LONG, promoted BOOLEAN,
    served_release INT, stale BOOLEAN,
    served_purchases LONG, served_revenue DOUBLE, served_unattributed LONG
"""


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four views and three marts, and report the row count and revenue of each."""
    dataset = Dataset(spark, data_dir)
    project = Project(
        dataset.path(EXPORT_TABLE), dataset.path(LOG_TABLE), dataset.new_warehouse()
    )
    project.build().raise_for_failures()
    return project.measure()


def incremental_attribution_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribution mart, merge in the late-arriving rows, and return the result."""
    dataset = Dataset(spark, data_dir)
    marts = IncrementalMarts(dataset.new_warehouse())
    marts.merge(dataset.export, EXPORT_TABLE)
    marts.merge(dataset.late_export, LATE_EXPORT_TABLE)
    return marts.warehouse.read(ATTRIBUTION)


def date_range_rebuild(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "20240318",
    last_date: str = "20240324",
) -> DataFrame:
    """Rebuild a date range of the attribution mart, reading only the required shards."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    rebuild_dates(dataset.path(EXPORT_TABLE), warehouse, first_date, last_date)
    return warehouse.read(ATTRIBUTION)


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the attribution rows that pass validation, and count each outcome per date."""
    dataset = Dataset(spark, data_dir)
    return publish_if_valid(dataset.attribution, dataset.new_warehouse()).outcomes()


def release_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three releases and report what is served after each.

    The first uses the base export. The other two add the late rows and use different test suites.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    report_rows = []
    sum_exprs = [
        total(name)
        for name in ("total_purchases", "total_revenue", "unattributed_purchases")
    ]
    for export, suite in (
        (EXPORT_TABLE, STRUCTURAL_SUITE),
        (ALL_EXPORT_TABLES_GLOB, STANDARD_SUITE),
        (ALL_EXPORT_TABLES_GLOB, STRUCTURAL_SUITE),
    ):
        release = build_and_promote_release(
            Project(dataset.path(export), dataset.path(LOG_TABLE), warehouse), suite
        )
        status, failed = get_release_status(warehouse), release.failed_tests
        counts = (
            len(release.tests),
            len(failed),
            sum(test.failures or 0 for test in failed),
        )
        served_totals = (
            warehouse.read(DAILY).agg(*sum_exprs).first()
            if status.served
            else (0, 0.0, 0)
        )
        report_rows.append(
            (
                release.number,
                *counts,
                release.promoted,
                status.served,
                status.stale,
                *served_totals,
            )
        )
    return create_local_df(spark, report_rows, _RELEASES_SCHEMA)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from the stored marts and event log, and return its headline metrics."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.store_attribution()
    refresh_reports(warehouse)
    dashboard = Dashboard(spark, dataset.scratch_path("dashboard"))
    dashboard.refresh(warehouse, EventLog(spark, dataset.path(LOG_TABLE)))
    return dashboard.read("headline")


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% user sample of the export, and count events and purchases per sampled user."""
    dataset = Dataset(spark, data_dir)
    sample = write_user_sample(dataset.export, dataset.scratch_path("sample"))
    return sample.groupBy(USER_KEY).agg(
        F.count("*").alias("events"), F.count_if(F.expr(IS_PURCHASE)).alias("purchases")
    )
