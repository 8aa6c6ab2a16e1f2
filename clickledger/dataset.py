"""Lazy DataFrames for a folder of input tables and the models derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickledger.models.attribution import attribute_events
from clickledger.models.feed import latest_copies
from clickledger.models.marts import summarize_days
from clickledger.models.purchases import extract_purchases
from clickledger.models.staging import stage_events, unpack_params
from clickledger.models.touchpoints import extract_touchpoints
from clickledger.models.trails import build_user_timeline
from clickledger.sources import schemas
from clickledger.sources.event_log import EventLog
from clickledger.sources.export import read_export
from clickledger.storage.scratch import scratch_folder
from clickledger.storage.warehouse import ATTRIBUTION, Warehouse

EXPORT_TABLE = "export_events"
LATE_EXPORT_TABLE = "export_late"
LOG_TABLE = "streamed_events"
INCOMING_TABLE = "incoming_events"
LINES_TABLE = "event_lines"
COSTS_TABLE = "campaign_costs"
REFUNDS_TABLE = "refund_events"
# Matches both the main and the late-arriving export.
ALL_EXPORT_TABLES_GLOB = f"{{{EXPORT_TABLE},{LATE_EXPORT_TABLE}}}"


class Dataset:
    """Input tables stored in one folder as ``<name>.parquet`` files or subfolders.

    This is the entry point for the built-in queries. They treat the folder as read-only and write
    only to scratch space, so the export isn't validated first. Only the tables that a query reads
    need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{table}.parquet"

    def scratch_path(self, label: str) -> str:
        """Return a unique scratch path for query output."""
        return scratch_folder(self.spark, label).path

    def new_warehouse(self) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return Warehouse(self.spark, self.scratch_path("warehouse"))

    def store_attribution(self) -> Warehouse:
        """Write the attribution mart to a new warehouse and return the warehouse."""
        warehouse = self.new_warehouse()
        warehouse.replace(ATTRIBUTION, self.attribution)
        return warehouse

    def copy_log(self) -> EventLog:
        """Create a writable copy of the event log in scratch space."""
        log = EventLog(self.spark, self.scratch_path("log"))
        log.append(self.log)
        return log

    @cached_property
    def export(self) -> DataFrame:
        """The nested daily export."""
        return read_export(self.spark, self.path(EXPORT_TABLE), verify=False)

    @cached_property
    def late_export(self) -> DataFrame:
        """Late-arriving export rows, delivered after the initial load."""
        return read_export(self.spark, self.path(LATE_EXPORT_TABLE), verify=False)

    @cached_property
    def log(self) -> DataFrame:
        """The persisted event log of the live feed."""
        return EventLog(self.spark, self.path(LOG_TABLE)).read()

    @cached_property
    def incoming(self) -> DataFrame:
        """Live events pending ingestion; rows with the same ``batch_at`` form a batch."""
        return self.spark.read.schema(schemas.INCOMING_SCHEMA).parquet(
            self.path(INCOMING_TABLE)
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Raw lines of the JSON input files, with line numbers."""
        return self.spark.read.schema(schemas.NUMBERED_LINES_SCHEMA).parquet(
            self.path(LINES_TABLE)
        )

    @cached_property
    def costs(self) -> DataFrame:
        """Ad spend billed by partners, one row per charge."""
        return self.spark.read.schema(schemas.COSTS_SCHEMA).parquet(
            self.path(COSTS_TABLE)
        )

    @cached_property
    def refunds(self) -> DataFrame:
        """Refund events, including duplicate deliveries."""
        return self.spark.read.schema(schemas.REFUNDS_SCHEMA).parquet(
            self.path(REFUNDS_TABLE)
        )

    @cached_property
    def staged(self) -> DataFrame:
        """The flattened export, with its parameter arrays intact."""
        return stage_events(self.export)

    @cached_property
    def events(self) -> DataFrame:
        """The staged events with session and traffic parameters as columns."""
        return unpack_params(self.staged)

    @cached_property
    def purchases(self) -> DataFrame:
        """The export's purchase events, not yet numbered."""
        return extract_purchases(self.events)

    @cached_property
    def touchpoints(self) -> DataFrame:
        """The export's touchpoints, classified with the standard channel rules."""
        return extract_touchpoints(self.events)

    @cached_property
    def attribution(self) -> DataFrame:
        """Every purchase with its first-click and last-click attribution."""
        return attribute_events(self.events)

    @cached_property
    def daily(self) -> DataFrame:
        """The attribution totals per date."""
        return summarize_days(self.attribution)

    @cached_property
    def timeline(self) -> DataFrame:
        """Combined touchpoints and purchase times, used to build conversion paths."""
        return build_user_timeline(self.touchpoints, self.purchases)

    @cached_property
    def latest_events(self) -> DataFrame:
        """The event log, deduplicated to the latest record per event."""
        return latest_copies(self.log)
