"""Publish the dashboard's four datasets as one consistent snapshot."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.reports import overview
from clickledger.sources.event_log import EventLog
from clickledger.storage.files import Folder
from clickledger.storage.scratch import scratch_scope
from clickledger.storage.warehouse import DAILY, SUMMARY, Warehouse


class Dashboard:
    """Versioned snapshots of the ``headline``, ``trend``, ``channels`` and ``recent`` panels."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def refresh(self, warehouse: Warehouse, log: EventLog) -> None:
        """Publish a new snapshot. If any source can't be read, the previous one stays current."""
        with scratch_scope(self.spark):
            daily_df = warehouse.read(DAILY)
            panels = {
                "headline": overview.compute_headline_metrics(daily_df),
                "trend": overview.get_latest_days(daily_df),
                "channels": overview.rank_channels(warehouse.read(SUMMARY)),
                "recent": overview.get_recent_events(log.read()),
            }

            def write_panels(snapshot_path: str) -> None:
                for name, df in panels.items():
                    df.write.parquet(f"{snapshot_path}/{name}")

            next_version = max(map(int, self.folder.children()), default=0) + 1
            (self.folder / f"{next_version:010d}").publish(write_panels)

    def read(self, panel: str) -> DataFrame:
        """Read one panel's dataset from the latest snapshot."""
        versions = self.folder.children()
        if not versions:
            raise FileNotFoundError(
                f"no dashboard has been published in {self.folder.path}"
            )
        return self.spark.read.parquet((self.folder / versions[-1] / panel).path)
