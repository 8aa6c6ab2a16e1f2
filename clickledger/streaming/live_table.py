"""Base class for tables maintained incrementally from the event log."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickledger.sources import schemas
from clickledger.storage.files import Folder
from clickledger.storage.keyed_table import KeyedTable
from clickledger.streaming.runner import BATCH_BYTES, start_foreach_batch, stream_files


class LiveTable(ABC):
    """A table with one row per key, updated by each micro-batch from the event log.

    Micro-batch ``n`` writes table version ``n``, so replaying a batch after a restart is
    idempotent. The streaming checkpoint is stored in the same directory to keep the two in sync.
    No watermark is used: late rows are never dropped, and the final result is independent of
    arrival order and micro-batch boundaries.
    """

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]
    bucket_by: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        schema = StructType.fromDDL(self.schema)
        self.table = KeyedTable(
            self.folder / "result", schema, self.key, self.bucket_by
        )

    def follow(
        self, log: str, interval: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start or resume streaming from ``log``; without an interval, stop once caught up."""
        stream = self.prepare(
            stream_files(self.spark, log, schemas.LOG_SCHEMA, batch_bytes)
        )
        checkpoint_path = (self.folder / "progress").path
        return start_foreach_batch(
            stream, self.apply, checkpoint_path, interval, self.output_mode
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()

    def prepare(self, log: DataFrame) -> DataFrame:
        """Define the streaming transformations whose output is passed to ``apply``."""
        return log

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write one table version from one micro-batch."""
