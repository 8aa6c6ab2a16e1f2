"""The live feed's append-only event log."""

import time
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources import schemas
from clickledger.storage.files import Folder

# Spark ignores underscore-prefixed paths when scanning the log's data files.
_LOAD_RECORD_FILE = "_record/load.json"
_EMPTY_LOADS_DIR = "_unwritten"


class LoadResult(NamedTuple):
    """Load metrics for one batch. ``write_ms`` is 0 if there were no rows to write."""

    batch_micros: int
    inserted: int
    skipped: int
    write_ms: float = 0.0


class EventLog:
    """A Parquet table with one row per event delivery.

    Each append is published atomically as a separate directory, so an interrupted load leaves no
    partial output that a retry could mistake for a completed load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def loads(self) -> list[str]:
        """List the directory names of all published loads."""
        return self.folder.children()

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read all current rows, or only the given ``loads``. Raises if the log doesn't exist."""
        folders = (
            [self.folder] if loads is None else [self.folder / name for name in loads]
        )
        reader = self.spark.read.schema(schemas.LOG_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the log without deduplication."""
        self.folder.unique_child("load").publish(
            df.selectExpr(*schemas.LOG_FIELDS).write.parquet
        )

    def append_batch(
        self, df: DataFrame, result: LoadResult, run_id: str
    ) -> LoadResult:
        """Atomically append a batch's new rows and metrics; return ``result`` with ``write_ms``.

        A batch with no new rows writes only its metrics and is not listed by ``loads``.
        """

        def write_batch(path: str) -> None:
            nonlocal result
            if result.inserted:
                start_time = time.perf_counter()
                df.selectExpr(*schemas.LOG_FIELDS).write.parquet(path)
                result = result._replace(
                    write_ms=(time.perf_counter() - start_time) * 1000
                )
            (Folder(self.spark, path) / _LOAD_RECORD_FILE).write_json(result._asdict())

        parent = self.folder if result.inserted else self.folder / _EMPTY_LOADS_DIR
        parent.unique_child(f"load-{run_id}").publish(write_batch)
        return result

    def history(self, run_id: str = "*") -> DataFrame:
        """Return per-batch load metrics for one run, or for all runs by default.

        The columns are ``batch_at``, ``inserted``, ``skipped`` and ``write_ms``.
        """
        parents = self.folder, self.folder / _EMPTY_LOADS_DIR
        globs = (parent / f"load-{run_id}-*" / _LOAD_RECORD_FILE for parent in parents)
        schema = "batch_micros LONG, inserted LONG, skipped LONG, write_ms DOUBLE"
        loads = self.spark.read.json(
            [glob.path for glob in globs if glob.matches()], schema
        )
        return loads.selectExpr(
            "timestamp_micros(batch_micros) AS batch_at", *LoadResult._fields[1:]
        )
