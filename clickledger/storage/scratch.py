"""Scratch storage for intermediate results that must survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickledger.storage.files import Folder

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the active scratch scope or the shared checkpoint directory."""
    return (_scratch_scope.get() or get_checkpoint_folder(spark)).unique_child(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    Use this for results that are read more than once, or to truncate lineage in a loop. Unlike an
    RDD checkpoint, Parquet supports column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession, inside: Folder | None = None) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so they don't accumulate in long-running jobs.

    Tables are written to a new directory under ``inside``, which defaults to the shared checkpoint
    directory.
    """
    with (inside or get_checkpoint_folder(spark)).temporary_child("scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Without that setting, the application gets a folder of its own on the cluster's default file
    system for as long as it runs. A cluster whose default is each machine's own disk is refused.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        root = Folder(spark, sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))
        if root.uri().startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(root.child_until_exit("clickledger").uri())
        path = sc.getCheckpointDir()
    return Folder(spark, path)
