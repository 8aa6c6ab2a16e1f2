"""SparkSession helpers with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

SETTINGS = {
    # Keep per-event streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One attribution plan generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "clickledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the defaults in ``SETTINGS``."""
    config = SETTINGS | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently to make use of idle cores.

    Jobs inherit the caller's job group and scratch scope. An exception is raised only after all
    running jobs have finished, so the caller can safely clean up their output.
    """
    context = copy_context()
    run_job = inheritable_thread_target(spark)(lambda job: context.copy().run(job))
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        list(pool.map(run_job, jobs))
