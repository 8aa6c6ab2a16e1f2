"""Shared streaming helpers: a file source and a checkpointed ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickledger.storage.files import Folder
from clickledger.storage.scratch import scratch_scope

# Limit micro-batch size so that a large backlog isn't processed all at once.
BATCH_BYTES = 64 * 1024**3


def stream_files(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files at ``path``, which may be a directory, a single file or a glob.

    Each micro-batch reads about ``batch_bytes`` bytes, or all pending files if that is ``None``.
    """
    options = {
        "recursiveFileLookup": True,
        # By default Spark ignores a file that is moved in with a week-old modification time.
        "maxFileAge": "36500d",
    }
    if batch_bytes is not None:
        options["maxBytesPerTrigger"] = batch_bytes
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    if not Folder(spark, parent if separator else ".").children(name):
        raise FileNotFoundError(f"there is nothing to follow at {path}")
    # Spark treats a plain path as a directory, whereas a glob can also match a single file.
    pattern = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a checkpointed query that calls ``process_batch(batch_df, batch_id)`` per micro-batch.

    With an ``interval`` such as ``"1 minute"`` the query keeps polling; otherwise it stops once
    caught up. A restart may replay the last batch, so ``process_batch`` must be idempotent.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_in_scratch_scope)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
