"""Iterate over any number of pending batches, one at a time."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickledger.storage.scratch import materialize


def iter_batches(batches: DataFrame, *aggs: Column) -> Iterator[tuple[Row, DataFrame]]:
    """Yield each batch's stats (``micros``, ``size`` and ``aggs``) and rows, oldest first.

    ``batch_at`` is renamed to ``ingested_at``. Rows are materialized sorted by it, so reading one
    batch skips the Parquet pages of the others. Stats are fetched to the driver incrementally.
    """
    renamed = batches.withColumnRenamed("batch_at", "ingested_at")
    events = materialize(
        renamed.withColumn("micros", F.unix_micros("ingested_at")).sortWithinPartitions(
            "micros"
        )
    )
    batch_stats = (
        events.groupBy("micros")
        .agg(F.count("*").alias("size"), *aggs)
        .orderBy("micros")
    )
    for stats in batch_stats.toLocalIterator():
        yield stats, events.filter(F.col("micros") == stats.micros).drop("micros")
