"""Consecutive global row numbering that avoids a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.storage.scratch import materialize


def with_global_rank(
    df: DataFrame, rank_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Prepend ``rank_col``, a 1-based global row number ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    all preceding partitions. Computing the offsets needs only one row per shuffle partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select("_range", (preceding_count - F.col("_first") + 1).alias("_shift"))
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        f"_serial + _shift AS {rank_col}", *df.columns
    )
