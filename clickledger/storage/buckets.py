"""Hash-bucketed Parquet tables that support key lookups without a full scan.

The bucket count scales with table size. It is always a power of two, so the same hash can be reused
across tables with different bucket counts.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.storage.files import Folder

BUCKET_SETTING = "spark.clickledger.bucketBytes"
DEFAULT_BUCKET_BYTES = 2 * 1024 * 1024
MAX_BUCKETS = 4096


class BucketKeys:
    """Lookup keys for bucket pruning. Column order and types must match the bucketing columns."""

    def __init__(self, keys_df: DataFrame):
        self._values = keys_df

    def buckets(self, num_buckets: int) -> set[int]:
        """Return the bucket IDs for these keys in a table with ``num_buckets`` buckets."""
        return (
            {bucket % num_buckets for bucket in self._finest}
            if num_buckets > 1
            else {0}
        )

    @cached_property
    def _finest(self) -> list[int]:
        bucket = _bucket_id(self._values.columns, MAX_BUCKETS)
        return self._values.agg(F.collect_set(bucket)).first()[0]


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size in bytes. It affects performance only, never results."""
    return int(spark.conf.get(BUCKET_SETTING, str(DEFAULT_BUCKET_BYTES)))


def write_bucketed(
    df: DataFrame, folder: Folder, bucket_by: Sequence[str | Column]
) -> None:
    """Write ``df`` to a new directory as a bucketed table.

    With multiple buckets, each is sorted by timestamp so that time filters can skip Parquet pages.
    """
    with folder.temporary_child("_unsorted") as staging:
        df.write.parquet(staging.path)
        num_buckets = min(
            MAX_BUCKETS,
            1 << (staging.size() // bucket_bytes(folder.spark)).bit_length(),
        )
        if num_buckets == 1:
            staging.move_to(folder / "buckets=1" / "bucket=0")
            return
        timestamp_cols = (name for name, dtype in df.dtypes if dtype == "timestamp")
        staged = folder.spark.read.schema(df.schema).parquet(staging.path)
        bucketed = staged.withColumn("bucket", _bucket_id(bucket_by, num_buckets)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed.sortWithinPartitions(
            "bucket", *timestamp_cols
        ).write.partitionBy("bucket")
        writer.parquet((folder / f"buckets={num_buckets}").path)


def bucket_paths(folder: Folder, keys: BucketKeys | None = None) -> list[str]:
    """Return the bucket paths that may contain ``keys``, or the table root if ``keys`` is None."""
    if keys is None:
        return [folder.path]
    (root,) = (folder / "buckets=*").matches()
    bucket_names = {
        f"bucket={bucket}" for bucket in keys.buckets(int(root.name.partition("=")[2]))
    }
    return [(root / name).path for name in root.children() if name in bucket_names]


def _bucket_id(columns: Sequence[str | Column], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
