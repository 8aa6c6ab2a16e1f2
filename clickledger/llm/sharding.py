"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using DataFrame functions.

Rows are sorted by a hex key: the text hash followed by the id hash. This gives a deterministic
shuffle of the corpus in which identical texts are adjacent. The key space is split into histogram
buckets with exact byte and row counts, and a bucket is refined only if it is too coarse to place a
splitter within tolerance. This all runs on a narrow table of keys and sizes; the documents
themselves are shuffled once.

Each shard is split into enough ranges to use all shuffle partitions. The histogram gives each
range's row offset, so slots are numbered in parallel and no task holds a whole shard.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.storage.scratch import materialize

ROW_OVERHEAD = 8

_HASH_HEX_DIGITS = 16


class _HistogramBucket(NamedTuple):
    """Statistics for a key range: min and max key, total bytes, row count and largest row size."""

    low: str
    high: str
    size: int
    rows: int
    largest: int


class _RangeBoundaries(NamedTuple):
    """Range splitters, row offsets, and hot keys that push a boundary out of tolerance."""

    splitters: list[str]
    rows_before: list[int]
    crowded_keys: list[str]


def assign_shards(
    docs: DataFrame, num_shards: int, tolerance: float = 0.005
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to documents, replacing any columns of those names.

    ``size`` is the UTF-8 byte length of ``text`` (0 if null) plus ``ROW_OVERHEAD``, and ``slot`` is
    the zero-based row index within a shard. Each boundary deviates from its ideal position by at
    most ``tolerance`` times a shard's byte size or half the largest row, whichever is greater.
    Identical texts share a shard unless that would violate this bound.

    Rows with the same id and text get distinct slots in unspecified order, and are also split
    across shards if needed. Null ids are allowed. Small inputs may leave some shards empty.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and the tolerance not negative")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = -(-num_partitions // num_shards)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    keyed_docs = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("row"),
        size.alias("size"),
        F.concat(_hex_hash(F.col("text")), _hex_hash(F.col("doc_id"))).alias("key"),
    )
    keys = materialize(keyed_docs.drop("row"))
    num_ranges = num_shards * ranges_per_shard
    range_tolerance = min(0.25, tolerance * ranges_per_shard)
    splitters, row_offsets, hot_keys = _find_range_boundaries(
        keys, num_ranges, range_tolerance
    )
    if hot_keys:
        is_hot_key = F.col("key").isin(hot_keys)
        salted_docs = _with_distinct_keys(keyed_docs.filter(is_hot_key))
        keyed_docs = keyed_docs.filter(~is_hot_key).unionByName(salted_docs)
        keys = keys.filter(~is_hot_key).unionByName(salted_docs.drop("row"))
        splitters, row_offsets, _ = _find_range_boundaries(
            keys, num_ranges, range_tolerance
        )
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    docs_with_range = keyed_docs.withColumn(
        "range", _bisect_right(splitters, F.col("key"))
    )
    # Use one partition per range; hash partitioning would send several ranges to the same task.
    return docs_with_range.repartitionById(num_ranges, "range").select(
        "row.*",
        "size",
        F.expr(f"int(range DIV {ranges_per_shard}) AS shard"),
        (
            _string_array_literal(first_slots).cast("array<long>")[F.col("range")]
            + index_in_range
        ).alias("slot"),
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, tolerance: float = 0.005
) -> None:
    """Write documents to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded_docs = assign_shards(docs, num_shards, tolerance)
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _hex_hash(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), _HASH_HEX_DIGITS, "0")


def _with_distinct_keys(duplicates: DataFrame) -> DataFrame:
    """Salt each key per row, materializing so the histogram and the shuffle see the same keys."""
    salt = _hex_hash(F.monotonically_increasing_id())
    return materialize(duplicates.withColumn("key", F.concat("key", salt)))


def _find_range_boundaries(
    keys: DataFrame, num_ranges: int, tolerance: float
) -> _RangeBoundaries:
    """Find the start key of each range after the first, each range's row offset, and any hot keys.

    Each iteration refines at most one bucket per splitter into 16 sub-buckets, so the amount of
    data collected to the driver depends only on the number of ranges.
    """
    buckets = _refine_histogram(keys, [_HistogramBucket("0", "G", 0, 0, 0)])
    while True:
        byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        tolerance_bytes = tolerance * byte_offsets[-1] / num_ranges
        max_row_size = max((bucket.largest for bucket in buckets), default=0)
        split_indices, coarse_buckets = [], set()
        for target in (
            byte_offsets[-1] * i / num_ranges for i in range(1, num_ranges) if buckets
        ):
            index = bisect_right(byte_offsets, target) - 1
            error, split_index = min(
                (target - byte_offsets[index], index),
                (byte_offsets[index + 1] - target, index + 1),
            )
            split_indices.append(split_index)
            bucket = buckets[index]
            is_single_text = (
                bucket.low[:_HASH_HEX_DIGITS] == bucket.high[:_HASH_HEX_DIGITS]
            )
            if bucket.rows > 1 and error > max(
                tolerance_bytes, max_row_size / 2 if is_single_text else 0
            ):
                coarse_buckets.add(bucket)
        to_refine = {bucket for bucket in coarse_buckets if bucket.low != bucket.high}
        if not to_refine:
            break
        buckets = sorted(
            {*buckets, *_refine_histogram(keys, sorted(to_refine))} - to_refine
        )
    start_keys = [*(bucket.low for bucket in buckets), "G"]
    row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
    return _RangeBoundaries(
        splitters=[start_keys[split_index] for split_index in split_indices],
        rows_before=[0, *(row_offsets[split_index] for split_index in split_indices)],
        crowded_keys=sorted(bucket.low for bucket in coarse_buckets),
    )


def _refine_histogram(
    keys: DataFrame, buckets: Sequence[_HistogramBucket]
) -> list[_HistogramBucket]:
    """Split each of the sorted buckets on its first differing key digit and compute statistics."""
    prefix_lengths = [
        len(commonprefix([bucket.low, bucket.high])) + 1 for bucket in buckets
    ]
    bucket_index = F.col("cell")
    histogram = (
        keys.withColumn(
            "cell", _bisect_right([bucket.low for bucket in buckets], F.col("key")) - 1
        )
        .filter(
            F.col("key")
            <= F.get(
                _string_array_literal([bucket.high for bucket in buckets]), bucket_index
            )
        )
        .groupBy(
            F.left(
                "key",
                _string_array_literal(prefix_lengths).cast("array<int>")[bucket_index],
            ).alias("probe")
        )
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size"))
    )
    return sorted(_HistogramBucket(*row) for row in histogram.drop("probe").collect())


def _bisect_right(bounds: Sequence[str], key: Column) -> Column:
    """Count the sorted ``bounds`` that are at most ``key``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = _string_array_literal(bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index),
    )


def _string_array_literal(values: Sequence) -> Column:
    """Build a string array literal, sent to the JVM in one call regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",")
