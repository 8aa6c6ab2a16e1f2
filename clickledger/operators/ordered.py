"""Skew-resistant ordered window functions that split large keys across tasks.

A shared fallback id or a crawler can account for a third of all events, even at a single timestamp,
so a plain window per user or session would bottleneck on one task. These operators instead
range-partition the full sort order into evenly sized ranges. The first window runs within each key
and range. The second propagates one summary row per range across the key's ranges, so its size
depends on the number of tasks rather than the data volume.

In every function nulls sort first, and rows with a null key form a regular group. Rows with equal
key and sort values cannot be split across ranges, so callers must deduplicate them first.

Range partitioning costs a sampling pass and a shuffle. To skip both, set ``ranges`` to an existing
column that is non-null, non-decreasing in each key's sort order and produces no large groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# The range count is the larger of this and the shuffle partition count. It does not affect results.
RANGES_SETTING = "spark.clickledger.minRanges"
DEFAULT_MIN_RANGES = 64

_COUNTERS_PER_RANGE = 16


def with_range_id(df: DataFrame, output_col: str, order_by: Sequence[str]) -> DataFrame:
    """Partition ``df`` into roughly even ranges by ``order_by`` and add the id as ``output_col``.

    Spark samples the boundaries once per evaluation and reuses them for retried tasks. They may
    differ between evaluations, so the result must feed a single chain of operators and never be
    joined or unioned with itself.
    """
    partitioned = df.repartitionByRange(_range_count(df), *order_by)
    return partitioned.withColumn(output_col, F.spark_partition_id())


def groups_fit_ranges(df: DataFrame, group_by: Sequence[str | Column]) -> bool:
    """Check, in a single scan of ``df``, that no group is larger than an average range.

    Groups are counted in shared hash buckets, so few rows are shuffled and no group size is
    underestimated.
    """
    num_ranges = _range_count(df)
    bucket = F.pmod(F.hash(*group_by), F.lit(num_ranges * _COUNTERS_PER_RANGE))
    bucket_counts = df.groupBy(bucket).count()
    return bool(
        bucket_counts.agg(F.max("count") * num_ranges <= F.sum("count")).first()[0]
    )


def with_lag(
    df: DataFrame,
    output_col: str,
    value_col: str,
    key: Sequence[str],
    order_by: Sequence[str],
    backwards: bool = False,
    keep: str = "true",
    ranges: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` from the key's previous row, like ``lag``.

    ``backwards`` reverses the order, like ``lead``. ``keep`` is a SQL filter on the result;
    passing it here drops most rows before the final shuffle.
    """
    df, ranges = _ensure_range_id(df, [*key, *order_by], ranges)
    range_window, cross_range_window = _build_window_specs(
        key, order_by, backwards, ranges
    )
    is_range_start = F.isnull("_lane")
    prev_range_value = F.lag("_summary").over(cross_range_window)
    summary_cols = _summary(F.last(value_col), range_window, ranges)
    return (
        df.withColumns(
            {output_col: F.lag(value_col).over(range_window), **summary_cols}
        )
        .filter(is_range_start | F.expr(keep))
        .withColumn(
            output_col,
            F.when(is_range_start, prev_range_value).otherwise(F.col(output_col)),
        )
        .filter(keep)
        .drop("_range", "_lane", "_summary")
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    key: Sequence[str],
    order_by: Sequence[str],
    backwards: bool = False,
    ranges: str | None = None,
) -> DataFrame:
    """Add ``output_col``, aggregating ``value_col`` from the key's first row to the current row.

    ``agg_func`` must be able to merge its own partial results, as ``F.sum``, ``F.min`` and
    ``F.max`` do. With ``backwards``, it runs from the key's last row instead.
    """
    df, ranges = _ensure_range_id(df, [*key, *order_by], ranges)
    range_window, cross_range_window = _build_window_specs(
        key, order_by, backwards, ranges
    )
    prefix_agg = agg_func("_summary").over(
        cross_range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Prepend one extra row to each range, holding the aggregate of all preceding ranges.
    terms_sql = (
        f"if(_carried IS NULL, array({value_col}), array({value_col}, _carried))"
    )
    running_window = (
        Window.partitionBy(*key, ranges)
        .orderBy(F.desc("_extra"), *_apply_sort_direction(order_by, backwards))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(_summary(agg_func(value_col), range_window, ranges))
        .withColumn("_carried", F.when(F.isnull("_lane"), prefix_agg))
        .selectExpr("*", f"posexplode({terms_sql}) AS (_extra, _term)")
        .withColumn(output_col, agg_func("_term").over(running_window))
        .filter("_extra = 0")
        .drop("_range", "_lane", "_summary", "_carried", "_extra", "_term")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    key: Sequence[str],
    order_by: Sequence[str],
    chunk_size: int = 50_000,
) -> DataFrame:
    """Add ``output_col``, numbering each key's rows from 1, like ``row_number``.

    Duplicate rows are collapsed into one row with a count before windowing, then expanded again
    in chunks of ``chunk_size``.
    """
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunk_starts = F.expr(f"sequence(_last - _copies + 1, _last, {chunk_size})")
    row_numbers = F.expr(f"sequence(_chunk, least(_chunk + {chunk_size - 1}, _last))")
    return (
        with_running_aggregate(deduplicated, "_last", F.sum, "_copies", key, order_by)
        .withColumn("_chunk", F.explode(chunk_starts))
        .repartition(*key, "_chunk")
        .withColumn(output_col, F.explode(row_numbers))
        .drop("_copies", "_last", "_chunk")
    )


def _range_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    min_ranges = int(conf.get(RANGES_SETTING, str(DEFAULT_MIN_RANGES)))
    return max(min_ranges, int(conf.get("spark.sql.shuffle.partitions")))


def _ensure_range_id(
    df: DataFrame, order_by: Sequence[str], ranges: str | None
) -> tuple[DataFrame, str]:
    """Return ``df`` and its range id column name, adding the column unless ``ranges`` is given."""
    return (df, ranges) if ranges else (with_range_id(df, "_range", order_by), "_range")


def _build_window_specs(
    key: Sequence[str], order_by: Sequence[str], backwards: bool, ranges: str
) -> tuple[WindowSpec, WindowSpec]:
    """Return two per-key window specs: one within a range and one across ranges."""
    return (
        Window.partitionBy(*key, ranges).orderBy(
            *_apply_sort_direction(order_by, backwards)
        ),
        Window.partitionBy(*key, "_lane").orderBy(
            *_apply_sort_direction([ranges], backwards)
        ),
    )


def _summary(
    agg_expr: Column, range_window: WindowSpec, ranges: str
) -> dict[str, Column]:
    """Build the per-range aggregate ``_summary`` and the cross-range partition column ``_lane``.

    ``_lane`` is null only on a key's first row in each range, so those rows share a partition.
    """
    full_frame = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "_summary": agg_expr.over(full_frame),
        "_lane": F.when(F.row_number().over(range_window) > 1, F.col(ranges)),
    }


def _apply_sort_direction(
    columns: Sequence[str], backwards: bool
) -> Sequence[str | Column]:
    return [F.desc(column) for column in columns] if backwards else columns
