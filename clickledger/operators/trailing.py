"""Trailing-window aggregates computed without a range join.

"The touchpoints in the 14 days before each purchase" suggests a range join, but that produces
purchases x touchpoints pairs per user, and a sliding window frame is also quadratic. This operator
uses a sort-based algorithm instead.

Time is split into *blocks* of the window length. For a query timestamp at some offset in block
``b``, the window is the prefix of block ``b`` before that offset plus the suffix of block ``b - 1``
starting at that offset. Both are running aggregates, one forward and one backward (the
sliding-window method of van Herk, 1992, and Gil and Werman, 1993).

To handle skewed keys, facts are pre-aggregated by timestamp and offsets are bucketed into *phases*
with equal row counts. A *near* scan per key and phase covers the facts in a query row's own phase.
Each phase of each block then contributes two representative rows, a fact with the phase's totals
and one query row, to a *far* scan per key, whose size is independent of event volume. The far scan
aggregates the other phases for the representative query row, and that result is propagated to the
other query rows in the same block and phase.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.operators.ordered import with_range_id


@dataclass(frozen=True)
class Measure:
    """The ``min``, ``max`` or ``sum`` of a SQL expression over facts, ignoring nulls.

    Setting ``half_life`` on a sum applies exponential time decay to each fact.
    """

    aggregate: str
    value: str
    half_life: int | None = None

    def __post_init__(self) -> None:
        if self.aggregate not in ("min", "max", "sum"):
            raise ValueError(f"unknown aggregate {self.aggregate!r}")
        if self.half_life is not None and (
            self.aggregate != "sum" or self.half_life <= 0
        ):
            raise ValueError("only a sum can have a half-life, and it must be positive")

    def term(self) -> str:
        """Return SQL for one fact's contribution, normalizing any decay to its block's start."""
        if self.half_life is None:
            return self.value
        return f"({self.value}) * pow(2, _offset / {self.half_life})"

    def combine(
        self, current_parts: list[str], previous_parts: list[str], span: int | str
    ) -> str:
        """Return SQL that combines partial aggregates from the current and previous blocks.

        An empty window yields 0 for ``sum`` and null for ``min`` and ``max``.
        """
        if self.aggregate != "sum":
            sql_func = "least" if self.aggregate == "min" else "greatest"
            return f"{sql_func}({', '.join(current_parts + previous_parts)})"
        current_sum = " + ".join(f"coalesce({part}, 0)" for part in current_parts)
        previous_sum = " + ".join(f"coalesce({part}, 0)" for part in previous_parts)
        if self.half_life is None:
            return f"{current_sum} + {previous_sum}"
        at_block_start = (
            f"{current_sum} + ({previous_sum}) * pow(0.5, ({span}) / {self.half_life})"
        )
        return f"({at_block_start}) * pow(0.5, _offset / {self.half_life})"


def with_trailing_aggregates(
    df: DataFrame,
    facts_df: DataFrame,
    measures: Mapping[str, Measure],
    key: Sequence[str],
    time: str,
    span: int | str,
) -> DataFrame:
    """Add one column per measure, aggregating facts with the same key over a trailing window.

    The window is ``[time - span, time)``. ``time`` is a SQL expression that evaluates to
    microseconds on both inputs; negate it for a forward-looking window. ``span`` is a number in the
    same unit, or a SQL expression over the key columns. Rows with a null key or time get null for
    every measure. ``df`` is scanned twice and ``facts_df`` once.

    Query rows are deduplicated by key and time before the window functions run. Duplicates only
    reach the final many-to-one join, where adaptive query execution handles the skew.
    """
    df = df.withColumn("_time", F.expr(time))
    queries_df = _placed(df, key, span, "false AS _fact")
    terms = (f"{measure.term()} AS {name}" for name, measure in measures.items())
    preaggregated_df = (
        _placed(
            facts_df.withColumn("_time", F.expr(time)),
            key,
            span,
            "true AS _fact",
            *terms,
        )
        .unionByName(queries_df, allowMissingColumns=True)
        .groupBy(*key, "_block", "_offset", "_fact")
        .agg(
            *(
                F.expr(f"{m.aggregate}({name}) AS {name}")
                for name, m in measures.items()
            )
        )
    )
    timeline_df = with_range_id(preaggregated_df, "_phase", [*key, "_offset"])

    near_df = _with_block_aggregates(
        timeline_df, measures, [*key, "_phase"], "_offset", "near"
    )
    far_df = _with_block_aggregates(
        _build_far_scan_input(near_df, measures),
        measures,
        [*key, "_lane"],
        "_phase",
        "far",
    )
    aggregates_df = far_df.filter("NOT _fact").selectExpr(
        *key,
        f"_block * ({span}) + _offset AS _time",
        *(
            f"{_combine_partials_sql(name, measure, key, span)} AS {name}"
            for name, measure in measures.items()
        ),
    )
    return df.join(aggregates_df, [*key, "_time"], "left").drop("_time")


def _placed(
    df: DataFrame, key: Sequence[str], span: int | str, *extra_exprs: str
) -> DataFrame:
    """Drop rows with a null key or time, and split the time into a block index and offset."""
    return (
        df.filter(" AND ".join(f"{column} IS NOT NULL" for column in (*key, "_time")))
        .withColumn("_offset", F.expr(f"pmod(_time, {span})"))
        .selectExpr(
            *key, f"(_time - _offset) DIV ({span}) AS _block", "_offset", *extra_exprs
        )
    )


def _with_block_aggregates(
    timeline_df: DataFrame,
    measures: Mapping[str, Measure],
    partition_cols: Sequence[str],
    order_col: str,
    level: str,
) -> DataFrame:
    """Add running aggregates forward over a query row's block and backward over the previous one.

    Adds ``<measure>_<level>_newer`` and ``..._older``. ``_<level>_delegate`` flags each block's
    representative rows: its first query row and its last fact.
    """
    # Include a fact exactly one span old, but not a whole phase that old: the near scan covered it.
    tiebreaker = "_fact DESC" if level == "near" else "_fact"
    keys_sql = ", ".join(partition_cols)
    forward_window = f"PARTITION BY {keys_sql}, _block ORDER BY {order_col}, _fact"
    backward_window = f"PARTITION BY {keys_sql}, _earlier_block ORDER BY {order_col} DESC, {tiebreaker}"
    running_exprs = (
        f"{measure.aggregate}({name}) OVER ({window}) AS {name}_{level}_{suffix}"
        for suffix, window in (("newer", forward_window), ("older", backward_window))
        for name, measure in measures.items()
    )
    rank_sql = f"""
        if(_fact,
           count_if(_fact) OVER ({backward_window} ROWS UNBOUNDED PRECEDING),
           count_if(NOT _fact) OVER ({forward_window} ROWS UNBOUNDED PRECEDING))
    """
    return (
        timeline_df.repartition(*partition_cols)
        .withColumn("_earlier_block", F.expr("if(_fact, _block, _block - 1)"))
        .selectExpr("*", *running_exprs, f"{rank_sql} = 1 AS _{level}_delegate")
    )


def _build_far_scan_input(
    near_df: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Assign each key's representative rows to one ``_lane``, separate from other query rows.

    The last fact in each phase carries that phase's totals from the forward scan.
    """
    column_exprs = {"_lane": "if(_near_delegate, NULL, _phase)"}
    for name in measures:
        column_exprs[name] = f"if(_fact, {name}_near_newer, NULL)"
        for partial_col in (f"{name}_near_newer", f"{name}_near_older"):
            column_exprs[partial_col] = f"if(_fact, NULL, {partial_col})"
    return near_df.filter("_near_delegate OR NOT _fact").withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def _combine_partials_sql(
    name: str, measure: Measure, key: Sequence[str], span: int | str
) -> str:
    """Return SQL combining a query row's near partials with its representative's far partials."""
    phase_window = f"OVER (PARTITION BY {', '.join(key)}, _block, _phase)"
    current_parts, previous_parts = (
        [f"{name}_near_{suffix}", f"max({name}_far_{suffix}) {phase_window}"]
        for suffix in ("newer", "older")
    )
    return measure.combine(current_parts, previous_parts, span)
