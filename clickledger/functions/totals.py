"""Aggregates and ratios that follow the reports' null-handling conventions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: str | Column, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return F.coalesce(F.sum(value), F.lit(0))


def purchase_totals(prefix: str = "", where: Column | None = None) -> list[Column]:
    """Build the ``<prefix>purchases`` and ``<prefix>revenue`` aggregates over purchase rows."""
    purchase_count = F.count("*") if where is None else F.count_if(where)
    return [
        purchase_count.alias(f"{prefix}purchases"),
        total("purchase_revenue", where).alias(f"{prefix}revenue"),
    ]


def approx_percentiles(
    value: Column, percentiles: Sequence[int], unit: str
) -> list[Column]:
    """Build ``p<percentile>_<unit>`` aggregates from one sketch, with at most 0.01% rank error."""
    sketch = F.percentile_approx(
        value, [pct / 100 for pct in percentiles], accuracy=10_000
    )
    return [
        sketch[index].alias(f"p{pct}_{unit}") for index, pct in enumerate(percentiles)
    ]


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))


def rounded_desc(amount_col: str) -> Column:
    """Return a descending sort key for an amount, rounded to ignore floating-point noise."""
    return F.round(amount_col, 6).desc()
