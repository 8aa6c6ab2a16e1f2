"""Declarative data tests: not-null, uniqueness and accepted values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import CHANNELS
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.totals import total

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    """A data test on one column. Only ``not_null`` fails on nulls; empty strings are not null.

    Depending on the test, the failure count is the number of null rows, distinct duplicated values,
    or distinct values not in ``accepted``.
    """

    column: str
    test: str
    accepted: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.test not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(f"unknown test {self.test!r}")

    def evidence(self) -> Column:
        """Return a row's string grouping key for this test, or null if the row cannot fail it."""
        value = F.col(self.column)
        if self.test == NOT_NULL:
            return F.when(value.isNull(), "")
        if self.test == ACCEPTED_VALUES:
            value = F.when(~value.isin(*self.accepted), value)
        return value.cast("string")

    def failures(self, test_filter: Column) -> Column:
        """Return an aggregate that counts failures from grouped evidence and its ``occurrences``.

        ``test_filter`` selects the rows that belong to this test.
        """
        if self.test == NOT_NULL:
            return total("occurrences", test_filter)
        return F.count_if(
            test_filter & F.expr("occurrences > 1")
            if self.test == UNIQUE
            else test_filter
        )


def not_null(*columns: str) -> list[Check]:
    """Return a not-null test for each column."""
    return [Check(column, NOT_NULL) for column in columns]


def primary_key(column: str) -> list[Check]:
    """Return not-null and uniqueness tests for the column."""
    return [Check(column, NOT_NULL), Check(column, UNIQUE)]


Suite = Mapping[str, Sequence[Check]]

STANDARD_SUITE: Suite = {
    "staged_events": not_null("event_date", "event_timestamp", "event_name", USER_KEY),
    "purchase_events": [
        *primary_key("purchase_event_id"),
        *not_null("event_date", "event_timestamp", USER_KEY, "ga_session_id"),
    ],
    "touchpoints": [
        *primary_key("touchpoint_id"),
        *not_null(
            "event_date", "event_timestamp", USER_KEY, "ga_session_id", "channel"
        ),
        Check("channel", ACCEPTED_VALUES, CHANNELS),
    ],
    "latest_streamed_events": [
        *primary_key("event_id"),
        *not_null(
            "event_timestamp", USER_KEY, "ga_session_id", "event_name", "ingested_at"
        ),
    ],
    "purchase_attribution": [
        *primary_key("purchase_event_id"),
        *not_null(
            "purchase_date", "purchase_timestamp", USER_KEY, "purchase_session_id"
        ),
        *not_null("first_click_channel", "last_click_channel"),
    ],
}

# Date, timestamp and channel tests, which fail only if the pipeline itself is broken. The other
# tests can also fail when a visitor's browser omits or reuses an id.
STRUCTURAL_SUITE: Suite = {
    model: [
        check
        for check in checks
        if check.column.endswith(("_date", "_timestamp", "channel"))
    ]
    for model, checks in STANDARD_SUITE.items()
}


def run_checks(
    models: Mapping[str, DataFrame], suite: Suite = STANDARD_SUITE
) -> DataFrame:
    """Return one row per test in the suite, with its ``failures`` count and ``passed`` flag.

    Each model is scanned once for all its tests. A test on a missing column fails with a null
    count, and the remaining tests still run.
    """
    reports = (
        _check_model(name, models[name], checks)
        for name, checks in suite.items()
        if checks
    )
    return reduce(DataFrame.union, reports).withColumn(
        "passed", F.expr("failures <=> 0")
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every test in a ``run_checks`` report passed."""
    return report.filter("NOT passed").isEmpty()


def find_null_failures(
    models: Mapping[str, DataFrame], suite: Suite = STANDARD_SUITE
) -> DataFrame:
    """Return the timestamp and user of each row that fails a not-null test, once per failed test."""
    failure_dfs = (
        _rows_with_nulls(name, models[name], columns)
        for name, checks in suite.items()
        if (columns := [check.column for check in checks if check.test == NOT_NULL])
    )
    return reduce(DataFrame.union, failure_dfs)


def find_unique_failures(
    models: Mapping[str, DataFrame], suite: Suite = STANDARD_SUITE
) -> DataFrame:
    """Return the values that fail uniqueness tests, with their number of ``occurrences``."""
    failure_dfs = (
        find_duplicate_values(models[name], check.column).select(
            F.lit(name).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).cast("string").alias("repeated_value"),
            "occurrences",
        )
        for name, checks in suite.items()
        for check in checks
        if check.test == UNIQUE
    )
    # Tasks are divided among union branches by compressed size, so highly compressible ids would be
    # aggregated in only one or two tasks. Rebalancing the failures gives each test its own stage.
    return reduce(DataFrame.union, (df.hint("rebalance") for df in failure_dfs))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of a column, with their number of ``occurrences``."""
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter("occurrences > 1")


def _rows_with_nulls(
    model_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    time_column = (
        "purchase_timestamp"
        if "purchase_timestamp" in df.columns
        else "event_timestamp"
    )
    null_columns_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return (
        df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
        .select(
            F.lit(model_name).alias("model"),
            F.expr(f"explode(array({null_columns_sql})) AS column_name"),
            F.col(time_column).alias("event_timestamp"),
            USER_KEY,
        )
        .filter("column_name IS NOT NULL")
    )


def _check_model(model_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    available_columns = set(df.columns)
    evidence_exprs, results = [], []
    for index, check in enumerate(checks):
        has_column = check.column in available_columns
        evidence_exprs.append(
            check.evidence() if has_column else F.lit(None).cast("string")
        )
        failures = (
            check.failures(F.expr(f"test = {index}")) if has_column else F.lit(None)
        )
        result = (
            F.lit(model_name),
            F.lit(check.column),
            F.lit(check.test),
            failures.cast("long"),
        )
        results.append(F.struct(*result))
    return (
        df.select(F.posexplode(F.array(*evidence_exprs)).alias("test", "evidence"))
        .filter("evidence IS NOT NULL")
        .groupBy("test", "evidence")
        .agg(F.count("*").alias("occurrences"))
        .agg(F.array(*results).alias("outcomes"))
        .selectExpr("inline(outcomes) AS (model, column_name, test_name, failures)")
    )
