"""Run data quality checks on every row before publishing the attribution mart."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.totals import purchase_totals
from clickledger.operators.lookup import Lookup
from clickledger.plans.reports import draft_reports
from clickledger.quality.checks import (
    NOT_NULL,
    STANDARD_SUITE,
    UNIQUE,
    Check,
    find_duplicate_values,
)
from clickledger.storage.scratch import materialize, scratch_scope
from clickledger.storage.warehouse import ATTRIBUTION, Warehouse

PUBLISHED = "published"
QUARANTINE = "attribution_quarantine"

# Outcome labels for the most common failures. These checks take precedence, in this order.
_OUTCOME_BY_CHECK = {
    Check("user_pseudo_id", NOT_NULL): "no_user",
    Check("purchase_session_id", NOT_NULL): "no_session",
    Check("purchase_event_id", UNIQUE): "repeated_id",
}


@dataclass(frozen=True)
class PublishResult:
    """The published and quarantined tables written by ``publish_if_valid``."""

    published: DataFrame
    quarantined: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every row was published."""
        return self.quarantined.isEmpty()

    def outcomes(self) -> DataFrame:
        """Return purchase counts and revenue by date and outcome."""
        df = self.published.withColumn("outcome", F.lit(PUBLISHED)).unionByName(
            self.quarantined
        )
        return df.groupBy("purchase_date", "outcome").agg(*purchase_totals())


def publish_if_valid(
    attribution_df: DataFrame,
    warehouse: Warehouse,
    checks: Sequence[Check] = STANDARD_SUITE[ATTRIBUTION],
) -> PublishResult:
    """Overwrite the marts with the rows that pass all ``checks`` and quarantine the rest.

    A row's ``outcome`` identifies the first check it fails. All rows sharing a duplicate value fail
    a uniqueness check, since there is no way to tell which is correct. The marts and the quarantine
    table are committed together, so every rejected row is accounted for.
    """
    with warehouse.change() as draft, scratch_scope(warehouse.spark):
        checked_df = _with_outcome(materialize(attribution_df), checks)
        is_valid = F.col("outcome") == PUBLISHED
        checked_df.filter(~is_valid).write.parquet(draft.place(QUARANTINE).path)
        draft.write(ATTRIBUTION, checked_df.filter(is_valid).drop("outcome"))
        draft_reports(draft, draft.read(ATTRIBUTION))
    quarantine_path = (warehouse.folder / QUARANTINE).path
    quarantined_df = warehouse.spark.read.schema(checked_df.schema).parquet(
        quarantine_path
    )
    return PublishResult(warehouse.read(ATTRIBUTION), quarantined_df)


def _with_outcome(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    priority_checks = [check for check in _OUTCOME_BY_CHECK if check in checks]
    checked_df = df.withColumn("outcome", F.lit(None).cast("string"))
    for check in dict.fromkeys([*priority_checks, *checks]):
        is_invalid = check.evidence().isNotNull()
        if check.test == UNIQUE:
            duplicates = Lookup(find_duplicate_values(df, check.column), [check.column])
            checked_df = duplicates.join(checked_df, "left")
            is_invalid = F.isnotnull("occurrences")
        failure_label = _OUTCOME_BY_CHECK.get(check, f"{check.test}_{check.column}")
        outcome = F.coalesce("outcome", F.when(is_invalid, failure_label))
        checked_df = checked_df.withColumn("outcome", outcome).drop("occurrences")
    return checked_df.fillna({"outcome": PUBLISHED})
