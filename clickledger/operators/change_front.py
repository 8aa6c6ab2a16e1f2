"""Select the part of a stored history that changed events can affect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickledger.operators.lookup import Lookup
from clickledger.storage.buckets import BucketKeys

_EVENT_TIME = "event_timestamp"


class EarliestChanges:
    """The timestamp of each key's earliest changed event, used as its reprocessing cutoff.

    Runs and journeys depend only on earlier events, so rows before the cutoff are unaffected. In
    all methods, ``time_col`` names the timestamp column and ``lead`` moves the cutoff earlier by
    that many microseconds. ``owners`` holds the changed values of the first key column, for tables
    bucketed by that column.
    """

    def __init__(self, changed_events: DataFrame, key: Sequence[str]):
        cutoffs = changed_events.groupBy(*key).agg(
            F.min(F.unix_micros(_EVENT_TIME)).alias("_since")
        )
        observation = Observation()
        self._starts = Lookup(
            cutoffs.observe(observation, F.min("_since").alias("earliest")), key
        )
        self._earliest = observation.get["earliest"] or 0
        self.owners = BucketKeys(self._starts.table.select(key[0]))

    def behind(
        self, df: DataFrame, time_col: str = _EVENT_TIME, lead: int = 0
    ) -> DataFrame:
        """Return each changed key's rows before its cutoff."""
        return (
            self._starts.join(df)
            .filter(f"NOT {_is_affected_sql(time_col, lead)}")
            .drop("_since")
        )

    def ahead(
        self, df: DataFrame, time_col: str = _EVENT_TIME, lead: int = 0
    ) -> DataFrame:
        """Return each changed key's rows at or after its cutoff."""
        # Implied by the join, but a constant predicate is pushed down to skip older Parquet data.
        recent = df.filter(f"{time_col} >= timestamp_micros({self._earliest - lead})")
        return (
            self._starts.join(recent)
            .filter(_is_affected_sql(time_col, lead))
            .drop("_since")
        )


def _is_affected_sql(time_col: str, lead: int) -> str:
    return f"(unix_micros({time_col}) >= _since - {lead})"
