"""A merge-on-read Parquet table with one row per key, updatable without a full rewrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.storage.buckets import BucketKeys, bucket_paths, write_bucketed
from clickledger.storage.files import Folder

FAN_IN = 16


class KeyedTable:
    """A versioned table that stores each version (0, 1, 2, ...) as a delta of upserts and deletes.

    Each version is committed atomically and at most once. An interrupted write therefore leaves
    the table unchanged, replaying a micro-batch is idempotent, and only one of two writers
    committing the same version succeeds.

    To limit read amplification, every ``fan_in`` versions are compacted into one directory, every
    ``fan_in`` of those are compacted again, and so on. Each row is rewritten only a few times, and
    version 0, the initial load, is never rewritten. Each directory is hash-partitioned by
    ``bucket_by``, which defaults to the key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        bucket_by: Sequence[str | Column] = (),
        fan_in: int = FAN_IN,
    ):
        self.spark = folder.spark
        self._folder = folder
        self._columns = schema.names
        self._key = key
        self._bucket_by = bucket_by or key
        self._fan_in = fan_in
        self._file_schema = (
            StructType([*schema]).add("withdrawn", "boolean").add("version", "long")
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        return max(map(int, (self._folder / "changes").children()), default=-1)

    def read(
        self,
        version: int | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
        near: BucketKeys | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table as of ``version``, which defaults to the latest.

        ``keep`` filters rows before versions are merged, so only matching rows are shuffled. On a
        table written with ``upsert``, it must filter on key columns only. ``near`` lists the
        ``bucket_by`` values that the filter can match; all other buckets are pruned.
        """
        folders = self._covering(
            0, self.latest_version() if version is None else version
        )
        if len(folders) <= 1:
            df = keep(self._scan(folders, near))
        elif near is not None:
            df = self._current(keep(self._scan(folders, near)))
        else:
            # The initial load is usually most of the table, so keep it out of the window function.
            deltas = keep(self._scan(folders[:-1]))
            base = keep(self._scan(folders[-1:]))
            join_condition = [base[name].eqNullSafe(deltas[name]) for name in self._key]
            df = base.join(deltas, join_condition, "left_anti").unionByName(
                self._current(deltas)
            )
        return df.selectExpr(*self._columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows added or deleted in ``version``; ``withdrawn`` marks the deletes."""
        return self._scan([self._holding(version, version)]).drop("version")

    def upsert(self, version: int, df: DataFrame) -> bool:
        """Publish ``rows`` over any with the same key; false if the version already exists."""
        return self.commit(version, df.withColumn("withdrawn", F.lit(False)))

    def revise(self, version: int, old_df: DataFrame, new_df: DataFrame) -> bool:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the difference.

        Returns False if the version already exists.
        """
        changes = (
            old_df.withColumn("withdrawn", F.lit(True))
            .unionByName(new_df.withColumn("withdrawn", F.lit(False)))
            .groupBy(*self._columns)
            .agg(F.expr("count(*) AS sides"), F.expr("any(withdrawn) AS withdrawn"))
            .filter("sides = 1")
        )
        return self.commit(version, changes)

    def commit(self, version: int, changes: DataFrame) -> bool:
        """Publish rows in the form of ``changes``; false if the version already exists."""
        delta = changes.selectExpr(
            *self._columns, "withdrawn", f"bigint({version}) AS version"
        )
        committed = self._publish(version, version, delta)
        for first in self._condensed_from(version):
            if not self._holding(first, version).exists():
                self._condense(first, version)
        return committed

    def _condense(self, first: int, last: int) -> None:
        """Compact a version range to its net changes: deletes of earlier rows, and live rows."""
        changes = self._with_age(self._scan(self._covering(first, last)))
        is_oldest = F.col("age") == F.count("*").over(Window.partitionBy(*self._key))
        compacted = changes.withColumn("is_oldest", is_oldest).filter(
            "if(withdrawn, is_oldest, age = 1)"
        )
        self._publish(first, last, compacted.drop("age", "is_oldest"))

    def _publish(self, first: int, last: int, df: DataFrame) -> bool:
        return self._holding(first, last).publish(
            lambda path: write_bucketed(df, Folder(self.spark, path), self._bucket_by)
        )

    def _condensed_from(self, last: int) -> list[int]:
        """Return the start versions of the compaction ranges ending at ``last``, shortest first."""
        starts, range_size = [], self._fan_in
        while last > 0 and last % range_size == 0:
            starts.append(last - range_size + 1)
            range_size *= self._fan_in
        return starts

    def _covering(self, first: int, last: int) -> list[Folder]:
        """Return the fewest existing directories that cover versions ``first`` through ``last``."""
        folders = []
        while last >= first:
            starts = (start for start in self._condensed_from(last) if start >= first)
            start = min(
                (s for s in starts if self._holding(s, last).exists()), default=last
            )
            folders.append(self._holding(start, last))
            last = start - 1
        return folders

    def _holding(self, first: int, last: int) -> Folder:
        if first == last:
            return self._folder / "changes" / f"{last:010d}"
        return self._folder / "condensed" / f"{first:010d}-{last:010d}"

    def _with_age(self, df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._key).orderBy(
            F.desc("version"), "withdrawn"
        )
        return df.withColumn("age", F.row_number().over(latest_first))

    def _current(self, changes: DataFrame) -> DataFrame:
        return self._with_age(changes).filter("age = 1 AND NOT withdrawn").drop("age")

    def _scan(
        self, folders: Sequence[Folder], near: BucketKeys | None = None
    ) -> DataFrame:
        paths = (path for folder in folders for path in bucket_paths(folder, near))
        return self.spark.read.schema(self._file_schema).parquet(
            *paths, recursiveFileLookup=True
        )
