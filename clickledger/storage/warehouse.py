"""Storage for the three marts, as plain Parquet tables that any tool can read."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickledger.storage.files import Folder

ATTRIBUTION = "purchase_attribution"
DAILY = "attribution_daily"
SUMMARY = "channel_summary"

_CLICK_FIELDS = {
    "source": "STRING",
    "medium": "STRING",
    "campaign": "STRING",
    "channel": "STRING",
    "timestamp": "TIMESTAMP",
}
_MODEL_TOTAL_FIELDS = {
    "first_click_purchases": "BIGINT",
    "first_click_revenue": "DOUBLE",
    "last_click_purchases": "BIGINT",
    "last_click_revenue": "DOUBLE",
}
MART_COLUMNS = {
    ATTRIBUTION: {
        "purchase_event_id": "STRING",
        "purchase_date": "STRING",
        "purchase_timestamp": "TIMESTAMP",
        "user_pseudo_id": "STRING",
        "purchase_session_id": "BIGINT",
        "transaction_id": "STRING",
        "purchase_revenue": "DOUBLE",
        "total_item_quantity": "BIGINT",
        **{f"first_click_{name}": dtype for name, dtype in _CLICK_FIELDS.items()},
        **{f"last_click_{name}": dtype for name, dtype in _CLICK_FIELDS.items()},
    },
    DAILY: {
        "purchase_date": "STRING",
        "total_purchases": "BIGINT",
        "total_revenue": "DOUBLE",
        **_MODEL_TOTAL_FIELDS,
        "channel_shift_purchases": "BIGINT",
        "unattributed_purchases": "BIGINT",
        "unattributed_revenue": "DOUBLE",
    },
    SUMMARY: {
        "channel": "STRING",
        "source": "STRING",
        "medium": "STRING",
        "campaign": "STRING",
        **_MODEL_TOTAL_FIELDS,
    },
}

_PARTITION_COLUMN = "purchase_date"
_SUCCESS_MARKER = "_SUCCESS"


class IncompleteMartError(RuntimeError):
    """Raised when a mart is missing or only partially written."""


class Warehouse:
    """A directory with one table per mart. The attribution mart is partitioned by purchase date.

    Data is never overwritten in place. A change is staged in a hidden directory, committed by
    renaming it, and then swapped in one path at a time. A failure during staging leaves all marts
    unchanged. If the swap is interrupted, ``read`` still sees the whole change, and the swap is
    completed later. Replaced data is archived under ``_former``. Only one writer at a time is
    supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._committed = self.folder / "_committed"

    def has(self, mart: str) -> bool:
        """Return whether a complete version of the mart exists at its final path."""
        return (self.folder / mart / _SUCCESS_MARKER).exists()

    def read(self, mart: str) -> DataFrame:
        """Read a mart as of the latest commit. Raises rather than returning partial data."""
        pending = self._committed / "new" / mart
        if (pending / _SUCCESS_MARKER).exists():
            return _scan(pending, mart)
        if not self.has(mart):
            raise IncompleteMartError(f"{self.folder.path} has no complete mart {mart}")
        df = _scan(self.folder / mart, mart)
        if pending_dates := [name.partition("=")[2] for name in pending.children()]:
            df = df.filter(~df[_PARTITION_COLUMN].isin(pending_dates)).union(
                _scan(pending, mart)
            )
        return df

    def replace(self, mart: str, df: DataFrame) -> None:
        """Replace the entire contents of a mart with ``df``."""
        with self.change() as draft:
            draft.write(mart, df)

    @contextmanager
    def change(self) -> Iterator["Draft"]:
        """Yield a draft that is committed atomically on success and discarded on error."""
        self.finish_change()
        with self.folder.temporary_child("_draft") as staging:
            draft = Draft(self.spark, (staging / "new").path)
            yield draft
            if draft.parts:
                (staging / "parts.json").write_json(draft.parts)
                staging.move_to(self._committed)
        self.finish_change()

    def finish_change(self) -> None:
        """Swap in any pending paths from a committed change. Only the writer may call this."""
        if not self._committed.exists():
            return
        for part in (self._committed / "parts.json").read_json():
            pending = self._committed / "new" / part
            target = self.folder / part
            if pending.exists():
                if target.exists():
                    target.move_to(self._committed / "old" / part)
                pending.move_to(target)
        self._committed.move_to((self.folder / "_former").unique_child("change"))


class Draft(Warehouse):
    """A staging area that mirrors the warehouse layout.

    ``parts`` lists the staged marts, date partitions and other paths.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.parts: list[str] = []

    def place(self, path: str) -> Folder:
        """Register a warehouse ``path`` for replacement and return its staging location."""
        if not any(f"{path}/".startswith(f"{part}/") for part in self.parts):
            self.parts.append(path)
        return self.folder / path

    def write(self, mart: str, df: DataFrame) -> None:
        """Stage a full overwrite of a mart."""
        folder = self.place(mart)
        _write_mart(df, folder, mart)
        if not self.has(mart):
            (folder / _SUCCESS_MARKER).write_bytes(b"")

    def write_dates(self, df: DataFrame, dates: Collection[str]) -> DataFrame:
        """Stage an overwrite of the attribution partitions for ``dates``; return the staged rows.

        Dates with no rows in ``df`` are replaced with empty partitions.
        """
        with self.folder.temporary_child("dates") as temp_folder:
            _write_mart(df, temp_folder, ATTRIBUTION)
            written_partitions = temp_folder.children()
            for partition in (f"{_PARTITION_COLUMN}={date}" for date in dates):
                if partition not in written_partitions:
                    (temp_folder / partition).create()
                (temp_folder / partition).move_to(
                    self.place(f"{ATTRIBUTION}/{partition}")
                )
        return _scan(self.folder / ATTRIBUTION, ATTRIBUTION)


def _scan(folder: Folder, mart: str) -> DataFrame:
    columns = MART_COLUMNS[mart]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return folder.spark.read.schema(schema).parquet(folder.path).selectExpr(*columns)


def _write_mart(df: DataFrame, folder: Folder, mart: str) -> None:
    # Rebalance to avoid small files while still splitting partitions too large for one task.
    is_partitioned = mart == ATTRIBUTION
    writer = (
        df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(_PARTITION_COLUMN)
        if is_partitioned
        else df.write
    )
    writer.parquet(folder.path, mode="append")
