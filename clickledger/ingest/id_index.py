"""An index of event IDs for deduplicating batches without a full scan of the event log."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickledger.operators.lookup import Lookup
from clickledger.sources.event_log import EventLog
from clickledger.storage.buckets import BucketKeys, bucket_bytes
from clickledger.storage.keyed_table import FAN_IN, KeyedTable


class IdIndex:
    """A narrow, hash-bucketed table of event IDs, stored in a hidden folder of the log.

    The log remains the source of truth. Recent loads are read directly until they reach a count or
    size threshold, and a load is marked as indexed only after its IDs are written. Lookups are
    therefore correct regardless of which writer appended a load or where indexing was interrupted.
    """

    def __init__(self, log: EventLog):
        self._log = log
        self._covered = log.folder / "_ids" / "covered"
        schema = StructType.fromDDL("event_id STRING")
        self._ids = KeyedTable(log.folder / "_ids", schema, ["event_id"])

    def stored_among(self, ids: Lookup) -> DataFrame:
        """Return the distinct ``event_id`` values in ``ids`` that already exist in the log."""
        unindexed = self._catch_up()
        indexed = self._ids.read(
            keep=ids.matching, near=BucketKeys(ids.table.select("event_id"))
        )
        return indexed.union(
            ids.matching(self._log.read(unindexed).select("event_id"))
        ).distinct()

    def _catch_up(self) -> set[str]:
        """Index pending loads if they reach a count or size threshold; return those unindexed."""
        log = self._log
        pending_loads = set(log.loads()) - set(self._covered.children())
        sizes = ((log.folder / name).size() for name in pending_loads)
        if len(pending_loads) < FAN_IN and sum(sizes) < bucket_bytes(log.spark):
            return pending_loads
        ids = log.read(pending_loads).select("event_id").distinct()
        if not self._ids.upsert(self._ids.latest_version() + 1, ids):
            return pending_loads
        for name in pending_loads:
            (self._covered / name).create()
        return set()
