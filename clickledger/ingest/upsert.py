"""Upsert log rows into a deduplicated event table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickledger.ingest.batches import iter_batches
from clickledger.models.feed import latest_copies
from clickledger.operators.lookup import Lookup
from clickledger.sources import schemas
from clickledger.storage.buckets import BucketKeys
from clickledger.storage.files import Folder
from clickledger.storage.keyed_table import KeyedTable
from clickledger.storage.scratch import scratch_scope


class EventTable(KeyedTable):
    """A table of the most recently ingested record for each ``event_id``.

    Deduplication depends only on the records themselves, so merges are idempotent and
    order-independent.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder, StructType.fromDDL(schemas.LOG_SCHEMA), ["event_id"])

    def merge(self, events: DataFrame) -> None:
        """Insert new event IDs and replace existing rows with newer records.

        Uses optimistic concurrency: on a version conflict, the merge retries against the latest
        committed version.
        """
        committed = False
        while not committed:
            committed = self.merge_as(self.latest_version() + 1, events)

    def merge_batches(self, batches: DataFrame) -> None:
        """Merge pending batches in order, storing each row's ``batch_at`` as ``ingested_at``."""
        with scratch_scope(self.spark):
            for _, events in iter_batches(batches):
                self.merge(events)

    def merge_as(self, version: int, events: DataFrame) -> bool:
        """Merge into the version before ``version``; false if ``version`` already exists."""
        deduplicated = latest_copies(events)
        if version == 0:
            return self.upsert(version, deduplicated)
        with scratch_scope(self.spark):
            incoming = Lookup(deduplicated, ["event_id"])
            bucket_keys = BucketKeys(incoming.table.select("event_id"))
            existing = self.read(version - 1, incoming.matching, bucket_keys)
            return self.revise(
                version, existing, latest_copies(existing.union(incoming.table))
            )
