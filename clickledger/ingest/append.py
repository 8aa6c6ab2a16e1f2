"""Append batches to the event log, skipping existing event IDs.

Each batch is deduplicated against the log's state before that batch. Duplicates of a new ID within
one batch are all stored, while duplicates in later batches are skipped regardless of age or
content. The check and the write are separate steps, so a log supports only one writer at a time;
use ``clickledger.ingest.upsert`` for concurrent writers.
"""

import logging
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.ingest.batches import iter_batches
from clickledger.ingest.id_index import IdIndex
from clickledger.operators.lookup import Lookup
from clickledger.sources.event_log import EventLog, LoadResult
from clickledger.storage.scratch import scratch_scope

logger = logging.getLogger(__name__)


def load_batches(batches: DataFrame, log: EventLog) -> str:
    """Load events in ascending ``batch_at`` order, storing ``batch_at`` as ``ingested_at``.

    Existing IDs are looked up once for all batches: a new ID is inserted by the first batch that
    contains it. Each batch is then appended atomically with its audit record, so an interrupted
    load can safely be retried. Returns the run ID, which ``log.history`` accepts to look up this
    run's audit records.
    """
    run_id = uuid.uuid4().hex
    with scratch_scope(log.spark):
        for result in _append_batches(batches, log, run_id):
            logger.info("inserted %d and skipped %d rows in %.0f ms", *result[1:])
    return run_id


def append_new_events(
    events: DataFrame, log: EventLog, at: datetime | Column | None = None
) -> LoadResult | None:
    """Load ``events`` as one batch with the fixed ingestion timestamp ``at`` (default: now).

    Returns ``None`` if ``events`` is empty.
    """
    batch = events.withColumn(
        "batch_at", F.lit(datetime.now(UTC) if at is None else at)
    )
    with scratch_scope(log.spark):
        results = list(_append_batches(batch, log, uuid.uuid4().hex))
    return results[0] if results else None


def load_and_replay(batches: DataFrame, log: EventLog) -> DataFrame:
    """Load the batches, replay them, and return per-batch metrics for both runs.

    A replay that inserts no rows shows the load is idempotent, so producers can safely resend.
    """
    log.folder.create()
    runs = []
    for run_number in (1, 2):
        run_columns = {
            "run_number": F.lit(run_number),
            "rows_before": F.lit(log.read().count()),
        }
        runs.append(log.history(load_batches(batches, log)).withColumns(run_columns))
    cumulative_window = Window.partitionBy("run_number").orderBy("batch_at")
    total_inserted = F.sum("inserted").over(cumulative_window)
    return DataFrame.union(*runs).select(
        "run_number",
        F.row_number().over(cumulative_window).alias("batch_number"),
        *("batch_at", "inserted", "skipped", "write_ms"),
        total_inserted.alias("total_inserted"),
        (F.col("rows_before") + total_inserted).alias("log_rows"),
    )


def _append_batches(
    batches: DataFrame, log: EventLog, run_id: str
) -> Iterator[LoadResult]:
    log.folder.create()
    for stats, df in iter_batches(
        _flag_new_events(batches, log), F.count_if("is_new").alias("new")
    ):
        result = LoadResult(stats.micros, stats.new, stats.size - stats.new)
        yield log.append_batch(df.filter("is_new"), result, run_id)


def _flag_new_events(batches: DataFrame, log: EventLog) -> DataFrame:
    """Add ``is_new``, which is true if the event ID is in neither the log nor an earlier batch."""
    incoming_ids = Lookup(
        batches.groupBy("event_id").agg(F.min("batch_at").alias("first_batch_at")),
        ["event_id"],
    )
    existing_ids = IdIndex(log).stored_among(incoming_ids)
    new_ids = Lookup(
        incoming_ids.table.join(existing_ids, "event_id", "left_anti"), ["event_id"]
    )
    return (
        new_ids.join(batches, "left")
        .withColumn("is_new", F.expr("batch_at <=> first_batch_at"))
        .drop("first_batch_at")
    )
