"""Streaming ingestion of batch files into the event log."""

from pyspark.sql.streaming import StreamingQuery

from clickledger.ingest.append import load_batches
from clickledger.sources import schemas
from clickledger.sources.event_log import EventLog
from clickledger.streaming.runner import start_foreach_batch, stream_files


def start_ingest_stream(
    source_path: str, log: EventLog, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume ingesting the batch files at ``source_path`` into ``log``.

    Event ids are deduplicated against the log, so restarts and resent batches are idempotent.
    ``log.history`` records each batch's counts and write time. A micro-batch reads all pending
    files, since a size limit could split an input batch. For the same reason, a producer must move
    all files of a batch into place together.
    """
    stream = stream_files(
        log.spark, source_path, schemas.INCOMING_SCHEMA, batch_bytes=None
    )
    return start_foreach_batch(
        stream,
        lambda batch_df, _: load_batches(batch_df, log),
        str(checkpoint_path),
        interval,
    )
