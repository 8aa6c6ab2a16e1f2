"""Streaming mart updates from export shards and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickledger.plans.incremental import IncrementalMarts
from clickledger.sources import schemas
from clickledger.streaming.runner import BATCH_BYTES, start_foreach_batch, stream_files


def follow_export(
    source_path: str,
    marts: IncrementalMarts,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start or resume merging the shard files at ``source_path`` into all three marts.

    The stream is used only for file discovery. Files are validated and merged as in a batch job,
    so each is counted once even if its micro-batch is replayed or a build has already loaded it.
    """

    def merge_batch(files_df: DataFrame, _: int) -> None:
        marts.merge_files([path for (path,) in files_df.distinct().collect()])

    stream = stream_files(
        marts.warehouse.spark, source_path, schemas.EXPORT_SCHEMA, batch_bytes
    )
    checkpoint_path = (marts.warehouse.folder / "progress").path
    return start_foreach_batch(
        stream.select("_metadata.file_path"), merge_batch, checkpoint_path, interval
    )
