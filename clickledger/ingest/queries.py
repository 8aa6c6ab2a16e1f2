"""Built-in ingestion queries over a dataset folder. They write to scratch space, not its log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.dataset import Dataset
from clickledger.ingest.append import append_new_events, load_and_replay
from clickledger.ingest.json_load import load_json_lines
from clickledger.ingest.upsert import EventTable
from clickledger.sources.event_log import EventLog
from clickledger.storage.scratch import scratch_folder


def idempotent_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole backlog as one batch and return the newly inserted rows."""
    dataset = Dataset(spark, data_dir)
    log = dataset.copy_log()
    existing_loads = set(log.loads())
    append_new_events(
        dataset.incoming, log, at=dataset.incoming.agg(F.max("batch_at")).scalar()
    )
    return log.read(set(log.loads()) - existing_loads)


def ingest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batches twice and report inserted and skipped row counts for each run."""
    dataset = Dataset(spark, data_dir)
    return load_and_replay(dataset.incoming, dataset.copy_log()).drop("write_ms")


def event_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log and then each pending batch into a table with one row per event."""
    dataset = Dataset(spark, data_dir)
    table = EventTable(scratch_folder(spark, "events"))
    table.merge(dataset.log)
    table.merge_batches(dataset.incoming)
    return table.read()


def json_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON lines and return the quarantined ones with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    log = EventLog(spark, dataset.scratch_path("log"))
    return load_json_lines(dataset.lines, log, dataset.scratch_path("quarantine"))
