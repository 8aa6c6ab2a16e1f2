"""Load JSON Lines files into the event log."""

from pyspark.sql import DataFrame

from clickledger.sources.event_log import EventLog
from clickledger.sources.json_lines import parse_lines, read_json_lines
from clickledger.storage.files import Folder
from clickledger.storage.scratch import materialize, scratch_scope


def load_json_files(path: str, log: EventLog, quarantine_path: str) -> DataFrame:
    """Load all JSON Lines files under ``path`` using ``load_json_lines``."""
    return load_json_lines(read_json_lines(log.spark, path), log, quarantine_path)


def load_json_lines(lines: DataFrame, log: EventLog, quarantine_path: str) -> DataFrame:
    """Append each valid ``payload`` to the log and return the rejected lines.

    Lines are never partially loaded. Rejected lines are written to a new folder under
    ``quarantine_path`` with their raw payload, their other columns and a ``reason``. Duplicates
    are appended like any other line; the log is deduplicated on read.
    """
    metadata_cols = [column for column in lines.columns if column != "payload"]
    folder = Folder(log.spark, quarantine_path).unique_child("load")
    with scratch_scope(log.spark):
        parsed = materialize(
            parse_lines(lines).selectExpr(
                "* EXCEPT (payload)", "if(reason IS NULL, NULL, payload) AS payload"
            )
        )
        rejected = parsed.filter("reason IS NOT NULL").select(
            *metadata_cols, "reason", "payload"
        )
        folder.publish(rejected.write.parquet)
        log.append(parsed.filter("reason IS NULL"))
    return log.spark.read.schema(rejected.schema).parquet(folder.path)
