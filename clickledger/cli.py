"""Command-line interface. Exit code 1 tells schedulers that a model, test or monitor failed."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickledger.catalog import MART_REPORT_BUILDERS, discover_queries
from clickledger.ingest.append import append_new_events
from clickledger.ingest.json_load import load_json_files
from clickledger.ingest.upsert import EventTable
from clickledger.models.attribution import LOOKBACK_DAYS
from clickledger.plans.build import MODELS, Project
from clickledger.plans.dashboard import Dashboard
from clickledger.plans.date_range import rebuild_dates
from clickledger.plans.erasure import erase_users, erasure_report
from clickledger.plans.gate import publish_if_valid
from clickledger.plans.incremental import IncrementalMarts
from clickledger.plans.release import build_and_promote_release
from clickledger.plans.sampling import SAMPLE_FRACTION, write_user_sample
from clickledger.quality import checks, monitors
from clickledger.session import create_session
from clickledger.sources import schemas
from clickledger.sources.event_log import EventLog
from clickledger.sources.export import list_shards, read_export
from clickledger.sources.shard_schemas import report_schema_drift
from clickledger.storage.files import Folder
from clickledger.storage.scratch import materialize, scratch_scope
from clickledger.storage.warehouse import ATTRIBUTION, DAILY, SUMMARY, Warehouse
from clickledger.streaming.ingest import start_ingest_stream
from clickledger.streaming.marts import follow_export
from clickledger.streaming.revisions import (
    LiveAttribution,
    LiveChannelHours,
    LiveTouchpoints,
)
from clickledger.streaming.summaries import LiveEvents, LiveIngestHealth, LiveSessions

LIVE_TABLES = {
    "events": LiveEvents,
    "sessions": LiveSessions,
    "ingest-health": LiveIngestHealth,
    "touchpoints": LiveTouchpoints,
    "attribution": LiveAttribution,
    "channel-hours": LiveChannelHours,
}


def build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build all or selected models with a full refresh of the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    return (
        not Project(args.export, args.log, warehouse, args.lookback_days)
        .build(args.only)
        .failed
    )


def release(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the marts in staging and promote them only if all declared tests pass."""
    warehouse = Warehouse(spark, args.warehouse)
    result = build_and_promote_release(
        Project(args.export, args.log, warehouse, args.lookback_days)
    )
    for test in result.failed_tests:
        print(
            f"{test.model}.{test.column_name}: {test.failures} failures of {test.test_name}"
        )
    return result.promoted


def check_schema(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate each export shard's nested schema against the declared schema."""
    findings = report_schema_drift(
        spark, list_shards(spark, args.export), schemas.EXPORT_SCHEMA
    )
    return (
        _show_report(findings.filter("finding != 'ok'"))
        .filter("NOT accepted")
        .isEmpty()
    )


def run_sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a SQL statement against the views and marts of an existing warehouse."""
    Project.open(Warehouse(spark, args.warehouse)).register()
    _write_or_show(spark.sql(args.statement), args.save)
    return True


def run_tests(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the declared data tests on the views and the stored attribution mart."""
    project = Project(args.export, args.log, Warehouse(spark, args.warehouse))
    report = checks.run_checks(
        {name: project.relation(name) for name in checks.STANDARD_SUITE}
    )
    return checks.all_passed(_show_report(report))


def monitor(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check data freshness, revenue reconciliation and the latest day's unattributed share."""
    warehouse = Warehouse(spark, args.warehouse)
    attribution, daily, summary = map(warehouse.read, (ATTRIBUTION, DAILY, SUMMARY))
    export = read_export(spark, args.export)
    log = EventLog(spark, args.log).read()
    shares = monitors.monitor_unattributed_share(daily)
    today = args.today or datetime.now(UTC).date()
    alerts = {
        "stale": monitors.check_freshness(export, daily, log, today),
        "NOT balanced": monitors.reconcile_revenue(attribution, daily, summary),
        "spike": shares.orderBy("purchase_date", ascending=False).limit(1),
    }
    return not sum(
        _show_report(df).filter(condition).count() for condition, df in alerts.items()
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge the export's new files into the marts, or else all rows of a named delivery."""
    marts = IncrementalMarts(Warehouse(spark, args.warehouse), args.lookback_days)
    if args.delivery:
        marts.merge(read_export(spark, args.export), args.delivery)
    else:
        marts.merge_landed(args.export)
    return True


def rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild a date range of the attribution mart and refresh its two downstream reports."""
    warehouse = Warehouse(spark, args.warehouse)
    rebuild_dates(
        args.export, warehouse, args.first_date, args.last_date, args.lookback_days
    )
    return True


def erase(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy export, log and warehouse without the given users. Delete the originals separately."""
    project = Project.open(Warehouse(spark, args.warehouse))
    new_project = erase_users(project, spark.read.parquet(args.requests), args.target)
    _show_report(erasure_report(project, new_project))
    return True


def promote(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy valid attribution rows to another warehouse and quarantine the rest."""
    target = Warehouse(spark, args.target)
    return publish_if_valid(
        Warehouse(spark, args.warehouse).read(ATTRIBUTION), target
    ).passed


def refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish a new snapshot of the dashboard data."""
    dashboard = Dashboard(spark, args.target)
    dashboard.refresh(Warehouse(spark, args.warehouse), EventLog(spark, args.log))
    _show_report(dashboard.read("headline"))
    return True


def sample(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write a smaller export with all events for a deterministic sample of users."""
    write_user_sample(read_export(spark, args.export), args.target, args.fraction)
    return True


def load_json(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append JSON Lines files to the event log and quarantine invalid lines."""
    rejected = load_json_files(args.source, EventLog(spark, args.log), args.quarantine)
    _show_report(rejected.groupBy("reason").count())
    return True


def append(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append Parquet events as one batch with the current timestamp, skipping existing IDs."""
    events = spark.read.schema(schemas.EVENT_SCHEMA).parquet(args.source)
    append_new_events(events, EventLog(spark, args.log))
    return True


def upsert(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Upsert batch files into a table with one row per event."""
    batches = spark.read.schema(schemas.INCOMING_SCHEMA).parquet(args.source)
    EventTable(Folder(spark, args.target)).merge_batches(batches)
    return True


def ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stream batch files into the event log, skipping existing IDs."""
    log = EventLog(spark, args.log)
    start_ingest_stream(
        args.source, log, args.progress, args.interval
    ).awaitTermination()
    return True


def stream_log(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Stream the event log into one of the live tables."""
    LIVE_TABLES[args.table](spark, args.target).follow(
        args.log, args.interval
    ).awaitTermination()
    return True


def stream_export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Update the marts incrementally as export files arrive."""
    marts = IncrementalMarts(Warehouse(spark, args.warehouse), args.lookback_days)
    follow_export(args.export, marts, args.interval).awaitTermination()
    return True


def query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a built-in query on a dataset folder and show or save the result."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args.save)
    return True


def report_on_mart(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a report on the stored attribution mart, without reading the export."""
    mart = Warehouse(spark, args.warehouse).read(ATTRIBUTION)
    _write_or_show(MART_REPORT_BUILDERS[args.report](mart), args.save)
    return True


_ARGUMENTS = {
    "--export": {
        "required": True,
        "help": "folder of daily export shards, or a Parquet table",
    },
    "--log": {"required": True, "help": "folder of the live event log"},
    "--warehouse": {"required": True, "help": "folder that holds the marts"},
    "--source": {"required": True, "help": "folder of the files to load"},
    "--target": {"required": True, "help": "folder to keep the result in"},
    "--progress": {
        "required": True,
        "help": "folder in which the stream saves its progress",
    },
    "--quarantine": {"required": True, "help": "folder for refused lines"},
    "--requests": {
        "required": True,
        "help": "Parquet table with the column user_pseudo_id",
    },
    "--delivery": {"help": "a name under which these rows count only once"},
    "--first-date": {"required": True, "metavar": "YYYYMMDD"},
    "--last-date": {"required": True, "metavar": "YYYYMMDD"},
    "--data-dir": {"required": True, "help": "folder of input tables"},
    "--only": {
        "nargs": "+",
        "choices": list(MODELS),
        "metavar": "MODEL",
        "help": "build just some of: %(choices)s",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "default: %(default)s",
    },
    "--fraction": {
        "type": float,
        "default": SAMPLE_FRACTION,
        "help": "default: %(default)s",
    },
    "--today": {"type": date.fromisoformat, "help": "default: the current UTC date"},
    "--interval": {
        "help": "poll this often, as in '1 minute'; default: catch up and stop"
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new folder",
    },
    "statement": {"help": "may name any of the seven models"},
    "table": {"choices": LIVE_TABLES},
    "report": {
        "choices": MART_REPORT_BUILDERS,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_COMMANDS = {
    "build": (build, "--export --log --warehouse --only --lookback-days"),
    "release": (release, "--export --log --warehouse --lookback-days"),
    "check-schema": (check_schema, "--export"),
    "test": (run_tests, "--export --log --warehouse"),
    "monitor": (monitor, "--export --log --warehouse --today"),
    "merge": (merge, "--export --delivery --warehouse --lookback-days"),
    "rebuild": (
        rebuild,
        "--export --warehouse --first-date --last-date --lookback-days",
    ),
    "erase": (erase, "--warehouse --requests --target"),
    "promote": (promote, "--warehouse --target"),
    "dashboard": (refresh_dashboard, "--warehouse --log --target"),
    "sample": (sample, "--export --target --fraction"),
    "load-json": (load_json, "--source --log --quarantine"),
    "append": (append, "--source --log"),
    "upsert": (upsert, "--source --target"),
    "ingest": (ingest, "--source --log --progress --interval"),
    "follow-log": (stream_log, "table --log --target --interval"),
    "follow-export": (stream_export, "--export --warehouse --interval --lookback-days"),
    "report": (report_on_mart, "report --warehouse --save"),
    "sql": (run_sql, "statement --warehouse --save"),
    "query": (query, "name --data-dir --save"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="clickledger", description="Marketing attribution jobs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    spark = create_session(f"clickledger {args.command}")
    with scratch_scope(spark):
        return 0 if args.run(spark, args) else 1


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n=50, truncate=40)


def _show_report(report: DataFrame) -> DataFrame:
    """Print a short report and return it materialized to avoid recomputation."""
    report = materialize(report)
    report.show(n=100, truncate=False)
    return report
