"""Apply right-to-be-forgotten requests to the export, the event log and the marts.

Parquet files are immutable and the warehouse retains previous versions, so an erasure writes a
filtered copy of the project: a new folder with ``export``, ``log`` and ``warehouse``, in which no
file has ever contained an erased row. Later builds, merges and loads run against that copy. This
job only reads the three original folders; the erasure is complete once the owner deletes them.

Attribution is independent per user, so it is not recomputed. Each table is simply anti-joined with
the erasure requests.
"""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.totals import total
from clickledger.operators.lookup import Lookup
from clickledger.plans import history
from clickledger.plans.build import MODELS, Project
from clickledger.plans.history import History
from clickledger.plans.reports import draft_reports
from clickledger.session import run_concurrently
from clickledger.sources.event_log import EventLog
from clickledger.sources.export import file_identity, list_shards, read_export
from clickledger.storage.files import Folder
from clickledger.storage.scratch import scratch_scope
from clickledger.storage.warehouse import ATTRIBUTION, MART_COLUMNS, Warehouse

logger = logging.getLogger(__name__)

_INPUT_DIGESTS_PATH = "_erasure"
_REVENUE_COLUMNS = {
    "export": "ecommerce.purchase_revenue",
    "event_log": "event_value",
    **{mart: MODELS[mart].revenue_column for mart in MART_COLUMNS},
}


def erase_users(project: Project, requests_df: DataFrame, target_path: str) -> Project:
    """Copy the project to ``target_path`` without the requested users and return the copy.

    ``requests_df`` has a ``user_pseudo_id`` column and may be of any size. IDs are matched as exact
    strings and nulls are ignored. If any copy of an event in the log belongs to a requested user,
    all its copies are removed. Other rows are preserved, including duplicates and export fields
    outside the declared schema. Records of past loads and releases are not copied.

    Stop the project's writers and merge any new files first. After an interruption, the same call
    resumes and skips completed shards; a retry with different requests or inputs is rejected.
    """
    spark = project.spark
    folder = Folder(project.spark, target_path)
    export = folder / "export"
    log = EventLog(spark, (folder / "log").path)
    warehouse = Warehouse(spark, (folder / "warehouse").path)
    target_project = Project(
        export.path, log.folder.path, warehouse, project.lookback_days
    )
    files = _input_files(project)
    with scratch_scope(spark):
        user_lookup = Lookup(
            requests_df.select(F.col(USER_KEY).cast("string")).dropna().distinct(),
            [USER_KEY],
        )
        _pin_inputs(folder, user_lookup.table, files)
        _rewrite_shards(project.export, user_lookup, export)
        if not log.loads():
            log_df = _read_table(project, "event_log")
            event_lookup = Lookup(
                user_lookup.matching(log_df).select("event_id").distinct(), ["event_id"]
            )
            log.append(event_lookup.join(log_df, "left_anti"))
        warehouse.finish_change()
        if not warehouse.has(ATTRIBUTION):
            _rewrite_marts(project.warehouse, user_lookup, target_project)
    source_paths = project.export, project.event_log, project.warehouse.folder.uri()
    logger.warning(
        "the erased rows remain until you delete %s, %s and %s", *source_paths
    )
    return target_project


def erasure_report(before: Project, after: Project) -> DataFrame:
    """Return row counts and revenue for each source and mart, before and after erasure."""
    metric_dfs = (
        _read_table(project, name).agg(
            F.lit(name).alias("dataset"),
            F.lit(side).alias("side"),
            F.count("*").alias("rows"),
            total(revenue_col).alias("revenue"),
        )
        for side, project in (("before", before), ("after", after))
        for name, revenue_col in _REVENUE_COLUMNS.items()
    )
    pivot_exprs = (
        F.expr(f"max(if(side = '{side}', {metric}, NULL)) AS {metric}_{side}")
        for metric in ("rows", "revenue")
        for side in ("before", "after")
    )
    return reduce(DataFrame.union, metric_dfs).groupBy("dataset").agg(*pivot_exprs)


def _read_table(project: Project, name: str) -> DataFrame:
    """Read a source or mart using a fresh file listing."""
    if name == "export":
        return read_export(project.spark, project.export, verify=False)
    if name == "event_log":
        return EventLog(project.spark, project.event_log).read()
    return project.warehouse.read(name)


def _input_files(project: Project) -> list[str]:
    """List all source and mart files, raising if any export file has not been merged yet."""
    project.warehouse.finish_change()
    files_by_table = {
        name: _read_table(project, name).inputFiles() for name in _REVENUE_COLUMNS
    }
    stored_history = History(project.warehouse)
    stored_history.require_lookback(project.lookback_days)
    if stored_history.unseen_files(files_by_table["export"]):
        raise RuntimeError(
            "merge the export's new files into the marts before erasing users"
        )
    return sorted(
        file for table_files in files_by_table.values() for file in table_files
    )


def _pin_inputs(folder: Folder, users_df: DataFrame, files: Sequence[str]) -> None:
    """Record and verify input digests in the folder so a rerun cannot mix two erasures."""
    digests = {
        "requests": list(
            users_df.agg(F.count("*"), F.bit_xor(F.xxhash64(USER_KEY))).first()
        ),
        "files": hashlib.sha256("\n".join(files).encode()).hexdigest(),
    }
    if not folder.children():
        (folder / _INPUT_DIGESTS_PATH).publish(
            lambda path: Folder(folder.spark, path).write_json(digests)
        )
    if (
        not (folder / _INPUT_DIGESTS_PATH).exists()
        or (folder / _INPUT_DIGESTS_PATH).read_json() != digests
    ):
        raise ValueError(
            f"{folder.path} holds something other than this erasure; use a new folder"
        )


def _rewrite_shards(export: str, user_lookup: Lookup, target_folder: Folder) -> None:
    """Rewrite each shard without the requested users' rows, preserving its name and schema."""
    spark = target_folder.spark
    paths_by_shard = defaultdict(list)
    for shard in list_shards(spark, export):
        # Unsharded files take their folder's name; strip prefixes that Spark treats as hidden.
        paths_by_shard[shard.name.lstrip("_.")] += shard.paths

    def rewrite_shard(name: str) -> None:
        df = spark.read.parquet(
            *paths_by_shard[name], mergeSchema=True, recursiveFileLookup=True
        )
        (target_folder / name).publish(user_lookup.join(df, "left_anti").write.parquet)

    pending_shards = sorted(paths_by_shard.keys() - target_folder.children())
    run_concurrently(spark, *(partial(rewrite_shard, name) for name in pending_shards))


def _rewrite_marts(
    source: Warehouse, user_lookup: Lookup, target_project: Project
) -> None:
    """Rewrite the marts and their history without the requested users in a single commit."""
    source_history = History(source)
    files = map(file_identity, _read_table(target_project, "export").inputFiles())
    previous_deliveries = source_history.deliveries()
    delivery_name = f"erasure-{len(previous_deliveries)}"
    with target_project.warehouse.change() as draft:
        draft.write(
            ATTRIBUTION, user_lookup.join(source.read(ATTRIBUTION), "left_anti")
        )
        draft_reports(draft, draft.read(ATTRIBUTION))
        history.init_history(draft, target_project.lookback_days)
        history.add_events(
            draft, user_lookup.join(source_history.events(), "left_anti"), delivery_name
        )
        history.record_delivery(draft, delivery_name, list(files))
        # Keep previous delivery names so a replayed delivery cannot restore the erased rows.
        for delivery in previous_deliveries:
            history.record_delivery(draft, delivery, [])
        if not source_history.is_settled():
            history.set_pending_events(
                draft, user_lookup.join(source_history.unsettled(), "left_anti")
            )
        target_project.save(draft)
