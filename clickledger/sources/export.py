"""Readers for the nested daily event export."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.sources import schemas
from clickledger.sources.shard_schemas import (
    DATE_PARTITION_PREFIX,
    Shard,
    validate_schema,
)
from clickledger.storage.files import Folder

_SHARD_PREFIXES = ("events_", DATE_PARTITION_PREFIX)
# Match exactly one date: a name with two dates denotes a range, not a single-day shard.
_DATED_NAME_PATTERN = re.compile(r"\D*(\d{8})(?!\d|.*\d{8})")


def read_export(
    spark: SparkSession,
    path: str,
    dates: tuple[str, str] | None = None,
    verify: bool = True,
) -> DataFrame:
    """Read all non-hidden files at ``path``, optionally within an inclusive ``YYYYMMDD`` range.

    ``path`` is a file, a glob pattern, or a directory with any mix of ``events_*`` shards,
    ``event_date`` partitions and other Parquet files. A shard is pruned only if the date in its
    name is outside ``dates``; for the rest, the filter is pushed down to the Parquet row groups.

    With ``verify``, raise if there are no files or any selected shard has a breaking schema
    change, since a build would otherwise overwrite valid marts with incorrect results.
    """
    shards = [
        shard
        for shard in list_shards(spark, path)
        if not (dates and shard.date) or dates[0] <= shard.date <= dates[1]
    ]
    export = _read(spark, shards, verify)
    return export.filter(F.col("event_date").between(*dates)) if dates else export


def read_export_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Validate and read the given export files."""
    return _read(spark, _group_into_shards(files), verify=True)


def list_shards(spark: SparkSession, path: str) -> list[Shard]:
    """List the export's shards, grouping paths without a shard prefix by parent directory."""
    roots = Folder(spark, path).matches()
    if not roots:
        raise FileNotFoundError(f"there is no export at {path}")
    listings = ([root / name for name in root.children()] or [root] for root in roots)
    return [
        shard
        for entries in listings
        for shard in _group_into_shards(entry.path for entry in entries)
    ]


def file_identity(uri: str) -> str:
    """Normalize a Spark file URI by percent-decoding it and reducing ``file:///`` to ``file:/``."""
    return re.sub("^file:/+", "file:/", unquote(uri))


def _group_into_shards(paths: Iterable[str]) -> list[Shard]:
    paths_by_shard = defaultdict(list)
    for path in paths:
        parent, _, name = path.rpartition("/")
        paths_by_shard[path if name.startswith(_SHARD_PREFIXES) else parent].append(
            path
        )
    shards = []
    for shard_root, shard_paths in paths_by_shard.items():
        name = shard_root.rpartition("/")[2]
        date_match = (
            _DATED_NAME_PATTERN.match(name) if shard_paths == [shard_root] else None
        )
        shards.append(Shard(name, date_match and date_match[1], tuple(shard_paths)))
    return shards


def _read(spark: SparkSession, shards: Sequence[Shard], verify: bool) -> DataFrame:
    if verify:
        validate_schema(spark, shards, schemas.EXPORT_SCHEMA)
    paths = (path for shard in shards for path in shard.paths)
    export = spark.read.schema(schemas.EXPORT_SCHEMA).parquet(
        *paths, recursiveFileLookup=True
    )
    if any(shard.name.startswith(DATE_PARTITION_PREFIX) for shard in shards):
        # A partitioned table stores the date only in the partition directory name.
        partition_date = F.regexp_extract(
            "_metadata.file_path", rf"/{DATE_PARTITION_PREFIX}(\d{{8}})/", 1
        )
        export = export.withColumn(
            "event_date", F.coalesce("event_date", partition_date)
        )
    return export
