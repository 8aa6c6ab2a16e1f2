"""Detect schema drift by comparing the leaf fields of export shards with the expected schema.

When read with the declared schema, a renamed or dropped field would silently become null, and a
build would publish zeros. Each shard's Parquet footers are therefore validated before staging.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from clickledger.sources.literal import create_local_df

MISSING = "missing"
ADDED = "added"
TYPE_CHANGED = "type_changed"
UNREADABLE = "unreadable"
DATE_PARTITION_PREFIX = "event_date="

_CONCURRENT_JOBS = 16
_REPORT_SCHEMA = "shard_date STRING, field_path STRING, finding STRING, shard_rows LONG, accepted BOOLEAN"


@dataclass(frozen=True)
class Shard:
    """A group of export files or directories; ``date`` is parsed from the name, if present."""

    name: str
    date: str | None
    paths: tuple[str, ...]

    def __str__(self) -> str:
        return self.paths[0] if len(self.paths) == 1 else self.name


def validate_schema(spark: SparkSession, shards: Sequence[Shard], schema: str) -> None:
    """Raise ``ValueError`` on breaking schema changes, listing every affected shard and field."""
    errors = [
        f"{shard}: {field or 'its files'} ({finding})"
        for shard, findings, _ in _inspect_shards(spark, shards, schema, count=False)
        for field, finding in findings.items()
        if finding != ADDED
    ]
    if errors:
        raise ValueError(
            f"the export doesn't have its declared schema: {'; '.join(errors)}"
        )


def report_schema_drift(
    spark: SparkSession, shards: Sequence[Shard], schema: str
) -> DataFrame:
    """Return one row per shard and drifted leaf field, or one ``ok`` row for a shard with no drift.

    Field order and nullability are ignored. A shard is ``accepted`` if it has no drift other than
    added fields. One with corrupt files or conflicting schemas is ``unreadable`` and has no row
    count.
    """
    rows = [
        (shard.date, field, finding, row_count, set(findings.values()) <= {ADDED})
        for shard, findings, row_count in _inspect_shards(
            spark, shards, schema, count=True
        )
        for field, finding in (findings or {"": "ok"}).items()
    ]
    return create_local_df(spark, rows, _REPORT_SCHEMA)


def _inspect_shards(
    spark: SparkSession, shards: Sequence[Shard], schema: str, count: bool
) -> list[tuple[Shard, dict[str, str], int | None]]:
    """Return each shard with its findings by field and, if ``count`` is set, its row count.

    Parquet footers are read on the executors.
    """
    expected = dict(_iter_leaf_fields(StructType.fromDDL(schema)))

    def inspect_shard(shard: Shard) -> tuple[Shard, dict[str, str], int | None]:
        try:
            df = spark.read.parquet(
                *shard.paths, mergeSchema=True, recursiveFileLookup=True
            )
        except (PySparkException, Py4JJavaError):
            return shard, {"": UNREADABLE}, None
        actual = dict(_iter_leaf_fields(df.schema))
        if shard.name.startswith(DATE_PARTITION_PREFIX):
            actual.setdefault("event_date", "string")
        findings = {
            field: (
                MISSING
                if field not in actual
                else TYPE_CHANGED if field in expected else ADDED
            )
            for field in sorted(expected | actual)
            if expected.get(field) != actual.get(field)
        }
        return shard, findings, df.count() if count else None

    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        return list(pool.map(inspect_shard, shards))


def _iter_leaf_fields(
    dtype: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and type of each leaf field. Arrays affect the type, not the path."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    elif isinstance(dtype, ArrayType):
        yield from (
            (name, f"array<{leaf_type}>")
            for name, leaf_type in _iter_leaf_fields(dtype.elementType, path)
        )
    else:
        yield ".".join(path), dtype.simpleString()
