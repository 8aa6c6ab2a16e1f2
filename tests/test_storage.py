"""Tests for atomic publishing, keyed tables, scratch storage and export file layouts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from clickledger.functions.instants import DAY
from clickledger.sources import schemas
from clickledger.sources.export import list_shards, read_export
from clickledger.sources.literal import create_local_df
from clickledger.sources.shard_schemas import report_schema_drift
from clickledger.storage.files import Folder
from clickledger.storage.keyed_table import KeyedTable
from clickledger.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.builders import EXPORT_ARROW_SCHEMA, NOON, purchase, write_rows


def write_note(path: str, text: str) -> None:
    Path(path).mkdir(parents=True)
    (Path(path) / "note").write_text(text)


def test_exactly_one_concurrent_writer_publishes(spark, tmp_path):
    write_barrier = Barrier(6)

    def try_publish(writer_id: int) -> bool:
        def write(path: str) -> None:
            write_note(path, str(writer_id))
            write_barrier.wait(timeout=60)

        return Folder(spark, tmp_path / "prize").publish(write)

    with ThreadPoolExecutor(6) as pool:
        published = list(pool.map(try_publish, range(6)))
    assert published.count(True) == 1
    assert (tmp_path / "prize" / "note").read_text() == str(published.index(True))
    assert Folder(spark, tmp_path / "prize").children() == ["note"]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def failing_write(path: str) -> None:
        write_note(path, "half")
        raise OSError("disk full")

    with pytest.raises(OSError):
        Folder(spark, tmp_path / "table").publish(failing_write)
    assert list(tmp_path.iterdir()) == []


def test_keyed_table_compaction_preserves_all_versions(spark, tmp_path):
    schema = "k STRING, v INT"
    table = KeyedTable(
        Folder(spark, tmp_path), StructType.fromDDL(schema), ["k"], fan_in=2
    )
    snapshots = [
        {"a": 1, None: 2, "z": 1},
        {"a": 3, None: 2, "b": None, "z": 1},
        {"b": None, "z": 2},
        {"a": 1, "b": 4, "z": 3},
        {"a": 1, "z": 3},
        {"c": 1},
    ]
    for version, snapshot in enumerate(snapshots):
        assert table.revise(
            version, table.read(), create_local_df(spark, snapshot.items(), schema)
        )
    assert not table.upsert(3, create_local_df(spark, [("late", 0)], schema))

    for version, snapshot in enumerate(snapshots):
        filtered_df = table.read(version, keep=lambda df: df.filter("v = 1"))
        assert dict(table.read(version).collect()) == snapshot
        assert dict(filtered_df.collect()) == {
            k: v for k, v in snapshot.items() if v == 1
        }
    changes_df = table.changes(3).filter("k = 'b'").select("withdrawn", "v")
    assert sorted(changes_df.collect()) == [(False, 4), (True, None)]
    folders = {Path(file).parents[2].name for file in table.read().inputFiles()}
    assert folders == {"0000000000", "0000000001-0000000004", "0000000005"}


def test_compacted_upserts_keep_latest_row_per_key(spark, tmp_path):
    schema = "k STRING, v INT"
    table = KeyedTable(
        Folder(spark, tmp_path), StructType.fromDDL(schema), ["k"], fan_in=2
    )
    for version in range(3):
        table.upsert(
            version,
            create_local_df(spark, [("all", version), (str(version), 0)], schema),
        )
    assert sorted(table.read().collect()) == [("0", 0), ("1", 0), ("2", 0), ("all", 2)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def _without_checkpoint_folder(spark, master: str) -> Mock:
    session = Mock(_jvm=spark._jvm, _jsc=spark._jsc, **{"conf.get.return_value": None})
    context = session.sparkContext
    context.configure_mock(master=master, _jsc=spark._jsc)
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(
        return_value=path
    )
    return session


def test_cluster_without_shared_file_system_requires_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(_without_checkpoint_folder(spark, "yarn"), "table")


def test_unset_checkpoint_dir_is_created_once_on_default_file_system(spark):
    session = _without_checkpoint_folder(spark, "local[2]")
    folder = get_checkpoint_folder(session)
    assert folder.exists() and get_checkpoint_folder(session).path == folder.path


@pytest.mark.parametrize(
    "shard",
    ["events_{}.parquet", "events_{}/part.parquet", "event_date={}/part.parquet"],
)
def test_read_export_combines_shards_and_prunes_by_date(spark, tmp_path, shard):
    schema = EXPORT_ARROW_SCHEMA.remove(0) if "=" in shard else EXPORT_ARROW_SCHEMA
    for row in (purchase(NOON + days * DAY) for days in range(3)):
        write_rows(tmp_path / shard.format(row["event_date"]), [row], schema)
    export_df = read_export(spark, tmp_path)
    assert export_df.columns == EXPORT_ARROW_SCHEMA.names
    assert sorted(row.event_date for row in export_df.collect()) == [
        "20240315",
        "20240316",
        "20240317",
    ]

    # Corrupt this shard so that the read fails unless it is pruned.
    (tmp_path / shard.format("20240315")).write_text("not parquet")
    assert len(read_export(spark, tmp_path, ("20240316", "20240320")).collect()) == 2
    assert read_export(spark, tmp_path, ("20250101", "20250102")).collect() == []


def test_read_export_includes_all_non_hidden_files(spark, tmp_path):
    file_names = [
        *(
            "events_20240315.parquet",
            "events_20240315_2.parquet",
            "events_intraday_20240315",
        ),
        *(
            "events_20240301-20240331/a",
            "events_fixes.parquet",
            "backfill/a.parquet",
            "other",
        ),
    ]
    for name in [*file_names, "_hidden"]:
        write_rows(tmp_path / name, [purchase(NOON, user=name)], EXPORT_ARROW_SCHEMA)
    write_rows(
        tmp_path / "event_date=20240315" / "a",
        [purchase(NOON)],
        EXPORT_ARROW_SCHEMA.remove(0),
    )
    for date_range in (None, ("20240315", "20240315")):
        user_ids = [
            row.user_pseudo_id
            for row in read_export(spark, tmp_path, date_range).collect()
        ]
        assert sorted(user_ids) == sorted([*file_names, "ann"])


def test_reports_nested_schema_drift_per_shard(spark, tmp_path):
    ecommerce_type = pa.struct(
        {
            "total_item_quantity": pa.string(),
            "revenue": pa.float64(),
            "transaction_id": pa.string(),
        }
    )
    altered_schema = EXPORT_ARROW_SCHEMA.set(
        EXPORT_ARROW_SCHEMA.get_field_index("ecommerce"),
        pa.field("ecommerce", ecommerce_type),
    )
    extended_schema = EXPORT_ARROW_SCHEMA.append(pa.field("platform", pa.string()))
    write_rows(
        tmp_path / "events_20240313", [{"event_date": "20240313"}] * 2, altered_schema
    )
    write_rows(tmp_path / "events_20240314", [purchase(NOON - DAY)], extended_schema)
    write_rows(
        tmp_path / "events_20240315",
        [purchase(NOON)],
        pa.schema(list(EXPORT_ARROW_SCHEMA)[::-1]),
    )
    # Deliberately corrupted for the test.
    (tmp_path / "events_20240316").write_text("not parquet")

    drift_df = report_schema_drift(
        spark, list_shards(spark, tmp_path), schemas.EXPORT_SCHEMA
    )
    assert drift_df.collect() == [
        ("20240313", "ecommerce.purchase_revenue", "missing", 2, False),
        ("20240313", "ecommerce.revenue", "added", 2, False),
        ("20240313", "ecommerce.total_item_quantity", "type_changed", 2, False),
        ("20240314", "platform", "added", 1, True),
        ("20240315", "", "ok", 1, True),
        ("20240316", "", "unreadable", None, False),
    ]
    with pytest.raises(ValueError, match="events_20240313: ecommerce.purchase_revenue"):
        read_export(spark, tmp_path)
    assert read_export(spark, tmp_path, ("20240314", "20240315")).count() == 2


def test_read_export_rejects_empty_folder_or_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="unreadable"):
        read_export(spark, tmp_path)
    schema_without_user = EXPORT_ARROW_SCHEMA.remove(
        EXPORT_ARROW_SCHEMA.get_field_index("user_pseudo_id")
    )
    write_rows(
        tmp_path / "events_20240315.parquet", [purchase(NOON)], schema_without_user
    )
    with pytest.raises(ValueError, match="user_pseudo_id"):
        read_export(spark, tmp_path)
