"""Tests for user data erasure. All users and events are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickledger.cli import main
from clickledger.functions.instants import DAY, HOUR
from clickledger.operators.lookup import BROADCAST_SETTING
from clickledger.plans.build import Project
from clickledger.plans.erasure import erase_users, erasure_report
from clickledger.plans.incremental import IncrementalMarts
from clickledger.sources.literal import create_local_df
from clickledger.storage.warehouse import ATTRIBUTION, MART_COLUMNS, Warehouse
from tests.builders import (
    EMAIL,
    EXPORT_ARROW_SCHEMA,
    LOG_ARROW_SCHEMA,
    NOON,
    PAID,
    make_df,
    live,
    purchase,
    view,
    write_rows,
)
from tests.compare import assert_same_rows

ERASED_USER = "forget-me"
FIRST_DAY = [
    view(NOON, PAID),
    view(NOON, EMAIL, user=ERASED_USER),
    purchase(NOON + HOUR, 5.0, user=ERASED_USER),
]
SECOND_DAY = [
    *[purchase(NOON + DAY, 10.0, platform="web")] * 2,
    purchase(NOON + DAY, 100.0, user=None),
    purchase(NOON + DAY, 1000.0, user=ERASED_USER.upper()),
]
DUPLICATE_EVENTS = [
    live("disputed", NOON, NOON, user=ERASED_USER, value=1.0),
    live("disputed", NOON, NOON + 1, value=2.0),
    *[live("kept", NOON, NOON, user=None, value=4.0)] * 2,
]


def requests(spark, *users):
    return create_local_df(spark, [(user,) for user in users], "user_pseudo_id STRING")


def find_files_with_user(user: str, directory: Path) -> list[Path]:
    files = (file for file in directory.rglob("*.parquet") if file.is_file())
    return [
        file for file in files if user in str(pq.ParquetFile(file).read().to_pylist())
    ]


@pytest.fixture(scope="module")
def former(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("former")


@pytest.fixture(scope="module")
def project(spark, former) -> Project:
    write_rows(
        former / "export" / "events_20240315.parquet", FIRST_DAY, EXPORT_ARROW_SCHEMA
    )
    evolved_schema = EXPORT_ARROW_SCHEMA.append(pa.field("platform", pa.string()))
    write_rows(
        former / "export" / "events_20240316.parquet", SECOND_DAY, evolved_schema
    )
    write_rows(former / "log" / "load.parquet", DUPLICATE_EVENTS, LOG_ARROW_SCHEMA)
    source_project = Project(
        former / "export", former / "log", Warehouse(spark, former / "marts")
    )
    for _ in range(2):
        source_project.build().raise_for_failures()
    return source_project


def test_erasure_removes_user_from_all_output_files_and_preserves_other_data(
    spark, project, former, tmp_path
):
    original_paths = sorted(former.rglob("*"))
    new_project = erase_users(
        project,
        requests(spark, ERASED_USER, ERASED_USER, None, "unknown"),
        tmp_path / "new",
    )
    assert sorted(erasure_report(project, new_project).collect()) == [
        ("attribution_daily", 2, 1, 1125.0, 1120.0),
        ("channel_summary", 2, 1, 25.0, 20.0),
        ("event_log", 4, 2, 11.0, 8.0),
        ("export", 7, 5, 1125.0, 1120.0),
        ("purchase_attribution", 5, 4, 1125.0, 1120.0),
    ]
    assert find_files_with_user(
        ERASED_USER, former / "marts" / "_former"
    ) and not find_files_with_user(ERASED_USER, tmp_path)
    assert sorted(former.rglob("*")) == original_paths
    shard = pq.read_table(tmp_path / "new" / "export" / "events_20240316.parquet")
    assert shard["platform"].drop_null().to_pylist() == ["web", "web"]

    rebuilt_project = new_project.building_in(Warehouse(spark, tmp_path / "rebuilt"))
    rebuilt_project.build().raise_for_failures()
    for mart in MART_COLUMNS:
        assert_same_rows(
            new_project.relation(mart), rebuilt_project.relation(mart).toArrow()
        )
    rerun_project = erase_users(
        new_project, requests(spark, ERASED_USER), tmp_path / "again"
    )
    assert (
        erasure_report(new_project, rerun_project)
        .filter("rows_before != rows_after")
        .isEmpty()
    )


def test_interrupted_erasure_resumes_only_with_same_requests(spark, project, tmp_path):
    # Disable broadcast joins to simulate a request table that does not fit in memory.
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    project = Project.open(Warehouse(session, project.warehouse.folder.path))
    with patch(
        "clickledger.plans.erasure.draft_reports", side_effect=OSError("disk full")
    ):
        with pytest.raises(OSError):
            erase_users(project, requests(session, ERASED_USER), tmp_path)
    shards = sorted((tmp_path / "export").rglob("*"))
    with pytest.raises(ValueError, match="use a new folder"):
        erase_users(project, requests(session, "ann"), tmp_path)
    new_project = erase_users(project, requests(session, ERASED_USER), tmp_path)
    assert sorted((tmp_path / "export").rglob("*")) == shards
    counts = [
        new_project.relation(name).count()
        for name in ("export", "event_log", ATTRIBUTION)
    ]
    assert counts == [5, 2, 4] and not find_files_with_user(ERASED_USER, tmp_path)


def test_incremental_merges_continue_after_erasure(
    spark, project, former, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickledger.cli.create_session", lambda name: spark)
    requests(spark, ERASED_USER).write.parquet(str(tmp_path / "requests"))
    paths = {"warehouse": former / "marts", "requests": tmp_path / "requests"}
    options = [f"--{name}={path}" for name, path in paths.items()]
    assert main(["erase", *options, f"--target={tmp_path / 'new'}"]) == 0

    new_project = Project.open(Warehouse(spark, tmp_path / "new" / "warehouse"))
    new_shard_path = tmp_path / "new" / "export" / "events_20240317.parquet"
    write_rows(new_shard_path, [purchase(NOON + 2 * DAY)], EXPORT_ARROW_SCHEMA)
    with pytest.raises(RuntimeError, match="merge the export's new files"):
        erase_users(new_project, requests(spark, "ann"), tmp_path / "early")
    marts = IncrementalMarts(new_project.warehouse)
    marts.merge(make_df(spark, FIRST_DAY), "build")
    marts.merge_landed(new_project.export)
    channel_counts = (
        new_project.relation(ATTRIBUTION).groupBy("last_click_channel").count()
    )
    assert dict(channel_counts.collect()) == {"paid_search": 3, "unattributed": 2}
