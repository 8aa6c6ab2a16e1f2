"""Test how batch jobs update stored tables, including reruns and interrupted runs."""

import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from clickledger import definitions
from clickledger.catalog import MART_REPORT_BUILDERS
from clickledger.dataset import Dataset
from clickledger.functions.instants import DAY, HOUR
from clickledger.plans.build import MODELS, Project
from clickledger.plans.dashboard import Dashboard
from clickledger.plans.date_range import rebuild_dates
from clickledger.plans.gate import publish_if_valid
from clickledger.plans.incremental import IncrementalMarts
from clickledger.plans.release import build_and_promote_release, get_release_status
from clickledger.quality import checks
from clickledger.sources.event_log import EventLog
from clickledger.storage.files import Folder
from clickledger.storage.warehouse import (
    ATTRIBUTION,
    DAILY,
    SUMMARY,
    IncompleteMartError,
    Warehouse,
)
from clickledger.streaming.marts import follow_export
from tests.builders import (
    EMAIL,
    EXPORT_ARROW_SCHEMA,
    NOON,
    PAID,
    make_df,
    make_edge_case_tables,
    purchase,
    view,
    write_dataset,
    write_rows,
)
from tests.compare import assert_same_rows, run_reference_sql


def make_project(
    spark, data_dir: Path, warehouse: Path, export: str = "export_events"
) -> Project:
    data = Dataset(spark, data_dir)
    return Project(
        data.path(export), data.path("streamed_events"), Warehouse(spark, warehouse)
    )


def files_by_date(warehouse: Path) -> dict[str, set[str]]:
    partitions = (warehouse / ATTRIBUTION).glob("purchase_date=*")
    return {
        folder.name[-8:]: {file.name for file in folder.iterdir()}
        for folder in partitions
    }


def read_last_clicks(warehouse: Warehouse) -> list[tuple]:
    df = warehouse.read(ATTRIBUTION).select(
        "purchase_date", "user_pseudo_id", "last_click_channel"
    )
    return df.orderBy(df.columns).collect()


@pytest.fixture(scope="module")
def built(spark, odd_data, tmp_path_factory) -> Project:
    project = make_project(spark, odd_data, tmp_path_factory.mktemp("warehouse"))
    project.build().raise_for_failures()
    return project


def test_second_build_overwrites_marts(built, odd_data):
    assert built.build().built == list(MODELS)
    for mart in (ATTRIBUTION, DAILY, SUMMARY):
        assert_same_rows(built.warehouse.read(mart), run_reference_sql(mart, odd_data))
    assert "event_params" in built.spark.table("staged_events").columns


def test_builds_single_report_from_stored_mart(spark, built, odd_data):
    project = make_project(
        spark, odd_data, built.warehouse.folder.path, export="missing"
    )
    assert project.build(only=[DAILY]).built == [DAILY]
    with pytest.raises(ValueError, match="unknown"):
        project.build(only=["no_such_model"])


@pytest.mark.parametrize(
    "name", sorted(set(MART_REPORT_BUILDERS) & definitions.names())
)
def test_reports_from_stored_mart_match_reference_sql(built, odd_data, name):
    assert_same_rows(
        MART_REPORT_BUILDERS[name](built.warehouse.read(ATTRIBUTION)),
        run_reference_sql(name, odd_data),
    )


def test_model_failure_skips_only_downstream_models(spark, odd_data, tmp_path):
    result = make_project(spark, odd_data, tmp_path, export="missing").build()
    assert list(result.failed) == ["staged_events"]
    assert result.built == ["latest_streamed_events"]
    assert result.skipped == [
        "purchase_events",
        "touchpoints",
        ATTRIBUTION,
        DAILY,
        SUMMARY,
    ]
    with pytest.raises(RuntimeError, match="staged_events"):
        result.raise_for_failures()


def test_dashboard_refresh_is_atomic(spark, built, odd_data, tmp_path):
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    dashboard.refresh(
        built.warehouse, EventLog(spark, odd_data / "streamed_events.parquet")
    )
    with pytest.raises(AnalysisException):
        dashboard.refresh(built.warehouse, EventLog(spark, tmp_path / "missing"))
    # Use a deliberately corrupt file so the last dataset fails after three have been written.
    (tmp_path / "broken.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="broken.parquet"):
        dashboard.refresh(built.warehouse, EventLog(spark, tmp_path / "broken.parquet"))

    assert len(dashboard.folder.children()) == 1
    panels = {
        "trend": "daily_trend",
        "channels": "channel_ranking",
        "recent": "recent_events",
    }
    for panel, name in panels.items():
        assert_same_rows(dashboard.read(panel), run_reference_sql(name, odd_data))


def test_publishes_only_rows_that_pass_checks(spark, built, tmp_path):
    promotion = publish_if_valid(
        built.warehouse.read(ATTRIBUTION), Warehouse(spark, tmp_path / "a")
    )
    suite = {ATTRIBUTION: checks.STANDARD_SUITE[ATTRIBUTION]}
    assert not promotion.passed
    assert checks.all_passed(
        checks.run_checks({ATTRIBUTION: promotion.published}, suite)
    )
    assert publish_if_valid(
        promotion.published, Warehouse(spark, tmp_path / "b")
    ).passed


def test_custom_check_quarantines_failing_rows(spark, marts, tmp_path):
    custom_checks = [
        checks.Check("last_click_channel", checks.ACCEPTED_VALUES, ("unattributed",))
    ]
    all_checks = [*checks.STANDARD_SUITE[ATTRIBUTION], *custom_checks]
    target = Warehouse(spark, tmp_path / "public")
    promotion = publish_if_valid(marts.warehouse.read(ATTRIBUTION), target, all_checks)
    outcomes = sorted(row.outcome for row in promotion.quarantined.collect())
    assert outcomes == ["accepted_values_last_click_channel", "no_user"]


def test_failed_write_preserves_mart_and_incomplete_mart_is_rejected(
    spark, marts, tmp_path
):
    warehouse = marts.warehouse
    before = sorted(marts.warehouse.read(DAILY).collect())
    failing_df = warehouse.read(DAILY).filter("raise_error(purchase_date) IS NULL")
    with pytest.raises(Exception, match="USER_RAISED"):
        warehouse.replace(DAILY, failing_df)
    assert sorted(warehouse.read(DAILY).collect()) == before != []

    incomplete_warehouse = Warehouse(spark, tmp_path / "unfinished")
    (incomplete_warehouse.folder / DAILY).create()
    dashboard = Dashboard(spark, tmp_path / "dashboard")
    with pytest.raises(IncompleteMartError):
        dashboard.refresh(incomplete_warehouse, EventLog(spark, tmp_path))
    assert dashboard.folder.children() == []


def test_registers_all_models_in_new_session(spark, built, odd_data):
    session = spark.newSession()
    Project.open(Warehouse(session, built.warehouse.folder.path)).register()
    assert {table.name for table in session.catalog.listTables()} == set(MODELS)
    for name in ("touchpoints", DAILY):
        assert_same_rows(session.table(name), run_reference_sql(name, odd_data))


def test_last_good_release_is_served_as_stale_after_failed_build(spark, tmp_path):
    data_dir = write_dataset(tmp_path, export_events=HISTORY[:2])
    project = make_project(spark, data_dir, tmp_path / "marts")
    assert (
        build_and_promote_release(project).promoted
        and not get_release_status(project.warehouse).stale
    )
    with pytest.raises(RuntimeError, match="failed models"):
        build_and_promote_release(
            make_project(spark, data_dir, tmp_path / "marts", export="missing")
        )
    status = get_release_status(project.warehouse)
    assert (status.served, status.stale) == (1, True)
    assert read_last_clicks(project.warehouse) == [("20240315", "ann", "paid_search")]


def test_interleaved_merges_and_rebuild_match_full_build(spark, tmp_path):
    rows = make_edge_case_tables(seed=11)["export_events"]
    random.Random(1).shuffle(rows)
    rows_to_correct = [row for row in rows[:600] if row["event_date"] == "20240315"]
    other_rows = [row for row in rows[:600] if row not in rows_to_correct]
    export = tmp_path / "export"
    data_dir = write_dataset(tmp_path / "data")
    marts = IncrementalMarts(Warehouse(spark, tmp_path / "marts"))

    write_rows(export / "events_history", other_rows, EXPORT_ARROW_SCHEMA)
    write_rows(export / "events_20240315", rows_to_correct, EXPORT_ARROW_SCHEMA)
    Project(
        export, data_dir / "streamed_events.parquet", marts.warehouse
    ).build().raise_for_failures()
    write_rows(export / "events_late", rows[600:620], EXPORT_ARROW_SCHEMA)
    marts.merge_landed(export)
    write_rows(export / "events_20240315", rows_to_correct[::2], EXPORT_ARROW_SCHEMA)
    write_rows(export / "events_later", rows[620:660], EXPORT_ARROW_SCHEMA)
    rebuild_dates(export, marts.warehouse, "20240314", "20240315")
    write_rows(export / "events_latest", rows[660:663], EXPORT_ARROW_SCHEMA)
    follow_export(export, marts).awaitTermination()
    marts.merge_landed(export)

    write_dataset(
        data_dir, export_events=other_rows + rows_to_correct[::2] + rows[600:663]
    )
    for mart in (ATTRIBUTION, DAILY, SUMMARY):
        assert_same_rows(marts.warehouse.read(mart), run_reference_sql(mart, data_dir))


def test_merge_prunes_unrelated_week_partitions(spark, tmp_path):
    # Ann's only session began with a paid view a year ago, so later paid views start no new run.
    history = [view(NOON - weeks * 7 * DAY, PAID) for weeks in (52, 30, 20)]
    history += [
        purchase(NOON - 25 * 7 * DAY),
        purchase(NOON - 40 * 7 * DAY, user="bob"),
    ]
    marts = IncrementalMarts(Warehouse(spark, tmp_path))
    marts.merge(make_df(spark, history, EXPORT_ARROW_SCHEMA), "history")
    partitions = sorted((tmp_path / ATTRIBUTION / "_upkeep" / "events").glob("week=*"))
    for file in (
        file
        for week in [partitions[0], *partitions[2:]]
        for file in week.rglob("*.parquet")
    ):
        # Deliberately corrupt every week partition except Bob's, so reading any of them fails.
        file.write_text("not parquet")

    late_view = view(NOON - 40 * 7 * DAY - 1, EMAIL, user="bob")
    marts.merge(
        make_df(spark, [view(NOON - 1, PAID), purchase(NOON), late_view]), "today"
    )
    assert [row[1:] for row in read_last_clicks(marts.warehouse)] == [
        ("bob", "other"),
        ("ann", "unattributed"),
        ("ann", "unattributed"),
    ]


def test_rebuild_overwrites_only_partitions_in_date_range(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    export = tmp_path / "export.parquet"
    rows = [purchase(NOON + days * DAY) for days in range(4)]
    rebuild_dates(
        write_rows(export, rows, EXPORT_ARROW_SCHEMA), warehouse, "20240315", "20240318"
    )
    before = files_by_date(tmp_path)

    corrected = write_rows(
        export, [view(NOON - DAY, PAID), rows[0], rows[1], rows[3]], EXPORT_ARROW_SCHEMA
    )
    for _ in range(2):
        rebuild_dates(corrected, warehouse, "20240316", "20240317")
        assert read_last_clicks(warehouse) == [
            ("20240315", "ann", "unattributed"),
            ("20240316", "ann", "paid_search"),
            ("20240318", "ann", "unattributed"),
        ]
    after = files_by_date(tmp_path)
    assert {date for date in before if before[date] == after[date]} == {
        "20240315",
        "20240318",
    }


@pytest.mark.parametrize(
    "dates",
    [("20240317", "20240316"), ("2024031", "20240316"), ("20240230", "20240316")],
)
def test_rebuild_rejects_invalid_date_range(spark, tmp_path, dates):
    with pytest.raises(ValueError):
        rebuild_dates("unused", Warehouse(spark, tmp_path), *dates)


HISTORY = [
    view(NOON - HOUR, PAID),
    purchase(NOON),
    purchase(NOON, user="bystander"),
    view(NOON + DAY - HOUR, EMAIL, session=2),
    purchase(NOON + 20 * DAY),
    purchase(NOON + 2 * DAY, user=None),
]
# The view moves the start of Ann's paid run outside the lookback window; the purchase duplicates
# one already stored.
DELIVERY = [view(NOON - 40 * DAY, PAID), purchase(NOON + 2 * DAY, user=None)]
EXPECTED_MERGED = [
    ("20240315", "ann", "unattributed"),
    ("20240315", "bystander", "unattributed"),
    ("20240317", None, "unattributed"),
    ("20240317", None, "unattributed"),
    ("20240404", "ann", "unattributed"),
]


@pytest.fixture
def marts(spark, tmp_path) -> IncrementalMarts:
    marts = IncrementalMarts(Warehouse(spark, tmp_path))
    marts.merge(make_df(spark, HISTORY), "history")
    return marts


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    spark, marts, tmp_path
):
    assert ("20240315", "ann", "paid_search") in read_last_clicks(marts.warehouse)
    before = files_by_date(tmp_path)
    marts.merge(make_df(spark, DELIVERY), "late")
    after = files_by_date(tmp_path)
    assert {date for date in before if before[date] == after[date]} == {"20240404"}

    marts.merge(make_df(spark, DELIVERY), "late")
    assert files_by_date(tmp_path) == after
    assert read_last_clicks(marts.warehouse) == EXPECTED_MERGED
    assert sum(
        row.total_purchases for row in marts.warehouse.read(DAILY).collect()
    ) == len(EXPECTED_MERGED)


def test_merge_without_journey_events_rewrites_no_partitions(spark, marts, tmp_path):
    before = files_by_date(tmp_path)
    marts.merge(make_df(spark, [view(NOON, PAID, session=None)]), "quiet")
    assert files_by_date(tmp_path) == before


def test_merge_rejects_changed_lookback_window(spark, marts):
    with pytest.raises(RuntimeError, match="lookback"):
        IncrementalMarts(marts.warehouse, lookback_days=7).merge(
            make_df(spark, DELIVERY), "late"
        )


@pytest.mark.parametrize(
    ("stop_at", "took_effect"),
    [("_committed", False), (f"{ATTRIBUTION}/purchase_date=20240317", True)],
)
def test_interrupted_merge_is_atomic_for_readers(
    spark, marts, tmp_path, stop_at, took_effect
):
    before = read_last_clicks(marts.warehouse)
    original_move = Folder.move_to

    def move_or_fail(source, target):
        if target.path == str(tmp_path / stop_at):
            raise OSError("lost the connection")
        original_move(source, target)

    with patch.object(Folder, "move_to", move_or_fail), pytest.raises(OSError):
        marts.merge(make_df(spark, DELIVERY), "late")
    expected = EXPECTED_MERGED if took_effect else before
    assert read_last_clicks(marts.warehouse) == expected
    assert marts.warehouse.read(DAILY).agg({"total_purchases": "sum"}).first()[
        0
    ] == len(expected)
    marts.merge(make_df(spark, DELIVERY), "late")
    assert read_last_clicks(marts.warehouse) == EXPECTED_MERGED


def test_merge_rejects_marts_without_event_history(spark, marts):
    marts.warehouse.replace(ATTRIBUTION, marts.warehouse.read(ATTRIBUTION).limit(1))
    with pytest.raises(RuntimeError, match="history"):
        marts.merge(make_df(spark, DELIVERY), "late")
    with pytest.raises(ValueError):
        marts.merge(make_df(spark, DELIVERY), "../late")
