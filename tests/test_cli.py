"""End-to-end CLI tests that invoke commands as a scheduler would."""

from functools import partial

import pytest

from clickledger.cli import main
from clickledger.functions.instants import HOUR
from clickledger.ingest.upsert import EventTable
from clickledger.sources.event_log import EventLog
from clickledger.storage.files import Folder
from clickledger.storage.warehouse import DAILY, Warehouse
from clickledger.streaming.summaries import LiveEvents
from tests.builders import NOON, PAID, live, purchase, view, write_dataset


def run(*command, **options) -> int:
    return main(
        [
            *command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clickledger.cli.create_session", lambda name: spark)
    return write_dataset(
        tmp_path,
        export_events=[view(NOON - HOUR, PAID), purchase(NOON)],
        export_late=[purchase(NOON, user=None)],
        streamed_events=[live("a", NOON, NOON)],
        incoming_events=[live("b", NOON, NOON + 1), live("b", NOON, NOON + 2)],
    )


def test_daily_pipeline_runs_from_build_to_dashboard(data, capsys):
    paths = {"log": data / "streamed_events.parquet", "warehouse": data / "marts"}
    run_job = partial(run, export=data / "export_events.parquet", **paths)
    assert run_job("build", export=data / "missing") == 1
    assert run_job("build") == 0
    assert run_job("test") == 0
    assert run_job("monitor", today="2024-03-16") == 0
    assert run_job("monitor", today="2024-03-17") == 1
    assert run("dashboard", target=data / "dashboard", **paths) == 0
    assert "attribution_rate" in capsys.readouterr().out
    assert run("report", "top_campaigns", warehouse=data / "marts") == 0
    assert "brand" in capsys.readouterr().out


def test_invalid_late_arriving_row_is_merged_but_not_promoted(spark, data):
    run_job = partial(run, warehouse=data / "marts")
    assert run_job("follow-export", export=data / "export_events.parquet") == 0
    assert run_job("merge", export=data / "export_late.parquet", delivery="late") == 0
    assert run_job("promote", target=data / "public") == 1
    purchase_counts = [
        Warehouse(spark, data / name).read(DAILY).first().total_purchases
        for name in ("marts", "public")
    ]
    assert purchase_counts == [2, 1]


def test_batches_are_deduplicated_into_live_and_upsert_tables(spark, data):
    source = data / "incoming_events.parquet"
    assert (
        run("ingest", source=source, log=data / "log", progress=data / "progress") == 0
    )
    assert run("follow-log", "events", log=data / "log", target=data / "live") == 0
    assert run("upsert", source=source, target=data / "table") == 0
    events = LiveEvents(spark, data / "live").read()
    assert events.select("event_id", "copies").collect() == [("b", 1)]
    assert EventTable(Folder(spark, data / "table")).read().count() == 1


def test_query_command_saves_named_query_result(spark, data):
    assert run("query", "recent_events", data_dir=data, save=data / "out") == 0
    assert spark.read.parquet(str(data / "out")).first().event_id == "a"
    with pytest.raises(SystemExit):
        run("query", "no_such_query", data_dir=data)


def test_rebuilds_date_range_from_sampled_export(spark, data):
    assert (
        run(
            "sample",
            export=data / "export_events.parquet",
            target=data / "s",
            fraction=1,
        )
        == 0
    )
    date_range = {"first_date": "20240315", "last_date": "20240316"}
    assert (
        run("rebuild", export=data / "s", warehouse=data / "marts", **date_range) == 0
    )
    assert (
        Warehouse(spark, data / "marts").read(DAILY).first().last_click_purchases == 1
    )


def test_append_and_load_json_write_to_same_log(spark, data, capsys):
    # Synthetic JSON line, deliberately truncated.
    (data / "load.jsonl").write_text('{"event_id": "c"')
    run_load = partial(run, log=data / "log")
    assert run_load("append", source=data / "incoming_events.parquet") == 0
    assert (
        run_load("load-json", source=data / "load.jsonl", quarantine=data / "refused")
        == 0
    )
    assert "not_an_object" in capsys.readouterr().out
    assert EventLog(spark, data / "log").read().count() == 2
