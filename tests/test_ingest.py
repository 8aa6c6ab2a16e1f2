"""Tests for live event ingestion: replays, interrupted writes, concurrency and malformed JSON."""

import json
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from clickledger.ingest.append import append_new_events, load_batches
from clickledger.ingest.json_load import load_json_files
from clickledger.ingest.upsert import EventTable
from clickledger.sources.event_log import EventLog
from clickledger.sources.json_lines import parse_lines
from clickledger.sources.literal import create_local_df
from clickledger.storage.buckets import BUCKET_SETTING
from clickledger.storage.files import Folder
from tests.builders import INCOMING_ARROW_SCHEMA, LOG_ARROW_SCHEMA, NOON, make_df, live


def make_batch(batch_number: int, *event_ids: str, **fields) -> list[dict]:
    return [
        live(event_id, NOON, NOON + batch_number, **fields) for event_id in event_ids
    ]


def read_stored_events(log) -> list[tuple]:
    return sorted(
        log.read().select("event_id", F.unix_micros("ingested_at") - NOON).collect()
    )


BATCHES = (
    make_batch(1, "a", "b", "b", "c")
    + make_batch(2, "c", "d", "A")
    + make_batch(3, "a", "d", value=5.0)
)
EXPECTED_LOADED = [("A", 2), ("a", 1), ("b", 1), ("b", 1), ("c", 1), ("d", 2)]


def read_load_history(log, run_id: str = "*") -> list[tuple]:
    return [row[1:] for row in sorted(log.history(run_id).collect())]


def test_load_keeps_first_batch_per_event_id_and_is_idempotent(spark, tmp_path):
    log = EventLog(spark, tmp_path / "log")
    initial_history = read_load_history(
        log, load_batches(make_df(spark, BATCHES, INCOMING_ARROW_SCHEMA), log)
    )
    assert [
        (inserted, skipped, write_ms > 0)
        for inserted, skipped, write_ms in initial_history
    ] == [
        (4, 0, True),
        (2, 1, True),
        (0, 2, False),
    ]
    load_dirs = log.loads()
    replay_history = read_load_history(
        log, load_batches(make_df(spark, BATCHES, INCOMING_ARROW_SCHEMA), log)
    )
    assert replay_history == [(0, 4, 0), (0, 3, 0), (0, 2, 0)]
    assert len(load_dirs) == 2 and log.loads() == load_dirs
    assert sorted(read_load_history(log)) == sorted(initial_history + replay_history)
    assert read_stored_events(log) == EXPECTED_LOADED


@pytest.mark.parametrize("step", ["write_json", "publish"])
def test_load_history_matches_stored_rows_after_failure(spark, tmp_path, step):
    log = EventLog(spark, tmp_path / "log")
    original_method = getattr(Folder, step)

    def call_then_fail(folder, argument):
        result = original_method(folder, argument)
        if str(tmp_path) in folder.path:
            raise OSError("lost the connection")
        return result

    with patch.object(Folder, step, call_then_fail), pytest.raises(OSError):
        load_batches(make_df(spark, BATCHES, INCOMING_ARROW_SCHEMA), log)
    assert (
        sum(inserted for inserted, _, _ in read_load_history(log))
        == len(read_stored_events(log))
        < len(EXPECTED_LOADED)
    )
    load_batches(make_df(spark, BATCHES, INCOMING_ARROW_SCHEMA), log)
    assert read_stored_events(log) == EXPECTED_LOADED
    assert sum(inserted for inserted, _, _ in read_load_history(log)) == len(
        EXPECTED_LOADED
    )


def test_backlog_batches_are_written_and_timed_separately(spark, tmp_path):
    log = EventLog(spark, tmp_path / "log")
    backlog = make_df(
        spark,
        [row for n in range(40) for row in make_batch(n, str(n), "0")],
        INCOMING_ARROW_SCHEMA,
    )
    load_batches(backlog, log)
    assert (
        len(log.loads())
        == len({write_ms for _, _, write_ms in read_load_history(log)})
        == 40
    )
    assert read_load_history(log, load_batches(backlog, log)) == [(0, 2, 0)] * 40


def test_small_batch_scans_small_fraction_of_stored_data(
    spark, tmp_path, files_offered
):
    session = spark.newSession()
    session.conf.set(BUCKET_SETTING, "4000")
    log = EventLog(session, tmp_path / "log")
    table = EventTable(Folder(session, tmp_path / "table"))
    existing_events = make_df(
        session, make_batch(0, *(f"e{n}" for n in range(20_000))), LOG_ARROW_SCHEMA
    )
    log.append(existing_events)
    table.merge(existing_events)
    load_batches(make_df(session, make_batch(1, "first"), INCOMING_ARROW_SCHEMA), log)

    files_offered.clear()
    small_batch = make_df(
        session, make_batch(2, "e7", "first", "new"), INCOMING_ARROW_SCHEMA
    )
    assert [
        load[:2] for load in read_load_history(log, load_batches(small_batch, log))
    ] == [(1, 2)]
    table.merge_batches(small_batch)
    for directory in (tmp_path / "log", tmp_path / "table"):
        sizes = {file: file.stat().st_size for file in directory.rglob("*.parquet")}
        assert (
            0
            < sum(sizes.get(file, 0) for file in files_offered)
            < sum(sizes.values()) / 8
        )
    assert [row for row in read_stored_events(table) if row[1]] == [
        ("e7", 2),
        ("first", 2),
        ("new", 2),
    ]
    assert table.read().count() == 20_002


def test_append_loads_backlog_as_single_batch_with_one_ingestion_timestamp(
    spark, tmp_path
):
    log = EventLog(spark, tmp_path / "log")
    events = make_df(spark, BATCHES, INCOMING_ARROW_SCHEMA).drop("batch_at")
    assert append_new_events(events, log)[1:3] == (9, 0)
    assert append_new_events(events, log)[1:] == (0, 9, 0)
    assert append_new_events(events.limit(0), log) is None
    assert len({ingested_at for _, ingested_at in read_stored_events(log)}) == 1


def test_concurrent_merges_store_each_event_id_once(spark, tmp_path):
    def merge(rows):
        EventTable(Folder(spark, tmp_path)).merge(
            make_df(spark, rows, LOG_ARROW_SCHEMA)
        )

    batches = [make_batch(n, "shared", "shared", f"own{n}") for n in (3, 1, 2, 3)]
    with ThreadPoolExecutor(len(batches)) as pool:
        list(pool.map(merge, batches))
    table = EventTable(Folder(spark, tmp_path))
    assert read_stored_events(table) == [
        ("own1", 1),
        ("own2", 2),
        ("own3", 3),
        ("shared", 3),
    ]
    assert table.latest_version() == len(batches) - 1


class FailingFolder(Folder):
    """A Folder that raises after writing staged data but before publishing it."""

    def __truediv__(self, name):
        return FailingFolder(self.spark, f"{self.path}/{name}")

    def publish(self, write_fn):
        def write_then_fail(path):
            write_fn(path)
            raise OSError("lost the connection")

        return super().publish(write_then_fail)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = EventTable(Folder(spark, tmp_path))
    table.merge(make_df(spark, make_batch(1, "a"), LOG_ARROW_SCHEMA))
    with pytest.raises(OSError, match="lost the connection"):
        EventTable(FailingFolder(spark, tmp_path)).merge(
            make_df(spark, make_batch(2, "a", "b"), LOG_ARROW_SCHEMA)
        )
    assert read_stored_events(table) == [("a", 1)]


def make_json_line(**overrides) -> str:
    fields = {
        "event_id": "e",
        "event_timestamp": "2024-03-15T12:00:00Z",
        "ingested_at": "2024-03-15T12:00:01Z",
    }
    return json.dumps(fields | overrides)


# Synthetic lines, most deliberately malformed, mapped to their rejection reason (None if valid).
LINES = {
    make_json_line(): None,
    f" \t{make_json_line(extra={'event_id': 1}, source=None, event_value=3)} ": None,
    make_json_line(ga_session_id=-(2**63), event_value=-1.5e300, event_id=""): None,
    make_json_line(event_timestamp="2024-02-29T23:59:59.9-05:30"): None,
    None: "blank",
    " \t": "blank",
    "503": "not_an_object",
    f"[{make_json_line()}]": "not_an_object",
    make_json_line()[:-1]: "not_an_object",
    make_json_line() + make_json_line(): "not_an_object",
    f"{make_json_line()},{make_json_line()}": "not_an_object",
    f'{make_json_line()},"x"]': "not_an_object",
    make_json_line().replace('"', "'"): "not_an_object",
    make_json_line(event_value=float("nan")): "not_an_object",
    "{}": "missing_field",
    make_json_line(ingested_at=None, event_value="x"): "missing_field",
    make_json_line().replace("event_id", "Event_Id"): "missing_field",
    make_json_line(event_id=7): "bad_value",
    make_json_line(medium=["cpc"]): "bad_value",
    make_json_line(ga_session_id="7"): "bad_value",
    make_json_line(ga_session_id=7.5): "bad_value",
    make_json_line(ga_session_id=2**63): "bad_value",
    make_json_line(event_value=True): "bad_value",
    make_json_line(event_value=1e300).replace("+300", "999"): "bad_value",
    make_json_line(event_timestamp=1710504000): "bad_value",
    make_json_line(event_timestamp="2023-02-29T12:00:00Z"): "bad_value",
    make_json_line(event_timestamp="2024-03-15T24:00:00Z"): "bad_value",
    make_json_line(event_timestamp="2024-03-15 12:00:00Z"): "bad_value",
    make_json_line(event_timestamp="2024-03-15T12:00:00"): "bad_value",
    make_json_line(event_timestamp="2024-03-15T12:00:00.1234567Z"): "bad_value",
    make_json_line(ingested_at="2024-03-15T12:00:00Z\n"): "bad_value",
}


def test_parse_lines_reports_first_applicable_rejection_reason(spark):
    lines = create_local_df(
        spark, ((text,) for text in LINES), "payload STRING"
    ).repartition(2)
    assert dict(parse_lines(lines).select("payload", "reason").collect()) == LINES


def test_json_load_preserves_values_and_quarantines_invalid_lines(spark, tmp_path):
    valid_line = make_json_line(
        event_timestamp="2024-03-15T17:30:00.000001+05:30",
        campaign='café "x"',
        event_value=0.1,
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "load.jsonl").write_text(f"{valid_line}\n{valid_line}\n503\n")
    log = EventLog(spark, tmp_path / "log")
    quarantined = load_json_files(str(tmp_path / "in"), log, tmp_path / "quarantine")
    assert quarantined.collect() == [("load.jsonl", "not_an_object", "503")]
    loaded = log.read().select(
        F.unix_micros("event_timestamp"), "campaign", "event_value", "source"
    )
    assert loaded.collect() == [(NOON + 1, 'café "x"', 0.1, None)] * 2
