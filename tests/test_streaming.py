"""Tests that streams converge to the batch result regardless of ordering, batching or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickledger.dataset import Dataset
from clickledger.functions.instants import HOUR
from clickledger.plans.incremental import IncrementalMarts
from clickledger.storage.buckets import BUCKET_SETTING
from clickledger.storage.warehouse import ATTRIBUTION, DAILY, SUMMARY, Warehouse
from clickledger.streaming.ingest import start_ingest_stream
from clickledger.streaming.marts import follow_export
from clickledger.streaming.revisions import (
    LiveAttribution,
    LiveChannelHours,
    LiveTouchpoints,
)
from clickledger.streaming.summaries import LiveEvents, LiveIngestHealth, LiveSessions
from tests.builders import (
    EMAIL,
    EXPORT_ARROW_SCHEMA,
    INCOMING_ARROW_SCHEMA,
    LOG_ARROW_SCHEMA,
    NOON,
    PAID,
    live,
    purchase,
    write_rows,
)
from tests.compare import assert_same_rows, run_reference_sql

LIVE_TABLES = {
    "stream_attribution": LiveAttribution,
    "stream_touchpoints": LiveTouchpoints,
    "stream_channel_hours": LiveChannelHours,
    "stream_latest_events": LiveEvents,
    "stream_sessions": LiveSessions,
    "stream_ingest_health": LiveIngestHealth,
}


def load_shuffled_rows(data_dir: Path, table_name: str) -> list[dict]:
    rows = pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
    return random.Random(table_name).sample(rows, len(rows))


@contextmanager
def stream_stops_after(target, method_name: str):
    """Inject and expect a stream failure after ``method_name``, before the checkpoint commit."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise OSError("lost the connection")

    with patch.object(target, method_name, call_then_fail):
        with pytest.raises(StreamingQueryException, match="lost the connection"):
            yield


@pytest.fixture(scope="module")
def live_results(spark, odd_data, tmp_path_factory):
    """Build each live table from four uneven micro-batches of shuffled rows, replaying one."""
    rows = load_shuffled_rows(odd_data, "streamed_events")
    batches = rows[:300], rows[300:-30], rows[-30:-8], rows[-8:]

    def build_live_table(table_cls, folder):
        session = spark.newSession()
        session.conf.set(BUCKET_SETTING, "3000")
        table = table_cls(session, folder / "result")
        log_dir = folder / "log"
        write_rows(log_dir / "load-0" / "part.parquet", batches[0], LOG_ARROW_SCHEMA)
        table.follow(log_dir).awaitTermination()

        write_rows(log_dir / "load-1" / "part.parquet", batches[1], LOG_ARROW_SCHEMA)
        with stream_stops_after(table, "apply"):
            table.follow(log_dir).awaitTermination()

        write_rows(log_dir / "load-2" / "part.parquet", batches[2], LOG_ARROW_SCHEMA)
        write_rows(log_dir / "load-3" / "part.parquet", batches[3], LOG_ARROW_SCHEMA)
        write_rows(
            log_dir / "_draft-unfinished" / "part.parquet", batches[0], LOG_ARROW_SCHEMA
        )
        table.follow(log_dir, batch_bytes=1).awaitTermination()
        return table

    with ThreadPoolExecutor(len(LIVE_TABLES)) as pool:
        yield {
            name: pool.submit(
                build_live_table, table_cls, tmp_path_factory.mktemp(name)
            )
            for name, table_cls in LIVE_TABLES.items()
        }


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_matches_reference_sql(live_results, odd_data, name):
    live_table = live_results[name].result()
    assert live_table.table.latest_version() == 3
    assert_same_rows(live_table.read(), run_reference_sql(name, odd_data))


def test_redelivery_fully_retracts_previous_event_from_aggregates(spark, tmp_path):
    first_batch = [
        live("huge", NOON, NOON, "purchase", value=1e300),
        live("small", NOON, NOON, "purchase", value=0.01),
        live("alone", NOON - HOUR, NOON),
    ]
    second_batch = [
        live("huge", NOON, NOON + 1, "purchase", value=2.0),
        live("alone", NOON, NOON + 1),
    ]
    channel_hours = LiveChannelHours(spark, tmp_path / "result")
    for batch_id, rows in enumerate([first_batch, second_batch]):
        write_rows(tmp_path / "log" / f"{batch_id}.parquet", rows, LOG_ARROW_SCHEMA)
        channel_hours.follow(tmp_path / "log").awaitTermination()
    assert channel_hours.read().drop("hour_start").collect() == [
        ("untagged", 3, 2, 2.01)
    ]


def test_late_view_reattributes_purchase_and_redelivery_reverts_it(spark, tmp_path):
    earlier_ts = NOON - HOUR
    batches = [
        (
            [
                live("ad", NOON - 1, NOON, traffic=PAID),
                live("sale", NOON, NOON, "purchase"),
            ],
            "brand",
        ),
        (
            [
                live(
                    "late",
                    earlier_ts,
                    NOON + 1,
                    traffic=("engine.example", "cpc", "spring"),
                )
            ],
            "spring",
        ),
        ([live("noise", earlier_ts, NOON + 2, "scroll")], "spring"),
        ([live("late", earlier_ts, NOON + 3, user="bob", traffic=PAID)], "brand"),
    ]
    attribution = LiveAttribution(spark, tmp_path / "result")
    for batch_id, (rows, expected_campaign) in enumerate(batches):
        write_rows(tmp_path / "log" / f"{batch_id}.parquet", rows, LOG_ARROW_SCHEMA)
        attribution.follow(tmp_path / "log").awaitTermination()
        assert [row.last_click_campaign for row in attribution.read().collect()] == [
            expected_campaign
        ]


def test_small_batch_reads_only_a_fraction_of_stored_state(
    spark, tmp_path, files_offered
):
    session = spark.newSession()
    session.conf.set(BUCKET_SETTING, "4000")
    users = [f"user {i}" for i in range(8000)]
    batches = [
        [live(f"ad {user}", NOON - 9, NOON, user=user, traffic=PAID) for user in users]
        + [live(f"sale {user}", NOON, NOON, "purchase", user=user) for user in users],
        [live("noise", NOON, NOON + 1, "scroll")],
        [live("letter", NOON - 1, NOON + 2, user="user 7", traffic=EMAIL)],
    ]
    attribution = LiveAttribution(session, tmp_path / "result")
    for batch_id, rows in enumerate(batches):
        files_offered.clear()
        write_rows(tmp_path / "log" / f"{batch_id}.parquet", rows, LOG_ARROW_SCHEMA)
        attribution.follow(tmp_path / "log").awaitTermination()
    sizes = {
        file: file.stat().st_size for file in (tmp_path / "result").rglob("*.parquet")
    }
    assert (
        0 < sum(sizes.get(file, 0) for file in files_offered) < sum(sizes.values()) / 10
    )
    assert dict(attribution.read().groupBy("last_click_channel").count().collect()) == {
        "paid_search": 7999,
        "other": 1,
    }


def test_ingest_recovers_from_failure_and_skips_duplicate_batches(
    spark, odd_data, tmp_path
):
    incoming_rows = load_shuffled_rows(odd_data, "incoming_events")
    batch_timestamps = sorted({row["batch_at"] for row in incoming_rows})
    batches = [
        [row for row in incoming_rows if row["batch_at"] == ts]
        for ts in batch_timestamps
    ]
    log = Dataset(spark, odd_data).copy_log()
    source_dir = tmp_path / "in"
    checkpoint_dir = tmp_path / "progress"

    write_rows(source_dir / "0.parquet", batches[0], INCOMING_ARROW_SCHEMA)
    start_ingest_stream(source_dir, log, checkpoint_dir).awaitTermination()
    write_rows(source_dir / "2.parquet", batches[2], INCOMING_ARROW_SCHEMA)
    write_rows(source_dir / "1.parquet", batches[1], INCOMING_ARROW_SCHEMA)
    with stream_stops_after(log, "append_batch"):
        start_ingest_stream(source_dir, log, checkpoint_dir).awaitTermination()
    write_rows(source_dir / "resent.parquet", batches[0], INCOMING_ARROW_SCHEMA)
    start_ingest_stream(source_dir, log, checkpoint_dir).awaitTermination()

    assert_same_rows(log.read(), run_reference_sql("stream_ingest", odd_data))
    loads = log.history().collect()
    assert sorted(load.inserted + load.skipped for load in loads) == sorted(
        map(len, [*batches, batches[1], batches[0]])
    )
    appended_count = log.read().count() - Dataset(spark, odd_data).log.count()
    assert sum(load.inserted for load in loads) == appended_count
    assert all((load.write_ms > 0) == (load.inserted > 0) for load in loads)


def test_streaming_marts_handle_out_of_order_export_files(spark, odd_data, tmp_path):
    export_rows = load_shuffled_rows(odd_data, "export_events")
    source_dir = tmp_path / "export"
    marts = IncrementalMarts(Warehouse(spark, tmp_path / "warehouse"))

    write_rows(
        source_dir / "a.parquet",
        export_rows[:500] + load_shuffled_rows(odd_data, "export_late"),
        EXPORT_ARROW_SCHEMA,
    )
    with stream_stops_after(marts, "merge"):
        follow_export(source_dir, marts).awaitTermination()
    write_rows(source_dir / "b.parquet", export_rows[500:-12], EXPORT_ARROW_SCHEMA)
    write_rows(source_dir / "c.parquet", export_rows[-12:], EXPORT_ARROW_SCHEMA)
    follow_export(source_dir, marts, batch_bytes=1).awaitTermination()

    attribution_df, daily_df, summary_df = map(
        marts.warehouse.read, (ATTRIBUTION, DAILY, SUMMARY)
    )
    assert_same_rows(
        attribution_df, run_reference_sql("incremental_attribution_merge", odd_data)
    )
    assert_same_rows(daily_df, run_reference_sql("stream_export_marts", odd_data))
    aggregations = {"last_click_purchases": "sum"}
    assert summary_df.agg(aggregations).first() == daily_df.agg(aggregations).first()


def test_export_stream_reads_event_date_from_partition_path(spark, tmp_path):
    marts = IncrementalMarts(Warehouse(spark, tmp_path / "warehouse"))
    with pytest.raises(FileNotFoundError):
        follow_export(tmp_path / "export", marts)
    shard_path = tmp_path / "export" / "event_date=20240314" / "part.parquet"
    write_rows(shard_path, [purchase(NOON)], EXPORT_ARROW_SCHEMA.remove(0))
    follow_export(tmp_path / "export", marts).awaitTermination()
    assert marts.warehouse.read(DAILY).first()[:2] == ("20240314", 1)
