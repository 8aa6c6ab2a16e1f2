"""Test that sketches, samples and confidence intervals match reference results within tolerance."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickledger.dataset import Dataset
from clickledger.learning.queries import model_gap_intervals
from clickledger.plans.queries import user_sample
from clickledger.plans.sampling import write_user_sample
from clickledger.quality.queries import approx_ingest_delay
from clickledger.reports import queries as reports
from clickledger.reports.reach import campaign_reach
from tests.compare import run_reference_sql

USER = "user_pseudo_id"
MICROSECOND = timedelta(microseconds=1)


def known_user_touchpoints(data_dir) -> list[dict]:
    return [
        row
        for row in run_reference_sql("touchpoints", data_dir).to_pylist()
        if row[USER] is not None
    ]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_percentiles(rows, groups: dict, quantiles: tuple[float, ...]) -> None:
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for key, size, *estimates in rows:
        values = sorted(groups[key])
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) / size <= quantile + 0.005
            assert bisect_right(values, estimate) / size >= quantile - 0.005


def test_campaign_reach(spark, any_data):
    sessions = defaultdict(list)
    for row in known_user_touchpoints(any_data):
        sessions[row["source"], row["medium"], row["campaign"]].append(
            (row[USER], row["ga_session_id"])
        )
    rows = reports.approx_campaign_reach(spark, any_data).collect()
    assert {row[:3]: row[3:] for row in rows} == {
        key: (
            len(session_keys),
            approx_count(len({user for user, _ in session_keys})),
            approx_count(len(set(session_keys))),
        )
        for key, session_keys in sessions.items()
    }


def test_campaign_reach_when_cardinality_far_exceeds_sketch_size(spark):
    touchpoints = spark.range(300_000).selectExpr(
        f"string(id DIV 3) AS {USER}",
        "id % 2 AS ga_session_id",
        *(f"'' AS {field}" for field in ("source", "medium", "campaign")),
    )
    assert campaign_reach(touchpoints).first()[3:] == (
        300_000,
        approx_count(100_000),
        approx_count(200_000),
    )


def test_rolling_reach(spark, any_data):
    users = defaultdict(list)
    for row in known_user_touchpoints(any_data):
        users[date.fromisoformat(row["event_date"]), row["channel"]].append(row[USER])
    expected = {}
    for day, channel in users:
        window_users = [
            user
            for offset in range(14)
            for user in users.get((day - timedelta(offset), channel), [])
        ]
        expected[f"{day:%Y%m%d}", channel] = len(window_users), approx_count(
            len(set(window_users))
        )
    rows = reports.approx_rolling_reach(spark, any_data).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_purchase_lag(spark, any_data):
    lags = defaultdict(list)
    for row in run_reference_sql("purchase_attribution", any_data).to_pylist():
        if row["first_click_timestamp"]:
            lag = row["purchase_timestamp"] - row["first_click_timestamp"]
            lags[row["first_click_channel"]].append(lag // MICROSECOND)
    rows = reports.approx_purchase_lag(spark, any_data).collect()
    assert_percentiles(rows, lags, (0.5, 0.9, 0.99))


def test_ingest_delay(spark, any_data):
    timestamps_by_id = defaultdict(list)
    delays = defaultdict(list)
    for row in pq.read_table(any_data / "streamed_events.parquet").to_pylist():
        timestamps_by_id[row["event_id"]].append(
            (row["ingested_at"], row["event_timestamp"])
        )
    for ingested_at, event_time in map(min, timestamps_by_id.values()):
        delays[ingested_at.date()].append((ingested_at - event_time) // MICROSECOND)
    assert_percentiles(
        approx_ingest_delay(spark, any_data).collect(), delays, (0.5, 0.95, 0.99)
    )


def test_user_sample_keeps_all_events_for_ten_percent_of_users(spark, shop_data):
    export = pq.read_table(shop_data / "export_events.parquet").to_pylist()
    event_counts = Counter(row[USER] for row in export if row[USER] is not None)
    purchase_counts = Counter(
        row[USER] for row in export if row["event_name"] == "purchase"
    )
    sample = user_sample(spark, shop_data).collect()
    assert abs(len(sample) - len(event_counts) / 10) <= 1.5 * len(event_counts) ** 0.5
    assert sample == [
        (user, event_counts[user], purchase_counts[user]) for user, *_ in sample
    ]


def test_user_sampling_is_consistent_across_batches(spark, odd_data, tmp_path):
    export = Dataset(spark, odd_data).export
    sample = write_user_sample(export, str(tmp_path / "all"), fraction=0.5)
    page_view_sample = write_user_sample(
        export.where("event_name = 'page_view'"), str(tmp_path / "views"), 0.5
    )
    users = {row[USER] for row in sample.collect()}
    assert sample.schema == export.schema
    assert (
        users
        and None not in users
        and users == {row[USER] for row in page_view_sample.collect()}
    )


def test_gap_intervals_match_multinomial_bootstrap(spark, shop_data):
    mart = run_reference_sql("purchase_attribution", shop_data).to_pandas()
    attributed = mart.dropna(subset="first_click_timestamp")
    purchase_counts = attributed.groupby(USER).size()
    weights = np.random.default_rng(0).multinomial(
        len(purchase_counts), [1 / len(purchase_counts)] * len(purchase_counts), 20_000
    )
    intervals = model_gap_intervals(spark, shop_data).collect()
    assert {row.channel for row in intervals} == set(attributed["first_click_channel"])
    for row in intervals:
        is_first_click, is_last_click = (
            attributed[f"{model}_click_channel"] == row.channel
            for model in ("first", "last")
        )
        gaps = (
            (is_last_click.astype(int) - is_first_click).groupby(attributed[USER]).sum()
        )
        bounds = np.percentile(
            weights @ gaps.to_numpy() / (weights @ purchase_counts.to_numpy()),
            [0.3, 8, 92, 99.7],
        )
        assert row[1:4] == (
            is_first_click.sum(),
            is_last_click.sum(),
            pytest.approx(gaps.sum() / len(attributed)),
        )
        assert (
            bounds[0] <= row.gap_low <= bounds[1]
            and bounds[2] <= row.gap_high <= bounds[3]
        )
