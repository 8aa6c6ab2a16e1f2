"""Test data quality checks and monitors on inputs designed to trigger them."""

import random

import pytest

from clickledger.functions.instants import DAY, MINUTE
from clickledger.models.staging import stage_events, unpack_params
from clickledger.models.touchpoints import extract_touchpoints
from clickledger.quality import checks, monitors
from clickledger.quality.queries import tagging_break_detection
from clickledger.quality.tagging import detect_tagging_breaks
from clickledger.sources.literal import create_local_df
from tests.builders import (
    DIRECT,
    EMAIL,
    LOG_ARROW_SCHEMA,
    NOON,
    ORGANIC,
    PAID,
    REFERRAL,
    make_df,
    live,
    param,
    view,
)
from tests.compare import run_reference_sql


def test_remaining_checks_run_when_a_column_is_missing(spark):
    values = ["a", "a", "a", "A", "", "", None, None, "social"]
    df = create_local_df(spark, enumerate(values), "id INT, kind STRING")
    accepted_values_check = checks.Check("kind", checks.ACCEPTED_VALUES, ("a", "b"))
    suite = {
        "m": [
            *checks.not_null("gone"),
            *checks.primary_key("id"),
            *checks.primary_key("kind"),
            accepted_values_check,
        ]
    }
    report = checks.run_checks({"m": df}, suite)
    assert report.drop("model").collect() == [
        ("gone", "not_null", None, False),
        ("id", "not_null", 0, True),
        ("id", "unique", 0, True),
        ("kind", "not_null", 2, False),
        ("kind", "unique", 2, False),
        ("kind", "accepted_values", 3, False),
    ]
    assert not checks.all_passed(report)


def test_standard_suite_has_33_checks():
    assert sum(map(len, checks.STANDARD_SUITE.values())) == 33


def test_spike_requires_rise_over_ten_points_from_previous_calendar_day(spark):
    rows = [
        ("20240228", 10, 7),
        ("20240229", 10, 8),
        ("20240301", 100, 91),
        ("20240303", 1, 1),
    ]
    daily_df = create_local_df(
        spark,
        rows,
        "purchase_date STRING, total_purchases LONG, unattributed_purchases LONG",
    )
    report = monitors.monitor_unattributed_share(daily_df).orderBy("purchase_date")
    assert report.select("previous_share", "spike").collect() == [
        (None, False),
        (0.7, False),
        (0.8, True),
        (None, False),
    ]


@pytest.mark.parametrize("last_click, balanced", [(90.004, True), (90.01, False)])
def test_revenue_reconciliation_flags_one_cent_mismatch(spark, last_click, balanced):
    mart = spark.sql(
        "SELECT 100D AS purchase_revenue, 100D AS total_revenue, 10D AS unattributed_revenue, "
        f"90D AS first_click_revenue, {last_click}D AS last_click_revenue"
    )
    assert monitors.reconcile_revenue(mart, mart, mart).first().balanced is balanced


def test_stall_requires_gap_over_30_minutes(spark):
    delays = [0, 30 * MINUTE, 60 * MINUTE + 1, 60 * MINUTE + 1, 61 * MINUTE]
    log = make_df(
        spark, [live("e", NOON, NOON + delay) for delay in delays], LOG_ARROW_SCHEMA
    )
    assert monitors.find_stalls(log).select(
        "gap_seconds", "backlog_rows"
    ).collect() == [(1800.000001, 2)]


def test_distinguishes_tagging_breaks_from_traffic_shifts(spark):
    rng = random.Random(4)
    baseline_mix = [PAID] * 3 + [ORGANIC] * 3 + [DIRECT] * 2 + [REFERRAL, EMAIL]
    anomalous_days = {
        9: (baseline_mix + [EMAIL] * 8, "traffic_shift"),
        11: (baseline_mix + [REFERRAL] * 6, "traffic_shift"),
        13: (
            [
                (source, medium.replace("cpc", "ppc"), name)
                for source, medium, name in baseline_mix
            ],
            "tagging_break",
        ),
        15: (
            [(source, medium, None) for source, medium, _ in baseline_mix],
            "tagging_break",
        ),
    }
    days = [
        anomalous_days.get(day, (baseline_mix, "learning" if day < 7 else "normal"))
        for day in range(17)
    ]
    rows = [
        view(NOON + day * DAY, rng.choice(mix), user=f"u{visit}", session=day)
        for day, (mix, _) in enumerate(days)
        for visit in range(30 * len(mix))
    ]
    staged = stage_events(make_df(spark, rows))
    verdicts = detect_tagging_breaks(staged, extract_touchpoints(unpack_params(staged)))
    verdicts = verdicts.orderBy("event_date").collect()
    assert [row.verdict for row in verdicts] == [verdict for _, verdict in days]
    assert verdicts[15].signal == "text parameter campaign"


def test_dropped_key_and_renamed_rare_key_stay_flagged_unless_retired(spark):
    def get_verdicts(transform, **options) -> list[str]:
        rows = [
            transform(
                view(NOON + day * DAY, PAID, user=str(visit), session=day),
                day >= 10,
                visit,
            )
            for day in range(30)
            for visit in range(60)
        ]
        staged = stage_events(make_df(spark, rows))
        touchpoints = extract_touchpoints(unpack_params(staged))
        report = detect_tagging_breaks(staged, touchpoints, **options)
        return [row.verdict for row in report.orderBy("event_date").collect()][7:]

    def drop_campaign(row, is_broken, visit):
        remaining_params = [
            entry for entry in row["event_params"] if entry["key"] != "campaign"
        ]
        return row | {"event_params": remaining_params} if is_broken else row

    def rename_coupon(row, is_broken, visit):
        coupon = [param("couponCode" if is_broken else "coupon", "x")] * (visit == 0)
        return row | {"event_params": row["event_params"] + coupon}

    expected = ["normal"] * 3 + ["tagging_break"] * 20
    assert get_verdicts(drop_campaign) == get_verdicts(rename_coupon) == expected
    assert get_verdicts(rename_coupon, retired_keys=["coupon"]) == ["normal"] * 23


def test_detects_renamed_key_and_session_id_type_change(spark, shop_data):
    verdicts = tagging_break_detection(spark, shop_data).collect()
    type_break, *rename_breaks = sorted(
        row for row in verdicts if row.verdict == "tagging_break"
    )
    assert type_break.signal == "integer parameter ga_session_id"
    assert [(row.event_date, row.signal) for row in rename_breaks] == [
        (f"202403{day}", "text parameter search_term") for day in range(17, 32)
    ]
    assert sum(row.verdict == "normal" for row in verdicts) >= 45 - len(rename_breaks)

    staged = run_reference_sql("staged_events", shop_data).to_pandas()
    coverage = staged["ga_session_id"].notna().groupby(staged["event_date"]).mean()
    baseline = coverage.rolling(14).median().shift()
    assert type_break.event_date == coverage.idxmin()
    assert type_break.observed_share == pytest.approx(coverage.min(), abs=0.01)
    assert type_break.expected_share == pytest.approx(
        baseline[type_break.event_date], abs=0.01
    )


def test_tagging_detection_covers_every_date_in_edge_case_data(spark, odd_data):
    verdicts = dict(
        row[:2] for row in tagging_break_detection(spark, odd_data).collect()
    )
    dates = sorted(
        set(run_reference_sql("staged_events", odd_data)["event_date"].to_pylist())
    )
    assert sorted(verdicts) == dates
    assert [date for date in dates if verdicts[date] == "learning"] == dates[:7]
