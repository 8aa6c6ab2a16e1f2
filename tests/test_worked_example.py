"""Tests for reports on a small synthetic shop dataset with hand-calculated expected values.

Ann has touchpoints in three channels and a purchase worth 100. Bob arrives through organic search
and has a purchase worth 50, whose event is duplicated. Cat has a purchase with no touchpoints or
revenue, and a visitor with a null user ID has a purchase worth 7.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from clickledger.catalog import discover_queries
from clickledger.dataset import Dataset
from clickledger.functions.instants import DAY, HOUR, MINUTE, SECOND, WEEK
from clickledger.quality.diagnostics import measure_heavy_user_credit
from tests.builders import (
    DIRECT,
    EMAIL,
    NOON,
    PAID,
    REFERRAL,
    campaign_cost,
    event,
    micros_to_datetime,
    live,
    purchase,
    refund,
    view,
    write_dataset,
)

QUERIES = discover_queries()
UNATTRIBUTED = "(unattributed)"
ORGANIC_SEARCH = ("search.example", "organic", UNATTRIBUTED)

EXPORT_EVENTS = [
    view(NOON - 2 * WEEK, PAID, user_first_touch_timestamp=NOON - 2 * WEEK),
    event("add_to_cart", NOON - 2 * WEEK + 1),
    event("view_item", NOON - 2 * WEEK + 2),
    view(NOON - WEEK, DIRECT, session=2, bundle=1),
    view(NOON - WEEK, EMAIL, session=2, bundle=None),
    purchase(NOON, 100.0, "t1", session=3),
    view(
        NOON - HOUR,
        (*ORGANIC_SEARCH[:2], None),
        user="bob",
        user_first_touch_timestamp=NOON - HOUR,
        traffic_source={"source": "search.example", "medium": "organic"},
    ),
    *(
        event(name, NOON, user="bob")
        for name in ("begin_checkout", "add_to_cart", "view_item")
    ),
    *[purchase(NOON + DAY, 50.0, "t2", user="bob")] * 2,
    purchase(NOON + 3 * DAY, None, user="cat", traffic_source={"name": ""}),
    view(NOON - HOUR, PAID, user=None),
    purchase(NOON, 7.0, user=None),
]
LIVE_EVENTS = [
    live("b", NOON, NOON + 5),
    live("a", NOON + 9, NOON + 5),
    live("old", NOON - DAY, NOON, value=1.0),
    live("old", NOON - DAY, NOON + 7, user=None, value=2.0),
    live("b", NOON, NOON + 1),
]
COSTS = [
    *[campaign_cost("20240301", PAID, 25.0)] * 2,
    *(campaign_cost("20240308", EMAIL, amount) for amount in (5.0, -5.0, None)),
]
REFUNDS = [
    refund(1, NOON, "t1", 99.0),
    refund(1, NOON + 1, "t1", 10.0),
    refund(1, NOON + 1, "t1", 30.0),
    refund(2, NOON - DAY, "t1", -5.0),
    refund(3, NOON, "T1", 8.0),
    refund(4, NOON, None, None),
]

EXPECTED_ORDERED_ROWS = {
    "channel_ranking": [
        (1, "organic_search", *ORGANIC_SEARCH, 2, 100, 2, 100),
        (2, "other", *EMAIL, 0, 0, 1, 100),
        (3, "paid_search", *PAID, 1, 100, 0, 0),
    ],
    "top_campaigns": [
        (*ORGANIC_SEARCH, 2, 100, 2, 100),
        (*EMAIL, 0, 0, 1, 100),
        (UNATTRIBUTED, UNATTRIBUTED, UNATTRIBUTED, 2, 7, 2, 7),
        (*PAID, 1, 100, 0, 0),
    ],
    "daily_trend": [
        (date(2024, 3, 15), 2, 107, 1, 100, 1, 100, 1, 1, 7, 1),
        (date(2024, 3, 16), 2, 100, 2, 100, 2, 100, 0, 0, 0, 2),
        (date(2024, 3, 18), 1, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ],
}
EXPECTED_UNORDERED_ROWS = {
    "channel_summary": [row[1:] for row in EXPECTED_ORDERED_ROWS["channel_ranking"]],
    "dashboard_refresh": [(5, 3, 1, 2, 207, 7, 60, 100 / 3, 40)],
    "model_totals": [("First Click", 3, 200), ("Last Click", 3, 200)],
    "first_last_difference": [(5, 1, 2)],
    "session_source_fallback": [(6, 2, 1, 1)],
    "session_touchpoint_counts": [(5, 3, 0)],
    "session_traffic_consistency": [(6, 1, 1, 1, 0)],
    "linear_attribution": [
        ("direct", *DIRECT, 1 / 3, 100 / 3),
        ("organic_search", *ORGANIC_SEARCH, 2, 100),
        ("other", *EMAIL, 1 / 3, 100 / 3),
        ("paid_search", *PAID, 1 / 3, 100 / 3),
    ],
    "time_decay_attribution": [
        ("20240315", "direct", 0.4, 40),
        ("20240315", "other", 0.4, 40),
        ("20240315", "paid_search", 0.2, 20),
        ("20240316", "organic_search", 2, 100),
    ],
    "position_attribution": [
        ("direct", 0.4, 40),
        ("organic_search", 2, 100),
        ("other", 0.2, 20),
        ("paid_search", 0.4, 40),
    ],
    "assisted_conversions": [
        ("direct", 0, 0, 1, 100, None),
        ("organic_search", 2, 100, 0, 0, 0),
        ("other", 1, 100, 0, 0, 0),
        ("paid_search", 0, 0, 1, 100, None),
    ],
    "channel_funnel": [
        ("organic_search", 1, 1, 1, 1, 1, 1),
        ("other", 1, 0, 0, 0, 0, 0),
        ("paid_search", 2, 1, 0, 0, 0, 0),
        ("unattributed", 2, 0, 0, 0, 0, 0),
    ],
    "acquisition_cohorts": [
        (date(2024, 2, 26), "(unknown)", 0, 1, 0, 0, 0),
        (date(2024, 2, 26), "(unknown)", 2, 1, 1, 100, 100),
        (date(2024, 3, 11), "organic", 0, 1, 1, 100, 100),
    ],
    # Organic search converts on its own, so it is pivotal unless added after Ann's three channels.
    "shapley_attribution": [
        ("direct", 1, 1, 1 / 12),
        ("organic_search", 1, 1, 3 / 4),
        ("other", 1, 1, 1 / 12),
        ("paid_search", 1, 1, 1 / 12),
        ("referral", 0, 0, 0),
    ],
    "net_revenue_attribution": [
        ("first_click", "organic_search", 1, 0, 0, 50, 0, 50),
        ("first_click", "paid_search", 1, 1, 2, 100, 25, 75),
        ("first_click", "unattributed", 2, 0, 0, 7, 0, 7),
        ("first_click", "unmatched", 0, 0, 2, 0, 8, -8),
        ("last_click", "organic_search", 1, 0, 0, 50, 0, 50),
        ("last_click", "other", 1, 1, 2, 100, 25, 75),
        ("last_click", "unattributed", 2, 0, 0, 7, 0, 7),
        ("last_click", "unmatched", 0, 0, 2, 0, 8, -8),
    ],
    "redelivery_conflicts": [
        (
            "old",
            2,
            micros_to_datetime(NOON),
            micros_to_datetime(NOON + 7),
            "user_pseudo_id, event_value",
        )
    ],
    "release_promotion": [
        (1, 13, 0, 0, True, 1, False, 5, 207, 2),
        (2, 33, 10, 11, False, 1, True, 5, 207, 2),
        (3, 13, 0, 0, True, 3, False, 6, 210, 3),
    ],
}


def collect_rows(df) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run(spark, name: str, data_dir, **tables) -> list[tuple]:
    return collect_rows(QUERIES[name](spark, write_dataset(data_dir, **tables)))


def approx_rows(rows) -> list[tuple]:
    return [
        tuple(pytest.approx(v) if type(v) in (int, float) else v for v in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        export_events=EXPORT_EVENTS,
        export_late=[purchase(NOON, 3.0, user="dan")],
        streamed_events=LIVE_EVENTS,
        campaign_costs=COSTS,
        refund_events=REFUNDS,
    )


@pytest.fixture(scope="module")
def results(spark, shop):
    def run_query(name):
        return collect_rows(QUERIES[name](spark, shop))

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in EXPECTED_ORDERED_ROWS | EXPECTED_UNORDERED_ROWS
        }


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_ordered_report_matches_expected_rows(results, name):
    assert results[name].result() == approx_rows(EXPECTED_ORDERED_ROWS[name])


@pytest.mark.parametrize("name", EXPECTED_UNORDERED_ROWS)
def test_unordered_report_matches_expected_rows(results, name):
    assert sorted(results[name].result()) == approx_rows(EXPECTED_UNORDERED_ROWS[name])


def test_chronological_last_click_includes_direct_touchpoints(spark, shop):
    rows = collect_rows(QUERIES["chronological_last_click"](spark, shop))
    assert sorted((row[3:] for row in rows), key=str) == [
        (*DIRECT, "direct", micros_to_datetime(NOON - WEEK), "other"),
        *[
            (
                UNATTRIBUTED,
                UNATTRIBUTED,
                UNATTRIBUTED,
                "unattributed",
                None,
                "unattributed",
            )
        ]
        * 2,
        *[
            (
                *ORGANIC_SEARCH,
                "organic_search",
                micros_to_datetime(NOON - HOUR),
                "organic_search",
            )
        ]
        * 2,
    ]


def test_return_on_spend_joins_costs_on_touchpoint_date(spark, shop):
    rows = collect_rows(QUERIES["campaign_return_on_spend"](spark, shop))
    assert len(rows) == 6 * 4
    assert {
        row[0]: row[-1] for row in rows if row[1:5] == ("20240301", *PAID)
    } == pytest.approx(
        {
            **{"first_click": 2, "last_click": 0, "chronological_last_click": 0},
            **{"linear": 2 / 3, "time_decay": 0.4, "position": 0.8},
        }
    )
    assert ("last_click", "20240308", *EMAIL, 1, 100, 0, None) in rows


def test_heavy_users_are_identified_by_share_of_total_events(spark, shop):
    dataset = Dataset(spark, shop)
    assert sorted(
        collect_rows(
            measure_heavy_user_credit(dataset.attribution, dataset.staged, one_in=3)
        )
    ) == [
        ("organic_search", 2, 100, 2, 100, 1),
        ("other", 1, 100, 1, 100, 1),
        ("unattributed", 2, 7, 0, 0, 0),
    ]


def test_recent_events_are_ordered_by_latest_load_then_id(spark, tmp_path):
    tied_events = [live(f"c{i:02}", NOON, NOON + 5) for i in range(30, 0, -1)]
    event_ids = [
        row[0]
        for row in run(
            spark, "recent_events", tmp_path, streamed_events=LIVE_EVENTS + tied_events
        )
    ]
    assert event_ids == ["old", "a", "b", *(f"c{i:02}" for i in range(1, 18))]


def test_daily_trend_keeps_last_14_purchase_dates_and_top_campaigns_keeps_25(
    spark, tmp_path
):
    events = [
        view(NOON + 2 * n * DAY - 1, ("s", "m", f"c{n:02}"), session=n)
        for n in range(30)
    ]
    events += [purchase(NOON + 2 * n * DAY) for n in range(30)]
    daily_trend = run(spark, "daily_trend", tmp_path, export_events=events)
    assert [row[0] for row in daily_trend] == [
        date(2024, 4, 16) + timedelta(2 * n) for n in range(14)
    ]
    top_campaigns = run(spark, "top_campaigns", tmp_path, export_events=events)
    assert [row[2] for row in top_campaigns] == [f"c{n:02}" for n in range(25)]


def test_forecast_extrapolates_linear_trend_with_weekly_seasonality(spark, tmp_path):
    def daily_revenue(day: int) -> float:
        return 50.0 - 2 * day + 9 * (day % 7 == 0)

    events = [purchase(NOON + day * DAY, daily_revenue(day)) for day in range(14)]
    assert sorted(
        run(spark, "revenue_forecast", tmp_path, export_events=events)
    ) == approx_rows(
        ("unattributed", date(2024, 3, 15) + timedelta(day), 14, daily_revenue(day))
        for day in range(14, 28)
    )
    assert run(spark, "revenue_forecast", tmp_path, export_events=events[1:]) == []


def test_last_minute_referrer_displaces_only_the_otherwise_attributed_click(
    spark, tmp_path
):
    # One buyer per source: (prior touchpoints, time from referral to purchase, expected count).
    cases = {
        "after blog and ad": ([(DAY, REFERRAL), (HOUR, PAID)], MINUTE, 1),
        "again": ([(DAY, PAID), (HOUR, ("again", "referral", None))], MINUTE, 0),
        "right after an ad": ([(90 * SECOND, PAID)], MINUTE, 1),
        "after blog and direct": ([(DAY, REFERRAL), (HOUR, DIRECT)], MINUTE, 0),
        "on the limit": ([(HOUR, DIRECT)], 2 * MINUTE, 1),
        "too early": ([(HOUR, PAID)], 2 * MINUTE + 1, 0),
        "alone": ([(2 * WEEK + 1, PAID)], MINUTE, 0),
    }
    events = [purchase(NOON, user=source) for source in cases] + [
        view(NOON - age, traffic, user=source, session=age)
        for source, (prior_touchpoints, referral_age, _) in cases.items()
        for age, traffic in [
            *prior_touchpoints,
            (referral_age, (source, "referral", None)),
        ]
    ]
    rows = run(spark, "last_minute_referrers", tmp_path, export_events=events)
    assert {row[0]: row[3] for row in rows} == {
        name: case[2] for name, case in cases.items()
    }


def test_shard_lateness_uses_shop_time_zone(spark, tmp_path):
    local_midnight = NOON - 7 * HOUR
    events = [
        event("scroll", local_midnight - 1, event_date="20240314"),
        event("scroll", local_midnight, event_date="20240315"),
        purchase(local_midnight - 1, event_date="20240317"),
    ]
    assert sorted(run(spark, "shard_lateness", tmp_path, export_events=events)) == [
        (0, 2, 0, 0),
        (3, 1, 1, 10),
    ]
    daylight_saving_df = QUERIES["shard_lateness"](spark, tmp_path, "America/New_York")
    assert sorted(row.days_late for row in daylight_saving_df.collect()) == [-1, 0, 2]
