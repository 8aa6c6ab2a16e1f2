"""Tests for attribution rules, using hand-written user journeys and their expected attribution."""

import pytest
from pyspark.errors import SparkRuntimeException

from clickledger.functions.channels import ChannelRule
from clickledger.functions.instants import DAY, HOUR, MINUTE
from clickledger.models.attribution import attribute_purchases
from clickledger.models.purchases import extract_purchases
from clickledger.models.staging import stage_events, unpack_params
from clickledger.models.touchpoints import extract_touchpoints
from tests.builders import (
    DIRECT,
    EMAIL,
    NOON,
    ORGANIC,
    PAID,
    REFERRAL,
    UNTAGGED,
    event,
    make_df,
    param,
    purchase,
    view,
)

LOOKBACK_BOUNDARY = NOON - 14 * DAY
NO_ATTRIBUTION = ("unattributed", "(unattributed)")
OTHER_ENGINE = ("engine.example", "cpc", None)
TWO_SOURCES = [
    param("source", "one"),
    param("ga_session_id", 1),
    param("source", "two"),
]

# Each case is one user who purchases at NOON. Values hold the user's prior events, followed by
# the expected first-click and last-click (channel, source).
CASES = {
    "a touch exactly 336 hours before counts": (
        [view(LOOKBACK_BOUNDARY, EMAIL)],
        ("other", "letter"),
        ("other", "letter"),
    ),
    "a microsecond more is too old": (
        [view(LOOKBACK_BOUNDARY - 1, PAID)],
        NO_ATTRIBUTION,
        NO_ATTRIBUTION,
    ),
    "the purchase's own instant is too late": (
        [view(NOON, PAID, bundle=-9)],
        NO_ATTRIBUTION,
        NO_ATTRIBUTION,
    ),
    "a run is dated by its start": (
        [
            view(LOOKBACK_BOUNDARY - MINUTE, PAID),
            view(LOOKBACK_BOUNDARY + 5 * DAY, PAID),
        ],
        NO_ATTRIBUTION,
        NO_ATTRIBUTION,
    ),
    "untagged views don't end a run": (
        [
            view(NOON - 3 * HOUR, PAID),
            view(NOON - 2 * HOUR, UNTAGGED),
            view(NOON - 1, OTHER_ENGINE),
        ],
        ("paid_search", "search.example"),
        ("paid_search", "search.example"),
    ),
    "a new session starts a new run": (
        [view(NOON - 2, PAID), view(NOON - 1, OTHER_ENGINE, session=2)],
        ("paid_search", "search.example"),
        ("paid_search", "engine.example"),
    ),
    "a touch needs a numeric session id": (
        [view(NOON - 2, PAID, session=None), view(NOON - 1, PAID, session="7")],
        NO_ATTRIBUTION,
        NO_ATTRIBUTION,
    ),
    "only page views touch": (
        [
            event("Page_View", NOON - 2, traffic=PAID),
            event("scroll", NOON - 1, traffic=PAID),
        ],
        NO_ATTRIBUTION,
        NO_ATTRIBUTION,
    ),
    "empty text is a tag": (
        [view(NOON - 1, ("", None, None))],
        ("other", ""),
        ("other", ""),
    ),
    "case is ignored but kept": (
        [view(NOON - 1, ("(DIRECT)", "(None)", None))],
        ("direct", "(DIRECT)"),
        ("direct", "(DIRECT)"),
    ),
    "spaces are not trimmed": (
        [view(NOON - 1, (None, " cpc", None))],
        ("other", "(unattributed)"),
        ("other", "(unattributed)"),
    ),
    "any other channel beats a later direct visit": (
        [
            view(NOON - 3 * DAY, DIRECT),
            view(NOON - 2 * DAY, EMAIL),
            view(NOON - DAY, DIRECT),
        ],
        ("direct", "(direct)"),
        ("other", "letter"),
    ),
    "direct wins once the others have expired": (
        [view(LOOKBACK_BOUNDARY - 1, PAID), view(NOON - DAY, DIRECT)],
        ("direct", "(direct)"),
        ("direct", "(direct)"),
    ),
    "bundle ids break ties with null first": (
        [
            view(NOON - 1, REFERRAL, session=1, bundle=2),
            view(NOON - 1, ORGANIC, session=2, bundle=-1),
            view(NOON - 1, EMAIL, session=3, bundle=None),
        ],
        ("other", "letter"),
        ("referral", "blog.example"),
    ),
    "the first of two equal keys decides": (
        [view(NOON - 1, UNTAGGED, event_params=TWO_SOURCES)],
        ("other", "one"),
        ("other", "one"),
    ),
}


def run_attribution(spark, rows, **options):
    events = unpack_params(stage_events(make_df(spark, rows)))
    return attribute_purchases(
        extract_purchases(events), extract_touchpoints(events), **options
    )


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        row | {"user_pseudo_id": user}
        for user, (events, *_) in CASES.items()
        for row in [*events, purchase(NOON)]
    ]
    rows += [view(NOON - 1, PAID, user=None), purchase(NOON, user=None)]
    rows += [
        view(NOON - 1, PAID),
        *[purchase(NOON + 50, bundle=None)] * 2,
        purchase(NOON + DAY),
    ]
    return run_attribution(spark, rows).collect()


@pytest.mark.parametrize("case", CASES)
def test_first_and_last_click_attribution(mart, case):
    (row,) = (row for row in mart if row.user_pseudo_id == case)
    first_click = row.first_click_channel, row.first_click_source
    last_click = row.last_click_channel, row.last_click_source
    assert (first_click, last_click) == CASES[case][1:]


def test_purchase_with_null_user_has_no_id_or_attribution(mart):
    (row,) = (row for row in mart if row.user_pseudo_id is None)
    assert (row.purchase_event_id, row.first_click_timestamp) == (None, None)


def test_duplicate_and_later_purchases_are_attributed_to_same_touchpoint(mart):
    rows = [row for row in mart if row.user_pseudo_id == "ann"]
    assert sorted((row.purchase_event_id, row.last_click_channel) for row in rows) == [
        ("ann::2024-03-15 12:00:00.000050::0", "paid_search"),
        ("ann::2024-03-15 12:00:00.000050::0", "paid_search"),
        ("ann::2024-03-16 12:00:00.000000::0", "paid_search"),
    ]


def test_lookback_window_is_configurable(spark):
    rows = [view(NOON - 20 * DAY, PAID), view(NOON - 2 * DAY, EMAIL), purchase(NOON)]
    assert (
        run_attribution(spark, rows, lookback_days=20).first().first_click_channel
        == "paid_search"
    )
    with pytest.raises(ValueError):
        run_attribution(spark, rows, lookback_days=0)


def test_strict_unpacking_rejects_duplicate_keys(spark):
    def unpack_strict(*params):
        rows = [
            view(NOON, UNTAGGED, event_params=list(params)),
            view(NOON, PAID, event_params=None),
        ]
        return unpack_params(make_df(spark, rows), strict=True).collect()

    assert (
        unpack_strict(None, param("source", "a"), param("x", 1), param("x", 2))[
            0
        ].source
        == "a"
    )
    with pytest.raises(SparkRuntimeException, match="repeats the parameter source"):
        unpack_strict(param("source", "a"), param("source", "b"))


def test_channel_rule_requires_match_condition():
    with pytest.raises(ValueError):
        ChannelRule("everything")
