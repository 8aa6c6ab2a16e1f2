"""First-click and last-click attribution for every purchase.

A purchase's *journey* is its user's touchpoints, from any session, that occur strictly before it
and within the lookback window. A touchpoint can belong to the journeys of many purchases.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import (
    DIRECT,
    MISSING_TRAFFIC,
    TRAFFIC_COLUMNS,
    UNATTRIBUTED,
)
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import DAY
from clickledger.models.purchases import extract_purchases
from clickledger.models.touchpoints import (
    TOUCH_ORDER,
    extract_touchpoints,
    has_no_hourly_skew,
)
from clickledger.operators.lookup import Lookup
from clickledger.operators.trailing import Measure, with_trailing_aggregates

LOOKBACK_DAYS = 14
CLICK_MODELS = ("first_click", "last_click")
TOUCH_FIELDS = (*TRAFFIC_COLUMNS, "channel")

# An attributed click may have no source, so only the timestamp shows whether a click exists.
IS_ATTRIBUTED = "first_click_timestamp IS NOT NULL"

EVENT_MICROS = "unix_micros(event_timestamp)"


def lookback_micros(days: int) -> int:
    """Return the lookback window in microseconds, assuming 24-hour days."""
    if days <= 0:
        raise ValueError(f"the lookback must be at least one day, not {days}")
    return days * DAY


def aggregate_journeys(
    purchases: DataFrame,
    touchpoints: DataFrame,
    measures: Mapping[str, Measure],
    lookback_days: int = LOOKBACK_DAYS,
    owner: str = USER_KEY,
) -> DataFrame:
    """Aggregate each purchase's journey into one column per measure; ``owner`` is the join key."""
    window_micros = lookback_micros(lookback_days)
    return with_trailing_aggregates(
        purchases, touchpoints, measures, [owner], EVENT_MICROS, window_micros
    )


def touch_struct(
    order: Sequence[str] = TOUCH_ORDER, fields: Sequence[str] = TOUCH_FIELDS
) -> str:
    """Build a SQL struct that sorts touchpoints by ``order`` and includes their ``fields``."""
    return f"struct({', '.join(dict.fromkeys([*order, *fields]))})"


def click_measures(
    order: Sequence[str] = TOUCH_ORDER, fields: Sequence[str] = TOUCH_FIELDS
) -> dict[str, Measure]:
    """Return the first-click and last-click measures; last click prefers non-direct touchpoints."""
    is_non_direct = f"channel != '{DIRECT}' AS preferred"
    return {
        "first_click": Measure("min", touch_struct(order, fields)),
        "last_click": Measure("max", touch_struct([is_non_direct, *order], fields)),
    }


def touch_columns(struct_col: str, prefix: str) -> list[str]:
    """Build SQL expressions that flatten a touchpoint struct, with placeholders for nulls."""
    return [
        *(
            f"coalesce({struct_col}.{name}, '{MISSING_TRAFFIC}') AS {prefix}{name}"
            for name in TRAFFIC_COLUMNS
        ),
        f"coalesce({struct_col}.channel, '{UNATTRIBUTED}') AS {prefix}channel",
        f"{struct_col}.event_timestamp AS {prefix}timestamp",
    ]


def flatten_clicks(journeys: DataFrame) -> DataFrame:
    """Replace the two click structs with the ``first_click_*`` and ``last_click_*`` columns."""
    columns = [
        column for model in CLICK_MODELS for column in touch_columns(model, f"{model}_")
    ]
    return journeys.selectExpr("*", *columns).drop(*CLICK_MODELS)


def attribute_clicks(
    purchases: DataFrame,
    touchpoints: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    order: Sequence[str] = TOUCH_ORDER,
    owner: str = USER_KEY,
) -> DataFrame:
    """Add each purchase's first click and last non-direct click, falling back to last direct."""
    measures = click_measures(order)
    return flatten_clicks(
        aggregate_journeys(purchases, touchpoints, measures, lookback_days, owner)
    )


def attribute_events(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the attribution mart from unpacked events.

    Most visitors never buy, so their views are filtered out before touchpoints are extracted.
    Adaptive query execution handles skewed user keys in that join.
    """
    purchases = extract_purchases(events)
    buyer_events = events.join(
        purchases.select(USER_KEY).distinct().hint("rebalance"), USER_KEY, "left_semi"
    )
    touchpoints = extract_touchpoints(buyer_events, hourly=has_no_hourly_skew(events))
    return attribute_purchases(purchases, touchpoints, lookback_days)


def attribute_stored_events(
    events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the attribution mart from events that are cheap to rescan.

    Avoids a shuffle to find buyers by looking them up by hash, which is smaller than a user id. A
    hash collision only produces extra touchpoints that match no purchase.
    """
    purchases = extract_purchases(events)
    user_hash = F.xxhash64(USER_KEY).alias("_buyer")
    buyers = Lookup(
        purchases.filter(F.isnotnull(USER_KEY)).select(user_hash).distinct(), ["_buyer"]
    )
    buyer_events = buyers.matching(events.select("*", user_hash))
    touchpoints = extract_touchpoints(buyer_events, hourly=has_no_hourly_skew(events))
    return attribute_purchases(purchases, touchpoints, lookback_days)


def attribute_purchases(
    purchases: DataFrame, touchpoints: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the attribution mart: one row per purchase, duplicates included, with both clicks."""
    attributed = attribute_clicks(purchases, touchpoints, lookback_days)
    return attributed.selectExpr(
        "purchase_event_id",
        "event_date AS purchase_date",
        "event_timestamp AS purchase_timestamp",
        USER_KEY,
        "ga_session_id AS purchase_session_id",
        "transaction_id",
        "purchase_revenue",
        "total_item_quantity",
        *(column for column in attributed.columns if column.startswith(CLICK_MODELS)),
    )
