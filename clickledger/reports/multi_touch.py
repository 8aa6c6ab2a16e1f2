"""Rule-based multi-touch attribution models that split purchase credit across touchpoints.

The models use a few aggregates per purchase instead of enumerating each journey, so a user with a
million purchases and a million touchpoints needs two million rows rather than their cross product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import (
    CHANNELS,
    TRAFFIC_COLUMNS,
    fill_missing_traffic,
)
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import DAY
from clickledger.functions.totals import purchase_totals, total
from clickledger.models.attribution import (
    EVENT_MICROS,
    LOOKBACK_DAYS,
    click_measures,
    lookback_micros,
    aggregate_journeys,
    touch_struct,
)
from clickledger.operators.trailing import Measure, with_trailing_aggregates
from clickledger.storage.scratch import materialize

HALF_LIFE_DAYS = 7
END_SHARE = 0.4

# Beyond this many half-lives in one lookback window, the weights would overflow a double.
_MAX_HALF_LIVES = 900


def linear_credit(
    purchases: DataFrame, touchpoints: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute credit per campaign, splitting each purchase equally among its touchpoints.

    A backward pass counts the touchpoints of each purchase. A forward pass then sums each
    touchpoint's shares of the purchases it contributed to.
    """
    touches = materialize(
        touchpoints.select(USER_KEY, "event_timestamp", "channel", *TRAFFIC_COLUMNS)
    )
    grouped_purchases = purchases.groupBy(USER_KEY, "event_timestamp").agg(
        *purchase_totals()
    )
    journeys = aggregate_journeys(
        grouped_purchases, touches, {"length": Measure("sum", "1")}, lookback_days
    )
    attributed = journeys.filter("length > 0")
    credit_measures = {
        "credited_purchases": Measure("sum", "purchases / length"),
        "credited_revenue": Measure("sum", "revenue / length"),
    }
    window_micros = lookback_micros(lookback_days)
    return (
        with_trailing_aggregates(
            touches,
            attributed,
            credit_measures,
            [USER_KEY],
            f"-{EVENT_MICROS}",
            window_micros,
        )
        .filter("credited_purchases > 0")
        .groupBy(
            "channel",
            *(fill_missing_traffic(field).alias(field) for field in TRAFFIC_COLUMNS),
        )
        .agg(*(F.sum(name).alias(name) for name in credit_measures))
    )


def time_decay_credit(
    purchases: DataFrame,
    touchpoints: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute credit per date and channel, weighting touchpoints by exponential time decay."""
    if half_life_days * _MAX_HALF_LIVES < lookback_days:
        raise ValueError(
            f"a half-life of {half_life_days} days is too short for this lookback"
        )
    weights = _channel_weights(half_life=int(half_life_days * DAY))
    journeys = aggregate_journeys(purchases, touchpoints, weights, lookback_days)
    channel_weights = _unpivot_channel_weights(journeys).withColumnRenamed(
        "event_date", "purchase_date"
    )
    return _aggregate_credit(
        channel_weights, "weight / journey_weight", "purchase_date", "channel"
    )


def position_credit(
    purchases: DataFrame,
    touchpoints: DataFrame,
    end_share: float = END_SHARE,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute position-based (U-shaped) credit per channel.

    The first and last touchpoints each get ``end_share``, and the middle ones split the rest.
    Journeys with one or two touchpoints are split equally.
    """
    if not 0 <= end_share <= 0.5:
        raise ValueError(
            f"the share of each end must be from 0 to 0.5, not {end_share}"
        )
    endpoints = {
        "opener": Measure("min", touch_struct()),
        "closer": Measure("max", touch_struct()),
    }
    journeys = aggregate_journeys(
        purchases, touchpoints, _channel_weights() | endpoints, lookback_days
    )
    endpoint_count = "(int(channel = opener.channel) + int(channel = closer.channel))"
    middle_fraction = f"(weight - {endpoint_count}) / (journey_weight - 2)"
    position_share = f"double({end_share}) * {endpoint_count} + double(1 - 2 * {end_share}) * {middle_fraction}"
    share_expr = f"if(journey_weight > 2, {position_share}, weight / journey_weight)"
    return _aggregate_credit(_unpivot_channel_weights(journeys), share_expr, "channel")


def count_assists(
    purchases: DataFrame, touchpoints: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count last-click and assisted purchases per channel.

    A channel assists a purchase if it is in the journey but another channel has the last click.
    """
    measures = _channel_weights() | {"last_click": click_measures()["last_click"]}
    is_last_click = F.expr("channel = last_click.channel")
    return (
        _unpivot_channel_weights(
            aggregate_journeys(purchases, touchpoints, measures, lookback_days)
        )
        .groupBy("channel")
        .agg(
            *purchase_totals("last_click_", is_last_click),
            *purchase_totals("assisted_", ~is_last_click),
        )
        .withColumn(
            "assist_ratio", F.try_divide("assisted_purchases", "last_click_purchases")
        )
    )


def _channel_weights(half_life: int | None = None) -> dict[str, Measure]:
    """Map each channel to a measure that counts its touchpoints, with optional time decay."""
    return {
        name: Measure("sum", f"int(channel = '{name}')", half_life) for name in CHANNELS
    }


def _unpivot_channel_weights(journeys: DataFrame) -> DataFrame:
    """Return one row per purchase and journey channel, with ``weight`` and ``journey_weight``."""
    stack_args = ", ".join(f"'{name}', {name}" for name in CHANNELS)
    return journeys.selectExpr(
        "*",
        f"{' + '.join(CHANNELS)} AS journey_weight",
        f"stack({len(CHANNELS)}, {stack_args}) AS (channel, weight)",
    ).filter("weight > 0")


def _aggregate_credit(df: DataFrame, share_expr: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(F.expr(share_expr)).alias("credited_purchases"),
        total(F.expr(f"({share_expr}) * purchase_revenue")).alias("credited_revenue"),
    )
