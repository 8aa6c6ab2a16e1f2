"""Touchpoint-level attribution using an additive hazard model (Zhang, Wei and Ren, 2014).

Each touchpoint adds to its user's purchase hazard rate. Its contribution is the product of three
learned factors: its *campaign*, the channel *order* that led to it, and its *age*. Credit for a
purchase is split among its journey's touchpoints in proportion to their rates at purchase time.

The factors are fitted by expectation maximisation on the time from each touchpoint to its user's
next purchase. Touchpoints with no later purchase count as censored exposure, so a campaign isn't
rewarded for volume alone. Each campaign has its own factor, stored in a table of any size. Only
totals per order and age are collected to the driver, and the five channels bound their number.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickledger.functions.channels import TRAFFIC_COLUMNS, fill_missing_traffic
from clickledger.functions.identifiers import USER_KEY
from clickledger.functions.instants import DAY, HOUR, MINUTE, micros_between
from clickledger.functions.totals import purchase_totals, total
from clickledger.models.attribution import EVENT_MICROS, LOOKBACK_DAYS, lookback_micros
from clickledger.models.touchpoints import TOUCH_ORDER
from clickledger.models.trails import (
    START,
    TIMELINE_ORDER,
    assign_paths,
    build_user_timeline,
)
from clickledger.operators.lookup import Lookup
from clickledger.operators.ordered import with_lag, with_range_id
from clickledger.operators.trailing import Measure, with_trailing_aggregates
from clickledger.storage.scratch import materialize

# The ages at which a touchpoint's effect may change.
AGE_BAND_BOUNDARIES = (0, 10 * MINUTE, HOUR, 6 * HOUR, DAY, 3 * DAY, 7 * DAY)

# Pseudo-counts, in purchases, that shrink each factor towards 1. Age factors differ by orders of
# magnitude and have ample data, so their prior is very weak.
PRIOR_PURCHASES = {"age_band": 0.001, "channel_order": 5.0, "campaign_key": 5.0}

_CONTEXT_KEY = ["age_band", "channel_order"]
_CELL_KEY = ["campaign_key", *_CONTEXT_KEY]
_PATH_KEY = [USER_KEY, "converted_at"]
_BAND_KEY = [USER_KEY, "band_start", "band_length"]
_RATED_TOUCH_COLUMNS = [
    "touch_number",
    USER_KEY,
    "event_timestamp",
    "waited",
    "campaign_key",
    "channel_order",
]


def compute_hazard_attribution(
    touchpoints: DataFrame,
    purchases: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    iterations: int = 8,
) -> DataFrame:
    """Return one row per touchpoint in any journey, with its credit across all its ``journeys``.

    ``credit_share`` is its mean share of those journeys. Credited purchases and revenue sum to the
    totals of all attributed purchases, including repeat purchases.
    """
    lookback = lookback_micros(lookback_days)
    band_starts = [boundary for boundary in AGE_BAND_BOUNDARIES if boundary < lookback]
    band_structs = ", ".join(
        f"struct({band}, {start}L, {end - start}L)"
        for band, (start, end) in enumerate(
            zip(band_starts, [*band_starts[1:], lookback])
        )
    )
    explode_bands_sql = (
        f"inline(array({band_structs})) AS (age_band, band_start, band_length)"
    )
    conversions = materialize(
        purchases.groupBy(USER_KEY, "event_timestamp").agg(*purchase_totals())
    )
    touches = _build_touch_features(touchpoints, conversions)
    campaign_factors, context_rate = _fit_hazard_model(
        touches.selectExpr("*", explode_bands_sql), iterations
    )

    journey_touches = touches.filter(
        f"converted_at IS NOT NULL AND waited <= {lookback}"
    )
    touch_rates = _explode_age_bands(
        campaign_factors.join(journey_touches.select(*_RATED_TOUCH_COLUMNS)),
        conversions,
        explode_bands_sql,
    )
    touch_rates = touch_rates.withColumn("rate", F.col("factor") * context_rate)
    credit = _allocate_credit(
        conversions.selectExpr("*", explode_bands_sql),
        materialize(
            touch_rates.select("touch_number", *_BAND_KEY, "event_timestamp", "rate")
        ),
    )
    # Ids and traffic values are long, so join them back only after aggregating over the bands.
    touch_columns = [
        USER_KEY,
        "touchpoint_id",
        F.col("event_timestamp").alias("touch_timestamp"),
        "channel",
    ]
    touch_details = journey_touches.select(
        "touch_number", *touch_columns, *TRAFFIC_COLUMNS, "previous_channel"
    )
    return touch_details.join(credit, "touch_number").drop("touch_number")


def _build_touch_features(touchpoints: DataFrame, purchases: DataFrame) -> DataFrame:
    """Number the touchpoints and add their campaign key, channel order and ``waited`` duration.

    ``waited`` is the time to the user's next purchase, or to the end of the data if there is none.
    """
    timeline = build_user_timeline(touchpoints, purchases)
    timeline = with_range_id(timeline, "_part", [USER_KEY, *TIMELINE_ORDER])
    touches = assign_paths(timeline, ranges="_part")
    touches = (
        with_lag(
            touches,
            "previous_channel",
            "channel",
            _PATH_KEY,
            TOUCH_ORDER,
            ranges="_part",
        )
        .fillna({"previous_channel": START})
        .withColumns({name: fill_missing_traffic(name) for name in TRAFFIC_COLUMNS})
    )
    base_columns = [
        *_PATH_KEY,
        "touchpoint_id",
        "event_timestamp",
        "channel",
        *TRAFFIC_COLUMNS,
        "previous_channel",
    ]
    derived_columns = {
        "touch_number": F.monotonically_increasing_id(),
        "campaign_key": F.xxhash64(*TRAFFIC_COLUMNS),
        "channel_order": F.concat_ws(" > ", "previous_channel", "channel"),
    }
    touches = materialize(touches.select(*base_columns).withColumns(derived_columns))
    max_event_micros = (
        build_user_timeline(touches, purchases)
        .agg(F.max(F.expr(EVENT_MICROS)))
        .first()[0]
    )
    observation_end = F.coalesce(
        "converted_at", F.timestamp_micros(F.lit(max_event_micros).cast("long"))
    )
    return touches.withColumn(
        "waited", micros_between("event_timestamp", observation_end)
    )


def _explode_age_bands(
    touches: DataFrame, purchases: DataFrame, explode_bands_sql: str
) -> DataFrame:
    """Explode each touch into one row per age band, from its user's next purchase to their last."""
    last_purchases = purchases.groupBy(USER_KEY).agg(
        F.max("event_timestamp").alias("last_purchase")
    )
    return (
        Lookup(last_purchases, [USER_KEY])
        .join(touches)
        .selectExpr("*", explode_bands_sql)
        .filter("waited <= band_start + band_length")
        .filter(
            micros_between("event_timestamp", "last_purchase") > F.col("band_start")
        )
    )


def _fit_hazard_model(touches: DataFrame, iterations: int) -> tuple[Lookup, Column]:
    """Fit each campaign's ``factor`` and the daily purchase rate by channel order and age band."""
    at_risk = touches.filter("waited > band_start")
    exposure_days = F.expr(
        f"sum(least(waited - band_start, band_length) / {DAY}) AS days"
    )
    cell_exposures = materialize(at_risk.groupBy(*_CELL_KEY).agg(exposure_days))
    at_conversion = at_risk.filter(
        "converted_at IS NOT NULL AND waited <= band_start + band_length"
    )
    path_cell_counts = materialize(
        at_conversion.groupBy(*_PATH_KEY, *_CELL_KEY).count()
    )

    factors = cell_exposures.selectExpr("campaign_key", "1D AS factor").distinct()
    campaign_factors = Lookup(factors, ["campaign_key"])
    context_rate = F.lit(1.0)
    prior = PRIOR_PURCHASES["campaign_key"]
    for _ in range(0 if path_cell_counts.isEmpty() else iterations):
        hazards = campaign_factors.join(path_cell_counts).withColumn(
            "pull", F.expr("count * factor") * context_rate
        )
        path_hazards = Lookup(
            hazards.groupBy(*_PATH_KEY).agg(F.sum("pull").alias("trail_pull")),
            _PATH_KEY,
        )
        credit_shares = path_hazards.join(hazards).selectExpr(
            *_CELL_KEY, "pull / trail_pull AS earned"
        )
        cell_stats = credit_shares.unionByName(
            campaign_factors.join(cell_exposures), allowMissingColumns=True
        )
        context_totals = cell_stats.groupBy(*_CONTEXT_KEY).agg(
            total("earned").alias("earned"),
            total(F.expr("days * factor")).alias("days"),
        )
        context_rate = _fit_context_rate(sorted(context_totals.collect()))
        factor = (total("earned") + prior) / (
            total(F.col("days") * context_rate) + prior
        )
        factors = cell_stats.groupBy("campaign_key").agg(factor.alias("factor"))
        campaign_factors = Lookup(factors, ["campaign_key"])
    return campaign_factors, context_rate


def _fit_context_rate(context_totals: list[Row], iterations: int = 20) -> Column:
    """Fit a multiplicative rate to each context's credit (``earned``) and exposure (``days``)."""
    base_rate = sum(row.earned for row in context_totals) / sum(
        row.days for row in context_totals
    )
    factors = {
        feature: {row[feature]: 1.0 for row in context_totals}
        for feature in _CONTEXT_KEY
    }
    for _ in range(iterations):
        for feature, other_feature in (_CONTEXT_KEY, reversed(_CONTEXT_KEY)):
            observed = Counter()
            expected = Counter()
            prior = PRIOR_PURCHASES[feature]
            for row in context_totals:
                observed[row[feature]] += row.earned
                expected[row[feature]] += (
                    base_rate * factors[other_feature][row[other_feature]] * row.days
                )
            for level in observed:
                factors[feature][level] = (observed[level] + prior) / (
                    expected[level] + prior
                )
    rate = F.lit(base_rate)
    for feature, level_factors in factors.items():
        map_entries = ", ".join(
            f"{level!r}, {factor!r}D" for level, factor in level_factors.items()
        )
        rate *= F.expr(f"coalesce(map({map_entries})[{feature}], 1)")
    return rate


def _allocate_credit(conversions: DataFrame, touches: DataFrame) -> DataFrame:
    """Allocate purchases to touches in proportion to ``rate``, without a pairwise join.

    Both inputs are exploded by age band. A backward pass sums the rates in each purchase's
    journey. A forward pass then sums the purchases that each touchpoint contributes to.
    """
    touches = touches.withColumn("at", F.expr(EVENT_MICROS))
    band_rates = with_trailing_aggregates(
        conversions.withColumn("at", F.expr(f"{EVENT_MICROS} - band_start")),
        touches,
        {"band_rate": Measure("sum", "rate")},
        _BAND_KEY,
        time="at",
        span="band_length",
    )
    journey_rate_sql = f"sum(band_rate) OVER (PARTITION BY {USER_KEY}, event_timestamp) AS journey_rate"
    journeys = band_rates.selectExpr("*", journey_rate_sql).filter("band_rate > 0")
    measures = {
        "journeys": Measure("sum", "purchases"),
        "purchases_per_rate": Measure("sum", "purchases / journey_rate"),
        "revenue_per_rate": Measure("sum", "revenue / journey_rate"),
    }
    touch_totals = with_trailing_aggregates(
        touches, journeys, measures, _BAND_KEY, "-at", "band_length"
    )
    return touch_totals.groupBy("touch_number").agg(
        F.expr("sum(journeys) AS journeys"),
        F.expr("sum(rate * purchases_per_rate) / sum(journeys) AS credit_share"),
        F.expr("sum(rate * purchases_per_rate) AS credited_purchases"),
        F.expr("sum(rate * revenue_per_rate) AS credited_revenue"),
    )
