"""Predict a purchase's last-click channel without using its touchpoints.

Two features are available even when tagging failed: the user's acquisition channel and the time
since acquisition. The model is the frequency of each last-click channel for each combination of
the two. Sparse combinations are smoothed towards the frequencies of their acquisition channel,
which are in turn smoothed towards the overall frequencies.
"""

from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import (
    CHANNELS,
    UNATTRIBUTED,
    acquisition_channel,
    fill_missing_channel,
)
from clickledger.functions.identifiers import event_key
from clickledger.functions.instants import DAY, HOUR
from clickledger.models.attribution import LOOKBACK_DAYS, attribute_clicks
from clickledger.models.purchases import IS_PURCHASE
from clickledger.storage.scratch import materialize

# User age bands: first visit, within the lookback window, and beyond it (including unknown ages).
_AGE_THRESHOLDS = (2 * HOUR, LOOKBACK_DAYS * DAY)

# Smoothing pseudo-count, in purchases, given to the coarser level's frequencies.
_PRIOR_WEIGHT = 20


def predict_channels(
    export: DataFrame, touchpoints: DataFrame, holdout_days: int = 14
) -> DataFrame:
    """Return unattributed and recent attributed purchases with a ``predicted_channel``.

    The recent attributed purchases are held out of training, so comparing their predictions with
    ``last_click_channel`` measures accuracy. The prediction is null if there is no training data.
    """
    age_sql = "event_timestamp - user_first_touch_timestamp"
    age_band_sql = " + ".join(
        f"int(coalesce({age_sql} > {threshold}, true))" for threshold in _AGE_THRESHOLDS
    )
    profile = F.concat_ws(
        "/", fill_missing_channel(acquisition_channel()), F.expr(age_band_sql)
    )
    purchases = export.filter(IS_PURCHASE).withColumns(
        {"profile": profile, "event_timestamp": F.timestamp_micros("event_timestamp")}
    )
    attribution = materialize(
        attribute_clicks(purchases, touchpoints).select(
            event_key().alias("purchase_event_id"),
            F.col("event_timestamp").alias("purchase_timestamp"),
            "ecommerce.purchase_revenue",
            "last_click_channel",
            "profile",
        )
    )
    purchase_micros = F.unix_micros("purchase_timestamp")
    cutoff = attribution.agg(F.max(purchase_micros) - holdout_days * DAY).scalar()
    is_training = (F.col("last_click_channel") != UNATTRIBUTED) & (
        purchase_micros < cutoff
    )
    prediction = _fit_channel_classifier(attribution.filter(is_training))
    return (
        attribution.filter(~is_training)
        .withColumn("predicted_channel", prediction)
        .drop("profile")
    )


def _fit_channel_classifier(examples: DataFrame) -> Column:
    """Return an expression mapping each of the 18 ``profile`` values to its most likely channel."""
    counts = defaultdict(lambda: np.zeros(len(CHANNELS)))
    observed_counts = examples.groupBy("profile", "last_click_channel").count()
    for profile, channel, count in observed_counts.collect():
        for level in _backoff_levels(profile):
            counts[level][CHANNELS.index(channel)] += count
    if not counts:
        return F.lit(None).cast("string")

    def predict_channel(profile: str) -> str:
        probabilities = np.zeros(len(CHANNELS))
        for level in _backoff_levels(profile):
            probabilities = counts[level] + _PRIOR_WEIGHT * probabilities
            probabilities /= probabilities.sum()
        return CHANNELS[probabilities.argmax()]

    bands = range(len(_AGE_THRESHOLDS) + 1)
    profiles = [
        f"{name}/{band}" for name, band in product((*CHANNELS, UNATTRIBUTED), bands)
    ]
    map_entries = ", ".join(
        f"'{profile}', '{predict_channel(profile)}'" for profile in profiles
    )
    return F.expr(f"map({map_entries})[profile]")


def _backoff_levels(profile: str) -> tuple[str, str, str]:
    """Return the backoff keys, coarsest first: global, acquisition channel and full profile."""
    return "", profile.partition("/")[0], profile
