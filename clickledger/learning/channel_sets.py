"""Attribution based on the set of channels in a path, regardless of their order.

Five channels have only 32 subsets. ``count_paths_by_channel_set`` counts the paths and conversions
of each on the cluster, and those counts are sufficient to compute these models exactly.
"""

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame

from clickledger.functions.channels import CHANNELS
from clickledger.sources.literal import create_local_df

INTERCEPT = "intercept"

# Convergence usually takes ten steps; the limit only guards against floating-point noise.
_MAX_NEWTON_STEPS = 200


def shapley_values(channel_set_counts: DataFrame) -> DataFrame:
    """Compute each channel's average marginal contribution to the conversion rate.

    A coalition's value is the conversion rate of the paths that contain only its channels.
    """
    has_channel, path_counts, conversions = _to_count_arrays(channel_set_counts)
    players = range(len(CHANNELS))

    def coalition_value(coalition: tuple[int, ...]) -> float:
        is_covered = ~np.delete(has_channel, list(coalition), axis=1).any(axis=1)
        return (
            conversions[is_covered].sum() / path_counts[is_covered].sum()
            if is_covered.any()
            else 0.0
        )

    def shapley_value(player: int) -> float:
        others = [other for other in players if other != player]
        return sum(
            (coalition_value((*coalition, player)) - coalition_value(coalition))
            / (len(players) * comb(len(others), size))
            for size in players
            for coalition in combinations(others, size)
        )

    rows = zip(
        CHANNELS,
        path_counts @ has_channel,
        conversions @ has_channel,
        map(shapley_value, players),
    )
    schema = (
        "channel STRING, trails BIGINT, converted_trails BIGINT, shapley_value DOUBLE"
    )
    return create_local_df(channel_set_counts.sparkSession, rows, schema)


def odds_ratios(channel_set_counts: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Estimate the factor by which each channel multiplies a path's odds of converting.

    A logistic regression minimises the mean log loss plus ``penalty`` times the squared channel
    weights. It needs both converting and non-converting paths; otherwise the ratios are null.
    """
    has_channel, path_counts, conversions = _to_count_arrays(channel_set_counts)
    features = np.column_stack([has_channel, np.ones(len(has_channel), dtype=bool)])
    ratios = [None] * features.shape[1]
    if 0 < conversions.sum() < path_counts.sum():
        penalties = np.array([penalty] * len(CHANNELS) + [0.0])
        proportions = path_counts / path_counts.sum(), conversions / path_counts.sum()
        ratios = np.exp(_fit_logistic(features.astype(float), *proportions, penalties))
    rows = zip(
        (*CHANNELS, INTERCEPT), path_counts @ features, conversions @ features, ratios
    )
    schema = "term STRING, trails BIGINT, converted_trails BIGINT, odds_ratio DOUBLE"
    return create_local_df(channel_set_counts.sparkSession, rows, schema)


def _to_count_arrays(
    channel_set_counts: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = channel_set_counts.select(*CHANNELS, "trails", "converted_trails").collect()
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, len(CHANNELS) + 2)
    return table[:, :-2].astype(bool), table[:, -2], table[:, -1]


def _fit_logistic(
    features: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to grouped data by Newton's method, damped to avoid overshoot."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (trials * probs - successes) + 2 * penalties * weights
        hessian = (features.T * trials * probs * (1 - probs)) @ features + np.diag(
            2 * penalties
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(features @ step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
