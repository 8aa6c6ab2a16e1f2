"""Markov chain attribution over user paths (Anderl et al., 2016)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.channels import TRAFFIC_COLUMNS, fill_missing_traffic
from clickledger.functions.totals import total
from clickledger.models.trails import PURCHASE, START, count_path_steps
from clickledger.operators.absorption import compute_absorption_probabilities
from clickledger.sources.literal import create_local_df
from clickledger.storage.scratch import materialize

_REMOVAL_SCHEMA = """
    channel STRING, base_chance DOUBLE, chance_without DOUBLE, removal_effect DOUBLE,
    credit_share DOUBLE
"""


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Credit each channel by the share of purchases lost if every transition into it were an exit.

    ``transitions`` comes from ``count_transitions`` and has a few dozen rows at most.
    """
    transition_probs = {
        (row.from_state, row.to_state): row.probability for row in transitions.collect()
    }
    channels = sorted({from_state for from_state, _ in transition_probs} - {START})

    def conversion_probability(removed_channel: str | None = None) -> float:
        states = [
            START,
            *(channel for channel in channels if channel != removed_channel),
        ]
        transition_matrix = np.array(
            [
                [transition_probs.get((src, dst), 0.0) for dst in states]
                for src in states
            ]
        )
        purchase_probs = np.array(
            [transition_probs.get((state, PURCHASE), 0.0) for state in states]
        )
        return float(
            np.linalg.solve(np.eye(len(states)) - transition_matrix, purchase_probs)[0]
        )

    base_prob = conversion_probability()
    probs_after_removal = [conversion_probability(channel) for channel in channels]
    effects = [
        1 - prob / base_prob if base_prob else 0.0 for prob in probs_after_removal
    ]
    rows = (
        (channel, base_prob, prob, effect, effect / sum(effects) if base_prob else 0.0)
        for channel, prob, effect in zip(channels, probs_after_removal, effects)
    )
    return create_local_df(transitions.sparkSession, rows, _REMOVAL_SCHEMA)


def compute_campaign_conversion_probabilities(timeline: DataFrame) -> DataFrame:
    """Compute each campaign's probability of leading to a purchase, directly or via others."""
    campaign = F.struct(
        *(fill_missing_traffic(field).alias(field) for field in TRAFFIC_COLUMNS)
    )
    step_counts = materialize(count_path_steps(timeline, campaign))
    # Campaign names can be very long, so solve the chain on their hashes.
    state_hashes = {
        name: F.sha2(F.to_json(name), 224) for name in ("state", "next_state")
    }
    probabilities = compute_absorption_probabilities(
        step_counts.withColumns(state_hashes)
    )
    return (
        step_counts.groupBy("state")
        .agg(
            F.sum("steps").alias("touchpoints"),
            total("steps", F.col("converts")).alias("closing_touchpoints"),
        )
        .join(
            probabilities.toDF("digest", "conversion_chance"),
            state_hashes["state"] == F.col("digest"),
        )
        .select("state.*", "touchpoints", "closing_touchpoints", "conversion_chance")
    )
