"""Query entry points that run each learned model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.dataset import Dataset
from clickledger.learning.bootstrap import gap_intervals
from clickledger.learning.channel_guess import predict_channels
from clickledger.learning.channel_sets import odds_ratios, shapley_values
from clickledger.learning.hazard import compute_hazard_attribution
from clickledger.learning.markov import (
    compute_removal_effects,
    compute_campaign_conversion_probabilities,
)
from clickledger.learning.propensity import score_visitors
from clickledger.learning.segments import segment_users
from clickledger.models.trails import count_transitions, count_paths_by_channel_set


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each channel by its removal effect on the conversion probability."""
    return compute_removal_effects(count_transitions(Dataset(spark, data_dir).timeline))


def campaign_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each campaign's visitors eventually convert, by any path."""
    return compute_campaign_conversion_probabilities(Dataset(spark, data_dir).timeline)


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the overall conversion rate among the channels by their Shapley values."""
    return shapley_values(count_paths_by_channel_set(Dataset(spark, data_dir).timeline))


def regression_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each channel changes the odds that a path ends in a purchase."""
    return odds_ratios(count_paths_by_channel_set(Dataset(spark, data_dir).timeline))


def sequence_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to touchpoints with a hazard model of campaign, order and timing."""
    dataset = Dataset(spark, data_dir)
    return compute_hazard_attribution(dataset.touchpoints, dataset.purchases)


def model_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each channel's change from first to last click."""
    return gap_intervals(Dataset(spark, data_dir).attribution)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent visitors' probability of purchasing in the final 14-day holdout period."""
    return score_visitors(Dataset(spark, data_dir).events)


def journey_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by the channels of their touchpoints."""
    return segment_users(Dataset(spark, data_dir).touchpoints)


def missing_channel_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the channel of unattributed purchases, and of held-out purchases for validation."""
    dataset = Dataset(spark, data_dir)
    return predict_channels(dataset.export, dataset.touchpoints)
