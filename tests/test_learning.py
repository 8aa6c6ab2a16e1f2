"""Validate the ML models against reference equations, synthetic effects and holdout data."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from math import prod

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickledger.dataset import Dataset
from clickledger.functions.channels import CHANNELS, TRAFFIC_COLUMNS, classify_channel
from clickledger.functions.identifiers import event_key
from clickledger.functions.instants import DAY, HOUR
from clickledger.learning import hazard, queries
from clickledger.learning.propensity import score_visitors
from clickledger.learning.segments import SHARE_COLUMNS
from tests.builders import (
    EMAIL,
    NOON,
    ORGANIC,
    PAID,
    event,
    purchase,
    view,
    write_dataset,
)
from tests.compare import run_reference_sql

USER = "user_pseudo_id"


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_campaign_key(touch: dict) -> tuple[str, ...]:
    return tuple(
        "(unattributed)" if touch[field] is None else touch[field]
        for field in TRAFFIC_COLUMNS
    )


def test_markov_removal_effects_match_iterative_solution(spark, any_data):
    transitions = run_reference_sql("channel_transitions", any_data).to_pylist()

    def conversion_probability(removed_channel):
        probs = {}
        for _ in range(2000):
            previous = probs | {"purchase": 1.0, removed_channel: 0.0}
            probs = defaultdict(float)
            for row in transitions:
                probs[row["from_state"]] += row["probability"] * previous.get(
                    row["to_state"], 0.0
                )
        return probs["start"]

    base_rate = np.mean(run_reference_sql("trails", any_data)["converted"].to_pylist())
    effects = {
        channel: 1 - conversion_probability(channel) / base_rate for channel in CHANNELS
    }
    assert {
        row[0]: row[1:] for row in queries.markov_attribution(spark, any_data).collect()
    } == {
        channel: pytest.approx(
            (
                base_rate,
                conversion_probability(channel),
                effect,
                effect / sum(effects.values()),
            )
        )
        for channel, effect in effects.items()
    }


def test_campaign_conversion_probability_is_mean_of_successors(spark, any_data):
    paths = defaultdict(list)
    successors = defaultdict(list)
    for row in (
        run_reference_sql("trail_touches", any_data).sort_by("place").to_pylist()
    ):
        paths[row[USER], row["converted_at"]].append(get_campaign_key(row))
    for (_, converted_at), states in paths.items():
        for state, successor in zip(
            states, [*states[1:], "purchase" if converted_at else "exit"]
        ):
            successors[state].append(successor)

    rows = queries.campaign_conversion_chance(spark, any_data).collect()
    probs = {row[:3]: row.conversion_chance for row in rows} | {
        "purchase": 1,
        "exit": 0,
    }
    assert {row[:3]: row[3:] for row in rows} == {
        state: (
            len(next_states),
            next_states.count("purchase"),
            pytest.approx(np.mean([probs[s] for s in next_states])),
        )
        for state, next_states in successors.items()
    }


def test_odds_ratios_minimise_regularised_loss(spark, any_data):
    paths = run_reference_sql("trails", any_data).to_pylist()
    features = np.array(
        [[*(c in path["channels"] for c in CHANNELS), 1] for path in paths]
    )
    labels = np.array([path["converted"] for path in paths])
    rows = queries.regression_attribution(spark, any_data).collect()

    assert [row[:3] for row in rows] == list(
        zip([*CHANNELS, "intercept"], features.sum(0), labels @ features)
    )
    weights = np.log([row.odds_ratio for row in rows])
    residuals = 1 / (1 + np.exp(-features @ weights)) - labels
    gradient = residuals @ features / len(paths) + 0.001 * np.append(weights[:-1], 0)
    assert gradient == pytest.approx(0, abs=1e-12)


def test_models_return_zero_or_null_without_conversions(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, export_events=[view(NOON, PAID), purchase(NOON, user=None)]
    )
    assert queries.markov_attribution(spark, data_dir).collect() == [
        ("paid_search", 0, 0, 0, 0)
    ]
    terms = queries.regression_attribution(spark, data_dir).collect()
    assert [row.odds_ratio for row in terms] == [None] * 6
    assert (
        queries.missing_channel_prediction(spark, data_dir).first().predicted_channel
        is None
    )


def test_segments_are_compact_and_converged(spark, any_data):
    segments = queries.journey_segments(spark, any_data)
    users = segments.toArrow().to_pandas().set_index(USER).sort_index()
    touches = run_reference_sql("touchpoints", any_data).to_pandas()
    shares = users[list(SHARE_COLUMNS)]
    assert shares.to_numpy() == pytest.approx(
        pd.crosstab(touches[USER], touches["channel"], normalize="index").to_numpy()
    )

    def compute_inertia(labels):
        return ((shares - shares.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = shares.groupby(users["segment"]).mean().to_numpy()
    distances = ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert set(users["segment"]) == set(range(5))
    assert (
        compute_inertia(users["segment"])
        <= compute_inertia(shares.idxmax(axis=1)) + 1e-9
    )
    assigned_distances = distances[range(len(users)), users["segment"]]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98


def test_propensity_meets_event_count_baseline_on_holdout(spark, tables):
    users = queries.purchase_propensity(spark, tables / "sf0.1").toArrow().to_pandas()
    baseline = area_under_curve(users["recent_events"], users["bought"])
    assert area_under_curve(users["score"], users["bought"]) >= baseline
    assert users["score"].mean() == pytest.approx(users["bought"].mean(), abs=0.05)


def test_propensity_scores_recent_visitors_without_data_leakage(spark, any_data):
    staged = run_reference_sql("staged_events", any_data).to_pandas()
    age = staged["event_timestamp"].max() - staged["event_timestamp"]
    horizon = pd.Timedelta(days=14)
    recent_counts = staged[(age > horizon) & (age <= 2 * horizon)].groupby(USER).size()
    buyers = set(staged[(age <= horizon) & (staged["event_name"] == "purchase")][USER])

    events = Dataset(spark, any_data).events
    scored = sorted(score_visitors(events).collect())
    assert [row[:3] for row in scored] == [
        (user, n, user in buyers) for user, n in recent_counts.items()
    ]
    assert all(0 <= row.score <= 1 for row in scored)

    cutoff = (staged["event_timestamp"].max() - horizon).to_pydatetime()
    is_holdout = F.col("event_timestamp") >= cutoff
    modified_events = events.withColumn(
        "event_name", F.when(is_holdout, "purchase").otherwise(F.col("event_name"))
    )
    rescored = sorted(score_visitors(modified_events).collect())
    assert [row.score for row in rescored] == [row.score for row in scored]


def test_channel_prediction_accuracy_meets_baselines_within_tolerance(spark, tables):
    data_dir = tables / "sf0.1"
    predictions = queries.missing_channel_prediction(spark, data_dir).where(
        "last_click_channel != 'unattributed'"
    )
    acquisition_channels = dict(
        Dataset(spark, data_dir)
        .export.where("event_name = 'purchase'")
        .withColumn("event_timestamp", F.timestamp_micros("event_timestamp"))
        .select(
            event_key(),
            classify_channel("traffic_source.source", "traffic_source.medium"),
        )
        .collect()
    )
    rows = predictions.collect()
    majority_correct = max(Counter(row.last_click_channel for row in rows).values())
    rule_correct = sum(
        acquisition_channels[row.purchase_event_id] == row.last_click_channel
        for row in rows
    )
    model_correct = sum(row.predicted_channel == row.last_click_channel for row in rows)
    assert len(rows) >= 500 and model_correct >= max(
        majority_correct, rule_correct
    ) - 0.02 * len(rows)


def test_channel_predictions_cover_only_holdout_and_unattributed_purchases(
    spark, odd_data
):
    mart = run_reference_sql("purchase_attribution", odd_data).to_pandas()
    cutoff = mart["purchase_timestamp"].max() - pd.Timedelta(days=14)
    is_holdout = mart["purchase_timestamp"] >= cutoff
    expected = mart[is_holdout | mart["last_click_timestamp"].isna()]
    rows = queries.missing_channel_prediction(spark, odd_data).collect()
    assert Counter(row.purchase_event_id for row in rows) == Counter(
        expected["purchase_event_id"]
    )
    assert {row.predicted_channel for row in rows} <= set(CHANNELS)


def test_sequence_attribution_credit_sums_to_attributed_totals(spark, any_data):
    journeys = run_reference_sql("journeys", any_data).select(["place"]).to_pandas()
    totals = run_reference_sql("model_totals", any_data).to_pylist()[0]
    credit = queries.sequence_attribution(spark, any_data).toArrow().to_pandas()
    assert sorted(credit["journeys"]) == sorted(journeys.value_counts())
    assert credit["credit_share"].between(0, 1 + 1e-12, inclusive="right").all()
    assert credit["credited_purchases"].sum() == pytest.approx(totals["purchases"])
    assert credit["credited_revenue"].sum() == pytest.approx(totals["revenue"])


def build_touch_features(data_dir) -> list[dict]:
    """Return path touches with factor levels, exposure days per age band and conversion cell."""
    touches = run_reference_sql("trail_touches", data_dir).sort_by("place").to_pylist()
    purchases = run_reference_sql("purchase_events", data_dir).to_pylist()
    identified_events = (row for row in touches + purchases if row[USER] is not None)
    end_of_data = max(row["event_timestamp"] for row in identified_events)
    bands = list(
        zip(hazard.AGE_BAND_BOUNDARIES, [*hazard.AGE_BAND_BOUNDARIES[1:], 14 * DAY])
    )
    last_channel = {}
    for touch in touches:
        path_key = touch["trail"] = touch[USER], touch["converted_at"]
        campaign = get_campaign_key(touch)
        transition = last_channel.get(path_key, "start"), touch["channel"]
        last_channel[path_key] = touch["channel"]
        age = ((path_key[1] or end_of_data) - touch["event_timestamp"]) / timedelta(
            microseconds=1
        )
        touch["days"] = {
            (start, transition, campaign): (min(age, end) - start) / DAY
            for start, end in bands
            if age > start
        }
        touch["cell"] = max(touch["days"]) if path_key[1] and age <= 14 * DAY else None
    return touches


def fit_reference_model(touches: list[dict], iterations: int):
    """Fit in plain Python and return a rate function of ``(age band, transition, campaign)``."""
    converting_touches = [touch for touch in touches if touch["cell"]]
    exposure = Counter()
    for touch in touches:
        exposure.update(touch["days"])
    priors = list(hazard.PRIOR_PURCHASES.values())
    base_rate, factors = 1.0, [{}, {}, {}]

    def rate(cell, exclude_factor=None) -> float:
        return base_rate * prod(
            factors[n].get(cell[n], 1.0) for n in range(3) if n != exclude_factor
        )

    for _ in range(iterations):
        path_rates, credit = Counter(), Counter()
        for touch in converting_touches:
            path_rates[touch["trail"]] += rate(touch["cell"])
        for touch in converting_touches:
            credit[touch["cell"]] += rate(touch["cell"]) / path_rates[touch["trail"]]
        base_rate = credit.total() / sum(
            exposure[cell] * factors[2].get(cell[2], 1.0) for cell in exposure
        )
        factors[:2] = {}, {}
        for n in [0, 1] * 20 + [2]:
            observed, expected = Counter(), Counter()
            for cell in exposure:
                observed[cell[n]] += credit[cell]
                expected[cell[n]] += exposure[cell] * rate(cell, exclude_factor=n)
            for level in expected:
                factors[n][level] = (observed[level] + priors[n]) / (
                    expected[level] + priors[n]
                )
    return rate


def test_hazard_attribution_matches_reference_model(spark, odd_data):
    touches = build_touch_features(odd_data)
    rate = fit_reference_model(touches, iterations=3)
    credit_by_touch = Counter()
    for purchase_row in run_reference_sql("purchase_events", odd_data).to_pylist():
        rates = Counter()
        for index, touch in enumerate(touches):
            age = (
                purchase_row["event_timestamp"] - touch["event_timestamp"]
            ) / timedelta(microseconds=1)
            if touch[USER] == purchase_row[USER] and 0 < age <= 14 * DAY:
                age_band = max(
                    start for start in hazard.AGE_BAND_BOUNDARIES if start < age
                )
                rates[index] = rate((age_band, *min(touch["days"])[1:]))
        credit_by_touch.update(
            {index: touch_rate / rates.total() for index, touch_rate in rates.items()}
        )

    data = Dataset(spark, odd_data)
    result = hazard.compute_hazard_attribution(
        data.touchpoints, data.purchases, iterations=3
    ).toArrow()
    actual = result.select([USER, "touch_timestamp", "credited_purchases"]).to_pylist()
    expected = sorted(
        (touches[n][USER], touches[n]["event_timestamp"], credit_by_touch[n])
        for n in credit_by_touch
    )
    assert sorted(tuple(row.values()) for row in actual) == [
        (*key, pytest.approx(credit)) for *key, credit in expected
    ]


def test_sequence_attribution_credits_causal_campaign(spark, tmp_path):
    # All users see two campaigns with no effect. Only those who also see the email tend to convert.
    rng = random.Random(5)
    rows = [event("scroll", NOON + 30 * DAY)]
    for user_id in range(900):
        campaigns = [PAID, ORGANIC, EMAIL] if user_id % 3 == 0 else [PAID, ORGANIC]
        rng.shuffle(campaigns)
        rows += [
            view(NOON + step * HOUR, traffic, user=str(user_id))
            for step, traffic in enumerate(campaigns)
        ]
        if rng.random() < (0.6 if EMAIL in campaigns else 0.02):
            rows.append(
                purchase(NOON + rng.randrange(3 * HOUR, 5 * DAY), user=str(user_id))
            )
    credit = queries.sequence_attribution(
        spark, write_dataset(tmp_path, export_events=rows)
    )
    shares = dict(credit.groupBy("campaign").avg("credit_share").collect())
    assert shares["weekly"] > 0.8 and max(shares["brand"], shares["(organic)"]) < 0.15


def test_hazard_attribution_credits_rare_campaign_at_high_cardinality(spark, tmp_path):
    # All campaigns share a channel. Users who see "cause" always convert; "idle" alone never does.
    rows = [view(NOON + 30 * DAY, PAID, user="last")]
    for user_id in range(60):
        campaigns = (
            ["idle"]
            if user_id >= 20
            else ["cause", "idle"][:: 1 if user_id % 2 else -1]
        )
        rows += [
            view(NOON + step, (*PAID[:2], name), user=str(user_id), session=step)
            for step, name in enumerate(campaigns)
        ]
        rows += [purchase(NOON + 2 * DAY, user=str(user_id))] * ("cause" in campaigns)
    data = Dataset(spark, write_dataset(tmp_path, export_events=rows))
    background_touches = spark.range(2100 * 70).selectExpr(
        f"concat('visitor ', id) AS {USER}",
        f"timestamp_micros({NOON}) AS event_timestamp",
        "concat('busy ', id % 2100) AS campaign",
        "'paid_search' AS channel",
    )
    background_purchases = background_touches.where(f"hash({USER}) % 4 = 0").selectExpr(
        USER, f"timestamp_micros({NOON + 2 * DAY}) AS event_timestamp"
    )
    credit = hazard.compute_hazard_attribution(
        data.touchpoints.unionByName(background_touches, allowMissingColumns=True),
        data.purchases.unionByName(background_purchases, allowMissingColumns=True),
    )
    shares = dict(credit.groupBy("campaign").avg("credit_share").collect())
    assert len(shares) == 2102 and shares["cause"] > 0.8 and shares["idle"] < 0.2
