"""Compare the generic operators with brute-force results on hot keys, ties and nulls."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.functions.instants import MINUTE
from clickledger.operators import ordered
from clickledger.operators.absorption import (
    NotConvergedError,
    compute_absorption_probabilities,
)
from clickledger.operators.components import connected_components
from clickledger.operators.kmeans import fit_centres, nearest_centre
from clickledger.operators.lookup import BROADCAST_SETTING, Lookup
from clickledger.operators.ranking import with_global_rank
from clickledger.operators.trailing import Measure, with_trailing_aggregates
from clickledger.sources.literal import create_local_df

KEYS = ["hot"] * 4 + ["a", "", None]


@pytest.mark.parametrize("span", [1, 7, 5000])
def test_trailing_aggregates_match_brute_force(spark, span):
    rng = random.Random(span)
    times = [
        rng.randrange(-2, 3) * span + rng.choice([0, 1, -1, 2, rng.randrange(span)])
        for _ in range(300)
    ]
    facts = [
        (rng.choice(KEYS), t, rng.choice([None, *range(-5, 50)])) for t in times[:200]
    ]
    rows = [(rng.choice(KEYS), t) for t in times[200:]] + [("a", None), ("stranger", 0)]
    measures = {name: Measure(name, "v") for name in ("min", "max", "sum")}
    measures["faded"] = Measure("sum", "v", half_life=span)

    result = with_trailing_aggregates(
        create_local_df(spark, rows, "k STRING, t BIGINT"),
        create_local_df(spark, facts, "k STRING, t BIGINT, v BIGINT"),
        measures,
        key=["k"],
        time="t",
        span=span,
    ).collect()

    assert Counter(row[:2] for row in result) == Counter(rows)
    for key, time, *actual in result:
        if key is None or time is None:
            assert actual == [None] * 4
            continue
        window_facts = [
            (time - t, v)
            for k, t, v in facts
            if k == key and v is not None and 0 < time - t <= span
        ]
        values = [v for _, v in window_facts]
        decayed_sum = sum(v * 0.5 ** (age / span) for age, v in window_facts)
        assert actual == [
            min(values, default=None),
            max(values, default=None),
            sum(values),
            pytest.approx(decayed_sum),
        ]


@pytest.mark.parametrize("arguments", [("avg", "v"), ("max", "v", 5), ("sum", "v", 0)])
def test_measure_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Measure(*arguments)


@pytest.mark.parametrize("backwards", [False, True])
def test_lag_and_running_aggregate_cross_range_boundaries(spark, backwards):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(KEYS),
            rng.randrange(-40, 40) * MINUTE,
            n,
            rng.choice([None, 1, 2, 7]),
        )
        for n in range(200)
    ]
    df = create_local_df(spark, rows, "k STRING, t TIMESTAMP, n INT, v BIGINT")
    df = ordered.with_lag(df, "before", "v", ["k"], ["t", "n"], backwards)
    df = ordered.with_running_aggregate(
        df, "so_far", F.sum, "v", ["k"], ["t", "n"], backwards
    )

    expected, previous, total = {}, {}, {}
    for key, _, n, value in sorted(rows, key=lambda row: row[1:3], reverse=backwards):
        if value is not None:
            total[key] = total.get(key, 0) + value
        expected[n] = previous.get(key), total.get(key)
        previous[key] = value
    assert {row.n: (row.before, row.so_far) for row in df.collect()} == expected


def test_duplicates_get_consecutive_row_numbers_across_chunks(spark):
    rows = [
        ("a", 0),
        *[("a", 30 * MINUTE)] * 11,
        ("a", 90 * MINUTE),
        (None, 0),
        (None, 0),
    ]
    df = create_local_df(spark, rows, "k STRING, t TIMESTAMP")
    numbered_df = ordered.with_row_number(df, "n", ["k"], ["t"], chunk_size=4)
    result = (
        numbered_df.orderBy(F.desc("k"), "n")
        .select("k", F.unix_micros("t"), "n")
        .collect()
    )
    assert result == [(*row, n) for row, n in zip(rows, [*range(1, 14), 1, 2])]


def test_global_rank_continues_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr("id", "if(id % 3 = 0, 0, id % 17) AS score")
    ranked = with_global_rank(df, "place", [F.desc("score"), "id"]).collect()
    ranked.sort(key=lambda row: (-row.score, row.id))
    assert [row.place for row in ranked] == list(range(1, 501))


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_broadcast_and_salted_lookup_joins_are_equivalent(spark, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, limit)
    df = session.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS k"
    )
    labels = {1: "hot", None: "null", 4: "rare", 5: "unused"}
    lookup = Lookup(
        create_local_df(session, labels.items(), "k BIGINT, label STRING"), ["k"]
    )

    expected = [(*row, labels.get(row.k)) for row in df.collect()]
    assert sorted(lookup.join(df, "left").collect()) == expected
    assert sorted(lookup.join(df).collect()) == [row for row in expected if row[2]]
    assert sorted(lookup.matching(df).collect()) == [
        row[:2] for row in expected if row[2]
    ]
    assert sorted(lookup.join(df, "left_anti").collect()) == [
        row[:2] for row in expected if not row[2]
    ]
    with pytest.raises(ValueError):
        lookup.join(df, "full")


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(2).sample(range(1000), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:199]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [edges[0], edges[1][::-1], (nodes[199], nodes[199])]
    roots = connected_components(
        create_local_df(spark, edges, "a INT, b INT")
    ).collect()
    assert sorted(roots) == sorted(
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    )


STEPS_SCHEMA = "state STRING, next_state STRING, converts BOOLEAN, steps BIGINT"


def test_absorption_probabilities_match_direct_solution_or_raise_not_converged(spark):
    rng = np.random.default_rng(3)
    state_weights = np.array([3000] * 6 + [1] * 4)
    counts = rng.integers(0, 4, (10, 10)) * np.minimum.outer(
        state_weights, state_weights
    )
    conversions = rng.integers(0, 9, 10) * state_weights
    exits = rng.integers(1, 9, 10) * state_weights
    transitions = [
        (str(src), str(dst), False, n) for (src, dst), n in np.ndenumerate(counts) if n
    ]
    transitions += [
        (str(src), None, converts, n)
        for converts, terminal_counts in ((True, conversions), (False, exits))
        for src, n in enumerate(terminal_counts)
        if n
    ]
    df = create_local_df(spark, transitions, STEPS_SCHEMA)

    expected = np.linalg.solve(
        np.diag(counts.sum(axis=1) + conversions + exits) - counts, conversions
    )
    probs = [
        row.chance for row in sorted(compute_absorption_probabilities(df).collect())
    ]
    assert probs == pytest.approx(expected, abs=1e-10)
    with pytest.raises(NotConvergedError):
        compute_absorption_probabilities(df, max_passes=2)


def test_absorption_converges_on_large_graph_with_hubs_and_long_chain(spark):
    rng = random.Random(4)
    walks = [[f"corridor {n}" for n in range(2000)] + ["0"], ["a", "b", "c"] * 50]
    walks += [
        [str(rng.randrange(rng.choice([5, 6000]))) for _ in range(rng.randint(1, 5))]
        for _ in range(6000)
    ]
    counts = Counter(
        (state, next_state, next_state is None and rng.random() < 0.3)
        for walk in walks
        for state, next_state in zip(walk, [*walk[1:], None])
    )
    df = create_local_df(
        spark, ((*transition, n) for transition, n in counts.items()), STEPS_SCHEMA
    )
    probs = dict(compute_absorption_probabilities(df).collect())
    residuals = Counter()
    for (state, next_state, converts), n in counts.items():
        residuals[state] += n * (probs.get(next_state, converts) - probs[state])
    assert len(probs) > 6000 and max(map(abs, residuals.values())) < 1e-8


@pytest.mark.parametrize(
    "values, clusters", [([0.1, 0.11, 0.2, 0.3], 3), ([0.1, 0.2], 2), ([0.1], 1)]
)
def test_kmeans_avoids_empty_clusters_when_possible(spark, values, clusters):
    points = create_local_df(
        spark, ((value, 3) for value in values), "x DOUBLE, weight BIGINT"
    )
    centres = fit_centres(points, ["x"], "weight", start=[[0.0], [5.0], [9.0]])
    assert points.select(nearest_centre(["x"], centres)).distinct().count() == clusters
