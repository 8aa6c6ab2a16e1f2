import numpy as np
import pytest

from clickledger.llm.kd_tree import IncrementalNeighbourSearch, KdTree
from clickledger.llm.neighbours import (
    ProjectedIndex,
    ProjectedSearch,
    chi_square_quantile,
)
from clickledger.llm.queries import nearest_embeddings, read_table
from clickledger.sources.literal import create_local_df
from tests.llm.corpus import get_executed_plan, with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id LONG, embedding ARRAY<FLOAT>")
    )


def compute_recall(result_df, rows, query_step: int, k: int) -> float:
    """Return recall@k against brute-force search, asserting exact scores and ordered ranks."""
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector in rows
    }
    result_rows = sorted(result_df.collect())
    hits = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_step == 0):
        scores = {
            other_id: vectors[query_id] @ vectors[other_id]
            for other_id in vectors
            if other_id != query_id
        }
        neighbours = [row for row in result_rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[r.vec_id] for r in neighbours], 1e-12
        )
        expected_ids = sorted(scores, key=scores.get)[-k:]
        hits += [row.vec_id in expected_ids for row in neighbours]
    assert len(hits) == len(result_rows)
    return np.mean(hits)


@pytest.mark.parametrize(
    ("probability", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 10, 23.209)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, tabulated):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )


@pytest.mark.parametrize("count", [1, 32, 33, 1000])
def test_kd_tree_returns_batches_in_distance_order(count):
    points = np.random.default_rng(count).normal(size=(count, 4))
    squared_distances = ((points - 0.3) ** 2).sum(axis=1)
    search = IncrementalNeighbourSearch(KdTree(points), np.full(4, 0.3))
    expected_order = np.argsort(squared_distances)
    for offset in range(0, count + 70, 70):
        assert sorted(search.next_nearest(70)) == sorted(
            expected_order[offset : offset + 70]
        )
    within_limit = IncrementalNeighbourSearch(
        KdTree(points), np.full(4, 0.3)
    ).next_nearest(count, limit=2.0)
    assert sorted(within_limit) == np.flatnonzero(squared_distances <= 2).tolist()


def test_early_termination_skips_most_vectors_in_clustered_data():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 64)), 40, axis=0) + rng.normal(
        0, 0.2, (8000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(np.arange(8000), vectors, ProjectedSearch())
    for query_id in range(0, 8000, 400):
        assert set(index.nearest(vectors[query_id], query_id)[0] // 40) == {
            query_id // 40
        }
    assert index.verified < 0.05 * 20 * 8000


def test_nearest_embeddings_meets_recall_target(spark, tables):
    rows = (
        read_table(spark, tables / "sf0.1", "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = nearest_embeddings(spark, tables / "sf0.1")
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)
    assert compute_recall(result_df, rows, 20, 20) > 0.95


def test_meets_recall_target_with_varying_norms_across_blocks(spark):
    rng = np.random.default_rng(2)
    rows = list(
        enumerate((rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1))).tolist())
    )
    vectors_df = embeddings(spark, rows)
    search = ProjectedSearch(neighbours=5, block_vectors=200, block_queries=7)
    assert (
        compute_recall(
            search.search(vectors_df, vectors_df.filter("vec_id % 50 = 0")), rows, 50, 5
        )
        > 0.95
    )


def test_vectors_are_replicated_only_as_needed_for_memory_and_parallelism():
    blocks = ProjectedSearch(block_queries=30_000).query_blocks
    assert blocks(queries=3_000_000, vector_blocks=2000, tasks=4000) == 100
    assert blocks(queries=30_000, vector_blocks=20, tasks=200) == 10
    assert blocks(queries=100, vector_blocks=1, tasks=200) == 1
    assert blocks(queries=0, vector_blocks=1, tasks=200) == 1


def test_results_are_independent_of_query_block_size(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(300, 16)).tolist()))
    vectors_df = embeddings(spark, rows)
    large_block_rows, small_block_rows = (
        sorted(
            ProjectedSearch(block_queries=size).search(vectors_df, vectors_df).collect()
        )
        for size in (1000, 40)
    )
    assert large_block_rows == small_block_rows


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = embeddings(spark, [(n, [0.1, 0.7, -0.3]) for n in range(500, 0, -1)])
    result_df = ProjectedSearch(3, block_vectors=200).search(
        vectors_df, vectors_df.filter("vec_id = 2")
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [1, 3, 4]


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [-2.0, 0.0]),
        (4, [1.0] * 5000),
    ]
    vectors_df = embeddings(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert sorted(ProjectedSearch().search(vectors_df, vectors_df).collect()) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, -2.0), (2, 1, 1, 3.0), (2, 2, 3, -6.0)],
        *[(3, 1, 1, -2.0), (3, 2, 2, -6.0)],
    ]
    assert ProjectedSearch().search(embeddings(spark, []), vectors_df).collect() == []
    assert ProjectedSearch().search(vectors_df, embeddings(spark, [])).collect() == []
