"""Approximate maximum inner product search by stable projections and a kd-tree (Sun et al., 2014).

An extra coordinate maps all vectors onto a unit sphere, where maximising the inner product is
equivalent to minimising distance. Under a Gaussian projection to ``m`` dimensions, a squared
distance is multiplied by a chi-square variable with ``m`` degrees of freedom. Candidates are
fetched from a kd-tree in order of projected distance and rescored on the original vectors. The
search stops once a point as close as the current k-th best would already have been found with
probability ``confidence``.

Vectors and queries are hash-partitioned into blocks. A task searches one vector block for one query
block, so its memory is bounded and only each block's top-k results are shuffled. All vectors are
replicated and indexed once per query block, so the number of query blocks is kept low.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.kd_tree import IncrementalNeighbourSearch, KdTree
from clickledger.llm.workers import prepare_workers

# Rounding tolerance in the stopping condition, so duplicates of the k-th neighbour are all visited.
_EPSILON = 1e-9
# Smaller query blocks don't amortise the cost of replicating and indexing a vector block.
_MIN_QUERY_BLOCK_SIZE = 1024
_TILE_KEY = ("dimensions", "vector_block", "query_block")


@dataclass(frozen=True)
class ProjectedSearch:
    """Search settings. ``confidence`` is the minimum probability of finding each true neighbour."""

    neighbours: int = 20
    projections: int = 10
    confidence: float = 0.98
    block_vectors: int = 32768
    block_queries: int = 32768
    seed: int = 0

    def __post_init__(self):
        if min(self.neighbours, self.projections) < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "counts must be positive, and the confidence between 0 and 1"
            )

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's neighbours.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the
        exact inner product in double precision, and ties go to the smaller id. A query never
        matches its own id and only matches vectors of the same dimension. If there are fewer than
        ``neighbours`` such vectors, all are returned.

        Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null
        or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
        vector.
        """
        prepare_workers(vectors.sparkSession)
        vectors, queries = _clean_embeddings(vectors), _clean_embeddings(queries)
        num_vector_blocks = max(1, math.ceil(vectors.count() / self.block_vectors))
        num_partitions = int(
            vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_query_blocks = self.query_blocks(
            queries.count(), num_vector_blocks, num_partitions
        )
        vectors = vectors.withColumn(
            "vector_block", _assign_block(num_vector_blocks)
        ).withColumn("query_block", _explode_blocks(num_query_blocks))
        queries = queries.withColumn(
            "query_block", _assign_block(num_query_blocks)
        ).withColumn("vector_block", _explode_blocks(num_vector_blocks))

        def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            return self._search_tile(queries, vectors.sort_by("vec_id"))

        candidates = (
            queries.repartition(num_partitions, *_TILE_KEY)
            .groupBy(*_TILE_KEY)
            .cogroup(
                vectors.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
            )
            .applyInArrow(search_tile, "query_id LONG, vec_id LONG, score DOUBLE")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= self.neighbours)

    def query_blocks(
        self, num_queries: int, num_vector_blocks: int, num_partitions: int
    ) -> int:
        """Return the fewest query blocks that fit in a task and provide enough parallelism.

        The block count does not affect search results.
        """
        blocks_for_memory = math.ceil(num_queries / self.block_queries)
        blocks_for_parallelism = min(
            num_partitions / num_vector_blocks, num_queries / _MIN_QUERY_BLOCK_SIZE
        )
        return max(1, blocks_for_memory, math.ceil(blocks_for_parallelism))

    def _search_tile(self, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if queries.num_rows and vectors.num_rows:
            index = ProjectedIndex(
                vectors["vec_id"].to_numpy(), _to_matrix(vectors), self
            )
            for query_id, query in zip(
                queries["vec_id"].to_numpy(), _to_matrix(queries)
            ):
                ids, scores = index.nearest(query, query_id)
                results.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(column) for column in zip(*results)]
        return pa.table(columns, ["query_id", "vec_id", "score"])


class ProjectedIndex:
    """Kd-tree index over one block's projected vectors. ``verified`` counts rescored candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ProjectedSearch):
        self.verified = 0
        self._ids = ids
        self._vectors = vectors
        self._count = settings.neighbours
        self._quantile = chi_square_quantile(settings.confidence, settings.projections)
        norms = _norms(vectors)
        self._radius = norms.max()
        shape = vectors.shape[1] + 1, settings.projections
        *projection, extra_weights = np.random.default_rng(
            settings.seed
        ).standard_normal(shape)
        self._projection = np.array(projection)
        extra_coords = np.sqrt(1 - (norms / self._radius) ** 2)
        self._tree = KdTree(
            vectors / self._radius @ self._projection
            + np.outer(extra_coords, extra_weights)
        )

    def nearest(
        self, query: np.ndarray, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the approximate top-k neighbours, highest score first."""
        norm = _norms(query)
        tree_search = IncrementalNeighbourSearch(
            self._tree, query / norm @ self._projection
        )
        ids, scores = np.empty(0, np.int64), np.empty(0)
        batch_size = 4 * self._count
        max_sq_distance = np.inf
        kth_score = -np.inf
        while len(rows := tree_search.next_nearest(batch_size, max_sq_distance)):
            self.verified += len(rows)
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            exact_scores = np.einsum("vd,d->v", self._vectors.take(rows, axis=0), query)
            candidates = np.flatnonzero(exact_scores >= kth_score)
            candidates = candidates[self._ids[rows[candidates]] != query_id]
            ids = np.append(ids, self._ids[rows[candidates]])
            scores = np.append(scores, exact_scores[candidates])
            top_k = np.lexsort((ids, -scores))[: self._count]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == self._count:
                kth_score = scores[-1]
                max_sq_distance = (
                    self._quantile * max(0, 2 - 2 * kth_score / norm / self._radius)
                    + _EPSILON
                )
            batch_size *= 3
        return ids, scores


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        shape, half = degrees / 2, value / 2
        term = total = math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        while term > 1e-17 * total:
            shape += 1
            term *= half / shape
            total += term
        return total

    low = 0.0
    high = degrees + 20 * math.sqrt(degrees) + 60
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _clean_embeddings(df: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        df.filter(
            f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(table.num_rows, -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms along the last axis, scaling to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=-1)
    return scale * np.linalg.norm(vectors / scale[..., None], axis=-1)
