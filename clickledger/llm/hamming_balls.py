"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints are within the radius only if their half-radius Hamming balls share a variant. Each
fingerprint emits its whole ball, the variants are shuffled, and colliding pairs are verified.

A ball is large (2,081 variants for a radius of 4), so it is shuffled in compressed form. Variants
are partitioned by their leading bits. All of a fingerprint's variants with the same ``prefix`` are
one row, where ``spare`` is the number of flips left for the remaining bits. The receiving task
expands the row, so each variant is generated exactly once, in the task that owns it.

A bucket that would receive too many variants is repeatedly split on a longer prefix. At 64 bits it
holds a single variant and at most one ball of fingerprints, so bucket sizes are always bounded.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.workers import prepare_workers
from clickledger.operators.lookup import Lookup

BITS = 64
MAX_BUCKET_VARIANTS = 4_000_000
MIN_PREFIX_BITS = 8
PREFIX_STEP = 4

_FILTER_BITS = 22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Return verified edges ``(a, b)`` between the distinct, non-null values of ``fingerprint``.

    The edges give the same connected components as all pairs within ``radius``, but each bucket
    emits only a spanning forest, so a dense cluster never yields all its pairs. Multiple buckets
    may emit the same edge. The input is read several times and should be materialized.
    """
    if not 0 <= radius <= BITS:
        raise ValueError(f"the radius must lie between 0 and {BITS}")
    prepare_workers(fingerprints.sparkSession)
    buckets = _iter_prefix_buckets(fingerprints, (radius + 1) // 2, max_bucket_variants)
    return reduce(
        DataFrame.union,
        (_link_within_buckets(df, prefix_bits, radius) for prefix_bits, df in buckets),
    )


def _iter_prefix_buckets(
    fingerprints: DataFrame, max_flips: int, max_variants: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield (prefix length, compressed balls), with at most ``max_variants`` per prefix."""
    total_variants = fingerprints.count() * _ball_size(BITS, max_flips)
    df = fingerprints.selectExpr("fingerprint", "0L AS prefix", f"{max_flips} AS spare")
    for prefix_bits in range(PREFIX_STEP, BITS, PREFIX_STEP):
        df = _extend_prefix(df, prefix_bits)
        if (
            prefix_bits < MIN_PREFIX_BITS
            or total_variants >> prefix_bits > max_variants
        ):
            continue
        variant_count = F.lit(
            [_ball_size(BITS - prefix_bits, flips) for flips in range(max_flips + 1)]
        )[F.col("spare")]
        bucket_sizes = df.groupBy("prefix").agg(F.sum(variant_count).alias("load"))
        oversized_buckets = Lookup(
            bucket_sizes.filter(F.col("load") > max_variants).hint("rebalance"),
            ["prefix"],
        )
        if not oversized_buckets.count:
            yield prefix_bits, df
            return
        yield prefix_bits, oversized_buckets.join(df, "left_anti")
        df = oversized_buckets.matching(df)
    yield BITS, _extend_prefix(df, BITS)


def _extend_prefix(df: DataFrame, prefix_bits: int) -> DataFrame:
    """Extend each prefix to ``prefix_bits`` bits, emitting every option within its flip budget."""
    next_bits_sql = (
        f"shiftrightunsigned(fingerprint, {BITS - prefix_bits}) & {2**PREFIX_STEP - 1}"
    )
    return (
        df.withColumn(
            "flip", F.explode(F.sequence(F.lit(0), F.lit(2**PREFIX_STEP - 1)))
        )
        .filter("bit_count(flip) <= spare")
        .selectExpr(
            "fingerprint",
            f"shiftleft(prefix, {PREFIX_STEP}) | (({next_bits_sql}) ^ flip) AS prefix",
            "spare - bit_count(flip) AS spare",
        )
    )


def _link_within_buckets(df: DataFrame, prefix_bits: int, radius: int) -> DataFrame:
    def link_bucket(bucket: pa.Table) -> pa.Table:
        fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((fingerprints, bucket["spare"].to_numpy()))
        fingerprints = fingerprints[order]
        flip_budgets = bucket["spare"].to_numpy()[order]
        a, b = _colliding_pairs(fingerprints, flip_budgets, BITS - prefix_bits)
        within_radius = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= radius
        a, b = fingerprints.view(np.int64)[
            _spanning_forest(a[within_radius], b[within_radius])
        ]
        return pa.table({"a": a, "b": b})

    # Rows are small but expensive to process, so partitions must not be coalesced by size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, "prefix")
        .groupBy("prefix")
        .applyInArrow(link_bucket, "a LONG, b LONG")
    )


def _colliding_pairs(
    fingerprints: np.ndarray, flip_budgets: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs linking each variant's fingerprints to the one nearest to it.

    If the variant is the midpoint of any matching pair, the nearest fingerprint is within the radius
    of all the others, even for an odd radius. ``fingerprints`` must be sorted by ``flip_budgets``.
    """
    suffixes = fingerprints & np.uint64((1 << suffix_bits) - 1)
    balls = [
        _hamming_ball_masks(suffix_bits, flips) for flips in range(flip_budgets[-1] + 1)
    ]
    variants = np.concatenate(
        [
            (suffixes[flip_budgets == flips, None] ^ ball).ravel()
            for flips, ball in enumerate(balls)
        ]
    )
    candidate_indices = _find_duplicate_candidates(variants)
    end_offsets = np.cumsum(np.array([len(ball) for ball in balls])[flip_budgets])
    source_indices = np.searchsorted(end_offsets, candidate_indices, "right")
    variants = variants[candidate_indices]
    flips_left = flip_budgets[source_indices] - np.bitwise_count(
        variants ^ suffixes[source_indices]
    )
    order = np.lexsort((-flips_left, variants))
    source_indices = source_indices[order]
    variants = variants[order]
    nearest = source_indices[np.searchsorted(variants, variants)]
    return np.divmod(
        np.unique(
            (nearest * len(fingerprints) + source_indices)[nearest != source_indices]
        ),
        len(fingerprints),
    )


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated values, plus a few false positives.

    Sorting the values and recording duplicates in a hashed bitmap is far cheaper than an argsort.
    """

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys * _GOLDEN_RATIO >> np.uint64(BITS - _FILTER_BITS)).view(np.int64)

    sorted_values = np.sort(values)
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    bitmap[
        hash_to_slots(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    ] = True
    return np.flatnonzero(bitmap[hash_to_slots(values)])


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the edge endpoints of a spanning forest, built with union-find in input order."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = node = parent.get(parent[node], parent[node])
        return node

    forest_edges = []
    for edge in zip(a.tolist(), b.tolist()):
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
            forest_edges.append(edge)
    return np.array(forest_edges, np.int64).reshape(-1, 2).T


def _ball_size(num_bits: int, max_flips: int) -> int:
    return sum(math.comb(num_bits, flips) for flips in range(max_flips + 1))


@cache
def _hamming_ball_masks(num_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks over the lowest ``num_bits`` bits with at most ``max_flips`` bits set."""
    bit_combinations = (
        positions
        for flips in range(max_flips + 1)
        for positions in combinations(range(num_bits), flips)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    )
