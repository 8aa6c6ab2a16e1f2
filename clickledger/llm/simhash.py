"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so a group of exact duplicates costs as much as a single document.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickledger.llm.documents import ROW_KEY, wrap_rows_with_key, with_row_key
from clickledger.llm.hamming_balls import BITS, MAX_BUCKET_VARIANTS, link_fingerprints
from clickledger.llm.workers import prepare_workers
from clickledger.operators.components import connected_components
from clickledger.operators.lookup import Lookup
from clickledger.storage.scratch import materialize

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Hash long texts in chunks of whole words, so their shingles are never all in memory at once.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and a
    component's id is its minimum ``doc_id``. Texts that are null or have no words get fingerprint
    zero, which is matched like any other. Duplicate rows are preserved, ``component_id`` is null
    only if all ids in the component are, and columns besides ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return (
        _find_representatives(fingerprints, max_distance, max_bucket_variants)
        .join(fingerprints, "left")
        .selectExpr(
            "doc_id",
            "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
            "coalesce(leader_id, doc_id) AS component_id",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``group_near_duplicates``.

    The row with the minimum id is kept, with ties broken by text hash. Among rows with the same id
    and text, the choice is arbitrary.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = _find_representatives(
        fingerprints, max_distance, MAX_BUCKET_VARIANTS
    ).join(fingerprints)
    # Only rows with these keys need deduplication; all others pass through without a shuffle.
    duplicate_keys = Lookup(
        grouped.groupBy(*ROW_KEY)
        .agg(
            F.expr("any(doc_id <=> leader_id AND text_hash = leader_hash) AS leads"),
            F.expr("count(*) AS copies"),
        )
        .filter("NOT leads OR copies > 1"),
        ROW_KEY,
    )
    keyed_rows = wrap_rows_with_key(docs)
    deduplicated = duplicate_keys.join(keyed_rows, "left_anti")
    if not duplicate_keys.table.filter("leads").isEmpty():
        tied_rows = (
            duplicate_keys.join(keyed_rows).filter("leads").select(*keyed_rows.columns)
        )
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(ROW_KEY))
    return deduplicated.select("row.*")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of a UTF-8 text: the bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle, and tied bits are set to 0.
    """
    bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if not n_shingles:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return a materialized DataFrame with each row's key and fingerprint."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                simhash(text.as_py() or b"", shingle_words) for text in batch["text"]
            )
            signed = pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))
            yield batch.select(ROW_KEY).append_column("fingerprint", signed)

    prepare_workers(docs.sparkSession)
    texts = with_row_key(docs, F.col("text").cast("binary"))
    return materialize(
        texts.mapInArrow(
            fingerprint_batches, "doc_id LONG, text_hash LONG, fingerprint LONG"
        )
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int, max_bucket_variants: int
) -> Lookup:
    """Map each fingerprint to its component's minimum row key, omitting single-row components."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr(
                "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first"
            ),
            F.expr("count(*) AS copies"),
        )
    )
    edges = link_fingerprints(distinct_fingerprints, max_distance, max_bucket_variants)
    nodes = connected_components(edges).selectExpr(
        "explode(array(node, root)) AS node", "root"
    )
    grouped = materialize(
        distinct_fingerprints.join(
            nodes.distinct(), F.col("fingerprint") == F.col("node"), "left"
        )
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    representatives = Lookup(
        grouped.groupBy("root")
        .agg(F.min("first").alias("first"))
        .selectExpr(
            "root", "first.doc_id AS leader_id", "first.text_hash AS leader_hash"
        ),
        ["root"],
    )
    return Lookup(
        representatives.join(grouped.drop("first")).drop("root"), ["fingerprint"]
    )
