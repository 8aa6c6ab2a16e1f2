"""Pack documents into fixed-length training sequences, splitting only those that don't fit in one.

``split_documents`` tokenizes documents into pieces, ``pack_pieces`` assigns pieces to sequences,
and ``assemble_sequences`` concatenates each sequence's token ids. Token ids are stored as
little-endian unsigned 32-bit integers in a binary column.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.llm.bin_completion import STEPS_PER_ITEM, pack_sizes
from clickledger.llm.documents import select_id_and_text
from clickledger.llm.tokenizing import Vocabulary
from clickledger.llm.workers import split_runs, prepare_workers
from clickledger.operators.lookup import Lookup
from clickledger.storage.scratch import materialize

PIECES_PER_GROUP = 8192

_PIECE_SCHEMA = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    The end token is appended to every document, so null or empty text yields one single-token
    piece. Long documents are split every ``capacity`` tokens. Each row is a separate document, even
    if its id is null or duplicated. Only ``doc_id`` and ``text`` are read.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in vocabulary.encode(batches):
            row_indices, boundaries = split_runs(offsets, capacity)
            starts = boundaries[:-1] - offsets[row_indices]
            token_ids = token_ids.astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": (starts // capacity).astype(np.int32),
                    "start": starts,
                    "length": np.diff(boundaries),
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(token_ids, boundaries[1:-1])
                    ],
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = PIECES_PER_GROUP,
    steps_per_item: int = STEPS_PER_ITEM,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, replacing any columns of those names.

    Pieces need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. They are
    hash-partitioned into groups of about ``group_pieces``, each a representative sample of lengths,
    and every group is packed by bin completion. A second pass repacks the least-filled sequence
    from every group, so partitioning costs little packing efficiency. Pieces of equal length are
    placed in id order, and empty input yields no sequences. Groups stay close to the target size
    even when ids are heavily skewed.
    """
    prepare_workers(pieces.sparkSession)
    pack = partial(
        _pack_in_groups, capacity=capacity, size=group_pieces, steps=steps_per_item
    )
    first_pass = materialize(pack(pieces))
    needs_repacking = F.col("sequence_id") < 0
    finalized = first_pass.filter(~needs_repacking).withColumn(
        "sequence_id", F.expr("2 * sequence_id")
    )
    odd_id = F.expr("2 * abs(sequence_id) - 1")
    return finalized.unionByName(
        pack(first_pass.filter(needs_repacking)).withColumn("sequence_id", odd_id)
    )


def _pack_in_groups(
    pieces: DataFrame, capacity: int, size: int, steps: int
) -> DataFrame:
    """Pack pieces into sequences numbered from 1, negating the id of each group's least filled."""
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    num_groups = max(1, round(materialized.count() / size))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "descending"), ("piece", "descending")])
        lengths = group["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        bin_indices, offsets = _compute_placements(
            lengths, sorted(pack_sizes(lengths, capacity, steps), key=sum)
        )
        # sequence_id still holds the group id here; adding it makes the ids unique across groups.
        sequence_ids = bin_indices * num_groups + group["sequence_id"].to_numpy() + 1
        return (
            group.drop_columns("sequence_id")
            .append_column(
                "sequence_id",
                pa.array(np.where(bin_indices == 0, -sequence_ids, sequence_ids)),
            )
            .append_column("offset", pa.array(offsets))
        )

    output_schema = (
        StructType([*materialized.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    num_partitions = min(
        num_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        _assign_groups(materialized, num_groups, size)
        .repartition(num_partitions, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_group, output_schema)
    )


def _assign_groups(materialized: DataFrame, groups: int, size: int) -> DataFrame:
    """Assign each piece a group id, stored in ``sequence_id``.

    Pieces are hashed by key, so the assignment is independent of row order. Only null or duplicate
    ids can skew a group; its pieces are then redistributed across all groups by hashing their file
    name and row index in the materialized table.
    """
    hashed = materialized.selectExpr(
        "struct(*) AS row",
        f"pmod(xxhash64(doc_id, piece, length), {groups}) AS by_key",
        f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {groups}) AS by_place",
    )
    group_counts = hashed.groupBy("by_key").agg(F.count("*").alias("crowd"))
    skewed_groups = Lookup(group_counts.filter(F.col("crowd") > 2 * size), ["by_key"])
    group_id_expr = "if(crowd IS NULL, by_key, by_place) AS sequence_id"
    return skewed_groups.join(hashed, "left").selectExpr("row.*", group_id_expr)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A sequence has at most as many pieces as tokens, so the ``collect_list`` size is bounded.
    """
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _compute_placements(lengths: list[int], bins: list[list[int]]) -> np.ndarray:
    """Return each item's bin index and offset. Equal-length items are placed in reverse order."""
    items_by_length = defaultdict(list)
    for item_index, length in enumerate(lengths):
        items_by_length[length].append(item_index)
    placements = np.empty((len(lengths), 2), np.int64)
    for bin_index, bin_lengths in enumerate(bins):
        offset = 0
        for length in bin_lengths:
            placements[items_by_length[length].pop()] = bin_index, offset
            offset += length
    return placements.T
