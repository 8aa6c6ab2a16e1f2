import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clickledger.llm.bin_completion import best_fit, lower_bound, pack_sizes
from clickledger.llm.packing import (
    _assign_groups,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from clickledger.llm.queries import packed_documents, read_table
from clickledger.llm.tokenizing import Vocabulary
from clickledger.sources.literal import create_local_df
from clickledger.storage.scratch import materialize
from tests.llm.corpus import documents, random_text

TOKENIZER_FILE = "word_bpe_49k.json"


def optimal_bin_count(sizes, capacity, loads=()) -> int:
    if not sizes:
        return len(loads)
    size, loads = sizes[0], (*loads, 0)
    options = {
        tuple(sorted(filter(None, (*loads[:i], load + size, *loads[i + 1 :]))))
        for i, load in enumerate(loads)
        if load + size <= capacity
    }
    return min(optimal_bin_count(sizes[1:], capacity, option) for option in options)


def sequence_lengths(packed_rows, capacity) -> list[int]:
    """Return the sequence lengths, asserting that each sequence is contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=10))
def test_small_cases_are_packed_optimally(sizes):
    bins = pack_sizes(sizes, 30)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        lower_bound(sizes, 30)
        <= len(bins)
        == optimal_bin_count(sorted(sizes, reverse=True), 30)
    )


def test_bin_completion_beats_best_fit_on_adversarial_input():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (len(best_fit(sizes, 100)), len(pack_sizes(sizes, 100))) == (110, 90)


def test_query_packs_all_tokens_near_optimally(spark, tables, tokenizer_of):
    expected = []
    tokenizer = tokenizer_of(TOKENIZER_FILE)
    for doc in read_table(spark, tables / "sf0.01", "documents").collect():
        ids = np.array(
            tokenizer.encode(doc.text, add_special_tokens=False).ids + [1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (
                    doc.doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    packed_rows = packed_documents(spark, tables / "sf0.01").collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    min_sequences = lower_bound((row[3] for row in expected), 4096)
    assert len(sequence_lengths(packed_rows, 4096)) <= min_sequences + 1


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer_of):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, "b c"),
        (5, "b c"),
        (None, "d"),
    ]
    rows.append((6, random_text(1, 5000)))
    pieces = split_documents(
        documents(spark, rows), Vocabulary.load(spark, TOKENIZER_FILE, end_id=1), 16
    )
    packed_df = pack_pieces(
        pieces.withColumn("offset", F.lit("extra")), 16, group_pieces=200
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id].append(ids[row.offset : row.offset + row.length].tolist())
    expected = defaultdict(list)
    tokenizer = tokenizer_of(TOKENIZER_FILE)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected[doc_id] += [
            ids[start : start + 16] for start in range(0, len(ids), 16)
        ]
    assert restored == expected
    assert (restored[1], len(restored[3]), restored[4][1]) == ([[1]], 1, [1])


def test_grouped_packing_is_efficient_and_independent_of_row_order(spark):
    rng = random.Random(1)
    rows = [(n, 0, 37 if n % 3 == 0 else rng.randint(1, 100)) for n in range(6000)]
    first, second = (
        sorted(pack_pieces(pieces, 100, group_pieces=1000).collect())
        for input_rows in (rows, rows[::-1])
        for pieces in [
            create_local_df(spark, input_rows, "doc_id LONG, piece INT, length LONG")
        ]
    )
    assert first == second
    assert len(sequence_lengths(first, 100)) < 1.02 * len(
        best_fit((row[2] for row in rows), 100)
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_duplicate_and_null_ids_do_not_skew_groups(request, session):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    range_df = request.getfixturevalue(session).range(6000)
    pieces = range_df.selectExpr(
        doc_id_expr, "0 AS piece", "10L AS length", "'extra' AS row", "1 AS by_key"
    )
    groups = (
        _assign_groups(materialize(pieces), groups=30, size=200)
        .groupBy("sequence_id")
        .count()
    )
    assert groups.count() == 30 and groups.filter("count > 400").isEmpty()
    packed_rows = pack_pieces(pieces, 100, group_pieces=200).collect()
    assert sequence_lengths(packed_rows, 100) == [100] * 600
    assert {(piece["row"], piece.by_key) for piece in packed_rows} == {("extra", 1)}


def test_underfilled_sequences_are_repacked_across_groups(spark):
    pieces = spark.range(400).selectExpr("id AS doc_id", "0 AS piece", "10L AS length")
    assert (
        sequence_lengths(pack_pieces(pieces, 100, group_pieces=50).collect(), 100)
        == [100] * 40
    )


def test_empty_input_yields_no_sequences_and_oversized_pieces_raise(spark):
    pieces = split_documents(
        documents(spark, []), Vocabulary.load(spark, TOKENIZER_FILE, end_id=1), 16
    )
    assert assemble_sequences(pack_pieces(pieces, 16)).collect() == []
    oversized = create_local_df(
        spark, [(1, 0, 17)], "doc_id LONG, piece INT, length LONG"
    )
    with pytest.raises(PythonException, match="from 1 to 16"):
        pack_pieces(oversized, 16).collect()
