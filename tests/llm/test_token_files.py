import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from clickledger.llm.bit_packing import (
    TokenReader,
    TokenWriter,
    required_bit_width,
    pack_bits,
    unpack_bits,
)
from clickledger.llm.queries import read_table, stored_tokens
from clickledger.llm.token_files import TokenStore
from clickledger.llm.tokenizing import Vocabulary
from tests.llm.corpus import documents, random_text

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encode(tokenizer_of):
    tokenizer = tokenizer_of(TOKENIZER_FILE)
    return lambda text: np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, TOKENIZER_FILE, end_id=2)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 2**bits, count).astype(np.uint32)
        packed_int = sum(int(value) << bits * i for i, value in enumerate(ids))
        assert pack_bits(ids, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert np.array_equal(unpack_bits(pack_bits(ids, bits), bits, count), ids)


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [required_bit_width(size) for size in (1, 2, 3, 32000, 65536, 65537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="more than 3 bits"):
        pack_bits(np.array([8]), 3)


def test_reader_reads_any_token_range_and_rejects_truncated_file():
    ids = np.arange(47, dtype=np.uint32) * 41
    sink = pa.BufferOutputStream()
    writer = TokenWriter(sink, bits=11, block_tokens=10)
    writer.add(pa.array([None, 4], pa.int64()), ids[:13], np.array([0, 1, 13]))
    writer.add(pa.array([9]), ids[13:], np.array([0, 34]))
    writer.finish()
    content = sink.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.starts.tolist()) == (
        [None, 4, 9],
        [0, 1, 13, 47],
    )
    for start in range(48):
        for stop in range(start, 48):
            assert np.array_equal(reader.tokens(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.tokens(40, 48)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(pa.BufferReader(content[:-1]))


def test_query_matches_reference_tokenizer(spark, tables, encode):
    expected, start = [], 0
    for doc in (
        read_table(spark, tables / "sf0.001", "documents").orderBy("doc_id").collect()
    ):
        ids = encode(doc.text)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(stored_tokens(spark, tables / "sf0.001").collect()) == expected


def test_edge_case_rows_round_trip_through_multiple_files(
    spark, tmp_path, vocabulary, encode
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rows = [(n * 7 % 61, random_text(n, 30)) for n in range(1, 61)]
    rows += [
        (None, "no id"),
        (-5, None),
        (70, ""),
        (71, "é"),
        (71, "é"),
        (72, "ab cd " * 800_000),
    ]
    store = TokenStore(session, tmp_path / "a folder")
    store.write(
        documents(session, rows), vocabulary, file_tokens=500, block_tokens=1000
    )

    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "a folder" / "tokens" / "00000000-000000-unlisted.bin").write_bytes(
        b"half a file"
    )
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = encode(text)
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert store.manifest().count() > 8
    assert [tuple(row) for row in store.read().orderBy("start").collect()] == expected
    filtered_rows = store.read(doc_ids=[-5, 30, 71, 999]).orderBy("start").collect()
    assert [tuple(row) for row in filtered_rows] == [
        row for row in expected if row[0] in (-5, 30, 71)
    ]
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.bin"))
    assert 2 * start < stored_bytes < 2.02 * start


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, tmp_path, vocabulary, encode
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(0, 800, numPartitions=8).selectExpr(
        "7L AS doc_id", "'again' AS text"
    )
    store = TokenStore(session, tmp_path)
    store.write(docs, vocabulary)
    assert max(file.n_documents for file in store.manifest().collect()) <= 300
    ids = encode("again")
    assert sorted(store.read().collect()) == [
        (7, i * len(ids), len(ids), ids.tobytes()) for i in range(800)
    ]


def test_empty_corpus_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, vocabulary
):
    store = TokenStore(spark, tmp_path)
    store.write(documents(spark, []), vocabulary)
    assert store.read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, [(1, "text")]), vocabulary)
