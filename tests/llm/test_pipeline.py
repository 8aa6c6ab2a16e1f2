import pytest

import corpus_pipeline
from clickledger.llm.queries import read_table
from clickledger.sources.literal import create_local_df
from clickledger.storage.scratch import materialize
from tests.llm.corpus import random_text, with_conflicting_columns

BENCHMARK_ITEM = random_text(100, 25)
ORIGINAL_TEXT = random_text(101, 2000)


def write_tables(spark, data_dir, docs) -> str:
    docs_df = with_conflicting_columns(
        create_local_df(spark, docs, "doc_id LONG, text STRING, lang STRING")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id LONG, text STRING"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean = [(n, random_text(n, 200), "xx" if n % 4 else None) for n in range(20)]
    clean += [(20, ORIGINAL_TEXT, "xx"), (21, random_text(21, 50_000), None)]
    unknown_language = [
        (30, None, "xx"),
        (31, "", None),
        (32, "1 2", "xx"),
        (33, "другой язык", None),
    ]
    duplicates = [
        (40, ORIGINAL_TEXT, "xx"),
        (41, ORIGINAL_TEXT + " and more", "xx"),
        clean[0],
    ]
    leaks = [
        (
            50,
            f"{random_text(50, 80)} {BENCHMARK_ITEM.title()}. {random_text(51, 80)}",
            "xx",
        )
    ]
    data_dir = write_tables(
        spark, tmp_path, clean + unknown_language + duplicates + leaks
    )

    docs = original = read_table(spark, data_dir, "documents")
    expected_by_stage = [clean + duplicates + leaks, clean + leaks, clean]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == original.dtypes
        assert sorted(row[:3] for row in docs.collect()) == sorted(expected)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == list(range(22))


@pytest.mark.parametrize("docs", [[], [(1, None, None)]])
def test_empty_or_fully_filtered_input_yields_no_sequences(spark, tmp_path, docs):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs)).collect() == []
    )
