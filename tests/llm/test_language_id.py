import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_languages,
)
from clickledger.llm.queries import document_languages, read_table
from clickledger.llm.suffix_automaton import build_automaton, count_phrases
from clickledger.sources.literal import create_local_df
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

LATIN, GREEK = "abcdefg", "αβγδεζη"


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang STRING, text STRING")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [("la", random_text(1, 900, LATIN)), ("el", random_text(2, 900, GREEK))]
    invalid_rows = [(None, random_text(3, 50)), ("xx", None), ("yy", "12 34")]
    return train_languages(make_labelled_df(spark, rows + invalid_rows))


def brute_force_phrase_count(reference: str, text: str) -> int:
    count = start = 0
    while start < len(text):
        end = start
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end + 1
    return count


@settings(deadline=None, database=None)
@given(
    st.text("abcé", max_size=60), st.lists(st.text("abcdéè©", max_size=30), min_size=1)
)
def test_automaton_phrase_counts_match_brute_force(reference, texts):
    byte_matrix = np.array(
        [list(text.encode().ljust(64, b"\0")) for text in texts], np.uint8
    ).T
    counts = count_phrases(build_automaton(reference.encode()), byte_matrix)
    assert counts.tolist() == [
        brute_force_phrase_count(reference, text) for text in texts
    ]


def test_held_out_accuracy_meets_threshold(spark, shop_data):
    labels_df = read_table(spark, shop_data, "documents").select("doc_id", "lang")
    rows = document_languages(spark, shop_data).join(labels_df, "doc_id").collect()
    held_out = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert np.mean(held_out) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_predictions_for_edge_case_rows(spark, model):
    greek = random_text(5, 20, GREEK)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, greek),
        (4, greek),
        (None, greek.upper()),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [language.name for language in model.languages] == ["el", "la"]
    assert [tuple(row) for row in predictions[:3]] == [
        (n, "und", 0.0, None) for n in (1, 2, 3)
    ]
    assert [row.doc_id for row in predictions[3:]] == [4, 4, None]
    assert (
        len({row[1:] for row in predictions[3:]}) == 1
        and predictions[3].lang_pred == "el"
    )


def test_long_text_is_not_classified_by_prefix_only(spark, model):
    text = random_text(6, 20_000, LATIN) + " " + random_text(7, 400_000, GREEK)
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "el"
    )


def test_ties_break_alphabetically_with_expected_bits_per_char(spark):
    tied_model = train_languages(
        make_labelled_df(spark, [("b", "one two"), ("a", "One, two!")])
    )
    prediction = identify_languages(
        documents(spark, [(1, "two one")]), tied_model
    ).first()
    # " two one " parses as " two " plus the mismatched "o", then "ne "; the reference is 9 bytes.
    assert prediction.bits_per_char == pytest.approx(2 * math.log2(9 + 256) / 9)
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(0.5))


def test_model_is_bounded_and_ignores_row_order_and_duplicates(spark):
    rows = [("la", random_text(seed, 100, LATIN)) for seed in range(30)]
    first, second = (
        train_languages(
            make_labelled_df(spark, training_rows), sample_size=4
        ).languages[0]
        for training_rows in (rows, rows[::-1] + rows[:1] * 50)
    )
    assert np.array_equal(first.automaton, second.automaton)
    assert first.phrase_bits <= math.log2(4 * 257 + 256)


def test_filtering_rejects_unknown_scripts_and_keeps_all_columns(spark, model):
    rows = [
        (1, random_text(8, 30, LATIN)),
        (2, random_text(9, 30, "абвгде")),
        (3, None),
        (4, "404"),
    ]
    docs = documents(spark, rows)
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.collect() == docs.filter("doc_id = 1").collect()
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_empty_model_predicts_undetermined_and_keeps_valid_text(spark, model):
    empty_model = train_languages(make_labelled_df(spark, []))
    docs = documents(spark, [(1, "word"), (2, None)])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language_score(docs, empty_model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), model).collect() == []
