from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from clickledger.llm.tokenizing import WordEncoder
from clickledger.llm.workers import iter_text_slices

FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u2003",
        "\u3000",
        "\0",
        "\u0301",
    ],
    *[
        "a",
        "The",
        "'s",
        "'",
        "12",
        ".",
        ",",
        "~",
        "é",
        "ß",
        "Σ",
        "İ",
        "語",
        "🙂",
        "<|endoftext|>",
    ],
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
)


def assert_matches_reference_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("memory_bytes", [2000, 10**8])
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_of, file, memory_bytes):
    tokenizer = tokenizer_of(file)
    encoder = WordEncoder(tokenizer, memory_bytes)

    @settings(deadline=None, database=None, max_examples=400)
    @given(TEXTS)
    def check(texts):
        assert_matches_reference_tokenizer(encoder, tokenizer, texts)

    check()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_are_not_retokenized(tokenizer_of, file):
    tokenizer_spy = Mock(wraps=tokenizer_of(file))
    encoder = WordEncoder(tokenizer_spy)
    encoder.encode(pa.array(["So one, two and three."]))
    tokenizer_spy.reset_mock()
    assert_matches_reference_tokenizer(
        encoder, tokenizer_of(file), ["So three and two, one."]
    )
    assert tokenizer_spy.mock_calls == []


def test_falls_back_to_full_text_when_tokenizer_does_not_split_on_spaces(tokenizer_of):
    tokenizer = tokenizer_of("word_bpe_49k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    assert_matches_reference_tokenizer(
        WordEncoder(tokenizer), tokenizer, ["one of the things", None, "a b"]
    )


def test_slices_are_bounded_and_preserve_all_rows():
    texts = ["aaa", None, "bb", "c" * 20, "", "dd", "ee", "f"]
    slices = iter_text_slices([pa.record_batch({"text": texts})], max_bytes=4)
    assert [batch["text"].to_pylist() for batch in slices] == [
        *[["aaa", None], ["bb"], ["c" * 20], ["", "dd", "ee"], ["f"]]
    ]
