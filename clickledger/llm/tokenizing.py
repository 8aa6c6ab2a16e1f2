"""Batch tokenization that produces exactly the same token ids as the ``tokenizers`` library.

Most words in a corpus recur, so each worker caches token ids by word and calls the library only
for cache misses.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clickledger.llm.workers import (
    lengths_to_offsets,
    prepare_workers,
    iter_text_slices,
    utf8_buffers,
)

MAX_CACHE_BYTES = 40 * 1024 * 1024

_WORDS_PER_CALL = 256
_SPACE = 0x20
# Joins uncached words, so that one call can encode many and the ids can be split by word again.
_WORD_SEPARATOR = " ~"
# Texts are split into words only if this probe gives the same ids word by word as it does whole.
_PROBE_TEXT = "It's one  of the\n\n 12 345 things, e.g. New York: ΟΔΟΣ été \xa0x \u0301y   日本 end.\n "


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer's JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Only the driver needs the file. Its size depends only on the vocabulary.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        definition = path.read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        prepare_workers(spark)
        return cls(spark.sparkContext.broadcast(definition), max_id + 1, end_id)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its flattened token ids and document offsets; runs in a task.

        ``end_id`` is the only special token added, and the only token of a null or empty text.
        """
        encoder = _get_cached_encoder(self.definition.value)
        for batch in iter_text_slices(batches):
            ids, offsets = encoder.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class WordEncoder:
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, tokenizer: Tokenizer, max_cache_bytes: int = MAX_CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory_bytes = max_cache_bytes
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._words = pa.array([], pa.binary())
        self._ids = self._encode_each(self._words)
        self._uses = np.empty(0, np.float32)
        probe = pa.array([_PROBE_TEXT.encode()])
        by_word, by_text = (
            self._encode_each(parts) for parts in (_split_texts(probe, True)[0], probe)
        )
        self._by_word = by_word.flatten().equals(by_text.flatten())
        self._divider = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of the text boundaries."""
        words, word_offsets = _split_texts(texts, self._by_word)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[word_offsets].astype(np.int64)
        return ids.flatten().to_numpy().astype(np.uint32), offsets

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(misses)])
        self._uses = np.append(
            self._uses + (match_indices >= 0), np.zeros(len(misses), np.float32)
        )
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget_rarer_half()
        return ids

    def _forget_rarer_half(self) -> None:
        top_indices = np.argpartition(-self._uses, len(self._uses) // 2)[
            : len(self._uses) // 2
        ]
        self._words, self._ids = self._words.take(top_indices), self._ids.take(
            top_indices
        )
        # Decay the hit counts so that the cache adapts when the corpus language changes.
        self._uses = self._uses[top_indices] / 2

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode words as joined text where that preserves their boundaries, else separately."""
        if not self._by_word or len(self._divider) != 1:
            return self._encode_each(words)
        data, offsets = utf8_buffers(words)
        is_joinable = (data[offsets[:-1]] == _SPACE) & _is_non_whitespace_end(data)[
            offsets[1:] - 1
        ]
        parts = [
            self._encode_each(words.filter(is_joinable), self._encode_joined),
            self._encode_each(words.filter(~is_joinable)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_joinable, kind="stable"))
        )

    def _encode_each(
        self, words: pa.Array, encode_fn: Callable | None = None
    ) -> pa.ListArray:
        ids = [np.empty(0, self._id_type)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded, word_indices = (encode_fn or self._encode_apart)(batch)
            ids.append(np.array(encoded, self._id_type))
            counts.append(
                np.bincount(np.array(word_indices, np.int64), minlength=len(batch))
            )
        offsets = lengths_to_offsets(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def _encode_apart(self, words: list[bytes]) -> tuple[Sequence[int], Sequence[int]]:
        """Encode words separately, returning the token ids and each token's word index."""
        texts = [word.decode(errors="replace") for word in words]
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, encoded.word_ids

    def _encode_joined(self, words: list[bytes]) -> tuple[Sequence[int], Sequence[int]]:
        """Encode words as one joined text, about twice as fast as ``_encode_apart``.

        Falls back to that method if a word contains the separator token.
        """
        text = _WORD_SEPARATOR.encode().join(words).decode(errors="replace")
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        is_separator = ids == self._divider[0]
        if is_separator.sum() != len(words) - 1:
            return self._encode_apart(words)
        return ids[~is_separator], is_separator.cumsum()[~is_separator]


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> WordEncoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(Tokenizer.from_str(definition))


def _split_texts(texts: pa.Array, split_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into consecutive segments; return them and the text boundaries as indices.

    With ``split_words``, split before a space that follows a non-whitespace character, and between
    an ASCII letter and a comma or period.
    """
    data, offsets = utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_words:
        lowercased = data[:-1] | 0x20
        next_bytes = data[1:]
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_boundary[1:-1] = _is_non_whitespace_end(data)[:-1] & (next_bytes == _SPACE)
        is_boundary[1:-1] |= is_letter & (
            (next_bytes == ord(",")) | (next_bytes == ord("."))
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return segments, np.searchsorted(boundaries, offsets)


def _is_non_whitespace_end(data: np.ndarray) -> np.ndarray:
    """Flag bytes that end a known non-whitespace character: printable ASCII or U+00C0-07FF."""
    mask = (data > _SPACE) & (data < 0x7F)
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return mask
