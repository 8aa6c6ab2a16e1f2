"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases found in a language's reference text. Encoding a
phrase costs the logarithm of the reference length, so the phrase count times that cost estimates
the text's cross entropy, regardless of training set size. The lowest-cost language is predicted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.suffix_automaton import (
    PADDING,
    build_automaton,
    count_phrases,
    is_character_start,
)
from clickledger.llm.workers import (
    split_runs,
    prepare_workers,
    iter_text_slices,
    utf8_buffers,
)
from clickledger.operators.lookup import Lookup
from clickledger.storage.scratch import materialize

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# Parsing is vectorized across segments, so a long text costs no more per byte than many short
# ones. Phrases end at segment boundaries, which affects all languages equally.
SEGMENT_BYTES = 512
# Mean phrase length at chance level. Below it, a text barely shares the language's alphabet.
CHANCE_PHRASE_CHARS = 1.5
# The automata are broadcast. They take about 20 bytes for each byte of reference text.
MAX_REFERENCE_CHARS = 32 * 1024 * 1024

_PREDICTION_SCHEMA = "STRUCT<lang_pred: STRING, score: DOUBLE, bits_per_char: DOUBLE>"


@dataclass(frozen=True)
class Language:
    """A trained language: its label, suffix automaton and cost per phrase in bits."""

    name: str
    automaton: np.ndarray
    phrase_bits: float


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model holding the trained languages, sorted by name."""

    languages: tuple[Language, ...]

    def guess(self, spark: SparkSession, text: Column) -> Column:
        """Predict a struct of ``lang_pred``, ``score`` and ``bits_per_char`` for the full ``text``.

        ``score`` is the predicted language's likelihood, normalised over all languages and a null
        model of chance matches, so it is near 0 for a script not seen in training. Ties are broken
        by name. Null text, text without letters, or an empty model gives ``und`` with score 0 and
        null ``bits_per_char``.
        """
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            _PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined
        prepare_workers(spark)
        broadcast_languages = spark.sparkContext.broadcast(self.languages)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = iter_text_slices([pa.record_batch({"text": texts})])
                yield pa.concat_arrays(
                    [
                        _predict_languages(broadcast_languages.value, chunk["text"])
                        for chunk in chunks
                    ]
                )

        # Mark as nondeterministic so the optimizer doesn't rerun the UDF for each field or filter.
        return cross_parse.asNondeterministic()(_normalise_text(text))


def train_languages(labelled_docs: DataFrame, sample_size: int = 800) -> LanguageModel:
    """Train one automaton per ``lang`` on the ``text`` column.

    For each language, up to ``sample_size`` distinct texts are sampled by hash, and from those up
    to ``sample_size`` passages of ``PASSAGE_CHARS`` characters. The model is therefore independent
    of row order and duplicates. Rows without a label or any letters are ignored, and an empty table
    gives an empty model.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    ).filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    sampled_keys = Lookup(
        _sample_per_language(valid_docs.select("lang", "draw"), sample_size),
        ["lang", "draw"],
    )
    passage_array = F.regexp_extract_all(
        _normalise_text(F.col("text")), F.lit(f".{{1,{PASSAGE_CHARS}}}"), 0
    )
    passages = (
        sampled_keys.matching(valid_docs)
        .select("lang", F.explode(passage_array).alias("passage"))
        .withColumn("draw", F.xxhash64("passage"))
    )
    sample = materialize(_sample_per_language(passages, sample_size))
    if sample.count() * PASSAGE_CHARS > MAX_REFERENCE_CHARS:
        raise ValueError(
            "too many languages for this sample_size: the model wouldn't fit a task"
        )
    prepare_workers(spark)
    schema = "lang STRING, automaton BINARY, phrase_bits DOUBLE"
    automata = _group_by_language(sample).applyInArrow(_train_language, schema)
    return LanguageModel(
        tuple(
            Language(row.lang, np.frombuffer(row.automaton, np.uint32), row.phrase_bits)
            for row in sorted(automata.collect())
        )
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.guess`` fields for each row, including duplicates.

    The prediction uses only ``text``; other columns are ignored. No shuffle is required.
    """
    prediction = model.guess(docs.sparkSession, F.col("text"))
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows with a language score of at least ``min_score``, preserving all columns.

    Null texts and texts without letters are always dropped. An empty model cannot score the
    remaining rows, so it keeps them all.
    """
    valid_docs = docs.filter(_has_letter(F.col("text")))
    if not model.languages:
        return valid_docs
    return valid_docs.filter(
        model.guess(docs.sparkSession, F.col("text"))["score"] >= min_score
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalise_text(text: Column) -> Column:
    """Return the lowercased words surrounded by single spaces, or null if there are no letters."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    # Single spaces between words are not matched, which avoids most replacements.
    separator_pattern = r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]"
    return F.when(_has_letter(text), F.regexp_replace(padded, separator_pattern, " "))


def _sample_per_language(df: DataFrame, num_buckets: int) -> DataFrame:
    """Bucket each language's rows by the ``draw`` hash and keep the lowest-hash row per bucket.

    Using an aggregation avoids sending all rows of a dominant language to a single task.
    """
    buckets = df.groupBy("lang", F.pmod("draw", F.lit(num_buckets)))
    return buckets.agg(F.min_by(F.struct("*"), "draw").alias("drawn")).select("drawn.*")


def _group_by_language(sample: DataFrame) -> GroupedData:
    """Group by language with one partition each, so Spark doesn't coalesce them into one task."""
    names = sorted(sample.agg(F.collect_set("lang")).first()[0])
    partition_id = (
        F.array_position(F.lit(names).cast("array<string>"), F.col("lang")).cast("int")
        - 1
    )
    indexed_sample = sample.withColumn("task", partition_id)
    return indexed_sample.repartitionById(max(1, len(names)), "task").groupBy("task")


def _train_language(passages: pa.Table) -> pa.Table:
    reference = "\n".join(passages.sort_by("draw")["passage"].to_pylist()).encode()
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "automaton": [build_automaton(reference).tobytes()],
            # A phrase starts at a position in the reference, or with one of 256 unmatched bytes.
            "phrase_bits": [math.log2(len(reference) + 256)],
        }
    )


def _predict_languages(
    languages: tuple[Language, ...], texts: pa.Array
) -> pa.StructArray:
    data, offsets = utf8_buffers(texts)
    text_indices, segment_offsets = split_runs(offsets, SEGMENT_BYTES)
    segments = np.full((len(text_indices), SEGMENT_BYTES), PADDING, np.uint8)
    segments[np.arange(SEGMENT_BYTES) < np.diff(segment_offsets)[:, None]] = data
    lanes = np.ascontiguousarray(segments.T)
    bits = np.array(
        [
            np.bincount(
                text_indices, count_phrases(language.automaton, lanes), len(texts)
            )
            * language.phrase_bits
            for language in languages
        ]
    )
    char_counts = np.bincount(
        text_indices, is_character_start(segments).sum(axis=1), len(texts)
    )
    best_indices = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    is_empty = char_counts == 0
    phrase_costs = np.array([language.phrase_bits for language in languages])
    null_model_bits = phrase_costs[best_indices] * char_counts / CHANCE_PHRASE_CHARS
    log_normaliser = np.logaddexp2.reduce(min_bits - np.vstack([bits, null_model_bits]))
    labels = np.array([language.name for language in languages], object)[best_indices]
    return pa.StructArray.from_arrays(
        [
            pa.array(np.where(is_empty, UNDETERMINED, labels), pa.string()),
            pa.array(np.where(is_empty, 0.0, np.exp2(-log_normaliser))),
            pa.array(min_bits / np.maximum(char_counts, 1), mask=is_empty),
        ],
        ["lang_pred", "score", "bits_per_char"],
    )
