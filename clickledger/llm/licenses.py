"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence may be a whole file, a header or a single sentence, so a document is compared as a whole,
by paragraph, by line and by sentence. A segment with ``a`` distinct bigrams can reach the threshold
``t`` only against templates with between ``a * t / (2 - t)`` and ``a * (2 - t) / t`` bigrams, and
only if its overlap with the template vocabulary meets that lower bound. Only candidates that pass
these filters are scored. A template with ``b`` bigrams also needs ``b * t / (2 - t)`` of them in
the document, so most documents are pruned before segmentation.

A licence may also span several segments, so each candidate template is also compared with spans of
consecutive sentences and lines within its length bounds.

Templates are embedded in the query plan as literals, so the scan is a single pass with no shuffle
or join.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.license_templates import TEMPLATES
from clickledger.sources.literal import create_local_df

MAX_TEMPLATE_CHARS = 8 * 1024 * 1024

# Prevents rounding errors from excluding a size that lies exactly on a bound.
_EPSILON = 1e-9
_WORD_PATTERN = r"[\p{L}\p{N}]++"
_SENTENCE_END = r"[.!?]\s++"
# A line containing only comment markers also separates paragraphs.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``dice`` and ``licenses`` per row, including duplicates.

    ``templates`` holds (licence, text) pairs. Each segment matches its most similar template if the
    score reaches ``min_dice``; ties are broken by licence name. ``licenses`` lists all matches,
    best first, and ``license`` and ``dice`` describe the best one. With no match, as for null or
    empty text, the list is empty and the other two are null. Matching ignores case, punctuation,
    line wrapping and the licence/license spelling. Only ``doc_id`` and ``text`` are read.

    A span of sentences or lines, possibly crossing paragraphs, matches a template if it reaches
    ``min_dice`` and is at most ``(2 - min_dice) / min_dice`` times the template's length. It is
    suppressed if a better match covers most of its words, so that part of one licence isn't
    misclassified as a similar one.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    template_rows = _template_bigrams(docs.sparkSession, templates)
    template_records = [
        {"license": name, "bigrams": sorted(set(bigrams)), "length": len(bigrams)}
        for name, bigrams in template_rows
    ]
    template_array = F.from_json(
        F.lit(json.dumps(template_records)),
        "ARRAY<STRUCT<license: STRING, bigrams: ARRAY<STRING>, length: INT>>",
    )
    vocabulary = sorted({bigram for _, bigrams in template_rows for bigram in bigrams})
    ratio = min_dice / (2 - min_dice) - _EPSILON

    def filter_to_vocabulary(bigrams: Column) -> Column:
        return F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))

    def find_candidates(bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = F.size(template.bigrams) * ratio
            overlap = F.size(F.array_intersect(bigrams, template.bigrams))
            return (F.size(bigrams) >= min_overlap) & (overlap >= min_overlap)

        return F.filter(template_array, has_min_overlap)

    def find_best_match(bigrams: Column) -> Column:
        size = F.size(bigrams)

        def within_bounds(template: Column) -> Column:
            return F.size(template.bigrams).between(size * ratio, size / ratio)

        def score_template(template: Column) -> Column:
            overlap = F.size(F.array_intersect(bigrams, template.bigrams))
            dice = 2 * overlap / (size + F.size(template.bigrams))
            return F.struct((-dice).alias("negated"), template.license.alias("license"))

        vocab_overlap = F.size(filter_to_vocabulary(bigrams))
        scores = F.transform(F.filter(template_array, within_bounds), score_template)
        return F.when(
            (vocab_overlap > 0) & (vocab_overlap >= size * ratio), F.array_min(scores)
        )

    def find_matches(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            segment_matches = F.transform(
                _split_segments(text),
                lambda segment: _bind_once(_distinct_bigrams(segment), find_best_match),
            )
            span_matches = _match_sentence_runs(text, candidates, min_dice, ratio)
            return F.when(
                F.size(candidates) > 0, F.concat(segment_matches, span_matches)
            ).otherwise(F.array())

        return _bind_once(
            _bind_once(filter_to_vocabulary(_distinct_bigrams(text)), find_candidates),
            match_candidates,
        )

    matches = _bind_once(_normalise_text(F.col("text")), find_matches)
    ranked_matches = F.sort_array(
        F.filter(matches, lambda match: -match.negated >= min_dice)
    )
    return docs.select("doc_id", ranked_matches.alias("found")).selectExpr(
        "doc_id",
        "get(found, 0).license AS license",
        "-get(found, 0).negated AS dice",
        "array_distinct(found.license) AS licenses",
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, list[str]]]:
    """Extract each template's bigrams with the same expressions used for documents."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("the templates are too large to be sent with every task")
    templates_df = create_local_df(spark, templates, "license STRING, text STRING")
    return templates_df.select(
        "license", _bigrams_in_order(_normalise_text(F.col("text")))
    ).collect()


def _normalise_text(text: Column) -> Column:
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.replace(lowered, F.lit("licence"), F.lit("license"))


def _split_segments(text: Column) -> Column:
    """Split text into distinct segments, trying newlines as both sentence ends and line wraps."""
    patterns = (
        _PARAGRAPH_END,
        "\n",
        f"{_SENTENCE_END}|\n",
        f"{_SENTENCE_END}|{_PARAGRAPH_END}",
    )
    return F.array_distinct(
        F.concat(F.array(text), *(F.split(text, pattern) for pattern in patterns))
    )


def _match_sentence_runs(
    text: Column, templates: Column, min_dice: float, ratio: float
) -> Column:
    """Match spans of consecutive sentences or lines against the templates.

    For each start offset and template, only the best span is considered; ties go to the shortest.
    """

    def find_spans(tokenized: Column) -> Column:
        def find_spans_at(start: Column, index: Column) -> Column:
            def find_best_span(template: Column) -> Column:
                min_overlap = F.greatest(F.size(template.bigrams) * ratio, F.lit(1))
                max_length = F.least(
                    template.length / ratio, F.size(tokenized.bigrams)
                ).cast("int")

                def score_span(end: Column) -> Column:
                    def compute_dice(bigrams: Column) -> Column:
                        overlap = F.size(F.array_intersect(bigrams, template.bigrams))
                        return (
                            2 * overlap / (F.size(bigrams) + F.size(template.bigrams))
                        )

                    span_bigrams = F.array_distinct(
                        F.slice(tokenized.bigrams, start + 1, end - start - 1)
                    )
                    neg_dice = -_bind_once(span_bigrams, compute_dice)
                    match = F.struct(
                        neg_dice.alias("negated"), template.license.alias("license")
                    )
                    return F.struct(
                        match.alias("match"), start.alias("start"), end.alias("end")
                    )

                longest_span = F.slice(tokenized.bigrams, start + 1, max_length)
                may_match = (
                    F.size(F.array_intersect(longest_span, template.bigrams))
                    >= min_overlap
                )
                next_offsets = F.slice(tokenized.borders, index + 2, max_length + 1)
                ends = F.filter(
                    next_offsets,
                    lambda end: (end - start - 1).between(min_overlap, max_length),
                )
                return F.when(may_match, F.array_min(F.transform(ends, score_span)))

            spans = F.transform(templates, find_best_span)
            return F.filter(spans, lambda span: -span.match.negated >= min_dice)

        return F.flatten(F.transform(tokenized.borders, find_spans_at))

    def suppress_overlaps(spans: Column) -> Column:
        # Spans are sorted by start offset, which bounds the index distance between overlapping ones.
        radius = (F.array_max(templates.length) / ratio + 1) * F.size(templates)
        radius = F.least(radius, F.size(spans)).cast("int")

        def is_local_best(span: Column, index: Column) -> Column:
            def suppresses_span(other: Column) -> Column:
                overlap = F.least(span.end, other.end) - F.greatest(
                    span.start, other.start
                )
                return (2 * overlap > span.end - span.start) & (
                    other.match < span.match
                )

            nearby_spans = F.slice(
                spans, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return ~F.exists(nearby_spans, suppresses_span)

        return F.filter(spans, is_local_best).match

    tokenized = F.struct(
        _bigrams_in_order(text).alias("bigrams"),
        _sentence_offsets(text).alias("borders"),
    )
    return _bind_once(_bind_once(tokenized, find_spans), suppress_overlaps)


def _sentence_offsets(text: Column) -> Column:
    """Return the word offset of each sentence or line, followed by the total word count."""

    def find_offsets(separators: Column) -> Column:
        def offset_if_boundary(separator: Column, index: Column) -> Column:
            is_first_or_last = (index == 0) | (index == F.size(separators) - 1)
            return F.when(
                is_first_or_last | separator.rlike(f"{_SENTENCE_END}|\n"), index
            )

        return F.filter(
            F.transform(separators, offset_if_boundary),
            lambda offset: offset.isNotNull(),
        )

    return _bind_once(F.split(text, _WORD_PATTERN), find_offsets)


def _distinct_bigrams(segment: Column) -> Column:
    return F.array_distinct(_bigrams_in_order(segment))


def _bigrams_in_order(segment: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
        )

    return _bind_once(
        F.regexp_extract_all(segment, F.lit(_WORD_PATTERN), 0), to_bigrams
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
