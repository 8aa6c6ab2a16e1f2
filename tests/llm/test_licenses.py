import random
import re
import textwrap
from itertools import accumulate, pairwise

import pytest

from clickledger.llm.license_templates import TEMPLATES
from clickledger.llm.licenses import scan_licenses
from clickledger.llm.queries import document_licenses, read_table
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    uses_python_worker,
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def bigrams(text: str) -> set:
    words = split_words(text)
    return set(zip(words, words[1:]))


def brute_force_run_matches(text, templates, min_dice) -> list[tuple]:
    """Match spans of consecutive sentences and lines, dropping any mostly covered by a better match."""
    words = split_words(text)
    word_counts = (
        len(split_words(segment)) for segment in re.split(r"[.!?]\s|\n", text)
    )
    boundaries = sorted({0, *accumulate(word_counts)})
    candidates = []
    for name, template in templates:
        template_grams = bigrams(template)
        max_bigrams = (len(split_words(template)) - 1) * (
            2 - min_dice
        ) / min_dice + 1e-6
        for start in boundaries:
            ends = (end for end in boundaries if 1 <= end - start - 1 <= max_bigrams)
            span_grams = ((end, set(pairwise(words[start:end]))) for end in ends)
            scores = [
                (
                    -2
                    * len(grams & template_grams)
                    / (len(grams) + len(template_grams)),
                    end,
                )
                for end, grams in span_grams
            ]
            neg_dice, end = min(scores, default=(0, start))
            if -neg_dice >= min_dice:
                candidates.append(((neg_dice, name), set(range(start, end))))
    return [
        match
        for match, span in candidates
        if not any(
            other_match < match and 2 * len(span & other_span) > len(span)
            for other_match, other_span in candidates
        )
    ]


def brute_force_matches(texts, templates, min_dice) -> list[tuple]:
    """Score every segment and multi-segment span against every template without pruning."""
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    results = []
    split_patterns = r"\n[^\w\n]*\n", "\n", r"[.!?]\s|\n", r"[.!?]\s|\n[^\w\n]*\n"
    for text in texts:
        splits = (re.split(pattern, text) for pattern in split_patterns)
        segments = map(bigrams, {text}.union(*splits))
        best_matches = (
            min(
                (
                    -2
                    * len(grams & template_grams)
                    / (len(grams) + len(template_grams)),
                    name,
                )
                for name, template_grams in template_bigrams
            )
            for grams in segments
        )
        matches = [match for match in best_matches if -match[0] >= min_dice]
        matches = sorted(matches + brute_force_run_matches(text, templates, min_dice))
        names = list(dict.fromkeys(name for _, name in matches))
        results.append(
            (names[0], -matches[0][0], names) if matches else (None, None, [])
        )
    return results


def scan(spark, texts, *scan_args) -> list[tuple]:
    result = scan_licenses(documents(spark, enumerate(texts)), *scan_args)
    return [row[1:] for row in result.collect()]


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)

    def make_text(num_words, separators):
        return "".join(
            rng.choice("abcd") + rng.choice(separators) for _ in range(num_words)
        )

    templates = [(f"L{n % 12}", make_text(rng.randint(2, 14), " ")) for n in range(30)]
    texts = [
        make_text(rng.randint(0, 30), [" "] * 12 + [". ", "\n", "\n\n"])
        for _ in range(200)
    ]
    assert scan(spark, texts, templates, min_dice) == brute_force_matches(
        texts, templates, min_dice
    )


def test_query_matches_brute_force_without_shuffle_or_python_worker(spark, tables):
    docs = (
        read_table(spark, tables / "sf0.001", "documents").orderBy("doc_id").collect()
    )
    result = document_licenses(spark, tables / "sf0.001")
    assert "Exchange" not in get_executed_plan(result) and not uses_python_worker(
        result
    )
    expected = brute_force_matches((doc.text for doc in docs), TEMPLATES, 0.8)
    assert [row[1:] for row in sorted(result.collect())] == expected
    assert any(name for name, _, _ in expected)


def test_distinguishes_similar_licenses_in_wrapped_comments(spark):
    license_texts = dict(reversed(TEMPLATES))
    names = [
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "AGPL-3.0",
        "MPL-2.0",
    ]
    # The copyright holder is fictitious.
    files = [
        textwrap.indent(
            textwrap.fill(f"Copyright 2020 A. Person {license_texts[name]}", 60), "# "
        )
        + f"\n#\n{random_text(1, 500)}"
        for name in names
    ]
    assert [result[2] for result in scan(spark, files)] == [[name] for name in names]


def test_detects_multi_segment_license_in_long_file(spark):
    license_texts = dict(reversed(TEMPLATES))
    names = [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MPL-2.0",
        "MIT",
        "ISC",
        "Apache-2.0",
        "LGPL-3.0",
    ]
    prefix = random_text(5, 400)
    suffix = random_text(6, 400)
    files, expected = [], []
    for name in names:
        single_line = " ".join(license_texts[name].split())
        paragraphs = re.split(
            r" (?=\d\. [RN]|TH\w+ SOFTWARE IS|The above|http:|Unless)", single_line
        )
        wrapped = "\n\n".join(textwrap.fill(paragraph, 72) for paragraph in paragraphs)
        comment = textwrap.indent(textwrap.fill(single_line, 50), "# ")
        files += [
            f"{wrapped}\n\n{suffix}",
            f"{prefix}\n\n{wrapped}",
            f"{prefix}. {single_line} {suffix}.",
            f"{prefix}\n{comment}\n{suffix}",
        ]
        expected += [(name, 1.0, [name])] * 4
    assert scan(spark, files) == expected


def test_detects_all_adjacent_similar_licenses(spark):
    license_texts = dict(reversed(TEMPLATES))
    names = ["BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"]
    notices = " ".join(license_texts[name] for name in names * 20)
    assert scan(spark, [f"{notices} {random_text(7, 400)}"]) == [(names[0], 1.0, names)]


def test_detects_inline_notice_regardless_of_line_wrapping(spark):
    text = f"{random_text(3, 40)}. Licensed under the Apache License, Version 2.0. {random_text(4, 40)}."
    wrapped = [
        textwrap.indent(textwrap.fill(text, width), "# ") for width in (15, 30, 72, 900)
    ]
    assert scan(spark, wrapped) == [("Apache-2.0", 1.0, ["Apache-2.0"])] * 4


def test_dice_score_and_tie_breaking(spark):
    templates = [("B", "a b c d e f"), ("A", "a b c d e g")]
    assert scan(spark, ["A, b; c d e!", "a b c"], templates) == [
        ("A", 2 * 4 / (4 + 5), ["A"]),
        (None, None, []),
    ]


def test_handles_edge_case_rows(spark):
    trailing_notices = f"{random_text(2, 100_000)}. Released under the MIT Licence. All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (None, "word"),
        (3, trailing_notices),
        (3, trailing_notices),
    ]
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert [tuple(row) for row in scan_licenses(documents(spark, rows)).collect()] == [
        *((doc_id, None, None, []) for doc_id in (1, 2, None)),
        *[(3, expected_licenses[0], 1.0, expected_licenses)] * 2,
    ]
    assert scan(spark, []) == []
    assert scan(spark, ["All rights reserved."], []) == [(None, None, [])]
