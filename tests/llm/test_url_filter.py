"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest

from clickledger.llm.queries import URL_RULES, read_table, url_verdicts
from clickledger.llm.url_filter import UrlRule, UrlVocabulary, classify_urls
from clickledger.sources.literal import create_local_df
from tests.llm.corpus import with_conflicting_columns


def collect_url_verdicts(spark, urls, *filter_args):
    pages = with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id LONG, url STRING")
    )
    return sorted(classify_urls(pages, *filter_args).collect())


def test_longest_matching_rule_takes_precedence(shuffling_spark):
    expected = {
        "https://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/porn": ("example.org", "/ES/porn", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://org/": ("org", "/", "org/", "allow"),
        "http://example.org?a=/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "a/b://É.com/de/\nx://y": ("É.com", "/de/\nx://y", "com/de/", "block"),
        "example.com/de/porn": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = collect_url_verdicts(shuffling_spark, expected, URL_RULES)
    assert [row[1:5] for row in verdicts] == list(expected.values())


def test_blocks_on_one_strict_or_two_distinct_soft_terms(spark):
    expected = {
        "http://a.test/P%6Frn4u": ("block", ["porn"], []),
        "http://a.test/online_casino": ("block", ["online casino"], ["casino"]),
        "http://poker.test/?bonus=1": ("block", [], ["bonus", "poker"]),
        "http://poker.test/poker/poker": ("allow", [], ["poker"]),
        "http://sussex.test/alphabet/windows/éxxx": ("allow", [], []),
        "http://a.test/" + "long/" * 200_000 + "xxx": ("block", ["xxx"], []),
    }
    assert [row[4:] for row in collect_url_verdicts(spark, expected)] == list(
        expected.values()
    )


def test_overlapping_term_hits_match_per_term_regex_search(spark):
    rng = random.Random(1)
    vocabulary = UrlVocabulary(
        strict=["abab", "b a b"], soft=["a", "ab", "ba", "bb"], soft_limit=3
    )
    urls = ["".join(rng.choices("aabbB-/1", k=rng.randint(0, 24))) for _ in range(400)]
    for url, row in zip(
        urls, collect_url_verdicts(spark, urls, (), vocabulary), strict=True
    ):
        strict_hits, soft_hits = (
            [
                t
                for t in terms
                if re.search(f"(?i)(?<![ab]){t.replace(' ', '[-/]+')}(?![ab])", url)
            ]
            for terms in (vocabulary.strict, vocabulary.soft)
        )
        assert row[4:] == (
            "block" if strict_hits or len(soft_hits) >= 3 else "allow",
            strict_hits,
            soft_hits,
        )


def test_url_verdicts_applies_rules_to_every_page(spark, shop_data):
    verdicts = url_verdicts(spark, shop_data).collect()
    assert len(verdicts) == read_table(spark, shop_data, "pages").count()
    for row in verdicts:
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        term_verdict = "block" if row.strict_hits or len(row.soft_hits) > 1 else "allow"
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, term_verdict)
        )[1:]


def test_handles_ties_duplicates_empty_inputs_and_invalid_verdicts(spark):
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "A.test")]
    pages = create_local_df(
        spark, [(None, "http://a.test")] * 2, "page_id LONG, url STRING"
    )
    assert [row.verdict for row in classify_urls(pages, rules).collect()] == [
        "block",
        "block",
    ]
    assert (
        collect_url_verdicts(spark, ["http://xxx.test"], (), UrlVocabulary((), ()))[
            0
        ].verdict
        == "allow"
    )
    assert collect_url_verdicts(spark, [], URL_RULES) == []
    with pytest.raises(ValueError, match="verdict"):
        collect_url_verdicts(spark, [], [UrlRule("deny", "a.test")])
