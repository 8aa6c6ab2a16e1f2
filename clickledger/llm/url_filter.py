"""Classify pages by URL, using explicit host and path rules first, then a weighted vocabulary.

One Aho-Corasick automaton finds all terms in a single pass over the percent-decoded, lowercased
URL. A match counts only if it has no adjacent letter, so "sussex" doesn't match "sex".
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.workers import prepare_workers
from clickledger.operators.lookup import Lookup
from clickledger.sources.literal import create_local_df

ALLOW, BLOCK = "allow", "block"

# Terms that on their own indicate pornography, gambling offers, pharmaceutical spam or piracy.
STRICT_TERMS = (
    *(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "camgirl",
        "camgirls",
        "sexcam",
        "milf",
        "bdsm",
    ),
    *("online casino", "onlinecasino", "sportsbook", "free spins"),
    *("buy viagra", "buy cialis", "no prescription", "payday loans", "warez", "keygen"),
)
# Terms from the same categories, plus advertising and spam, that are also common on benign pages.
SOFT_TERMS = (
    *(
        "adult",
        "sex",
        "sexy",
        "nude",
        "naked",
        "erotic",
        "escort",
        "fetish",
        "webcam",
        "dating",
    ),
    *(
        "casino",
        "poker",
        "slots",
        "roulette",
        "jackpot",
        "lottery",
        "bet",
        "bets",
        "betting",
    ),
    *(
        "viagra",
        "cialis",
        "pills",
        "pharmacy",
        "steroids",
        "replica",
        "crack",
        "torrent",
    ),
    *("free", "cheap", "bonus", "win", "prize", "loan", "loans"),
    *("ads", "adserver", "popup", "track", "tracker", "spam"),
)

_SEPARATORS = re.compile(r"[\W_]+")
_HITS_TYPE = pa.struct(
    {"strict_hits": pa.list_(pa.string()), "soft_hits": pa.list_(pa.string())}
)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms: one strict term or ``soft_limit`` distinct soft terms block a URL.

    The words of a term may be separated by any punctuation in the URL.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_limit: int = 2

    def hits(self, url: Column) -> Column:
        """Return a struct of the sorted, distinct ``strict_hits`` and ``soft_hits`` in a URL."""

        @F.arrow_udf("strict_hits ARRAY<STRING>, soft_hits ARRAY<STRING>")
        def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = self._automaton()
            for urls in batches:
                yield pa.array(
                    [_find_term_hits(automaton, url or "") for url in urls.to_pylist()],
                    _HITS_TYPE,
                )

        return find_terms(url)

    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for terms, is_strict in ((self.soft, False), (self.strict, True)):
            for term in map(_normalise_words, terms):
                automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and term hits for every row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lowercased, and the
    path continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The
    longest matching rule applies, and block takes precedence over allow on ties. If none matches,
    ``rule`` is null and the verdict comes from the vocabulary, which allows a null or empty URL.
    Duplicate rows are preserved, and columns besides ``page_id`` and ``url`` are ignored.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    prepare_workers(pages.sparkSession)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        url.alias("url"),
    )
    annotated = _with_matching_rule(parsed, rules).withColumn(
        "hits", vocabulary.hits(F.col("url"))
    )
    score = F.size("hits.strict_hits") * vocabulary.soft_limit + F.size(
        "hits.soft_hits"
    )
    term_verdict = F.when(score >= vocabulary.soft_limit, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", term_verdict).alias("verdict")
    return annotated.select("page_id", "host", "path", "fit.rule", verdict, "hits.*")


def _with_matching_rule(parsed: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest matching rule as ``fit``, with one host-suffix join per rule domain depth."""
    no_rule = F.lit(None).cast(
        "STRUCT<length: INT, verdict: STRING, rule: STRING, path: STRING>"
    )
    annotated = parsed.withColumn("fit", no_rule)
    if not rules:
        return annotated
    rules_by_host = Lookup(
        create_local_df(
            parsed.sparkSession, rules, "verdict STRING, host STRING, path STRING"
        )
        .withColumn("suffix", _lower_ascii(F.col("host")))
        .withColumn("rule", F.concat("suffix", "path"))
        .groupBy("suffix")
        .agg(
            F.expr(
                "collect_set(struct(length(rule) AS length, verdict, rule, path)) AS rules"
            )
        ),
        ["suffix"],
    )
    longest_match = F.expr(
        "array_max(filter(rules, rule -> startswith(path, rule.path)))"
    )
    for n_labels in sorted({rule.host.count(".") + 1 for rule in rules}):
        suffix = F.substring_index("host", ".", -n_labels)
        annotated = (
            rules_by_host.join(annotated.withColumn("suffix", suffix), "left")
            .withColumn("fit", F.greatest("fit", longest_match))
            .drop("suffix", "rules")
        )
    return annotated


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_words(text: str) -> str:
    return _SEPARATORS.sub(" ", text.lower()).strip()


def _find_term_hits(
    automaton: ahocorasick.Automaton, url: str
) -> tuple[list[str], list[str]]:
    text = f" {_normalise_words(unquote(url))} "
    strict_hits, soft_hits = set(), set()
    for end_index, (term, is_strict) in automaton.iter(text) if len(automaton) else ():
        if (
            not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        ):
            (strict_hits if is_strict else soft_hits).add(term)
    return sorted(strict_hits), sorted(soft_hits)
