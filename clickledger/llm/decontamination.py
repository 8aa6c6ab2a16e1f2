"""Detect benchmark items in a corpus, even with altered numbers, names or units, using only
DataFrame functions.

Every token has a *word*, its lowercased text, and a *shape*: a typed placeholder for a number, name
or unit, and otherwise the word. Token windows (n-grams) are hashed by shape and hash-joined with
the benchmark's. They are also hashed by word, because names are detected by capitalization, which
a copy may not preserve.

Matches with the same offset between item and document form a passage. Its re-parameterised windows
count only if the substitutions are consistent: each item value always has the same replacement, and
distinct names stay distinct. "Ann gives Bob 3" therefore matches "Eve gives Tom 7", but not
"Eve gives Eve 7". Spans that are over two thirds placeholders, such as numeric tables, count only
as exact matches. A passage that fails as a whole is re-evaluated without such windows.

Texts are never shuffled. Corpus windows are prefiltered with a Bloom filter of bounded size, and
only those that pass are materialized and joined. A preamble or template shared by many items is
joined once for all of them, so a document is paired with each item only if it has leaked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.documents import ROW_KEY, wrap_rows_with_key, with_row_key
from clickledger.operators.lookup import Lookup
from clickledger.storage.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English numerals, which count as numbers.
NUMERALS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen""".split()
# Units of length, mass, volume, time, speed, money and proportion, matched only after a number.
# Plurals ending in -s or -es also match.
UNITS = """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch foot feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre
    cup pint quart gallon second sec minute min hour hr day week month year mph kph dollar cent euro
    yen rupee usd eur percent degree""".split()

_ITEM_KEY = ("item_id", "item_hash")
_REPRESENTATIVE_KEY = ("leader_id", "leader_hash")
_PLACEHOLDERS = f"('{NUMBER}', '{NAME}', '{UNIT}')"
# Scripts written without spaces, and the Kana length and voicing signs, which belong to no script.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
    r"ーｰﾞﾟ"
)
# List ASCII letters first so that they skip the Unicode script lookup.
_WORD_LETTER = rf"a-zA-Z[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]"
_TOKEN_PATTERN = (
    rf"[{_WORD_LETTER}][{_WORD_LETTER}\p{{M}}]*+"
    r"|\p{L}\p{M}*+|\p{Nd}++(?:[.,]\p{Nd}++)*+|[\p{Sc}%°]"
)
# Documents are chunked before extracting windows, so that no row holds an entire long text.
_CHUNK_TOKENS = 512
# The Bloom filter has at most 2 ** 20 64-bit words, regardless of benchmark size.
_BLOOM_WORD_INDEX = "shiftrightunsigned(hash, 44)"
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(hash, {bit}) & 63))" for bit in (0, 6, 12)
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    shortest_item: int = 5,
    many_items: int = 32,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    An item has leaked if matching windows cover ``min_tokens`` of its tokens, or all tokens of a
    shorter item. Items shorter than ``window`` must match in full, and those under
    ``shortest_item`` tokens are skipped as too generic. Case, spacing and punctuation are ignored.
    In Chinese, Japanese, Thai, Lao, Khmer and Burmese, each character with its marks is a token.

    A window is *common* if it occurs in more than ``many_items`` items. Items with equivalent
    common windows are matched on those as a group. This threshold affects only performance.

    Output columns are ``doc_id``, ``text_hash``, ``item_id``, ``item_tokens``, ``matched_tokens``
    and ``reparameterised``. Null and empty texts never match, duplicate rows are reported once,
    identical items are reported under their smallest id, and other columns are ignored.
    """
    if not 1 <= shortest_item <= window:
        raise ValueError("shortest_item must lie between 1 and the window")
    items = materialize(
        _tokenize(benchmark.groupBy("text").agg(F.min("item_id").alias("item_id")))
        .withColumns({"item_tokens": F.size("words"), "item_hash": F.xxhash64("words")})
        .filter(F.col("item_tokens") >= shortest_item)
        .withColumn("own_width", F.least("item_tokens", F.lit(window)))
        .withColumn("needed_tokens", F.least("item_tokens", F.lit(min_tokens)))
        .hint("rebalance")
    )
    widths = items.agg(F.collect_set("own_width")).first()[0] or [window]
    index = Lookup(
        _explode_windows(items, widths)
        .filter("size(words) = own_width")
        .withColumn("by_word", F.expr("NOT by_shape OR words = shapes"))
        .drop("own_width", "by_shape")
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("position", "words", "shapes")}
        ),
        ["hash"],
    )
    doc_windows = _explode_windows(
        _tokenize(with_row_key(docs, F.col("text"))), widths
    ).drop("by_shape")
    candidates = materialize(_apply_bloom_filter(doc_windows, index.table))
    return _match_benchmark_items(candidates, index, many_items).drop("item_hash")


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows reported by ``find_leaks``, preserving all columns and remaining duplicates."""
    leaked_keys = Lookup(leaks.select(*ROW_KEY).distinct(), ROW_KEY)
    return leaked_keys.join(wrap_rows_with_key(docs), "left_anti").select("row.*")


def _tokenize(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the equal-length arrays ``words`` and ``shapes``."""
    tokens = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(_TOKEN_PATTERN), 0
    )
    # Prefixing every token with a space lets each pattern below start with a literal character.
    spaced_text = F.col("spaced")
    number_pattern = rf" (?:\p{{Nd}}[^ ]*|(?i:{'|'.join(NUMERALS)})(?![^ ]))"
    unit_pattern = rf" {NUMBER} (?i:(?:{'|'.join(UNITS)})(?:e?s)?)(?![^ ])"
    masked_text = spaced_text
    for pattern, placeholder in (
        (number_pattern, NUMBER),
        (unit_pattern, f"{NUMBER} {UNIT}"),
        (r" [\p{Sc}%°]", UNIT),
        (r" \p{Lu}\p{M}*\p{Ll}[^ ]*", NAME),
    ):
        masked_text = F.regexp_replace(masked_text, pattern, f" {placeholder}")
    words, shapes = (
        F.split(F.ltrim(F.lower(text)), " ") for text in (spaced_text, masked_text)
    )
    return (
        df.withColumn("spaced", F.concat_ws(" ", F.lit(""), tokens))
        .withColumns({"words": words, "shapes": shapes})
        .drop("text", "spaced")
    )


def _explode_windows(tokenized: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Emit a row per window and hash type, with ``hash``, ``position``, ``words``, ``shapes``."""
    chunk_length = _CHUNK_TOKENS + max(widths) - 1
    chunks_sql = f"""inline(transform(
        sequence(0, size(words), {_CHUNK_TOKENS}),
        origin -> struct(
            origin, slice(words, origin + 1, {chunk_length}), slice(shapes, origin + 1, {chunk_length})
        )
    )) AS (origin, words, shapes)"""
    passthrough_columns = [
        name for name in tokenized.columns if name not in ("words", "shapes")
    ]
    return (
        tokenized.selectExpr(*passthrough_columns, chunks_sql)
        .withColumn("width", F.explode(F.lit(list(widths))))
        .filter("size(words) >= width")
        .withColumn(
            "at",
            F.expr(
                f"explode(sequence(0, least(size(words) - width, {_CHUNK_TOKENS - 1})))"
            ),
        )
        .withColumns(
            {f"by_{name}": _window_hash(name, widths) for name in ("words", "shapes")}
        )
        .withColumn(
            "reading",
            F.expr("explode(if(by_words = by_shapes, array(0), array(0, 1)))"),
        )
        .selectExpr(
            *passthrough_columns,
            "if(reading = 0, by_shapes, by_words) AS hash",
            "reading = 0 AS by_shape",
            "origin + at AS position",
            "slice(words, at + 1, width) AS words",
            "slice(shapes, at + 1, width) AS shapes",
        )
    )


def _window_hash(tokens_col: str, widths: Sequence[int]) -> Column:
    """Hash ``width`` tokens starting at ``at``, indexing in place to avoid copying a slice."""
    token_exprs = (
        f"if({i} < width, {tokens_col}[at + {i}], NULL)" for i in range(max(widths))
    )
    return F.expr(f"xxhash64({', '.join(token_exprs)})")


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Prefilter windows with a blocked Bloom filter of item hashes (three bits within one word)."""
    bloom_filter = item_windows.groupBy(F.expr(f"{_BLOOM_WORD_INDEX} AS word")).agg(
        F.expr(f"bit_or({_BLOOM_MASK}) AS marks")
    )
    might_contain = F.expr(
        f"{_BLOOM_WORD_INDEX} = word AND (({_BLOOM_MASK}) & ~marks) = 0"
    )
    return doc_windows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _match_benchmark_items(
    doc_windows: DataFrame, index: Lookup, many_items: int
) -> DataFrame:
    """Return all document-item pairs with enough matching windows.

    A document is compared directly with an item if it contains one of the item's rare (non-common)
    windows. All other items reuse the common-window result of their group's representative.
    """
    item_counts = index.table.groupBy("hash").agg(
        F.count_distinct(F.struct(*_ITEM_KEY)).alias("items")
    )
    common_hashes = Lookup(
        item_counts.filter(F.col("items") > many_items).select("hash"), ["hash"]
    )
    if not common_hashes.count:
        return _covered(index.join(doc_windows))
    pair_key = [*ROW_KEY, *_ITEM_KEY]
    rare_matches = Lookup(common_hashes.join(index.table, "left_anti"), ["hash"]).join(
        doc_windows
    )
    common_windows = Lookup(common_hashes.matching(index.table), _ITEM_KEY)
    candidate_pairs = Lookup(rare_matches.select(*pair_key).distinct(), pair_key)
    common_matches = Lookup(
        common_windows.join(candidate_pairs.table), [*ROW_KEY, "hash"]
    ).join(doc_windows)
    direct_leaks = _covered(rare_matches.unionByName(common_matches))

    item_groups = Lookup(
        _with_representatives(common_windows.table), _REPRESENTATIVE_KEY
    )
    representatives = Lookup(
        item_groups.table.select(*_REPRESENTATIVE_KEY).distinct().toDF(*_ITEM_KEY),
        _ITEM_KEY,
    )
    representative_leaks = _covered(
        Lookup(representatives.matching(common_windows.table), ["hash"]).join(
            doc_windows
        )
    )
    group_leaks = representative_leaks.drop("item_tokens").withColumnsRenamed(
        dict(zip(_ITEM_KEY, _REPRESENTATIVE_KEY))
    )
    member_leaks = item_groups.join(materialize(group_leaks)).drop(*_REPRESENTATIVE_KEY)
    return direct_leaks.unionByName(candidate_pairs.join(member_leaks, "left_anti"))


def _with_representatives(windows: DataFrame) -> DataFrame:
    """Map each item to its representative: the equivalent item with the smallest key.

    Equivalent items have the same windows at the same relative offsets and repeat values in the
    same slots, so these windows match any document identically.
    """
    slots_sql = f"""filter(
        transform(item_shapes, (shape, at) -> struct(
            item_position + at AS position, shape, item_words[at] AS word
        )),
        slot -> slot.shape IN {_PLACEHOLDERS}
    )"""
    signature_sql = """xxhash64(
        needed_tokens,
        windows.hash,
        windows.shapes,
        transform(windows, window -> window.position - windows[0].position),
        transform(slot_words, word -> array_position(slot_words, word))
    )"""
    window_sql = (
        "struct(item_position AS position, hash, xxhash64(item_shapes) AS shapes)"
    )
    representative = F.min(F.struct(*_ITEM_KEY)).over(Window.partitionBy("kind"))
    return (
        windows.groupBy(*_ITEM_KEY, "item_tokens", "needed_tokens")
        .agg(
            F.expr(f"sort_array(collect_set({window_sql})) AS windows"),
            F.expr(
                f"sort_array(array_distinct(flatten(collect_set({slots_sql})))).word AS slot_words"
            ),
        )
        .withColumn("kind", F.expr(signature_sql))
        .withColumn("leader", representative)
        .select(*_ITEM_KEY, "item_tokens", "leader.*")
        .toDF(*_ITEM_KEY, "item_tokens", *_REPRESENTATIVE_KEY)
    )


def _covered(matches: DataFrame) -> DataFrame:
    """Return document-item pairs with enough tokens in exact or consistently rewritten windows."""
    pair_columns = [*ROW_KEY, *_ITEM_KEY, "item_tokens", "needed_tokens"]
    slots_sql = f"filter(arrays_zip(shapes, item_words, words), slot -> slot.shapes IN {_PLACEHOLDERS})"
    span_sql = "sequence(item_position, item_position + size(words) - 1)"

    def collect_union(column: str, where: str = "true") -> Column:
        return F.expr(
            f"array_distinct(flatten(collect_set(if({where}, {column}, NULL))))"
        )

    passages = (
        matches.selectExpr(
            *pair_columns,
            "position - item_position AS shift",
            f"{span_sql} AS span",
            f"filter({span_sql}, (token, at) -> item_shapes[at] IN {_PLACEHOLDERS}) AS placeholders",
            # Exact copies also match by word hash; a representative's values may not fit its group.
            "by_word AND words = item_words AS verbatim",
            f"if(shapes = item_shapes, {slots_sql}, NULL) AS slots",
        )
        .filter("verbatim OR slots IS NOT NULL")
        .withColumn(
            "wordy", F.expr("verbatim OR 3 * size(placeholders) <= 2 * size(span)")
        )
        # Collecting sets bounds a passage by its item's size, even with duplicate document rows.
        .groupBy(*pair_columns, "shift")
        .agg(
            collect_union("slots").alias("slots"),
            collect_union("span").alias("whole"),
            collect_union("placeholders").alias("placeholders"),
            collect_union("slots", where="wordy").alias("wordy_slots"),
            collect_union("span", where="wordy").alias("wordy_part"),
            collect_union("span", where="verbatim").alias("copied"),
        )
    )
    matched_sql = f"""CASE
        WHEN 3 * size(placeholders) <= 2 * size(whole) AND {_consistent_substitution_sql("slots")} THEN whole
        WHEN {_consistent_substitution_sql("wordy_slots")} THEN wordy_part
        ELSE copied
    END"""
    return (
        passages.withColumn("matched", F.expr(matched_sql))
        .selectExpr(
            *pair_columns,
            "size(matched) > size(copied) AS changed",
            "explode(matched) AS token",
        )
        .groupBy(*pair_columns)
        .agg(
            F.expr("size(collect_set(token)) AS matched_tokens"),
            F.expr("any(changed) AS reparameterised"),
        )
        .filter("matched_tokens >= needed_tokens")
        .drop("needed_tokens")
    )


def _consistent_substitution_sql(slots_col: str) -> str:
    """Build a SQL predicate: each value has one replacement and distinct names stay distinct."""
    names_sql = f"filter({slots_col}, slot -> slot.shapes = '{NAME}')"
    values_sql = f"array_distinct(transform({slots_col}, slot -> (slot.shapes, slot.item_words)))"
    return f"size({slots_col}) = size({values_sql}) AND size({names_sql}) = size(array_distinct({names_sql}.words))"
