"""Format chat logs as training text, dropping conversations that are prefixes of longer ones.

Services often log the full history again with every new turn. Each turn gets a rolling hash of the
preceding turns, so a conversation whose full hash equals some turn's prefix hash is a redundant
snapshot. An anti-join on those hashes leaves the maximal conversations. Deduplication runs on
digests only; text is shuffled only to render the remaining conversations.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.operators.lookup import Lookup
from clickledger.operators.ordered import with_range_id
from clickledger.storage.scratch import materialize

UNKNOWN_ROLE = "unknown"
PART_TURNS = 1024

_TURN_KEY = ["conv_id", "turn", "digest"]
# Two independent 64-bit hashes make collisions negligible, even across a trillion prefixes.
_HASH_COLUMNS = ["hash_0", "hash_1"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, role, ``separator``, text, ``end``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in ``text`` by inserting a space, to prevent turn injection."""
        for marker in (self.start.strip(), self.end.strip()):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render the maximal conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``trained_spans``. The
    spans are zero-based, half-open character ranges of the trained role's texts and end markers.
    Each conversation is one row, split into rows numbered by ``part`` if it exceeds ``part_turns``.

    Turn numbers are used only for ordering. Identical conversations are deduplicated to the
    smallest id and counted in ``copies``. Duplicate rows count once; distinct rows that share a
    turn number are all kept, ordered by digest. Null turns sort last, null roles become
    ``unknown``, null texts become empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("digest", F.expr("unhex(md5(concat(length(role), ' ', role, text)))"))
    hashed_turns = _with_prefix_hashes(rows.select(*_TURN_KEY), part_turns)
    part_lookup = Lookup(
        hashed_turns.selectExpr(
            *_TURN_KEY, f"int(position DIV {part_turns}) AS part"
        ).filter("part > 0"),
        _TURN_KEY,
    )
    parts = (
        part_lookup.join(_find_maximal_conversations(hashed_turns).join(rows), "left")
        .groupBy("conv_id", F.expr("coalesce(part, 0) AS part"), "copies")
        .agg(
            F.expr("array_sort(collect_set(struct(turn, digest, role, text))) AS turns")
        )
    )
    return _render(parts, template)


def _with_prefix_hashes(digests: DataFrame, short_turns: int) -> DataFrame:
    """Deduplicate turns and add their ``position``, per-turn hashes and prefix hashes.

    Conversations with at most ``short_turns`` rows need a single shuffle. Longer ones are split
    into equal-sized blocks, which spreads them across tasks regardless of turn numbering.
    """
    turn_counts = digests.groupBy("conv_id").count()
    long_convs = Lookup(
        turn_counts.filter(F.col("count") > short_turns).select("conv_id"), ["conv_id"]
    )
    hashed_turns = _add_rolling_hashes(
        long_convs.join(digests, "left_anti").repartition("conv_id").distinct(),
        _add_prefix_aggregate,
    )
    if long_convs.count:
        blocks = with_range_id(
            long_convs.matching(digests).distinct(), "block", _TURN_KEY
        )
        hashed_turns = hashed_turns.unionByName(
            _add_rolling_hashes(blocks, _add_blockwise_prefix_aggregate),
            allowMissingColumns=True,
        )
    return materialize(hashed_turns)


def _add_rolling_hashes(
    turns: DataFrame, prefix_agg_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Add prefix hashes, computed by XORing a hash of each earlier turn's content and position."""
    numbered_turns = prefix_agg_fn(
        turns.withColumn("one", F.lit(1)), "sum", {"position": "one"}
    )
    turn_hashes = {
        f"own_{name}": F.xxhash64(F.lit(name), "position", "digest")
        for name in _HASH_COLUMNS
    }
    prefix_columns = {name: f"own_{name}" for name in _HASH_COLUMNS}
    return prefix_agg_fn(
        numbered_turns.withColumns(turn_hashes), "bit_xor", prefix_columns
    )


def _add_prefix_aggregate(
    rows: DataFrame,
    aggregate: str,
    columns: dict[str, str],
    key: Sequence[str] = ("conv_id",),
    order: Sequence[str] = ("turn", "digest"),
) -> DataFrame:
    """Add a running ``sum`` or ``bit_xor`` over each key's preceding rows (0 for the first row)."""
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: F.coalesce(
                F.expr(f"{aggregate}({source_col})").over(window), F.lit(0)
            )
            for name, source_col in columns.items()
        }
    )


def _add_blockwise_prefix_aggregate(
    rows: DataFrame, aggregate: str, columns: dict[str, str]
) -> DataFrame:
    """Add a prefix aggregate per conversation, first within each ``block``, then across blocks."""
    key = ["conv_id", "block"]
    local_prefixes = materialize(_add_prefix_aggregate(rows, aggregate, columns, key))
    block_totals = local_prefixes.groupBy(*key).agg(
        *(
            F.expr(f"{aggregate}({source_col}) AS {source_col}")
            for source_col in columns.values()
        )
    )
    offset_columns = {
        f"carried_{name}": source_col for name, source_col in columns.items()
    }
    block_offsets = _add_prefix_aggregate(
        block_totals, aggregate, offset_columns, order=["block"]
    ).select(*key, *offset_columns)
    operator = {"sum": "+", "bit_xor": "^"}[aggregate]
    return (
        Lookup(block_offsets, key)
        .join(local_prefixes)
        .withColumns(
            {name: F.expr(f"{name} {operator} carried_{name}") for name in columns}
        )
        .drop(*offset_columns)
    )


def _find_maximal_conversations(hashed_turns: DataFrame) -> Lookup:
    """Return the deduplicated conversations that are not a prefix of a longer one."""
    distinct_convs = (
        hashed_turns.groupBy("conv_id")
        .agg(*(F.bit_xor(f"own_{name}").alias(name) for name in _HASH_COLUMNS))
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    )
    prefix_hashes = (
        hashed_turns.filter("position > 0").select(*_HASH_COLUMNS).distinct()
    )
    return Lookup(
        distinct_convs.join(prefix_hashes, _HASH_COLUMNS, "left_anti").drop(
            *_HASH_COLUMNS
        ),
        ["conv_id"],
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        role = template.defuse(turn.role)
        return F.struct(
            F.concat(F.lit(template.start), role, F.lit(template.separator)).alias(
                "head"
            ),
            F.concat(template.defuse(turn.text), F.lit(template.end)).alias("body"),
            (turn.role == template.trained_role).alias("trained"),
        )

    spans_sql = """aggregate(
        turns,
        named_struct('at', 0, 'spans', CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>)),
        (done, turn) -> named_struct(
            'at', done.at + length(turn.head) + length(turn.body),
            'spans', if(NOT turn.trained, done.spans, array_append(done.spans, named_struct(
                'start', done.at + length(turn.head),
                'end', done.at + length(turn.head) + length(turn.body)
            )))
        ),
        done -> done.spans
    )"""
    return parts.withColumn("turns", F.transform("turns", format_turn)).selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        "copies",
        "array_join(transform(turns, turn -> concat(turn.head, turn.body)), '') AS text",
        f"{spans_sql} AS trained_spans",
    )
