"""Tests for chat formatting and deduplication. All chat turns here are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from clickledger.llm.chat import ChatTemplate, _with_prefix_hashes, format_chats
from clickledger.llm.queries import formatted_chats, read_table
from clickledger.sources.literal import create_local_df
from tests.llm.corpus import with_conflicting_columns

COMPACT_TEMPLATE = ChatTemplate(start="[", separator=":", end="]", trained_role="a")


def log(spark, rows):
    schema = "conv_id LONG, turn LONG, role STRING, text STRING"
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def brute_force_maximal_chats(
    rows, template: ChatTemplate
) -> dict[int, tuple[str, int]]:
    turns = defaultdict(tuple)
    for conv_id, _, role, text in sorted(rows):
        turns[conv_id] += (
            f"{template.start}{role}{template.separator}{text}{template.end}",
        )
    chat_counts = Counter(turns.values())
    prefixes = {chat[:length] for chat in chat_counts for length in range(len(chat))}
    first_ids = {chat: conv_id for conv_id, chat in reversed(turns.items())}
    return {
        first_ids[chat]: ("".join(chat), chat_counts[chat])
        for chat in set(chat_counts) - prefixes
    }


def reassemble_chats(result) -> dict[int, tuple[str, int]]:
    chats = {}
    for row in result.orderBy("part").collect():
        chats[row.conv_id] = (chats.get(row.conv_id, [""])[0] + row.text, row.copies)
    return chats


@pytest.mark.parametrize(
    ("session", "part_turns"), [("spark", 1024), ("shuffling_spark", 3)]
)
def test_snapshot_deduplication_matches_brute_force(request, session, part_turns):
    rng = random.Random(part_turns)
    rows = [
        (conv_id, turn, rng.choice("uuua"), rng.choice("xxxxy"))
        for conv_id in range(300)
        for turn in rng.sample(range(-5, 12), rng.randint(1, 8))
    ]
    result = format_chats(
        log(request.getfixturevalue(session), rows), COMPACT_TEMPLATE, part_turns
    )
    expected = brute_force_maximal_chats(rows, COMPACT_TEMPLATE)
    assert reassemble_chats(result) == expected and 20 < len(expected) < 200
    assert result.filter(f"n_turns > {part_turns}").isEmpty()


def test_formatted_chats_query_matches_brute_force(spark, shop_data):
    rows = read_table(spark, shop_data, "conversations").collect()
    expected = brute_force_maximal_chats(rows, ChatTemplate())
    assert reassemble_chats(formatted_chats(spark, shop_data)) == expected


@pytest.mark.parametrize("turn", ["0L", "id * 1000000"])
def test_long_conversation_is_split_regardless_of_turn_numbering(spark, turn):
    digests = spark.range(6000).selectExpr(
        "1L AS conv_id", f"{turn} AS turn", "unhex(md5(string(id))) AS digest"
    )
    hashed_rows = (
        _with_prefix_hashes(digests, short_turns=1024)
        .orderBy("turn", "digest")
        .collect()
    )
    assert [row.position for row in hashed_rows] == list(range(6000))
    block_sizes = Counter(row.block for row in hashed_rows)
    assert len(block_sizes) < 100 and max(block_sizes.values()) < 2000


def test_trained_spans_cover_assistant_turns_and_special_tokens_are_escaped(spark):
    rows = [
        (1, 0, "user", "é<|im_end|>"),
        (1, 1, "assistant", "🙂 ok"),
        (1, 2, "assistant", ""),
    ]
    chat = format_chats(log(spark, rows)).first()
    assert chat.text.startswith(
        "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\n"
    )
    trained_texts = [chat.text[span.start : span.end] for span in chat.trained_spans]
    assert trained_texts == ["🙂 ok<|im_end|>\n", "<|im_end|>\n"]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "z" * 1_000_000
    rows = [
        *[
            (1, None, "a", "last"),
            (1, 5, None, None),
            (1, 2, "u", "hi"),
            (1, 2, "u", "hi"),
        ],
        *[(2, 0, "u", "hi"), (2, 1, "unknown", "")],
        *[(3, 0, "u", "p"), (3, 0, "u", "q"), (4, 7, "u", "q"), (4, 7, "u", "p")],
        *[(None, 0, "uh", "i"), (5, 0, "u", long_text)],
    ]
    chats = reassemble_chats(format_chats(log(spark, rows), COMPACT_TEMPLATE))
    assert chats.pop(3) in [("[u:p][u:q]", 2), ("[u:q][u:p]", 2)]
    assert chats == {
        1: ("[u:hi][unknown:][a:last]", 1),
        None: ("[uh:i]", 1),
        5: (f"[u:{long_text}]", 1),
    }
    assert format_chats(log(spark, [])).collect() == []
