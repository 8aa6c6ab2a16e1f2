import re

import pytest

from clickledger.llm.decontamination import drop_leaks, find_leaks
from clickledger.llm.queries import benchmark_leaks, read_table
from clickledger.sources.literal import create_local_df
from tests.llm.corpus import documents, random_text, with_conflicting_columns

# The questions are synthetic test data.
TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the same market. "
    "How much farther than {5} does {6} walk on the way there?"
)
QUESTION = TEMPLATE.format("Ann", "Bob", 3, 5, "miles", "Ann", "Bob")
PLAIN = random_text(1, 30)
ITEMS = [
    (1, QUESTION),
    (9, QUESTION),
    (2, PLAIN),
    (3, "which gas do plants give off"),
    (4, "of the"),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (6, None),
    (7, ""),
]
TEXTS = {
    "verbatim": f"{random_text(2, 50)} {QUESTION} {random_text(3, 50)}",
    "shouted": QUESTION.upper().replace(" ", "\n "),
    "lower case": QUESTION.lower(),
    "other values": TEMPLATE.format(
        "Émile", "Zoe", "1,200.5", "seven", "km", "Émile", "Zoe"
    ),
    "mixed-up names": TEMPLATE.format("Eve", "Tom", 4, 9, "km", "Kim", "Lee"),
    "merged names": TEMPLATE.format("Eve", "Eve", 4, 9, "km", "Eve", "Eve"),
    "13 words": " ".join(PLAIN.split()[5:18]),
    "12 words": " ".join(PLAIN.split()[5:17]),
    "insertion": " ".join([*PLAIN.split()[:10], "so", *PLAIN.split()[10:20]]),
    "short item": "Quiz: Which gas do plants give off? Think!",
    "other figures": "21 22 23 24 25 26 27 28 29 30 31 32 33 34 of the",
    "same figures": "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14",
    "across stretches": f"{random_text(4, 512 * 80 - 11)} {PLAIN}",
    "null": None,
    "empty": "",
}


def benchmark(spark, rows=ITEMS):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id LONG, text STRING")
    )


@pytest.fixture(scope="module")
def found(spark):
    docs = documents(spark, [*enumerate(TEXTS.values()), (0, TEXTS["verbatim"])])
    leaks = {name: [] for name in TEXTS}
    for row in find_leaks(docs, benchmark(spark)).collect():
        case = list(TEXTS)[row.doc_id]
        leaks[case].append((row.item_id, row.matched_tokens, row.reparameterised))
    return leaks


@pytest.mark.parametrize(
    ("case", "expected"),
    {
        "verbatim": [(1, 28, False)],
        "shouted": [(1, 28, False)],
        "lower case": [(1, 28, False)],
        "other values": [(1, 28, True)],
        "mixed-up names": [],
        "merged names": [],
        "13 words": [(2, 13, False)],
        "12 words": [],
        "insertion": [(2, 20, False)],
        "short item": [(3, 6, False)],
        "other figures": [],
        "same figures": [(5, 14, False)],
        "across stretches": [(2, 30, False)],
        "null": [],
        "empty": [],
    }.items(),
)
def test_finds_expected_leaks(found, case, expected):
    assert found[case] == expected


def collect_leaks(spark, texts, items) -> list[tuple]:
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, list(enumerate(items)))
    )
    return sorted(map(tuple, leaks.drop("text_hash", "item_tokens").collect()))


def test_placeholder_ratio_is_computed_per_passage(spark):
    # The questions are synthetic test data.
    speed_template = "{0} drove {1} {2} in {3} hours. How fast did {4} drive?"
    mean_prompt = "work out the mean and the median of all the values in this list"
    items = [
        speed_template.format("Tom", 60, "miles", 2, "Tom"),
        f"{mean_prompt} {list(range(60))}",
    ]
    texts = [
        speed_template.format("Ann", 90, "km", 3, "Ann"),
        speed_template.format("Ann", 90, "km", 3, "Eve"),
        f"{mean_prompt} {list(range(100, 160))}",
        f"this list {list(range(100, 160))}",
    ]
    assert collect_leaks(spark, texts, items) == [(0, 0, 12, True), (2, 1, 19, True)]


def test_scripts_without_spaces_are_compared_by_character(spark):
    # The questions and their surrounding text are synthetic test data.
    items = [
        "小明每天早上走路去学校，请问他一共走了多远？",
        "コーヒーはいくらですか",
        "แมวกินปลากี่ตัว",
        "Tom买了3个苹果，还剩多少钱？",
        "请问",
    ]
    texts = [
        f"今天的题目是{items[0]}答案见下页",
        f"すみませんがこの{items[1]}と聞いた",
        f"ครูถามว่า{items[2]}ในวันนี้",
        "昨天Ann买了12个苹果，还剩多少钱呢",
        "小明每天早上跑步，请问他累不累？",
    ]
    assert collect_leaks(spark, texts, items) == [
        (0, 0, 20, False),
        (1, 1, 11, False),
        (2, 2, 11, False),
        (3, 3, 12, True),
    ]


def test_query_matches_brute_force_13_gram_overlap(spark, shop_data):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = {
        r.item_id: extract_ngrams(r.text)
        for r in read_table(spark, shop_data, "benchmark").collect()
    }
    docs = {
        r.doc_id: extract_ngrams(r.text)
        for r in read_table(spark, shop_data, "documents").collect()
    }
    expected = {(d, i) for d in docs for i in items if not items[i].isdisjoint(docs[d])}
    assert (
        {row[:2] for row in benchmark_leaks(spark, shop_data).collect()}
        == expected
        != set()
    )


def test_frequent_ngram_optimisation_matches_exhaustive_search(spark):
    prefix = random_text(10, 20)
    short_suffix = random_text(11, 9)
    items = [(n, f"{prefix} {random_text(100 + n, 15)}") for n in range(40)]
    items += [
        (100 + n, f"{random_text(200 + n, 8 + n)} {short_suffix}") for n in range(40)
    ]
    for n in range(40):
        # Every other question uses two additional names, so its placeholder pattern differs.
        names = ("Kim", "Lee") if n % 2 else ("Ann", "Bob")
        items.append((200 + n, TEMPLATE.format("Ann", "Bob", n, n + 50, "km", *names)))
    rows = [
        (1, prefix),
        (2, items[7][1]),
        (3, short_suffix),
        (None, " ".join(items[45][1].split()[-13:])),
        (5, TEXTS["other values"]),
        (6, TEMPLATE.format("Eve", "Tom", 400, 900, "m", "Uma", "Vic")),
        (7, TEXTS["merged names"]),
    ]
    docs = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    optimised, exhaustive = (
        set(find_leaks(docs, benchmark_df, many_items=threshold).collect())
        for threshold in (8, 1000)
    )
    assert {(row.doc_id, row.item_id) for row in optimised} == {
        *((doc_id, n) for doc_id in (1, 2) for n in range(40)),
        *((5 + n % 2, 200 + n) for n in range(40)),
        (None, 105),
    }
    assert optimised == exhaustive and len(exhaustive) == 121


def test_copy_of_templated_item_matches_other_variants_as_reparameterised(
    shuffling_spark,
):
    texts = [
        f"{random_text(12, 7)} {n} {random_text(13, 7)} {random_text(300 + n, n)}"
        for n in range(40)
    ]
    docs = documents(shuffling_spark, [(0, texts[0]), (3, texts[3])])
    leaks = find_leaks(docs, benchmark(shuffling_spark, list(enumerate(texts)))).drop(
        "text_hash"
    )
    assert sorted(map(tuple, leaks.collect())) == [
        (doc_id, n, 15 + n, 15 + n if n == doc_id else 15, n != doc_id)
        for doc_id in (0, 3)
        for n in range(40)
    ]


def test_drop_leaks_keeps_clean_rows_with_duplicate_ids(shuffling_spark):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, PLAIN),
        (None, None),
        (2, "twice"),
        (2, "twice"),
    ]
    docs = documents(shuffling_spark, rows)
    clean_df = drop_leaks(docs, find_leaks(docs, benchmark(shuffling_spark)))
    assert clean_df.columns == docs.columns
    assert sorted((row[:2] for row in clean_df.collect()), key=str) == [
        rows[n] for n in (1, 4, 5, 3)
    ]


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        find_leaks(documents(spark, [(1, QUESTION)]), benchmark(spark, [])).collect()
        == []
    )
