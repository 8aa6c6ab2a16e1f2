import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from clickledger.llm.hamming_balls import link_fingerprints
from clickledger.llm.queries import near_duplicate_groups, read_table
from clickledger.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from clickledger.sources.literal import create_local_df
from tests.llm.corpus import documents, random_text


def reference_fingerprint(text: str | None, size: int = 4) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    ]
    hashes = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles if words
    ]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("0" + "".join(bits), 2)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("size", [1, 4, 5])
def test_fingerprints_match_reference_implementation(size):
    texts = [
        "",
        " \t\n",
        "One",
        "a b c",
        "A b\vc\fd",
        "a b c d e",
        "É é\u00a0x\x1cy İ",
        "x " * 9,
    ]
    for text in [
        *texts,
        random_text(1, 120_000),
        "a" * 300_000 + " b",
        "a b" + " " * 600_000 + "c",
    ]:
        assert simhash(text.encode(), size) == reference_fingerprint(text, size)


@pytest.mark.parametrize(
    ("radius", "limit"), [(4, 10**6), (3, 10**6), (0, 10**6), (4, 30_000)]
)
def test_connected_components_match_all_pairs_comparison(spark, radius, limit):
    rng = random.Random(radius)

    def flip_random_bits(centre, num_bits):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    values = {
        flip_random_bits(centre, rng.randint(0, 5))
        for centre in centres
        for _ in range(4)
    }
    values |= {flip_random_bits(centres[5], rng.randint(1, 3)) for _ in range(150)}
    signed = [value - 2**64 * (value >= 2**63) for value in values]
    fingerprints_df = create_local_df(spark, zip(signed), "fingerprint LONG")
    edges = link_fingerprints(fingerprints_df, radius, limit).collect()
    similar_pairs = [
        pair for pair in combinations(signed, 2) if hamming_distance(*pair) <= radius
    ]
    assert all(0 < hamming_distance(*edge) <= radius for edge in edges)
    assert reference_components(signed, edges) == reference_components(
        signed, similar_pairs
    )


def test_dense_group_stays_connected_when_fully_split(spark):
    values = [1 << bit for bit in range(10)]
    edges = link_fingerprints(
        create_local_df(spark, zip(values), "fingerprint LONG"), 2, 12
    )
    assert set(reference_components(values, edges.collect()).values()) == {1}


def test_query_matches_brute_force(spark, tables):
    docs = read_table(spark, tables / "sf0.01", "documents").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = reference_components(fingerprints, similar_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    assert sorted(near_duplicate_groups(spark, tables / "sf0.01").collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


LONG = random_text(1, 3000)
OTHER = random_text(2, 40)
EDGE_CASE_ROWS = [
    *[(7, LONG), (3, LONG + " more"), (None, LONG.upper())],
    *[(5, None), (4, ""), (6, " \n")],
    *[(8, OTHER), (8, OTHER), (8, random_text(3, 40)), (None, random_text(4, 40))],
]


def test_assigns_components_to_edge_case_rows(spark):
    rows = group_near_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    assert sorted(((row.doc_id, row.component_id) for row in rows), key=str) == [
        *[
            (3, 3),
            (4, 4),
            (5, 4),
            (6, 4),
            (7, 3),
            (8, 8),
            (8, 8),
            (8, 8),
            (None, 3),
            (None, None),
        ]
    ]
    assert {row.fingerprint for row in rows if row.component_id == 4} == {"0" * 16}


def test_deduplication_keeps_one_row_per_group(shuffling_spark):
    docs = documents(
        shuffling_spark, EDGE_CASE_ROWS + [(100 + n, OTHER) for n in range(500)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [EDGE_CASE_ROWS[i] for i in (1, 4, 6, 8, 9)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
