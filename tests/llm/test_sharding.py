import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from clickledger.llm.queries import document_shards, read_table
from clickledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    uses_python_worker,
)


def assert_balanced(rows, num_shards: int, tolerance: float) -> None:
    """Assert that slots are contiguous and shard boundaries are within the allowed deviation."""
    slots, sizes = defaultdict(list), [0] * num_shards
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    target_size = sum(sizes) / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2)
    assert all(
        abs(end - target_size * n) <= max_deviation
        for n, end in enumerate(accumulate(sizes), 1)
    )


def test_query_assigns_each_document_once_and_colocates_duplicates(spark, shop_data):
    texts = {
        d.doc_id: d.text.encode()
        for d in read_table(spark, shop_data, "documents").collect()
    }
    result = document_shards(spark, shop_data)
    assert get_executed_plan(result).count("Exchange") == 1 and not uses_python_worker(
        result
    )
    rows = result.collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert_balanced(rows, 24, 0.005)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_hot_key_is_split_and_shards_span_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n, "the same again and again" if n % 3 == 0 else random_text(n, 4))
        for n in range(6000)
    ]
    first, second = (
        assign_shards(documents(session, input_rows), 5, tolerance=0.001)
        .selectExpr("doc_id", "size", "shard", "slot", "spark_partition_id() AS task")
        .collect()
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(first) == sorted(second)
    assert_balanced(first, 5, 0.001)
    assert len({(row.shard, row.task) for row in first}) > 5 * 5


def test_heavily_duplicated_rows_are_split_across_shards(spark):
    duplicates = [(7, "the same row again and again")] * 500 + [(None, None)] * 1000
    rows = [(n, random_text(n, 4)) for n in range(500)] + duplicates
    sharded_rows = assign_shards(documents(spark, rows), 12).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {row.key for row in sharded_rows} == {"extra"}
    assert_balanced(sharded_rows, 12, 0.005)


def test_assigns_sizes_and_slots_to_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "abc"), (4, "x" * 2_000_000)]
    docs = documents(spark, rows)
    result = assign_shards(docs, 24)
    assert sorted(result.columns) == sorted(docs.columns)
    sharded_rows = result.collect()
    assert sorted(row.size for row in sharded_rows) == [8, 8, 10, 10, 11, 2_000_008]
    assert {row.key for row in sharded_rows} == {"extra"}
    assert_balanced(sharded_rows, 24, 0.005)
    assert assign_shards(documents(spark, []), 24).collect() == []


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        documents(spark, [(n, random_text(n, 5)) for n in range(90)]),
        str(tmp_path / "s"),
        3,
    )
    assert sorted(path.name for path in (tmp_path / "s").glob("shard=*")) == [
        *["shard=0", "shard=1", "shard=2"]
    ]
    assert_balanced(spark.read.parquet(str(tmp_path / "s")).collect(), 3, 0.005)
