"""Tests for the query plan properties that determine whether jobs scale on a large cluster."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from clickledger.dataset import Dataset
from clickledger.functions.instants import HOUR, MINUTE, SECOND
from clickledger.learning.hazard import compute_hazard_attribution
from clickledger.models.purchases import number_purchases
from clickledger.models.touchpoints import extract_touchpoints
from clickledger.models.trails import count_paths_by_channel_set
from clickledger.operators.lookup import BROADCAST_SETTING, Lookup
from clickledger.operators.ordered import DEFAULT_MIN_RANGES, RANGES_SETTING
from clickledger.plans.build import Project
from clickledger.plans.queries import full_build
from clickledger.plans.release import build_and_promote_release
from clickledger.quality.checks import UNIQUE, Check, find_unique_failures
from clickledger.storage.warehouse import ATTRIBUTION, Warehouse
from tests.builders import EMAIL, NOON, PAID, purchase, view, write_dataset
from tests.compare import assert_same_rows, run_reference_sql


def final_plan(df) -> str:
    """Execute the DataFrame and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def cluster(spark):
    """Return a session that plans as if its inputs were too large to broadcast or coalesce."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set(RANGES_SETTING, DEFAULT_MIN_RANGES)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_attribution_scans_traffic_values_once_and_avoids_cross_joins(
    cluster, odd_data
):
    plan = final_plan(Dataset(cluster, odd_data).attribution)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert all(
        re.search(r"PushedFilters: \[.*EqualTo\(event_name,", scan) for scan in scans
    )
    assert sum("string_value" in scan.partition("ReadSchema")[2] for scan in scans) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)
    join_types = [line.split()[-1] for line in plan.splitlines() if "Join" in line]
    assert join_types == ["LeftOuter", "LeftSemi"]


def test_full_build_scans_event_params_once(cluster, odd_data):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if writer._spark is cluster:
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(final_plan(full_build(cluster, odd_data)))
    read_schemas = re.findall(
        r"FileScan.*export_events.*ReadSchema: (.*)", "\n".join(plans)
    )
    assert ["event_params" in schema for schema in read_schemas] == [True, False]


@pytest.mark.parametrize("splits", [1, 32])
def test_lookup_is_broadcast_only_within_size_threshold(cluster, splits):
    df = cluster.range(0, 40_000, 1, splits).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "id"
    )
    df = df if splits == 1 else df.drop("id")
    lookup = Lookup(
        cluster.range(40_000).selectExpr("id AS k", "repeat('x', 100) AS label"), ["k"]
    )

    cluster.conf.set(BROADCAST_SETTING, "1000000")
    assert "SortMergeJoin" not in final_plan(lookup.matching(df))
    sizes_df = (
        lookup.join(df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("label").alias("rows"))
    )
    assert "SortMergeJoin" in final_plan(sizes_df)
    assert max(partition.rows for partition in sizes_df.collect()) < 40_000 / 4


def max_window_partition_size(df) -> int:
    """Return the row count of the largest window partition in the optimised plan."""
    spark = df.sparkSession
    expression_utils = spark._jvm.org.apache.spark.sql.classic.ExpressionUtils
    max_size = 0
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            spec = node.partitionSpec()
            keys = [
                Column(expression_utils.column(spec.apply(i)))
                for i in range(spec.size())
            ]
            child_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
                spark._jsparkSession, node.child()
            )
            sizes_df = DataFrame(child_jdf, spark).groupBy(*keys).count()
            max_size = max(max_size, sizes_df.agg(F.max("count")).first()[0])
    return max_size


def make_skewed_session(start: int, duration: int) -> list[dict]:
    """Build one user's 3,600 channel changes, 3,600 purchases and 2,000 duplicates of two rows."""
    timestamps = range(start, start + duration, duration // 3600)
    rows = [view(ts, (PAID, EMAIL)[i % 2]) for i, ts in enumerate(timestamps)]
    return (
        rows
        + [purchase(ts + 1) for ts in timestamps]
        + [view(start, PAID), purchase(start)] * 2000
    )


def test_window_partitions_stay_small_with_skew_and_duplicates(cluster, tmp_path):
    rows = make_skewed_session(NOON, 10 * HOUR)
    dataset = Dataset(cluster, write_dataset(tmp_path, export_events=rows))
    for df in (
        dataset.attribution,
        number_purchases(dataset.purchases),
        count_paths_by_channel_set(dataset.timeline),
    ):
        assert 0 < max_window_partition_size(df) < len(rows) / 50


def test_events_with_same_timestamp_are_split_across_partitions_in_order(
    cluster, tmp_path
):
    mediums = ["cpc", "cpc", "email", "email", "email"] * 1000
    rows = [
        view(NOON, (f"site {n:04}", medium, None)) for n, medium in enumerate(mediums)
    ]
    rows += [purchase(NOON + 1, transaction=f"order {n:04}") for n in range(1, 5001)]
    dataset = Dataset(cluster, write_dataset(tmp_path, export_events=rows))
    numbered_df = number_purchases(dataset.purchases)
    for df in (
        dataset.attribution,
        numbered_df,
        count_paths_by_channel_set(dataset.timeline),
    ):
        assert max_window_partition_size(df) < 5000 / 20
    expected_sources = [f"site {n:04}" for n in range(5000) if n % 5 in (0, 2)]
    assert (
        sorted(row.source for row in dataset.touchpoints.collect()) == expected_sources
    )
    assert {
        int(r.transaction_id[-4:]) - r.user_purchase_number
        for r in numbered_df.collect()
    } == {0}
    clicks_df = dataset.attribution.groupBy(
        "first_click_source", "last_click_source"
    ).count()
    assert clicks_df.collect() == [(expected_sources[0], expected_sources[-1], 5000)]


def test_event_burst_is_split_across_partitions_without_changing_attribution(
    cluster, tmp_path
):
    rows = make_skewed_session(NOON, 36 * SECOND)
    attribution_df = Dataset(
        cluster, write_dataset(tmp_path, export_events=rows)
    ).attribution
    assert max_window_partition_size(attribution_df) < len(rows) / 50
    channel_counts = dict(
        attribution_df.groupBy("last_click_channel").count().collect()
    )
    assert channel_counts == {"paid_search": 1800, "other": 1800, "unattributed": 2000}


def test_touchpoints_use_two_shuffles_without_event_bursts(cluster, tmp_path):
    # One 300-hour session where same-channel runs span hour boundaries and each view is duplicated.
    rows = [
        view(NOON + n * 20 * MINUTE, (PAID, EMAIL)[n // 4 % 2]) for n in range(900)
    ] * 2
    touchpoints_df = Dataset(
        cluster, write_dataset(tmp_path, export_events=rows)
    ).touchpoints
    assert final_plan(touchpoints_df).count("Exchange ") == 2
    assert max_window_partition_size(touchpoints_df) == 300
    expected = run_reference_sql("touchpoints", tmp_path)
    assert_same_rows(touchpoints_df.select(expected.column_names), expected)


def test_hourly_and_range_partitioning_produce_same_touchpoints(cluster, odd_data):
    events_df = Dataset(cluster, odd_data).events
    micros_expr = f"unix_micros(event_timestamp) - {NOON}"
    near_epoch_expr = (
        f"if(hash(event_timestamp) % 5 = 0, NULL, timestamp_micros({micros_expr}))"
    )
    events_df = events_df.withColumn("event_timestamp", F.expr(near_epoch_expr))
    hourly_df, range_df = (
        extract_touchpoints(events_df, hourly=hourly) for hourly in (True, False)
    )
    assert_same_rows(hourly_df, range_df.toArrow())


def test_release_filters_views_to_buyers_with_broadcast_semi_join(cluster, tmp_path):
    rows = [view(NOON, PAID, user=str(i)) for i in range(50)]
    rows.append(purchase(NOON + 1, user="7"))
    dataset = Dataset(cluster, write_dataset(tmp_path, export_events=rows))
    warehouse = Warehouse(cluster, tmp_path / "marts")
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if writer._spark is cluster:
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    project = Project(
        dataset.path("export_events"), dataset.path("streamed_events"), warehouse
    )
    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        assert build_and_promote_release(project).promoted
    assert re.findall(r"(\w+Join) .*LeftSemi", "\n".join(plans)) == [
        "BroadcastHashJoin"
    ]
    assert_same_rows(
        warehouse.read(ATTRIBUTION), run_reference_sql(ATTRIBUTION, tmp_path)
    )
    assert not list(tmp_path.rglob("scope-*"))


def find_plan_nodes_with_column(df, node_name: str, column: str) -> list:
    """Return the ``node_name`` plan nodes that output ``column``. Collect ``df`` first."""
    matches = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == node_name and column in list(
            node.schema().fieldNames()
        ):
            matches.append(node)
    return matches


def test_unique_check_keeps_parallelism_for_short_ids_alongside_long_ids(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "32")
    for setting, value in {
        "enabled": "true",
        "minPartitionNum": 8,
        "minPartitionSize": 1,
    }.items():
        cluster.conf.set(f"spark.sql.adaptive.coalescePartitions.{setting}", value)
    models = {
        "short": cluster.range(20_001).selectExpr("string(id % 20000) AS short"),
        "long": cluster.range(20_000).selectExpr("sha2(string(id), 512) AS long"),
    }
    failures_df = find_unique_failures(
        models, {name: [Check(name, UNIQUE)] for name in models}
    )
    assert failures_df.collect() == [("short", "short", "0", 2)]
    (shuffle_read,) = find_plan_nodes_with_column(
        failures_df, "AQEShuffleRead", "short"
    )
    assert shuffle_read.partitionSpecs().size() >= 8


def test_hazard_attribution_shuffles_touchpoints_only_for_matching_ages(
    cluster, tmp_path
):
    rows = [view(NOON, PAID, user=str(i)) for i in range(100)]
    rows += [purchase(NOON + 1 + i * HOUR, user=str(i)) for i in range(100)]
    dataset = Dataset(cluster, write_dataset(tmp_path, export_events=rows))
    attribution_df = compute_hazard_attribution(
        dataset.touchpoints, dataset.purchases, iterations=1
    )
    assert [
        row.credited_purchases for row in attribution_df.collect()
    ] == pytest.approx([1] * 100)
    for column in ("campaign", "touch_number"):
        shuffles = find_plan_nodes_with_column(attribution_df, "Exchange", column)
        assert {
            node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
        } == {100}
