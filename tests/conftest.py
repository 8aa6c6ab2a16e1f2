import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from clickledger.catalog import discover_queries
from clickledger.operators.lookup import BROADCAST_SETTING
from clickledger.operators.ordered import RANGES_SETTING
from clickledger.session import create_session
from tests import builders

# The shop dataset runs with whole-stage codegen, as in production. The edge-case dataset runs with
# broadcast joins disabled to exercise the salted joins.
QUERY_SETTINGS = {
    "shop_data": {"spark.sql.codegen.wholeStage": "true"},
    "odd_data": {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    "empty_data": {},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "clickledger tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            RANGES_SETTING: "6",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
            # On a few hundred rows, compiling code takes longer than running it.
            "spark.sql.codegen.wholeStage": "false",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the shop dataset at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_data(tables) -> Path:
    return tables / "sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Path:
    return builders.write_dataset(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Path:
    return builders.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_data", "odd_data"])
def any_data(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def files_offered(monkeypatch, tmp_path) -> set[Path]:
    """Record the Parquet files under ``tmp_path`` that are passed to any batch reader."""
    files = set()
    original_read = DataFrameReader.parquet

    def record_and_read(reader, *paths, **options):
        directories = (
            Path(path.removeprefix("file:")) for path in paths if str(tmp_path) in path
        )
        files.update(
            file for directory in directories for file in directory.rglob("*.parquet")
        )
        return original_read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", record_and_read)
    return files


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark):
    """Provide a future for each query and dataset pair that the selected tests need.

    Small Spark jobs leave most cores idle, so these start up front and run alongside other tests.
    """

    def run_query(name, dataset, data_dir):
        session = spark.newSession()
        for setting, value in QUERY_SETTINGS[dataset].items():
            session.conf.set(setting, value)
        return discover_queries()[name](session, str(data_dir)).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    cases = [
        (params["name"], params["dataset"])
        for params in test_params
        if "dataset" in params
    ]
    with ThreadPoolExecutor(max_workers=3) as pool:
        yield {
            case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
