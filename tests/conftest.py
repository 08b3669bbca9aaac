"""Shared fixtures: the Spark session and the input datasets for query tests."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from fundscope.catalog import discover_queries
from fundscope.session import build_session, scoped_conf
from fundscope.warehouse import Warehouse
from tests.support import odd_tables

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
    conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    # Allow two attempts per task so that tests can inject a task failure.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = dict.fromkeys(odd_tables.build(), ())
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def started_queries(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected tests' named queries concurrently, since a single query leaves cores idle."""

    def run_query(name: str) -> pa.Table:
        return discover_queries()[name](spark, data_dir).toArrow()

    query_tests = (
        item for item in request.session.items if "result" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in query_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture
def result(started_queries, name: str) -> pa.Table:
    """Return the result on `data_dir` of the query given by the test's `name` parameter."""
    return started_queries[name].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans on large data."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_conf(spark, conf):
        yield
