import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows

_TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Tests run many short jobs, so the JVM's optimising JIT compiler is not worth its overhead.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", _TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def expect(spark, tmp_path):
    """Assert that a query returns exactly the expected rows for the given input tables."""

    def assert_query_result(query, expected, **tables: list) -> None:
        assert_same_rows(
            query(spark, write_tables(tmp_path, tables)).collect(), expected
        )

    return assert_query_result


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run a test twice: with the default query plans and with the large-table plans."""
    if request.param == "large":
        request.getfixturevalue("large_tables")


@pytest.fixture
def large_tables(monkeypatch) -> None:
    """Treat every stored table as large."""
    monkeypatch.setattr("tallyhouse.operators.partitioning._cores", lambda scan: 0)
