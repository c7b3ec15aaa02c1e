import re

import pytest
from pyspark.sql import DataFrame

from tests.comparison import get_physical_plan, written_plans


@pytest.fixture
def crowded(settings, monkeypatch, large_tables) -> None:
    """Force small inputs through the large-data code paths: salted shuffles, many Arrow batches."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
    monkeypatch.setattr("tallyhouse.operators.joins.MIN_HOT_ROWS", 5)
    monkeypatch.setattr("tallyhouse.operators.components._MOST_EDGES_IN_ONE_TASK", 50)
    monkeypatch.setattr("tallyhouse.llm.staging._MOST_BROADCAST_ROWS", 0)


@pytest.fixture
def assert_native():
    """Assert that a result and its intermediate writes use no Python UDFs or Cartesian products."""

    def assert_native_plans(result_df: DataFrame) -> None:
        assert plans
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian",
            "".join([*plans, get_physical_plan(result_df)]),
        )

    with written_plans() as plans:
        yield assert_native_plans
