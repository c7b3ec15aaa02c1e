"""Tests for staging tables: consistent results across join strategies and temp file cleanup."""

from pathlib import Path
from threading import Barrier

import pytest

from tallyhouse.llm import staging
from tallyhouse.llm.staging import (
    join_with_prefilter,
    releasing_shuffles,
    materialize_with_metrics,
    materialize,
    materialize_and_cleanup,
)
from tallyhouse.session import run_concurrently
from tests.builders import tuples
from tests.comparison import get_physical_plan, written_plans


@pytest.mark.parametrize(
    ("most_rows", "broadcasts"),
    [(100, [True]), (30, [True, False]), (0, [False])],
    ids=["rows broadcast", "keys broadcast", "nothing broadcast"],
)
def test_join_respects_broadcast_row_threshold(
    spark, monkeypatch, most_rows, broadcasts
):
    monkeypatch.setattr(staging, "_MOST_BROADCAST_ROWS", most_rows)
    lookup_table = materialize_with_metrics(
        spark.range(0, 200, 2).selectExpr("id", "-id AS value")
    )
    with written_plans() as plans:
        joined_df = join_with_prefilter(
            spark.range(20).selectExpr("id % 5 AS id"), lookup_table, "id"
        )
    assert [
        "Broadcast" in plan for plan in (*plans, get_physical_plan(joined_df))
    ] == broadcasts
    assert tuples(joined_df) == [(key, -key) for key in (0, 2, 4) for _ in range(4)]


def test_cleanup_keeps_result_and_deletes_intermediate_files_from_other_threads(spark):
    intermediate_files = []

    def run_job():
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert materialize_and_cleanup(spark, run_job).count() == 3
    assert intermediate_files and not any(
        Path(uri.removeprefix("file://")).exists() for uri in intermediate_files
    )


def test_concurrent_writers_restore_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(staging._SHUFFLE_CLEANUP_CONF)
    barrier = Barrier(2)

    def simulate_write() -> str:
        with releasing_shuffles(spark):
            barrier.wait(60)
            return spark.conf.get(staging._SHUFFLE_CLEANUP_CONF)

    assert run_concurrently(spark, simulate_write, simulate_write) == ["true", "true"]
    assert spark.conf.get(staging._SHUFFLE_CLEANUP_CONF) == original_value == "false"
