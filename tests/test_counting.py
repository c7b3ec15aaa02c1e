"""Test that distinct row counts are exact even though most rows are compared only by hash."""

import pytest

from tallyhouse.operators import counting
from tests.builders import make_df, tuples
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_hash_collisions_are_resolved_by_full_row_comparison(
    spark, monkeypatch, is_broadcast
):
    monkeypatch.setattr(counting, "MAX_BROADCAST_HASHES", 3 if is_broadcast else 2)
    colliding_rows = [("a", None), (None, "a")]
    rows = [
        *colliding_rows,
        *[(None, None)] * 2,
        *[("a", "b")] * 3,
        ("A", "b"),
        ("", ""),
    ]
    df = make_df(spark, rows, "title STRING, platform STRING")
    assert df.selectExpr("xxhash64(*)").distinct().count() == 5

    counts_df = counting.count_total_and_distinct_rows(df)
    assert tuples(counts_df) == [(9, 6)]
    assert ("BroadcastHashJoin" in get_physical_plan(counts_df)) == is_broadcast


@pytest.mark.parametrize("size", [0, 5])
def test_distinct_count_equals_total_without_duplicates(spark, size):
    assert tuples(counting.count_total_and_distinct_rows(spark.range(size))) == [
        (size, size)
    ]
