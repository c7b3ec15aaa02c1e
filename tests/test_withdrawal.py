"""Tests that rolling back a batch leaves the warehouse as if the batch had never been loaded."""

import pytest

from tallyhouse import cli, schemas
from tallyhouse.operators.loading import append_batches
from tallyhouse.operators.merging import apply_corrections
from tallyhouse.plans.incremental import refresh_silver, refresh_star
from tallyhouse.plans.upkeep import run_maintenance
from tallyhouse.plans.withdrawal import withdraw, roll_back_batch
from tallyhouse.storage.warehouse import LAYER_TABLES, Warehouse
from tests.builders import make_df, raw_row, tuples, week_timestamp
from tests.stops import stopped_at_commit

WEEKLY_BATCHES = [
    [raw_row("Kept"), raw_row("Elsewhere", source="240131_bolt_q3.pdf")],
    [
        raw_row("Kept", global_text="1"),
        raw_row("Only Here", platform="Duvo"),
        raw_row("Nameless", source=None, as_of=None, platform=None),
        raw_row("Same"),
        *[raw_row("Passed On", global_text="1")] * 2,
    ],
    [raw_row("Same"), raw_row("Passed On", global_text="2")],
    [raw_row("Passed On", global_text="3")],
]


@pytest.fixture
def batches(spark):
    rows = [
        row | {"extracted_at": week_timestamp(week)}
        for week, batch in enumerate(WEEKLY_BATCHES)
        for row in batch
    ]
    return make_df(spark, rows, schemas.EXTRACT_BATCHES).coalesce(1)


def build_warehouse(warehouse: Warehouse, batches_df) -> Warehouse:
    append_batches(warehouse.bronze, batches_df)
    refresh_silver(warehouse)
    refresh_star(warehouse)
    return warehouse


def collect_layers(warehouse: Warehouse) -> list:
    return [tuples(warehouse.table(name).read()) for name in LAYER_TABLES]


def exclude_batches(batches_df, *weeks: int):
    return batches_df.filter(
        " AND ".join(f"extracted_at != '{week_timestamp(week)}'" for week in weeks)
    )


def test_rollback_after_maintenance_recovers_from_failures_and_is_idempotent(
    spark, warehouse, batches
):
    run_maintenance(
        build_warehouse(
            build_warehouse(warehouse, exclude_batches(batches, 2, 3)), batches
        )
    )
    for table_name in LAYER_TABLES:
        with stopped_at_commit(table_name):
            withdraw(warehouse, week_timestamp(1), batches)
    diff_df = withdraw(warehouse, week_timestamp(1), batches)

    assert sorted(tuples(diff_df, "global_sales", "rows_before", "rows_after")) == [
        (10_000, 2, 0),
        (20_000, 0, 1),
        *[(12_500_000, 1, 0)] * 2,
    ]
    expected_warehouse = build_warehouse(
        Warehouse(spark, f"{warehouse.root}_spared"), exclude_batches(batches, 1)
    )
    assert collect_layers(warehouse) == collect_layers(expected_warehouse)

    versions = [warehouse.table(name).version for name in LAYER_TABLES]
    assert withdraw(warehouse, week_timestamp(1), batches).isEmpty()
    assert versions == [warehouse.table(name).version for name in LAYER_TABLES]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_keys_are_not_backfilled_from_rolled_back_batches(
    warehouse, table, batches, order
):
    append_batches(warehouse.bronze, batches)
    for week in order:
        roll_back_batch(warehouse.bronze, week_timestamp(week), batches)
    append_batches(table, exclude_batches(batches, *order))
    assert tuples(warehouse.bronze.read()) == tuples(table.read())


def test_rollback_preserves_adopted_and_corrected_rows(spark, table, batches, tmp_path):
    archived_df = make_df(
        spark, [raw_row("Old", ingested_at=week_timestamp(1))], schemas.BRONZE
    )
    archived_df.write.parquet(str(tmp_path / "archive"))
    table.adopt(str(tmp_path / "archive"), schemas.BRONZE)
    append_batches(table, exclude_batches(batches, 0))
    correction = raw_row("Passed On", platform="Trivo", extracted_at=week_timestamp(4))
    apply_corrections(table, make_df(spark, [correction], schemas.EXTRACT_BATCHES))

    roll_back_batch(table, week_timestamp(1), batches)
    expected = [
        ("Old", week_timestamp(1)),
        ("Passed On", week_timestamp(4)),
        ("Same", week_timestamp(2)),
    ]
    assert tuples(table.read(), "game_title", "ingested_at") == expected


def test_withdraw_command_does_not_require_report_files(warehouse, batches, tmp_path):
    build_warehouse(warehouse, batches)
    batches.write.parquet(batches_path := str(tmp_path / "batches"))
    assert (
        cli.main(
            ["withdraw", warehouse.root, week_timestamp(1).isoformat(), batches_path]
        )
        == 0
    )
    assert tuples(warehouse.dim_platform.read(), "name") == [("Zyra",)]
