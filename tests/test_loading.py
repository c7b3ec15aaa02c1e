"""Tests for appending to and merging into raw tables."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse import schemas
from tallyhouse.operators import joins
from tallyhouse.operators.compaction import compact
from tallyhouse.operators.loading import append_batches, append_new_rows
from tallyhouse.operators.merging import (
    apply_corrections,
    read_current_rows,
    append_changes,
    replace_reports,
    get_revised_sources,
    upsert,
)
from tallyhouse.storage.table import Table
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import make_df, raw_row, tuples, week_timestamp
from tests.comparison import get_physical_plan, written_plans

HEADER = "`Game.Title` STRING, `Units sold` INT, source STRING, as_of STRING"


def load(table: Table, *rows: tuple) -> int:
    return append_new_rows(table, make_df(table.spark, rows, HEADER))


def make_batches_df(spark, *rows: dict):
    return make_df(spark, rows, schemas.EXTRACT_BATCHES)


def test_empty_load_does_not_create_table(spark, table):
    assert load(table) == 0
    assert append_batches(table, make_batches_df(spark)).count() == 0
    assert not Path(table.path).exists()


def test_initial_load_creates_string_columns_and_ingestion_timestamp(table, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert load(table, ("A", 1, "r1", "2024-03-31")) == 1
    (row,) = table.read().collect()
    assert row[:4] == ("A", "1", "r1", "2024-03-31")
    assert table.schema.names == [
        "Game.Title",
        "Units sold",
        "source",
        "as_of",
        "ingested_at",
    ]
    assert abs(row.ingested_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )


def test_only_rows_with_new_keys_are_inserted(table, any_size):
    existing_row = ("A", 1, "r1", "2024-03-31")
    null_key_row = (None, 1, None, None)
    assert load(table, existing_row, existing_row, null_key_row) == 3
    assert load(table, existing_row, null_key_row, ("A", 2, "r1", "2024-03-31")) == 0
    new_rows = [
        ("a", 1, "r1", "2024-03-31"),
        ("A", 1, "r2", "2024-03-31"),
        ("A", 1, "r1", "2024-09-30"),
    ]
    assert load(table, existing_row, ("", 1, None, None), *new_rows) == 4
    assert table.read().count() == 7


def test_tables_are_loaded_independently(warehouse):
    row = ("A", 1, "r1", "2024-03-31")
    assert [
        load(warehouse.table(name), row) for name in ("bronze/one", "bronze/two")
    ] == [1, 1]


@pytest.mark.parametrize("absent", ["source", "as_of"])
def test_append_requires_source_and_as_of_columns(spark, table, absent):
    batches_df = make_batches_df(spark, raw_row(extracted_at=week_timestamp(0))).drop(
        absent
    )
    with pytest.raises(ValueError, match=absent):
        append_batches(table, batches_df)
    with pytest.raises(ValueError, match=absent):
        append_new_rows(table, batches_df.drop("extracted_at"))


@pytest.mark.parametrize("job", ["append", "correct", "replace"])
def test_backlog_load_matches_sequential_batches_and_is_idempotent(
    spark, warehouse, job
):
    def run_job(table_name: str, batches_df) -> None:
        table = warehouse.table(table_name)
        if job == "replace":
            replace_reports(
                table, batches_df, warehouse.table(f"{table_name}_quarantine")
            )
        else:
            (append_batches if job == "append" else apply_corrections)(
                table, batches_df
            )

    backlog_df = make_batches_df(
        spark, *generate_edge_case_tables(seed=2)["extract_batches"]
    )
    for week in range(1, 5):
        run_job(
            "singly",
            backlog_df.filter(f"extracted_at = TIMESTAMP_NTZ '{week_timestamp(week)}'"),
        )
    for _ in range(2):
        run_job("at_once", backlog_df)
        assert tuples(warehouse.table("at_once").read()) == tuples(
            warehouse.table("singly").read()
        )
    if job == "replace":
        quarantined_df = warehouse.table("at_once_quarantine").read()
        assert tuples(quarantined_df) == tuples(backlog_df.filter("source IS NULL"))


def test_append_batches_returns_input_and_inserted_counts_per_batch(spark, table):
    title_weeks = [("A", 0), ("A", 0), ("A", 1), ("B", 1), ("B", 2)]
    rows = (
        raw_row(title, extracted_at=week_timestamp(week)) for title, week in title_weeks
    )
    counts = sorted(tuples(append_batches(table, make_batches_df(spark, *rows))))
    assert counts == [
        (week_timestamp(0), 2, 2),
        (week_timestamp(1), 2, 1),
        (week_timestamp(2), 1, 0),
    ]


def test_upsert_rewrites_only_affected_folders(spark, table, any_size):
    def make_key_value_df(*pairs):
        return make_df(spark, pairs, "key STRING, value INT").coalesce(1)

    table.append(make_key_value_df(("a", 1), ("b", 1)))
    unaffected_files = table.read().inputFiles()
    table.append(make_key_value_df(("c", 1), (None, 1), (None, 1), ("d", 1)))
    upsert(table, make_key_value_df((None, 2), ("e", 2)), ["key"])
    upsert(table, make_key_value_df(("d", 3), ("d", 4)), ["key"])
    upsert(table, make_key_value_df(("f", 5)), ["key"])

    stored_df = Table(spark, table.path).read()
    expected = [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 3),
        ("d", 4),
        ("e", 2),
        ("f", 5),
        (None, 2),
    ]
    assert tuples(stored_df) == expected
    assert [
        stored_df.filter("key = 'a'").selectExpr("input_file_name()").first()[0]
    ] == unaffected_files

    compact(table)
    assert tuples(table.read()) == expected and len(table.folders) == 1


@pytest.mark.parametrize("job", ["correct", "replace"])
def test_correction_rewrites_only_affected_quarter_partition(
    spark, warehouse, any_size, job
):
    def correct_report(source: str) -> set[str]:
        batch_df = make_batches_df(
            spark,
            raw_row(source=source, global_text="7", extracted_at=week_timestamp(1)),
        )
        if job == "correct":
            apply_corrections(warehouse.bronze, batch_df)
        else:
            replace_reports(warehouse.bronze, batch_df, warehouse.table("quarantine"))
        return set(warehouse.bronze.folders)

    sources = [
        "190131_a.pdf",
        "240131_a.pdf",
        "240229_b.pdf",
        "240430_a.pdf",
        "undated.pdf",
        None,
    ]
    rows = (
        raw_row(source=source, extracted_at=week_timestamp(0)) for source in sources
    )
    append_batches(warehouse.bronze, make_batches_df(spark, *rows))
    partition_folders = correct_report(sources[0])
    version = warehouse.bronze.version
    (rewritten_folder,) = partition_folders - correct_report(sources[1])

    assert rewritten_folder.endswith("=2024-Q1") and len(partition_folders) == 4
    assert tuples(get_revised_sources(warehouse.bronze, version)) == [(sources[1],)]
    sales_by_source = dict(tuples(warehouse.bronze.read(), "source", "global_text"))
    assert sales_by_source == dict(zip(sources, ["7"] * 2 + ["1,250"] * 4))
    assert "Filter " not in get_physical_plan(warehouse.bronze.read())


@pytest.mark.parametrize("first", [None, "0.pdf"])
@pytest.mark.parametrize("reports", [2, 250])
def test_only_rows_of_corrected_reports_are_joined(
    spark, table, large_tables, reports, first
):
    sources = [None, *(f"{i}.pdf" for i in range(400))]
    corrected_sources = [first, *sources[2 : reports + 1]]
    keys = [(title, source) for title in ("A", None) for source in sources]
    existing_rows = (
        raw_row(title, source=source, ingested_at=week_timestamp(0))
        for title, source in keys
    )
    table.append(make_df(spark, existing_rows, schemas.BRONZE))
    corrections = (
        raw_row(None, source=source, extracted_at=week_timestamp(1))
        for source in corrected_sources
    )
    with patch(
        "tallyhouse.operators.merging.missing_from", wraps=joins.missing_from
    ) as join_spy:
        apply_corrections(table, make_batches_df(spark, *corrections))

    assert join_spy.call_args.args[0].count() == 2 * reports
    expected = [
        (title, name, week_timestamp(title is None and name in corrected_sources))
        for title, name in keys
    ]
    assert tuples(table.read(), "game_title", "source", "ingested_at") == sorted(
        expected, key=repr
    )
    assert tuples(get_revised_sources(table, 1)) == sorted(
        zip(corrected_sources), key=repr
    )


@pytest.mark.parametrize("is_hot", [False, True])
def test_corrections_are_shuffled_once_unless_a_key_is_skewed(
    spark, table, large_tables, is_hot
):
    sales_weeks = [("1", 0), ("2", 0), ("2", 1), ("2", 1), ("3", 1)]
    rows = [
        raw_row(platform=None, global_text=text, extracted_at=week_timestamp(week))
        for text, week in sales_weeks
    ]
    with written_plans() as plans:
        apply_corrections(
            table, make_batches_df(spark, *rows * (joins.MIN_HOT_ROWS if is_hot else 1))
        )
    assert tuples(table.read(), "global_text", "ingested_at") == [
        ("2", week_timestamp(1)),
        ("3", week_timestamp(1)),
    ]
    assert "_salt" in plans[0] if is_hot else plans[0].count("Exchange") == 1


def test_change_log_size_never_exceeds_twice_the_key_count(spark, table):
    for batch_id in range(5):
        append_changes(
            table,
            spark.range(batch_id % 2, 3).selectExpr("id", f"{batch_id} AS turn"),
            ["id"],
        )
        assert table.read().count() <= 6
    assert tuples(read_current_rows(table, ["id"])) == [(0, 4), (1, 4), (2, 4)]
    assert tuples(read_current_rows(table, ["id"], of=spark.range(2, 9))) == [(2, 4)]
