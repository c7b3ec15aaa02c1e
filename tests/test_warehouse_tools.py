"""Tests for SQL views, declarative data quality checks, exports and table maintenance."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli, schemas
from tallyhouse.errors import CheckConfigError, TallyhouseError
from tallyhouse.operators.loading import append_batches
from tallyhouse.plans import elt
from tallyhouse.plans.publishing import export_by_year
from tallyhouse.plans.upkeep import run_maintenance
from tallyhouse.quality.constraints import NotNull, Unique
from tallyhouse.quality.declarations import read_declarations, run_declared_checks
from tallyhouse.queries import warehousing, warehousing_sql
from tallyhouse.storage.warehouse import LAYER_TABLES, Warehouse
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.builders import make_df, raw_row, tuples, week_timestamp
from tests.comparison import assert_matches_sql
from tests.stops import stopped_at_commit

RELATIONSHIP_CONSTRAINT = "relationships: {table: numbers, column: id}"
STAR_QUERY = "SELECT title FROM gold_fct_sales JOIN gold_dim_game USING (game_id)"


def load_and_build(warehouse: Warehouse, *rows: dict) -> None:
    batch = [row | {"extracted_at": week_timestamp(0)} for row in rows]
    append_batches(
        warehouse.bronze, make_df(warehouse.spark, batch, schemas.EXTRACT_BATCHES)
    )
    elt.rebuild_silver(warehouse)
    elt.rebuild_star(warehouse)


def test_views_reflect_loads_rebuilds_and_resets(spark, warehouse, capsys):
    warehouse.register_views()
    load_and_build(warehouse, raw_row("Ink"))
    initial_df = spark.sql(STAR_QUERY)
    with stopped_at_commit("gold/fct_sales"):
        load_and_build(warehouse, raw_row("Tides"))
    assert (
        spark.table("silver_sellers").count() == 2
        and spark.sql(STAR_QUERY).count() == 1
    )

    elt.rebuild_star(warehouse)
    assert (tuples(initial_df), tuples(spark.sql(STAR_QUERY))) == (
        [("Ink",)],
        [("Ink",), ("Tides",)],
    )
    assert (
        cli.main(["sql", warehouse.root, STAR_QUERY]) == 0
        and "Tides" in capsys.readouterr().out
    )
    warehouse.reset()
    assert not spark.catalog.tableExists("bronze_sellers")


def test_check_command_exits_nonzero_when_declared_check_fails(warehouse, tmp_path):
    load_and_build(warehouse, raw_row("Ink"), raw_row("Tides"))
    config_path = tmp_path / "checks.yml"
    command = ["check", warehouse.root, "--declared", str(config_path)]
    fk_check = "{relationships: {table: bronze_sellers, column: source}}"

    config_path.write_text(
        f"tables: {{fct_sales: {{source: [{fk_check}, {fk_check}]}}}}"
    )
    assert cli.main(command) == 0
    config_path.write_text(f"tables: {{fct_sales: {{source: [unique, {fk_check}]}}}}")
    assert cli.main(command) == 1
    assert tuples(warehouse.check_audit.read()) == [
        ("fct_sales", "source", "relationships", "bronze_sellers.source", 2, 0, True),
        ("fct_sales", "source", "unique", None, 2, 1, False),
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("tables: {other: {id: [unique]}}", "no table other"),
        ("tables: {numbers: {name: [unique]}}", "no column name"),
        ("tables: {numbers: {id: [positive]}}", "unknown check"),
        (
            "tables: {numbers: {id: [{relationships: {table: numbers}}]}}",
            "unknown check",
        ),
        ("tables: {numbers: {id: unique}}", "expected a list"),
        ("tables: {}", "declares no check"),
        (
            "tables: {numbers: {id: [unique]}}\ntabels: {numbers: {id: [not_null]}}",
            "section",
        ),
        (
            "tables: {numbers: {id: [{relationships: {table: a, column: b, table: c}}]}}",
            "unknown",
        ),
        (
            f"tables: {{numbers: {{id: [{{{RELATIONSHIP_CONSTRAINT}, {RELATIONSHIP_CONSTRAINT}}}]}}}}",
            "unknown check",
        ),
        ("tables: {", "cannot read"),
    ],
)
def test_invalid_config_is_rejected_before_any_check_runs(
    spark, table, tmp_path, text, problem
):
    (config_path := tmp_path / "checks.yml").write_text(text)
    with pytest.raises(CheckConfigError, match=problem):
        run_declared_checks(
            {"numbers": spark.range(3)}, read_declarations(config_path), table
        )
    assert not table.exists


@pytest.mark.parametrize("ending", ["yml", "json"])
@pytest.mark.parametrize(
    "text",
    [
        '{"tables": {"t": {"id": ["unique"], "id": ["not_null"]}}}',
        '{"tables": {"t": {"id": ["unique"]}, "t": {"id": ["not_null", "unique"]}}}',
        '{"tables": {"t": {"id": ["unique"]}}, "tables": {"t": {"id": ["not_null"]}}}',
    ],
    ids=["column", "table", "section"],
)
def test_checks_under_duplicate_config_keys_are_merged(
    spark, table, tmp_path, text, ending
):
    (config_path := tmp_path / f"checks.{ending}").write_text(text)
    duplicates_df = spark.range(2).selectExpr("7 AS id")
    result = run_declared_checks(
        {"t": duplicates_df}, read_declarations(config_path), table
    )
    assert tuples(result.report, "check_name", "passed") == [
        ("not_null", True),
        ("unique", False),
    ]


def test_yaml_merge_key_combines_inherited_and_own_checks(tmp_path):
    (config_path := tmp_path / "checks.yml").write_text(
        "tables:\n  a: &keyed\n    id: [unique]\n  b:\n    <<: *keyed\n    id: [not_null]\n"
    )
    assert read_declarations(config_path) == [
        Unique("a", "id"),
        Unique("b", "id"),
        NotNull("b", "id"),
    ]


def test_parquet_read_of_export_dir_returns_only_latest_export(
    spark, warehouse, tmp_path
):
    export_dir = str(tmp_path / "export")
    load_and_build(warehouse, raw_row("Old", as_of="2019-01-31"))
    export_by_year(warehouse.star(), export_dir)
    warehouse.reset()
    load_and_build(warehouse, raw_row("New"), raw_row("Undated", as_of=None))
    assert cli.main(["export", warehouse.root, export_dir]) == 0

    assert tuples(
        spark.read.parquet(export_dir), "title", "snapshot_date", "report_year"
    ) == [
        ("New", date(2024, 3, 31), 2024),
        ("Undated", None, None),
    ]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(export_dir).count() == 2
    )
    with pytest.raises(TallyhouseError, match="is not an export"):
        export_by_year(warehouse.star(), warehouse.root)


def test_maintenance_lists_only_superseded_files_and_preserves_rows(warehouse):
    def read_layers() -> list:
        return [warehouse.table(name).read() for name in LAYER_TABLES]

    for title in ("Ink", "Tides", "Moss"):
        load_and_build(warehouse, raw_row(title))
    rows_before = list(map(tuples, read_layers()))
    with stopped_at_commit("bronze/sellers"):
        run_maintenance(warehouse)
    summary = run_maintenance(warehouse).collect()

    live_files = {
        Path(uri.removeprefix("file://"))
        for df in read_layers()
        for uri in df.inputFiles()
    }
    all_files = {
        path
        for name in LAYER_TABLES
        for path in Path(warehouse.root, name).rglob("*.parquet")
    }
    superseded_files = {
        (f"file:{path}", path.stat().st_size) for path in all_files - live_files
    }
    assert (
        set(tuples(warehouse.superseded_files.read(), "path", "bytes"))
        == superseded_files
    )
    assert sum(row.superseded_files for row in summary) == len(superseded_files) > 10
    assert [row.live_files for row in summary] == [1] * 5
    assert list(map(tuples, read_layers())) == rows_before


def test_row_counts_are_preserved_across_loads_with_maintenance(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=1))
    sizes_df = warehousing.warehouse_upkeep(spark, data_dir).drop(
        "live_files", "superseded_files"
    )
    assert_matches_sql(sizes_df, warehousing_sql.TABLE_SIZES_AFTER_UPKEEP, data_dir)
