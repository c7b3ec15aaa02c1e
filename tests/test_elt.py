"""End-to-end tests for the ELT pipeline, its CLI and the incremental refresh."""

import json
from datetime import date
from hashlib import md5
from pathlib import Path

import pytest

from tallyhouse import cli, schemas
from tallyhouse.errors import QualityError, RejectedReportsError
from tallyhouse.extraction.reports import ExtractOptions
from tallyhouse.operators.compaction import compact
from tallyhouse.operators.loading import append_batches
from tallyhouse.operators.merging import apply_corrections, replace_reports
from tallyhouse.plans import elt
from tallyhouse.plans.incremental import refresh
from tallyhouse.quality.reconciliation import reconcile_layers
from tallyhouse.storage.warehouse import LAYER_TABLES, Warehouse
from tests.builders import (
    make_df,
    landing,
    make_document,
    raw_row,
    make_report,
    tuples,
    week_timestamp,
)
from tests.stops import collect_derived_layers, stopped_at_commit

Q3_REPORTS = {"240131_acme_q3.pdf": make_report("moss KART", "Ink")}
Q4_REPORTS = {"240430_acme_q4.pdf": make_report("Moss Kart", "Tides")}


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def load(warehouse: Warehouse, week: int, *rows: dict) -> None:
    batch = [row | {"extracted_at": week_timestamp(week)} for row in rows]
    append_batches(
        warehouse.bronze, make_df(warehouse.spark, batch, schemas.EXTRACT_BATCHES)
    )


def test_builds_validated_star_schema_and_appends_only_new_reports(spark, warehouse):
    first_run = elt.run_elt(landing(spark, Q3_REPORTS), warehouse)
    assert (
        first_run.rebuild.checks.passed
        and first_run.rebuild.checks.report.count() == 14
    )
    assert (
        key("Moss KartZyra2024-01-31 00:00:00"),
        key("Moss Kart"),
        key("Zyra"),
        300_000,
    ) in tuples(
        warehouse.fct_sales.read(), "sale_id", "game_id", "platform_id", "global_sales"
    )

    existing_rows = tuples(warehouse.bronze.read())
    second_run = elt.run_elt(
        landing(spark, Q3_REPORTS | Q4_REPORTS | {"undated.pdf": b""}), warehouse
    )
    assert list(second_run.counts().values()) == [4, 2, 4, 3, 1, 4, 0]
    assert set(existing_rows) < set(tuples(warehouse.bronze.read()))
    assert ("undated.pdf", "bad_name") in tuples(
        warehouse.report_audit.read(), "source", "reason"
    )


def test_silver_builds_without_ingested_at_and_keeps_all_titled_rows(spark, warehouse):
    rows = [
        raw_row("moss kart 8", fiscal_year="FY3/2020"),
        raw_row(" ", as_of="not-a-date", global_text="-"),
        *map(raw_row, ["", "-", None]),
    ]
    warehouse.bronze.append(make_df(spark, rows, schemas.BRONZE).drop("ingested_at"))
    assert elt.rebuild_silver(warehouse) == 2
    silver_df = warehouse.silver.read()
    assert silver_df.schema == schemas.SILVER
    assert tuples(
        silver_df, "game_title", "fiscal_year", "snapshot_date", "global_sales"
    ) == [
        ("", "FY24", None, 0),
        ("Moss Kart 8", "FY20", date(2024, 3, 31), 12_500_000),
    ]


def test_failed_quality_check_raises_after_all_writes(spark, warehouse):
    reports_with_duplicates = {"240131_acme_q3.pdf": make_report("Ink", "INK")}
    with pytest.raises(QualityError, match=r"unique on fct_sales.sale_id \(1\)"):
        elt.run_elt(landing(spark, reports_with_duplicates), warehouse)
    assert warehouse.fct_sales.read().count() == 2
    assert warehouse.check_audit.read().filter("passed").count() == 13
    assert tuples(warehouse.run_audit.read(), "run_no", "failed_checks") == [(1, 1)]


def test_strict_mode_fails_before_any_write(spark, warehouse):
    files_df = landing(spark, Q3_REPORTS | {"240131_empty.pdf": b""})
    with pytest.raises(RejectedReportsError):
        elt.run_elt(files_df, warehouse, ExtractOptions(strict=True), reset=True)
    assert not Path(warehouse.root).exists()


def test_reset_clears_only_layer_tables(spark, warehouse):
    load(warehouse, 0, raw_row())
    refresh(warehouse)
    warehouse.table("bronze/other").append(spark.range(3))

    no_sales_df = landing(spark, {"240131_acme_q3.pdf": make_document(("Cover", []))})
    run = elt.run_elt(no_sales_df, warehouse, reset=True)

    assert set(run.counts().values()) == {0}
    assert not warehouse.bronze.exists and not any(
        collect_derived_layers(warehouse).values()
    )
    assert warehouse.table("bronze/other").read().count() == 3


def test_run_recovers_from_failure_at_each_commit(spark, warehouse, tmp_path):
    files_df = landing(spark, Q3_REPORTS | Q4_REPORTS)
    for table in LAYER_TABLES:
        with stopped_at_commit(table):
            elt.run_elt(files_df, warehouse)
    elt.run_elt(files_df, warehouse)

    baseline_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    elt.run_elt(files_df, baseline_warehouse)
    assert collect_derived_layers(warehouse) == collect_derived_layers(
        baseline_warehouse
    )


def test_refresh_matches_full_rebuild_after_failure_at_each_commit(warehouse, any_size):
    load(warehouse, 0, raw_row("Old", platform=None))
    refresh(warehouse)
    old_files = set(warehouse.fct_sales.read().inputFiles())

    load(
        warehouse,
        1,
        raw_row("OLD", platform=None),
        raw_row("New"),
        raw_row("New"),
        raw_row("-"),
    )
    for table in LAYER_TABLES[1:]:
        with stopped_at_commit(table):
            refresh(warehouse)
    load(warehouse, 2, raw_row("NEW", platform="Trivo"))
    reconciliation_columns = ("bronze_rows", "silver_rows", "fact_rows", "is_balanced")
    assert tuples(reconcile_layers(warehouse), *reconciliation_columns) == [
        (5, 4, 1, False)
    ]
    added_df = refresh(warehouse)
    assert tuples(reconcile_layers(warehouse), *reconciliation_columns) == [
        (5, 5, 5, True)
    ]

    assert sorted(tuples(added_df, "extracted_at", "new_game", "game_id")) == [
        (week_timestamp(1), False, key("Old")),
        (week_timestamp(1), True, key("New")),
        (week_timestamp(1), True, key("New")),
        (week_timestamp(2), False, key("New")),
    ]
    assert old_files < set(warehouse.fct_sales.read().inputFiles())
    assert refresh(warehouse).count() == 0
    refreshed_layers = collect_derived_layers(warehouse)
    elt.rebuild(warehouse, raise_on_failure=False)
    assert refreshed_layers == collect_derived_layers(warehouse)


@pytest.mark.parametrize("file_bytes", [100, 2**27], ids=["large files", "small files"])
def test_compaction_between_load_and_refresh_preserves_results(warehouse, file_bytes):
    load(warehouse, 0, *map(raw_row, "ABC"))
    refresh(warehouse)
    load(warehouse, 1, raw_row("a"), raw_row("D"))
    with stopped_at_commit("gold/fct_sales"):
        refresh(warehouse)
    load(warehouse, 2, raw_row("E"))
    for name in LAYER_TABLES:
        compact(warehouse.table(name), file_bytes=file_bytes)

    assert len(warehouse.bronze.folders) == (3 if file_bytes == 100 else 1)
    added_rows = set(tuples(refresh(warehouse), "game_id", "new_game"))
    assert added_rows == {(key("A"), False), (key("D"), True), (key("E"), True)}
    assert warehouse.fct_sales.read().count() == warehouse.silver.read().count() == 6


def test_refresh_after_corrections_reprocesses_only_affected_reports(
    spark, warehouse, any_size
):
    load(warehouse, 0, raw_row("Untouched", source="190131_bolt_q3.pdf"))
    refresh(warehouse)
    unaffected_files = set(warehouse.fct_sales.read().inputFiles())
    load(
        warehouse,
        1,
        raw_row(),
        raw_row("Beside"),
        raw_row("Gone", platform="Duvo", source="x"),
    )
    refresh(warehouse)

    def make_batch(row: dict):
        return make_df(
            spark, [row | {"extracted_at": week_timestamp(2)}], schemas.EXTRACT_BATCHES
        )

    apply_corrections(warehouse.bronze, make_batch(raw_row(global_text="7")))
    replace_reports(
        warehouse.bronze,
        make_batch(raw_row("New", source="x")),
        warehouse.table("aside"),
    )
    added_rows = tuples(refresh(warehouse), "global_sales", "new_game")
    assert added_rows == [(12_500_000, True), (70_000, False)]
    assert unaffected_files < set(warehouse.fct_sales.read().inputFiles())
    refreshed_layers = collect_derived_layers(warehouse)
    elt.rebuild(warehouse, raise_on_failure=False)
    assert refreshed_layers == collect_derived_layers(warehouse)


def test_refresh_after_insert_only_upsert_adds_only_new_facts(
    spark, warehouse, any_size
):
    load(warehouse, 0, *map(raw_row, "ABC"))
    refresh(warehouse)
    new_row = raw_row("D", extracted_at=week_timestamp(1))
    apply_corrections(
        warehouse.bronze, make_df(spark, [new_row], schemas.EXTRACT_BATCHES)
    )
    assert tuples(refresh(warehouse), "game_id", "new_game") == [(key("D"), True)]


def test_cli_exit_codes_indicate_success_or_failure(warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    run_args = ["run", warehouse.root, "--folder", str(landing_dir)]
    assert cli.main(["model", warehouse.root]) == 1

    (landing_dir / "240131_acme_q3.pdf").write_bytes(make_report("Ink"))
    assert cli.main(["load", *run_args[1:]]) == 0 and not warehouse.silver.exists
    for command in ("refresh", "model", "rebuild"):
        assert cli.main([command, warehouse.root]) == 0
        assert warehouse.fct_sales.read().count() == 1

    (landing_dir / "240131_acme_q3_copy.pdf").write_bytes(make_report("Ink"))
    assert cli.main(run_args) == cli.main(["check", warehouse.root]) == 1
    assert capsys.readouterr().out.count("false") == 1

    format_path = tmp_path / "format.json"
    format_path.write_text(json.dumps({"headings": ["Some other heading"]}))
    assert cli.main([*run_args, "--reset", "--format", str(format_path)]) == 0
    assert warehouse.fct_sales.read().count() == 0
