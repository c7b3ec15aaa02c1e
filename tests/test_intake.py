"""Tests for the file inventory and incremental loading of an on-disk landing folder."""

import os
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from tallyhouse import cli, schemas
from tallyhouse.errors import NoReportsError
from tallyhouse.plans import elt
from tallyhouse.plans.intake import load_pending_files, find_pending_files
from tallyhouse.plans.upkeep import run_maintenance
from tallyhouse.sources.inventory import (
    fetch_contents,
    read_report_files,
    list_report_files,
)
from tallyhouse.sources.landing import list_reports, newest_report
from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.warehouse import Warehouse
from tests.builders import make_df, landing, make_report, tuples
from tests.comparison import get_physical_plan
from tests.stops import stopped_at_commit

MODIFIED_AT = datetime(2024, 5, 1)
REPORT_FILES = {
    "240131_acme_q3.pdf": make_report("Ink"),
    "240131 te%20xt [写].pdf": make_report("Moss"),
    "_240131_hidden.pdf": b"{}",
    ".240131_dotted.pdf": b"{}",
    "240131_empty.pdf": b"",
}
NON_REPORT_FILES = {
    "old/240131_draft.pdf": b"{}",
    "folder.pdf/a.pdf": b"",
    "240131.PDF": b"",
    "a.txt": b"",
}


def write_landing_files(folder: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (MODIFIED_AT.replace(tzinfo=UTC).timestamp(),) * 2)
    return str(folder)


@pytest.fixture
def folder(tmp_path) -> str:
    return write_landing_files(
        tmp_path / "landing zone", REPORT_FILES | NON_REPORT_FILES
    )


def intake(warehouse: Warehouse, folder: str) -> int:
    return load_pending_files(
        warehouse, list_report_files(warehouse.spark, folder), folder
    )


@pytest.mark.parametrize("storage", ["mount", "object store"])
def test_inventory_matches_folder_contents_and_landing_table(
    spark, folder, monkeypatch, storage
):
    if storage == "object store":
        fake_store = SubTreeFileSystem("/", LocalFileSystem()), folder.lstrip("/")
        monkeypatch.setattr(FileSystem, "for_tasks", lambda *_: fake_store)
    inventory_df = list_report_files(spark, folder)
    files_df = read_report_files(spark, folder)
    assert (
        inventory_df.schema == schemas.INVENTORY
        and "Python" not in get_physical_plan(inventory_df)
    )
    assert dict(tuples(files_df, "path", "content")) == REPORT_FILES
    for job in (list_reports, newest_report):
        expected = tuples(job(landing(spark, REPORT_FILES | NON_REPORT_FILES)))
        assert tuples(job(inventory_df)) == tuples(job(files_df)) == expected


def test_driver_memory_does_not_grow_with_file_count(spark, tmp_path):
    def measure_peak_bytes(num_files: int) -> int:
        folder = write_landing_files(
            tmp_path / str(num_files), {f"{n}.pdf": b"{}" for n in range(num_files)}
        )
        tracemalloc.start()
        try:
            assert (
                read_report_files(spark, folder).filter("content IS NOT NULL").count()
                == num_files
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(2) + 100_000 > measure_peak_bytes(10_001)


def test_file_contents_are_partitioned_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.inventory._BYTES_PER_TASK", 8 * 2**20)
    monkeypatch.setattr("tallyhouse.sources.inventory._BYTES_PER_BATCH", 2**20)
    contents = {f"{i}.pdf": bytes([i]) * 400_000 for i in range(40)}
    files_df = read_report_files(spark, write_landing_files(tmp_path, contents))
    assert dict(tuples(files_df, "path", "content")) == contents
    assert files_df.select(F.spark_partition_id()).distinct().count() == 4


def test_supplied_inventory_limits_reads_and_tolerates_stale_entries(
    spark, warehouse, folder
):
    paths = [
        "240131_acme_q3.pdf",
        "240131_gone.pdf",
        "../landing zone/240131_acme_q3.pdf",
        None,
    ]
    inventory_df = make_df(
        spark, [(path, None, None) for path in paths], schemas.INVENTORY
    )
    content_by_path = dict(
        tuples(fetch_contents(inventory_df, folder), "path", "content")
    )
    assert content_by_path == {paths[0]: REPORT_FILES[paths[0]], paths[1]: None}
    assert load_pending_files(warehouse, inventory_df, folder) == 1
    assert (paths[1], "undecodable") in tuples(
        warehouse.report_audit.read(), "source", "reason"
    )


def test_listing_raises_when_landing_path_is_a_file(spark, folder):
    with pytest.raises(NoReportsError, match="no folder"):
        list_report_files(spark, f"{folder}/a.txt")


def test_incremental_load_reads_only_pending_files_and_matches_full_load(
    spark, warehouse, folder
):
    assert [intake(warehouse, folder), intake(warehouse, folder)] == [2, 0]
    modified_file = "240131_empty.pdf"
    new_file = "240430_acme_q4.pdf"
    write_landing_files(
        Path(folder),
        {modified_file: make_report("Tides"), new_file: make_report("Ink", "Fern")},
    )
    pending_df = find_pending_files(warehouse, list_report_files(spark, folder))
    assert tuples(pending_df, "path", "change") == [
        (modified_file, "modified"),
        (new_file, "new"),
    ]

    for table in ("bronze/sellers", "audit/loaded_files"):
        with stopped_at_commit(table):
            intake(warehouse, folder)
    intake(warehouse, folder)
    run_maintenance(warehouse)
    assert len(warehouse.loaded_files.read().inputFiles()) == 1
    assert find_pending_files(warehouse, list_report_files(spark, folder)).isEmpty()

    full_load_warehouse = Warehouse(spark, f"{warehouse.root}_whole")
    elt.run_elt(read_report_files(spark, folder), full_load_warehouse)
    for name in ("bronze/sellers", "audit/reports"):
        actual_df, expected_df = (
            wh.table(name).read().drop("ingested_at")
            for wh in (warehouse, full_load_warehouse)
        )
        assert tuples(actual_df) == tuples(expected_df)


def test_all_reports_are_reloaded_after_reset(
    spark, warehouse, folder, tmp_path, capsys
):
    list_report_files(spark, folder).write.parquet(str(tmp_path / "inventory"))
    command = [
        "intake",
        warehouse.root,
        "--folder",
        folder,
        "--inventory",
        f"{tmp_path}/inventory",
    ]
    assert cli.main([*command, "--dry-run"]) == 0 and not warehouse.bronze.exists
    assert "new|    5" in capsys.readouterr().out
    for _ in range(2):
        assert cli.main(command) == 0 and warehouse.bronze.read().count() == 2
        warehouse.reset()
