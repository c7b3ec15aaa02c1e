"""Tests that table writes are atomic and never modify files the table does not own."""

from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import ConcurrentWriteError, MissingTableError, TallyhouseError
from tallyhouse.operators.compaction import compact, list_data_files
from tallyhouse.operators.loading import read_rows_since
from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.scratch import create_scratch_folder, scratch_scope
from tallyhouse.storage.table import PARTITION, Table
from tests.comparison import written_plans


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path)


def test_append_replace_and_drop(spark, table):
    assert not table.exists
    assert [table.append(spark.range(2)), table.append(spark.range(1, 4))] == [2, 3]
    assert ids(reopen_table(table).read()) == [0, 1, 1, 2, 3]

    assert table.replace(table.read().distinct()) == 4
    assert ids(reopen_table(table).read()) == [0, 1, 2, 3]
    assert (
        list_data_files(table)
        .filter("is_superseded")
        .select("folder")
        .distinct()
        .count()
        == 2
    )

    table.drop()
    with pytest.raises(MissingTableError):
        reopen_table(table).read()


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.append(spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped"):
        change(table, spark.range(5), failing_df)
    assert ids(reopen_table(table).read()) == [0, 1]


def test_concurrent_write_is_rejected(spark, table):
    stale_table = reopen_table(table)
    table.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_table.append(spark.range(5))
    assert ids(reopen_table(table).read()) == [0]


def test_append_allows_missing_columns_but_rejects_new_columns_and_type_changes(
    spark, table
):
    table.append(spark.range(1).selectExpr("id", "'a' AS note"))
    table.append(spark.range(1, 2))
    assert sorted(map(tuple, table.read().collect())) == [(0, "a"), (1, None)]
    for column_expr in ("id AS other", "id AS note"):
        with pytest.raises(ValueError, match="has no columns"):
            table.append(spark.range(1).selectExpr(column_expr))


def test_reads_are_incremental_until_table_is_replaced(spark, table):
    table.append(spark.range(2), progress={"feed": 7})
    version = table.version
    assert ids(read_rows_since(table, version)) == []
    table.append(spark.range(5, 7))
    assert ids(read_rows_since(table, version)) == [5, 6]

    compact(table)
    assert ids(read_rows_since(table, version)) == [5, 6]
    assert (len(table.folders), table.progress, ids(table.read())) == (
        1,
        {"feed": 7},
        [0, 1, 5, 6],
    )
    table.replace(table.read())
    assert not table.has_grown_from(version) and ids(
        read_rows_since(table, version)
    ) == [0, 1, 5, 6]


def test_compaction_merges_within_partitions_and_never_adds_files(spark, table):
    for start in (0, 10):
        df = spark.range(start, start + 3, numPartitions=1)
        table.append(df.selectExpr("id", f"string(id % 4) AS {PARTITION}"))
    single_file_partitions = {name for name in table.folders if name[-1] in "13"}
    for _ in range(2):
        compact(table)
        assert (
            sorted(name[-1] for name in table.folders) == [*"0123"]
            and table.version == 3
        )
    assert (
        single_file_partitions < set(table.folders)
        and len(table.read().inputFiles()) == 4
    )
    assert table.read().columns == ["id"] and ids(table.read()) == [0, 1, 2, 10, 11, 12]


def test_compaction_without_sort_keys_avoids_shuffle_and_sort(spark, table):
    table.append(spark.range(6, numPartitions=3))
    table.append(
        spark.range(6, 8, numPartitions=2).selectExpr("id", f"'a' AS {PARTITION}")
    )
    with written_plans() as plans:
        compact(table)
    assert "Exchange" not in plans[0] and "Sort" not in plans[0]
    assert [ids(table.numbered([name])) for name in table.folders] == [
        [*range(6)],
        [6, 7],
    ]
    assert len(table.read().inputFiles()) == 2 and table.version == 3


def test_folder_adopted_from_another_table_is_not_superseded(spark, table, warehouse):
    warehouse.bronze.append(spark.range(3))
    table.adopt(
        f"{warehouse.bronze.path}/{warehouse.bronze.folders[0]}", spark.range(0).schema
    )
    assert set(list_data_files(table)["is_live", "is_superseded"].collect()) == {
        (True, False)
    }


def test_adopted_files_are_never_modified(spark, table, tmp_path):
    archive_dir = tmp_path / "archive"
    spark.range(3).write.parquet(str(archive_dir))
    original_contents = {path: path.read_bytes() for path in archive_dir.iterdir()}

    table.adopt(str(archive_dir), spark.range(0).schema)
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [0, 1, 2, 3]
    compact(table)
    table.drop()

    assert {
        path: path.read_bytes() for path in archive_dir.iterdir()
    } == original_contents
    assert all(
        table.path in row.path
        for row in list_data_files(table).filter("is_superseded").collect()
    )


def test_compaction_skips_large_files_and_preserves_incremental_reads(spark, table):
    table.append(spark.range(10, 20_000, numPartitions=1))
    large_files = set(table.read().inputFiles())
    for row_id in range(5):
        table.append(spark.range(row_id, row_id + 1))
    last_read_version = table.version

    compact(table, ["id"], file_bytes=100_000)
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 2
    )
    table.append(spark.range(7, 8))
    assert ids(read_rows_since(reopen_table(table), last_read_version)) == [7]
    assert reopen_table(table).version == table.version == 8


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    table.append(spark.range(2))
    copied_df = Table(spark, str(copytree(table.path, tmp_path / "elsewhere"))).read()
    assert ids(copied_df) == [0, 1] and all(
        "/elsewhere/" in name for name in copied_df.inputFiles()
    )


def test_scratch_folders_are_created_in_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second and Path(first).parent == Path(checkpoint_dir)


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    before = create_scratch_folder(spark)
    with scratch_scope():
        inside = create_scratch_folder(spark)
    after = create_scratch_folder(spark)
    fs = FileSystem(spark, before)
    assert [fs.exists(folder) for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
