"""Compact a table's small files, and identify its live and superseded data files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import quoted
from tallyhouse.sources.literals import no_rows
from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.table import PARTITION, Table

_TARGET_FILE_BYTES = 128 * 2**20
# Default partition label for rows that were written without one.
_UNSORTED_LABEL = "any"


def compact(
    table: Table, cluster_by: Sequence[str] = (), file_bytes: int = _TARGET_FILE_BYTES
) -> None:
    """Rewrite folders of small files into files of about ``file_bytes``, in a single commit.

    Partitions and load numbers are preserved, so compaction is transparent to downstream jobs.
    Rows are sorted by ``cluster_by``, so that filters on those columns skip most of the new files.
    Without it, unpartitioned files are only coalesced, which avoids a shuffle and a sort.
    """
    partitions = (
        list_data_files(table)
        .filter("is_live")
        .groupBy("folder")
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .filter(f"bytes < files * {file_bytes // 4}")
        .groupBy(_parse_folder_label("folder").alias("label"))
        .agg(
            F.collect_list("folder").alias("folders"),
            F.sum("bytes").alias("bytes"),
            F.sum("files").alias("files"),
        )
        .filter("files > 1")
        .collect()
    )
    if not partitions:
        return
    to_coalesce = [
        part for part in partitions if part.label == _UNSORTED_LABEL and not cluster_by
    ]
    compacted = [
        table.numbered(part.folders).coalesce(part.bytes // file_bytes + 1)
        for part in to_coalesce
    ]
    if to_cluster := [part for part in partitions if part not in to_coalesce]:
        compacted.append(_cluster_rows(table, to_cluster, cluster_by, file_bytes))
    table.append(
        *compacted,
        instead_of={folder for part in partitions for folder in part.folders},
    )


def list_data_files(table: Table) -> DataFrame:
    """List the ``path``, ``bytes`` and ``folder`` of all versions' files, without opening them.

    ``is_live`` marks files that the table still references. ``is_superseded`` marks files that it
    wrote and no longer references, which never includes adopted data. Do not call this while a job
    is writing to the table.
    """
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = no_rows(table.spark, StructType.fromDDL("path STRING, bytes BIGINT"))
    path_exists = FileSystem(table.spark, table.path).exists(table.path)
    for location in filter(None, (path_exists and table.path, table.adopted)):
        files = files.union(reader.load(location).select("path", "length"))
    is_live = F.col("folder").isin(*table.folders)
    return files.withColumn("folder", table.folder_of("path")).withColumns(
        {
            "is_live": is_live,
            "is_superseded": ~is_live & F.col("folder").startswith("rows-"),
        }
    )


def _cluster_rows(
    table: Table, partitions: Sequence[Row], cluster_by: Sequence[str], file_bytes: int
) -> DataFrame:
    folders = {folder for part in partitions for folder in part.folders}
    num_tasks = sum(part.bytes for part in partitions) // file_bytes + 1
    label = _parse_folder_label(table.folder_of("_metadata.file_path"))
    df = table.numbered(folders).withColumn(PARTITION, label)
    # The row hash acts as a salt, spreading a hot key across tasks.
    range_keys = [PARTITION, *cluster_by, F.xxhash64(*map(quoted, table.schema.names))]
    return df.repartitionByRange(num_tasks, *range_keys).sortWithinPartitions(
        *range_keys[:-1]
    )


def _parse_folder_label(folder: Column | str) -> Column:
    label = F.regexp_extract(folder, f"^rows-[^/]+/{PARTITION}=(.+)", 1)
    return F.coalesce(F.nullif(label, F.lit("")), F.lit(_UNSORTED_LABEL))
