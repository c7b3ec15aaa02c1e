"""List a landing folder into a DataFrame and read the file contents on the executors.

Spark's built-in file source skips empty files and names that start with ``_`` or ``.``, recurses
into subfolders, and keeps the full listing on the driver. This module instead builds an *inventory*
DataFrame of ``(path, modified_at, size_bytes)``. It can be filtered, joined and stored like any
other, so a job opens only the files it needs and the driver holds no per-file state. A table with
these columns that is maintained by a storage service or an uploader also works as an inventory.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import schemas
from tallyhouse.errors import NoReportsError
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.partitioning import get_shuffle_partitions
from tallyhouse.sources.landing import IS_REPORT
from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.scratch import materialize, write_scratch

_FILE_METADATA_TYPE = pa.struct(to_arrow_schema(schemas.INVENTORY))
_NAMES_PER_BATCH = 10_000
_BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 16 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**18


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report files in a folder (non-recursively), including their contents."""
    return fetch_contents(list_report_files(spark, folder), folder)


def list_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the listing of report files in a folder (non-recursively) without opening them.

    Directory listing is sequential, so it runs in a single task. On a mounted file system that task
    streams only the names, and the slow per-file size and modification time lookups are distributed
    across the executors. HDFS and object stores return that metadata with the listing.
    """
    hadoop_fs = FileSystem(spark, folder)
    if not hadoop_fs.is_folder(folder):
        raise NoReportsError(f"there is no folder {folder}")
    arrow_fs, root = hadoop_fs.for_tasks(folder)

    def to_record_batch(file_infos: Iterable[FileInfo]) -> pa.RecordBatch:
        rows = [
            (info.base_name, info.mtime_ns // 1000, info.size)
            for info in file_infos
            if info.is_file
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, _FILE_METADATA_TYPE))

    def list_remote_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            to_record_batch,
            batched(arrow_fs.get_file_info(FileSelector(root)), _NAMES_PER_BATCH),
        )

    def list_local_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(os.scandir(os.fsencode(root)), _NAMES_PER_BATCH):
            yield pa.record_batch({"name": [entry.name for entry in entries]})

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_record_batch(
                arrow_fs.get_file_info(
                    [f"{root}/{name}" for name in batch["path"].tolist()]
                )
            )

    single_partition_df = spark.range(1, numPartitions=1)
    if not isinstance(arrow_fs, LocalFileSystem):
        return materialize(
            single_partition_df.mapInArrow(list_remote_files, schemas.INVENTORY).where(
                IS_REPORT
            )
        )
    return materialize(
        single_partition_df.mapInArrow(list_local_names, "name BINARY")
        .selectExpr("string(name) AS path")
        .where(IS_REPORT)
        .repartition(get_shuffle_partitions(spark), "path")
        .mapInArrow(stat_files, schemas.INVENTORY)
    )


def fetch_contents(inventory_df: DataFrame, folder: str) -> DataFrame:
    """Return the inventory's reports with their ``content``, or null if the file no longer exists.

    The partition count scales with the total listed size, and each task buffers at most 16 MB plus
    one file. Paths with a directory component are filtered out, so nothing outside ``folder`` is
    opened.
    """
    arrow_fs, root = FileSystem(inventory_df.sparkSession, folder).for_tasks(folder)
    read_cost = F.expr(
        f"coalesce(sum(size_bytes), 0) + count(*) * {_FILE_OPEN_COST_BYTES} AS effort"
    )
    staged = write_scratch(
        inventory_df.where(IS_REPORT)[schemas.INVENTORY.names], read_cost
    )

    def read_content(name: str) -> bytes | None:
        try:
            with arrow_fs.open_input_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for num_read, name in enumerate(batch["path"].to_pylist(), 1):
                buffer.append(read_content(name))
                buffered_bytes += len(buffer[-1] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                    contents = pa.array(buffer, pa.binary())
                    yield batch[num_read - len(buffer) : num_read].append_column(
                        "content", contents
                    )
                    buffer, buffered_bytes = [], 0

    repartitioned_df = staged.read().repartition(
        staged.metrics["effort"] // _BYTES_PER_TASK + 1, "path"
    )
    return repartitioned_df.mapInArrow(
        read_files, f"{staged.schema.toDDL()}, content BINARY"
    )


def detect_changed_files(inventory_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return files that are not in the previous inventory or differ in modification time or size.

    The ``change`` column is either ``new`` or ``modified``.
    """
    previous_metadata_df = previous_df.selectExpr(
        "path", "struct(modified_at, size_bytes) AS earlier"
    )
    return (
        lookup(inventory_df, previous_metadata_df, ["path"])
        .where("earlier IS DISTINCT FROM struct(modified_at, size_bytes)")
        .withColumn("change", F.expr("if(earlier IS NULL, 'new', 'modified')"))
        .drop("earlier")
    )
