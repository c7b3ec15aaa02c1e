"""Read and write web pages as sharded WARC archives.

Output is byte-for-byte deterministic regardless of input partitioning: shards are page id ranges
split at exact cumulative sizes, and record ids are derived from the content. Each file is written
under a temporary name and renamed on completion, so task retries are idempotent. Writing the
manifest commits the archive, and readers only read the files that it lists::

    <folder>/pages-00000-00000.warc.gz
    <folder>/manifest/part-*.json

Tasks access the folder through ``pyarrow.fs``, so it must be a shared mount or an HDFS, S3 or GCS
URI.
"""

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, count, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.staging import materialize_with_metrics
from tallyhouse.llm.warc_format import (
    Capture,
    CorruptArchiveError,
    compress_record,
    build_warcinfo_record,
    build_page_record,
    parse_pages,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_offsets
from tallyhouse.storage.files import FileSystem

ArchiveLocation = tuple[pyarrow.fs.FileSystem, str]

# Shard size grows past this count, which limits the boundaries collected to the driver.
_MAX_SHARDS = 50_000
_READ_BATCH_BYTES = 2**23
_ROW_OVERHEAD_BYTES = 1_000
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for writing an archive.

    Attributes:
        max_file_bytes: Maximum compressed file size, exceeded only by a single oversized record.
        min_shard_bytes: Minimum payload size per write task.
        min_revisit_bytes: Smaller duplicate payloads are stored in full rather than as revisits.
        compression_level: The gzip compression level.
        captured_at: Timestamp of every record. Never the current time, so runs are reproducible.
    """

    max_file_bytes: int = 10**9
    min_shard_bytes: int = 2**25
    min_revisit_bytes: int = 100
    compression_level: int = 6
    captured_at: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row, in sorted order, and return the manifest.

    Among pages with the same payload, the first by id and then url is written as a response, and
    the rest, including duplicate rows, as revisits. A null html is an empty payload. A null id
    sorts first and is read back as null; a null or empty url is also read back as null. Spaces and
    control characters in a url are percent-encoded. Pages are never truncated, other columns are
    ignored, and empty input produces an archive with no files. A committed archive is never
    overwritten.
    """
    spark = pages.sparkSession
    fs = FileSystem(spark, folder)
    location = fs.for_tasks(folder)
    if fs.exists(f"{folder}/manifest/_SUCCESS"):
        raise TallyhouseError(f"{folder} already holds an archive")

    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    page_sizes = records.select(
        "page_id", "url", "digest", F.octet_length("payload").alias("size")
    )
    index = materialize_with_metrics(page_sizes, F.sum("size").alias("total"))
    shard_bytes = max(
        layout.min_shard_bytes, (index.metrics["total"] or 0) // _MAX_SHARDS
    )
    boundaries = _compute_shard_boundaries(index.read(), shard_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard_files(
                _serialize_records(shard_rows, layout), location, shard, layout
            )
            yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

    # Sort each revisit reference just before its page; a join would shuffle the payloads again.
    manifest = (
        records.unionByName(
            _build_revisit_refs(index.read(), layout), allowMissingColumns=True
        )
        .withColumn("shard", _shard_index(F.col("page_id"), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("page_id", "url", "digest", F.isnull("original"))
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest.write.mode("append").json(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive, with its size, checksum and page id range."""
    if not FileSystem(spark, folder).exists(f"{folder}/manifest/_SUCCESS"):
        raise TallyhouseError(f"{folder} holds no finished archive")
    # Deduplicate, since rerunning a job that failed mid-commit lists some files twice.
    return (
        spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
        .json(f"{folder}/manifest")
        .distinct()
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream and validate an archive, one row per page record. Revisits have a null ``payload``."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, batch_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for page in _read_file(location, entry):
                pages.append(page)
                batch_bytes += page["payload_bytes"] + _ROW_OVERHEAD_BYTES
                if batch_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                    pages, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)

    location = FileSystem(spark, folder).for_tasks(folder)
    manifest = read_manifest(spark, folder)
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_by_file.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived ``(page_id, url, html)`` rows, resolving revisits to their payloads."""
    records = materialize_with_metrics(read_archive(spark, folder)).read()
    responses, revisits = (
        records.where(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    payloads = responses.selectExpr("record_id AS refers_to_record", "payload").hint(
        "merge"
    )
    resolved = lookup(
        revisits.drop("payload"), payloads, ["refers_to_record"], hot_in=revisits
    )
    return responses.unionByName(resolved).selectExpr(
        "page_id", "url", "string(payload) AS html"
    )


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> list[int]:
    """Return the first page id of every shard except the first.

    Spark's range partitioning relies on sampling, so its boundaries are not deterministic.
    """
    sizes = (
        index.where("page_id IS NOT NULL")
        .groupBy("page_id")
        .agg(F.sum("size").alias("size"))
    )
    offsets = with_offsets(sizes, order="page_id", size="size")
    shard_starts = offsets.groupBy(F.expr(f"offset DIV {shard_bytes}")).agg(
        F.min("page_id")
    )
    return sorted(first_id for _, first_id in shard_starts.collect())[1:]


def _shard_index(page_id: Column, boundaries: list[int]) -> Column:
    """Return the number of boundaries at or below ``page_id``, using binary search."""
    boundary_array = F.expr(
        f"CAST(array({', '.join(map(str, boundaries))}) AS ARRAY<BIGINT>)"
    )
    steps = F.lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(position: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, position + step - 1) <= page_id
        return F.when(can_advance, position + step).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)


def _build_revisit_refs(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Map each page with a duplicated payload to the ``original`` page that stores the payload."""
    eligible = index.where(F.col("size") >= layout.min_revisit_bytes)
    originals = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    return (
        lookup(
            eligible,
            originals.where("copies > 1").hint("merge"),
            ["digest"],
            hot_in=eligible,
        )
        .where("copies > 1")
        .select("page_id", "url", "digest", "original")
    )


def _serialize_records(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and compressed record, given sorted pages and revisit references."""
    for page_key, group in groupby(rows, itemgetter("page_id", "url", "digest")):
        original, repeat_counter = None, count()
        for row in group:
            if row["original"]:
                original = Capture(**row["original"], digest=row["digest"])
            else:
                page = Capture(*page_key, next(repeat_counter))
                record = build_page_record(
                    page, row["payload"], original or page, layout.captured_at
                )
                yield page.page_id, compress_record(record, layout.compression_level)


def _write_shard_files(
    records: Iterator[tuple[int | None, bytes]],
    location: ArchiveLocation,
    shard: int,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write a shard's records to size-limited files and yield each file's manifest entry."""
    fs, path = location
    fs.create_dir(path)
    file_counter = count()
    pending = next(records, None)
    while pending:
        name = f"pages-{shard:05d}-{next(file_counter):05d}.warc.gz"
        temp_path = f"{path}/_{name}.{uuid4().hex}.tmp"
        warcinfo = compress_record(
            build_warcinfo_record(name, layout.captured_at), layout.compression_level
        )
        checksum = sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        first_id = pending[0]
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(warcinfo)
            while pending and (
                not record_count or size + len(pending[1]) <= layout.max_file_bytes
            ):
                last_id, record = pending
                stream.write(record)
                checksum.update(record)
                size, record_count, pending = (
                    size + len(record),
                    record_count + 1,
                    next(records, None),
                )
        fs.move(temp_path, f"{path}/{name}")
        entry = name, record_count, size, checksum.hexdigest(), first_id, last_id
        yield dict(zip(_MANIFEST_SCHEMA.names, entry))


def _read_file(location: ArchiveLocation, entry: dict) -> Iterator[dict]:
    fs, path = location
    name, record_count = entry["file"], 0
    with fs.open_input_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    ) as stream:
        for record_count, page in enumerate(
            parse_pages(io.BufferedReader(gzip.open(stream))), start=1
        ):
            yield page | {"file": name}
    if record_count != entry["records"]:
        raise CorruptArchiveError(
            f"{name} has {record_count} records instead of {entry['records']}"
        )
