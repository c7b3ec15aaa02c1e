"""Tests that WARC archives round-trip, are byte-reproducible, and are readable only after commit."""

import gzip
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.warc import (
    ArchiveLayout,
    read_archive,
    read_manifest,
    read_pages,
    write_archive,
)
from tests.builders import tuples
from tests.llm.corpora import documents, random_text

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SMALL_FILE_LAYOUT = ArchiveLayout(max_file_bytes=6_000, min_shard_bytes=20_000)
RNG = Random(8)
DUPLICATE_TEXT = random_text(RNG, 60)
ROWS = [
    *((n, f"https://example.org/{n}", random_text(RNG, 150)) for n in range(100, 170)),
    *((n, f"https://example.org/{n}", DUPLICATE_TEXT) for n in (900, 5, 5, 40)),
    *((n, "https://example.org/", "x" * 99) for n in (6, 7)),
    *((n, "https://example.org/café", "é" * 50) for n in (8, 9)),
    (10, None, None),
    (11, "https://example.org/", ""),
    (11, "https://example.org/other", "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n"),
    (None, "https://example.org/nameless", random_text(RNG, 30)),
    (500, "https://example.org/long", random_text(RNG, 200_000)),
]


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(
        documents(spark, ROWS, PAGE_SCHEMA), str(archive_dir), SMALL_FILE_LAYOUT
    )
    return archive_dir


def test_pages_round_trip(spark, archive):
    expected = Counter((page_id, url, html or "") for page_id, url, html in ROWS)
    assert Counter(tuples(read_pages(spark, str(archive)))) == expected


def test_deduplicates_payloads_of_at_least_100_bytes_under_lowest_id(spark, archive):
    revisits_df = read_archive(spark, str(archive)).filter("record_type = 'revisit'")
    size_and_digest = len(DUPLICATE_TEXT), sha256(DUPLICATE_TEXT.encode()).hexdigest()
    assert sorted(
        tuples(revisits_df, "page_id", "refers_to", "payload_bytes", "payload_digest")
    ) == [
        (5, 5, *size_and_digest),
        (9, 8, 100, sha256("é".encode() * 50).hexdigest()),
        (40, 5, *size_and_digest),
        (900, 5, *size_and_digest),
    ]


def test_raw_records_match_sequential_reference_writer(archive):
    expected, seen = [], set()
    for _, _, html in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1])
    ):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and payload in seen
        expected.append((b"revisit", b"") if is_revisit else (b"response", payload))
        seen.add(payload)

    actual = []
    remaining = b"".join(map(gzip.decompress, read_warc_files(archive).values()))
    while remaining:
        raw_headers, _, remaining = remaining.partition(b"\r\n\r\n")
        headers = dict(line.split(b": ", 1) for line in raw_headers.split(b"\r\n")[1:])
        size = int(headers[b"Content-Length"])
        assert (
            raw_headers.startswith(b"WARC/1.1\r\n")
            and remaining[size : size + 4] == b"\r\n\r\n"
        )
        if headers[b"WARC-Type"] != b"warcinfo":
            actual.append(
                (headers[b"WARC-Type"], remaining[:size].partition(b"\r\n\r\n")[2])
            )
        remaining = remaining[size + 4 :]
    assert actual == expected


def test_manifest_describes_sorted_files_of_bounded_size(spark, archive):
    manifest = sorted(read_manifest(spark, str(archive)).collect())
    files = read_warc_files(archive)
    assert {row.file: row.sha256 for row in manifest} == {
        name: sha256(data).hexdigest() for name, data in files.items()
    }
    assert len(manifest) > len({row.file[:11] for row in manifest}) > 2
    assert all(
        row.bytes == len(files[row.file]) <= 6_000 or row.records == 1
        for row in manifest
    )
    assert sum(row.records for row in manifest) == len(ROWS)
    first_id, *id_bounds = [
        bound for row in manifest for bound in (row.first_page_id, row.last_page_id)
    ]
    assert first_id is None and id_bounds == sorted(id_bounds)
    assert not list(archive.glob("*.tmp"))


def test_each_record_is_gzip_member_with_correct_length_and_digest(archive):
    data = b"".join(read_warc_files(archive).values())
    record_ids = []
    while data:
        decompressor = zlib.decompressobj(31)
        raw_headers, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert headers["WARC-Block-Digest"] == f"sha256:{sha256(body[:-4]).hexdigest()}"
        record_ids.append(headers["WARC-Record-ID"])
        data = decompressor.unused_data
    assert len(set(record_ids)) == len(ROWS) + len(read_warc_files(archive))


def test_uncommitted_write_is_unreadable_and_retry_is_byte_identical(
    spark, archive, tmp_path, crowded
):
    # Simulate files left behind by a lost task and by a job that never committed.
    (tmp_path / "_pages-00000-00000.warc.gz.lost.tmp").write_bytes(b"half")
    (tmp_path / "pages-00001-00000.warc.gz").write_bytes(b"stale")
    with pytest.raises(TallyhouseError, match="no finished archive"):
        read_archive(spark, str(tmp_path))

    pages_df = documents(spark, ROWS[::-1], PAGE_SCHEMA).repartition(5)
    write_archive(pages_df, str(tmp_path), SMALL_FILE_LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(TallyhouseError, match="already holds"):
        write_archive(pages_df, str(tmp_path))


def test_prevents_url_header_injection_and_detects_corruption(spark, tmp_path):
    # Synthetic malicious URL that attempts CRLF header injection.
    pages_df = documents(
        spark, [(1, "a b\r\nWARC-Type: revisit", "<p>sound</p>")], PAGE_SCHEMA
    )
    write_archive(pages_df, str(tmp_path))
    records = tuples(read_archive(spark, str(tmp_path)), "url", "record_type")
    assert records == [("a%20b%0D%0AWARC-Type:%20revisit", "response")]

    (warc_path,) = tmp_path.glob("*.warc.gz")
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b"sound", b"wrong")
        )
    )
    with pytest.raises(PySparkException, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_archive_with_no_warc_files(spark, tmp_path):
    assert write_archive(documents(spark, [], PAGE_SCHEMA), str(tmp_path)).count() == 0
    assert read_pages(spark, str(tmp_path)).count() == 0
