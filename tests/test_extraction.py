"""Tests for the extraction job, using synthetic reports that include malformed files."""

import os
import sys
from contextlib import nullcontext
from datetime import datetime
from importlib.util import find_spec
from unittest.mock import Mock, patch

import pytest

from tallyhouse import schemas
from tallyhouse.errors import NoReportsError, RejectedReportsError, TallyhouseError
from tallyhouse.extraction.pages import decode_reports
from tallyhouse.extraction.reports import ExtractOptions, extract_files, extract_pages
from tallyhouse.report_format import ReportFormat
from tallyhouse.sources.decoders import pdf_decoder, python_decoder, read_pdf_pages
from tallyhouse.sources.inventory import read_report_files
from tallyhouse.sources.landing import list_reports, newest_report
from tests.builders import (
    HEADER_ROW,
    HEADING,
    NARROW_TABLE,
    make_df,
    landing,
    make_document,
    make_report,
    tuples,
)

TOO_WIDE_TABLE = [HEADER_ROW, ["Sound", *"1234"], ["Wide", *"12345"]]
MIXED_FOLDER = {
    "240131_table.pdf": make_report("Alpha", "Alpha"),
    "160430 te%20xt \u5199.pdf": make_document(
        (f"{HEADING}\nBeta 3 1 2 9", [NARROW_TABLE])
    ),
    "_240131_hidden.pdf": make_report("Gamma"),
    "240131_empty.pdf": b"",
    "240131_cut.pdf": make_report("Gamma")[:-9],
    "240131_wide.pdf": make_document((HEADING, [TOO_WIDE_TABLE])),
    "240131_prose.pdf": make_document((f"{HEADING}\nGamma 3 1 2 9", [])),
    "240131_contents.pdf": make_document(
        (HEADING, [[]]), (HEADING, [TOO_WIDE_TABLE[:2]])
    ),
    "drafts/240131_draft.pdf": make_report("Gamma"),
    "year=2024/240131_old.pdf": make_report("Gamma"),
    "240131_loud.PDF": make_report("Gamma"),
}


@pytest.fixture
def real_folder(tmp_path) -> str:
    folder = tmp_path / "landing zone"
    for name, content in MIXED_FOLDER.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (86_400, 86_400))
    return str(folder)


@pytest.mark.parametrize("packed", [True, False])
def test_audit_records_every_report(spark, real_folder, packed):
    files_df = (
        landing(spark, MIXED_FOLDER)
        if packed
        else read_report_files(spark, real_folder)
    )
    extraction = extract_files(files_df)

    assert tuples(extraction.audit) == [
        ("160430 te%20xt \u5199.pdf", 1, "OK", None, 1, "text"),
        ("240131_contents.pdf", 0, "--", "no_rows", 1, "table"),
        ("240131_cut.pdf", 0, "--", "undecodable", None, None),
        ("240131_empty.pdf", 0, "--", "undecodable", None, None),
        ("240131_prose.pdf", 0, "--", "no_sales_page", None, None),
        ("240131_table.pdf", 2, "OK", None, 2, "table"),
        ("240131_wide.pdf", 0, "--", "bad_width", 1, "table"),
        ("_240131_hidden.pdf", 0, "--", "bad_name", None, None),
    ]
    assert tuples(extraction.rows, "game_title", "as_of") == [
        ("Alpha", "2024-01-31"),
        ("Alpha", "2024-01-31"),
        ("Beta", "2016-04-30"),
    ]
    assert (extraction.report_count, extraction.row_count) == (8, 3)
    assert extraction.rejected.count() == extraction.rejected_count == 4


def test_folder_listing_returns_file_sizes_and_utc_timestamps(
    spark, settings, real_folder
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    files_df = read_report_files(spark, real_folder)
    for name, size, modified in tuples(
        list_reports(files_df), "source", "size_bytes", "modified_at"
    ):
        assert (size, modified) == (len(MIXED_FOLDER[name]), datetime(1970, 1, 2))
    assert newest_report(files_df).first().source == "_240131_hidden.pdf"


def test_hidden_files_are_decoded(spark, real_folder):
    pages_df = decode_reports(read_report_files(spark, real_folder)).pages
    assert pages_df.filter("source = '_240131_hidden.pdf'").count() == 2


def test_checking_valid_archive_decodes_each_report_once(spark):
    decode_calls = spark.sparkContext.accumulator(0)
    decoder = python_decoder(lambda _: decode_calls.add(1) or [{"text": "page"}])
    files_df = landing(spark, {"a.pdf": b"", "b.pdf": b""})
    assert (
        decode_reports(files_df, decoder).checked().pages.count()
        == decode_calls.value
        == 2
    )


def test_folder_listing_avoids_per_file_jvm_calls(spark, tmp_path):
    client = spark.sparkContext._gateway._gateway_client

    def count_jvm_calls(num_files: int) -> int:
        for i in range(num_files):
            (tmp_path / f"{i}.pdf").write_bytes(b"{}")
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            assert read_report_files(spark, str(tmp_path)).count() == num_files
        return sum(call.args[0].startswith("c") for call in send_spy.call_args_list)

    assert 0 < (baseline := count_jvm_calls(2)) and count_jvm_calls(500) < baseline + 50


@pytest.mark.parametrize("job", [list_reports, newest_report, extract_files])
def test_folder_without_reports_raises(spark, tmp_path, job):
    (tmp_path / "notes.txt").write_text("no report")
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(NoReportsError):
            job(read_report_files(spark, str(folder)))


def test_strict_mode_fails_on_rejected_reports_only(spark):
    strict_options = ExtractOptions(strict=True)
    valid_files = {
        name: MIXED_FOLDER[name] for name in ("240131_prose.pdf", "240131_contents.pdf")
    }
    assert extract_files(landing(spark, valid_files), strict_options).row_count == 0
    with pytest.raises(RejectedReportsError, match="undated.pdf: bad_name"):
        extract_files(
            landing(spark, valid_files | {"undated.pdf": make_report("A")}),
            strict_options,
        )


def test_extract_pages_lists_rejected_reports_or_raises_in_strict_mode(spark):
    rows = [
        ("240131.pdf", 1, HEADING, [TOO_WIDE_TABLE]),
        ("undated.pdf", 4, HEADING, [NARROW_TABLE]),
    ]
    pages_df = make_df(spark, rows, schemas.REPORT_PAGES)
    rejected = tuples(extract_pages(pages_df).rejected)
    assert rejected == [("240131.pdf", "bad_width"), ("undated.pdf", "bad_name")]
    with pytest.raises(RejectedReportsError):
        extract_pages(pages_df, ExtractOptions(strict=True))


def test_decode_reports_lists_undecodable_reports_or_raises_in_strict_mode(spark):
    files_df = landing(spark, MIXED_FOLDER)
    assert tuples(decode_reports(files_df).undecodable) == [
        ("240131_cut.pdf",),
        ("240131_empty.pdf",),
    ]
    with pytest.raises(RejectedReportsError):
        decode_reports(files_df, strict=True)


def test_extra_content_around_json_document_is_undecodable(spark, caplog):
    templates = ['%b,"x":1', '%b,"is_whole":true} junk', 'null,"document":%b']
    templates += ["%b} x", "%b] x", "%b,{}"]
    malformed_files = {
        f"{n}.pdf": template.encode() % make_report("A")
        for n, template in enumerate(templates)
    }
    valid_files = {"sound.pdf": b" %b\n" % make_report("A")}
    decoded = decode_reports(landing(spark, malformed_files | valid_files))
    assert tuples(decoded.undecodable) == [(name,) for name in malformed_files]
    decoded.checked()
    assert "undecodable" in caplog.text


def test_headings_and_platforms_are_configurable(spark):
    report_format = ReportFormat(
        ["Hits (top+)"], ["Box.1"], ["Box.2"], default_platform="Box.0"
    )
    text = "HITS (TOP+)\nA 1 1 - 1\nBoxx1\nB 1 1 - 1\nBox.1\nC 1 1 - 1"
    grid = [["Box.2", "FY30", "", "", ""], ["D", *"1111"]]
    contents = {
        "240131_a.pdf": make_document((text, [NARROW_TABLE])),
        "240131_b.pdf": make_document((text, [grid])),
        "240131_c.pdf": make_report("E"),
    }
    extracted_df = extract_files(
        landing(spark, contents), ExtractOptions(report_format)
    ).rows
    platforms = dict(tuples(extracted_df, "game_title", "platform"))
    assert platforms == {"A": "Box.0", "B": "Box.0", "C": "Box.1", "D": "Box.2"}


@pytest.mark.parametrize("headings", [(), ("",), "one heading"])
def test_report_format_rejects_headings_that_match_everything(headings):
    with pytest.raises(ValueError, match="headings"):
        ReportFormat(headings=headings)


def test_python_decoder_supports_custom_document_formats(spark):
    def read_form_feed_pages(content: bytes):
        for text in content.decode("ascii").split("\f"):
            yield {"text": text, "tables": [[["narrow", None]]]}

    valid_content = f"Cover\f{HEADING}\nAlpha 3 1 2 9".encode()
    contents = {"240131_a.pdf": valid_content, "240131_b.pdf": b"\xff"}
    options = ExtractOptions(decoder=python_decoder(read_form_feed_pages))
    audit_df = extract_files(landing(spark, contents), options).audit
    outcomes = tuples(audit_df, "row_count", "reason", "page_no")
    assert outcomes == [(0, "undecodable", None), (1, None, 2)]


def test_pdf_tables_are_extracted_only_from_candidate_heading_pages(monkeypatch):
    # Stub pdfplumber with a reader that treats a document as page texts separated by form feeds.
    def open_document(stream):
        pages = [
            Mock(
                extract_text=Mock(return_value=text or None),
                extract_tables=lambda: [[["cell"]]],
            )
            for text in stream.read().decode().split("\f")
        ]
        return nullcontext(Mock(pages=pages))

    monkeypatch.setitem(sys.modules, "pdfplumber", Mock(open=open_document))
    quadrupled_heading = "".join(glyph * 4 for glyph in HEADING.upper())
    content = f"Cover\f\f{quadrupled_heading}".encode()
    assert [bool(page["tables"]) for page in read_pdf_pages(content, [HEADING])] == [
        0,
        0,
        1,
    ]
    assert [page["text"] for page in read_pdf_pages(content)] == [
        "Cover",
        "",
        quadrupled_heading,
    ]
    with pytest.raises(ValueError, match="not a readable PDF"):
        list(read_pdf_pages(b"\xff"))


@pytest.mark.skipif(
    find_spec("pdfplumber") is not None, reason="pdfplumber is installed"
)
def test_pdf_decoder_error_names_missing_dependency():
    with pytest.raises(TallyhouseError, match="pdfplumber"):
        pdf_decoder()
