"""Test audit queries against hand-computed results for thresholds and ties."""

from datetime import date

from tallyhouse.queries import extraction, quality
from tests.builders import HEADER_ROW, HEADING, raw_row, silver_row, week_timestamp


def make_bronze_rows(*rows: dict) -> list[dict]:
    return [{"ingested_at": week_timestamp(0)} | row for row in rows]


def test_missing_reports_are_detected_per_publisher(expect):
    sources = ["231231_acme_q2.pdf", "231231_acme_q2_rev.pdf", "240701_acme_q1.pdf"]
    sources += ["241001_acme_q2.pdf", "240131_bolt_q3.pdf", "240431_acme_q4.pdf", None]
    expect(
        quality.missing_reports,
        [("acme", date(2024, month, 1), sources[0], sources[2]) for month in (1, 4)],
        bronze_sellers=make_bronze_rows(
            *(raw_row(source=source) for source in sources)
        ),
    )


def test_report_revisions_ignore_duplicate_files(expect):
    units = {"q3": 1, "q3 (1)": 1, "q3_写し": 1, "q3_rev": 2, "q3_rev (1)": 2}
    rows = [
        silver_row(japan_sales=n, source=f"240131_acme_{suffix}.pdf")
        for suffix, n in units.items()
    ]
    rows += [silver_row(japan_sales=9, source="240131_bolt_q3.pdf")]
    sources = "240131_acme_q3.pdf", "240131_acme_q3_rev.pdf"
    revision = (
        "acme",
        date(2024, 1, 31),
        "Moss Kart",
        "Zyra",
        *sources,
        "japan_sales",
        1,
        2,
    )
    expect(quality.report_revisions, [revision], silver_sellers=rows)


def test_profile_counts_null_empty_and_placeholder_values_separately(expect):
    titles = [None, "", "-", " -", " -", "\U0001f3ae" * 3, "\U0001f3ae" * 3]
    null_column_profiles = (
        (name, 7, 7, 0, 0, 0, None, None, None) for name in list(raw_row())[1:]
    )
    expect(
        quality.bronze_profile,
        [("game_title", 7, 1, 1, 1, 4, 3, " -", 2), *null_column_profiles],
        bronze_sellers=make_bronze_rows(*({"game_title": title} for title in titles)),
    )


def test_counts_spelling_variants_per_normalized_title(expect):
    expect(
        quality.normalize_titles,
        [("ink 3D", "Ink 3d", 2, 2), (" INK  3d", "Ink 3d", 1, 2), (" ", "", 1, 1)],
        bronze_sellers=make_bronze_rows(
            *map(raw_row, ["ink 3D", "ink 3D", " INK  3d", " ", "", "-", None])
        ),
    )


def test_parsed_zero_is_distinguished_from_non_numeric_value(expect):
    raw_figures = {
        "global_text": "0.50",
        "japan_text": "-1.9",
        "outside_japan_text": "12 35",
    }
    expected = [
        ("global_text", "0.50", 0, True, 2),
        ("japan_text", "-1.9", -10_000, True, 2),
        ("outside_japan_text", "12 35", 0, False, 2),
        ("ltd_global_text", None, 0, False, 2),
    ]
    expect(
        quality.parse_figures,
        expected,
        bronze_sellers=make_bronze_rows(raw_figures, raw_figures),
    )


def test_flags_fiscal_years_still_malformed_after_normalization(expect):
    labels = {"FY3/2018": "FY18", "FY3/21": "FY3/21", "FY3/20": "FY", None: None}
    expect(
        quality.normalize_fiscal_year,
        [
            (raw, normalized, normalized == "FY18", 1)
            for raw, normalized in labels.items()
        ],
        bronze_sellers=make_bronze_rows(
            *(raw_row(fiscal_year=label) for label in labels)
        ),
    )


def test_parses_only_valid_iso_dates(expect):
    expected_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        None: None,
    }
    expect(
        quality.parse_snapshot_date,
        [(text, day, 1) for text, day in expected_dates.items()],
        bronze_sellers=make_bronze_rows(
            *(raw_row(as_of=text) for text in expected_dates)
        ),
    )


def test_report_is_late_when_lag_exceeds_30_days(expect):
    first_batch = (
        raw_row(as_of=day) for day in ("2026-06-01", "2026-05-31", "2026-05-31", "June")
    )
    expect(
        quality.late_report_lag,
        [
            (week_timestamp(0), 4, 4, 3, 1, 1, 31),
            (week_timestamp(1), 1, 5, 1, 1, 0, None),
        ],
        bronze_sellers=make_bronze_rows(
            *first_batch, raw_row(as_of=None, ingested_at=week_timestamp(1))
        ),
    )


def test_skipped_rows_are_classified_as_changed_or_other_platform(expect):
    replayed = raw_row(None)
    new = raw_row("New", platform=None)
    corrected = raw_row(None, japan_text=None)
    other_platform = raw_row(None, platform=None)
    incoming = [replayed, new, corrected, other_platform, other_platform]
    expect(
        quality.skipped_row_audit,
        [
            (*corrected.values(), week_timestamp(1), "changed"),
            *[(*other_platform.values(), week_timestamp(1), "other_platform")] * 2,
        ],
        bronze_sellers=make_bronze_rows(
            replayed, replayed, raw_row(None, japan_text="1")
        ),
        extract_batches=[row | {"extracted_at": week_timestamp(1)} for row in incoming],
    )


def test_regional_sum_tolerates_one_reporting_unit_of_rounding(expect):
    rows = [
        silver_row("Within", global_sales=40_000, ltd_global_sales=40_000),
        silver_row("Beyond", global_sales=19_999),
        silver_row("Exceeds", ltd_global_sales=29_999),
        silver_row("Negative", japan_sales=-1, outside_japan_sales=30_001),
    ]
    shared_keys = "Zyra", date(2024, 3, 31), "240331_acme_q4.pdf"
    expected = [
        ("Beyond", *shared_keys, -10_001, True, False, False),
        ("Exceeds", *shared_keys, 0, False, True, False),
        ("Negative", *shared_keys, 0, False, False, True),
    ]
    expect(quality.figure_consistency_check, expected, silver_sellers=rows)


def test_ltd_continuity_compares_consecutive_quarters_only(expect):
    dates = [date(2020, month, 9) for month in (1, 4, 7, 10)] + [date(2021, 4, 9)]
    ltd_sales = [100_000, 140_000, 180_001, 180_000, 0]
    rows = [
        silver_row("A", day, ltd_global_sales=n, source=None)
        for day, n in zip(dates, ltd_sales)
    ]
    expected = [
        ("A", "Zyra", dates[2], None, 180_001, 140_000, 10_001, "mismatch"),
        ("A", "Zyra", dates[3], None, 180_000, 180_001, -30_001, "decreased"),
    ]
    expect(quality.ltd_continuity_check, expected, silver_sellers=rows)


def test_fiscal_year_label_rolls_over_with_july_reports(expect):
    june, july = date(2008, 6, 30), date(2008, 7, 1)
    labels = [
        (june, "FY08"),
        (july, "FY08"),
        (july, "FY08"),
        (july, None),
        (june, "FY3/08"),
    ]
    expected = [
        ("r", july, "FY08", "FY09", "wrong_year", 2),
        ("r", july, None, "FY09", "missing", 1),
        ("r", june, "FY3/08", "FY08", "malformed", 1),
    ]
    rows = [silver_row(day=day, fiscal_year=label, source="r") for day, label in labels]
    expect(
        quality.fiscal_year_check,
        expected,
        silver_sellers=[*rows, silver_row(day=None)],
    )


def test_missed_pages_require_three_sales_lines_and_report_first_matching_reason(
    expect,
):
    line, table = "\nInk 3 1 2 9", [[HEADER_ROW]]
    pages = [
        ("a", 1, HEADING + line * 3, []),
        ("a", 2, HEADING + line * 3, table),
        ("a", 3, HEADING + line * 4, table),
        ("a", 4, HEADING + line * 2, table),
        ("b", 1, line * 3, None),
    ]
    expected = [
        ("a", 1, 3, "no_table", 2),
        ("a", 3, 4, "later_page", 2),
        ("b", 1, 3, "no_heading", None),
    ]
    expect(extraction.missed_sales_pages, expected, report_pages=pages)


def test_glyph_repair_corrupts_four_repeated_characters(expect):
    lines = "\nInk 3 1 2 1000\nInk 3 1 2 10000\nZoooom 3 1 2 9\nNo figures 1111"
    expected = [
        ("a", 1, 3, "Ink 3 1 2 10000", "Ink 3 1 2 10", True),
        ("a", 1, 4, "Zoooom 3 1 2 9", "Zom 3 1 2 9", False),
    ]
    pages = [
        ("a", 1, HEADING + lines, None),
        ("a", 2, lines, None),
        ("a", 3, None, None),
    ]
    expect(extraction.glyph_repair_damage, expected, report_pages=pages)


def test_layout_crosscheck_matches_table_and_text_rows_one_to_one(expect):
    row = ["Big  Ink", *"3129"]
    line = "\nBig Ink 3 1 2 9"
    pages = [
        ("240131_same.pdf", 1, HEADING + line, [[HEADER_ROW, row]]),
        (
            "240131_twice.pdf",
            1,
            HEADING + line + "\nOther 3 1 2 9",
            [[HEADER_ROW, row, row]],
        ),
        ("undated.pdf", 1, HEADING + line, [[HEADER_ROW, row]]),
    ]
    expected = [
        ("240131_same.pdf", 1, 1, 1, True),
        ("240131_twice.pdf", 2, 2, 1, False),
    ]
    expect(extraction.layout_crosscheck, expected, report_pages=pages)
