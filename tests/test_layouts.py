"""Tests for parsing a page in the table and text layouts. All test data is synthetic."""

from pyspark.sql import functions as F

from tallyhouse.extraction import pages, table_layout, text_layout
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT
from tests.builders import HEADER_ROW, HEADING, evaluate_column_function

GRID_TYPE = "array<array<string>>"
COMPLETE_ROW = ["Alpha", "3", "1", "2", "9"]


def table_rows(spark, *grids):
    parsed_pages = evaluate_column_function(
        spark,
        lambda grid: table_layout.sales_rows(grid, DEFAULT_REPORT_FORMAT),
        grids,
        GRID_TYPE,
    )
    return [
        [(*row.cells, row.platform, row.fiscal_year) for row in rows]
        for rows in parsed_pages
    ]


def text_rows(spark, *texts):
    parsed_pages = evaluate_column_function(
        spark, lambda text: text_layout.sales_rows(text, DEFAULT_REPORT_FORMAT), texts
    )
    return [
        [(row.cells[0], row.platform, row.fiscal_year) for row in rows]
        for rows in parsed_pages
    ]


def test_layout_is_detected_from_first_row_of_first_table_only(spark):
    tables = [
        [[COMPLETE_ROW[:4], COMPLETE_ROW]],
        [[[None] * 5], [COMPLETE_ROW[:2]]],
        [[]],
        [None],
        [[None]],
        [[[]]],
    ]
    layouts = evaluate_column_function(
        spark, pages.layout_of, tables, f"array<{GRID_TYPE}>"
    )
    assert layouts == ["text", "table", "table", "table", "text", "text"]


def test_multiline_cells_are_aligned_by_line(spark):
    grid = [["A\n\n B\xa0", "1\n\n2\n3", None], ["", " ", None], None, [], ["-"]]
    (lines,) = evaluate_column_function(
        spark, table_layout.table_lines, [grid], GRID_TYPE
    )
    assert list(map(tuple, lines)) == [
        (1, 1, ["A", "1", ""]),
        (1, 3, ["B", "2", ""]),
        (1, 4, ["", "3", ""]),
        (5, 1, ["-"]),
    ]


def test_continuation_lines_are_merged_into_previous_row(spark):
    cases = [
        ([COMPLETE_ROW, COMPLETE_ROW], [COMPLETE_ROW, COMPLETE_ROW]),
        (
            [COMPLETE_ROW, ["and", "", "", "", ""], ["Omega", *"----"]],
            [["Alpha and Omega", *COMPLETE_ROW[1:]]],
        ),
        (
            [["A", "-", "", "1", "1"], ["", "100", "7", "", ""]],
            [["A", "-100", "7", "1", "1"]],
        ),
        (
            [COMPLETE_ROW, ["", "x", "y", "z", ""]],
            [COMPLETE_ROW, ["-", "x", "y", "z", "-"]],
        ),
        ([COMPLETE_ROW, ["", "x"]], [["Alpha", "3 x"]]),
        ([["Lone", "", ""], COMPLETE_ROW], [["Lone", "-", "-"], COMPLETE_ROW]),
        ([], []),
    ]
    grids, expected = zip(*cases)
    assert evaluate_column_function(
        spark, table_layout.merged_rows, grids, GRID_TYPE
    ) == list(expected)


def test_parses_full_table(spark):
    grid = [
        HEADER_ROW,
        [None, "Global", "Japan", "Outside", "Global"],
        ["ALPHA QUEST\nsecond dawn", "1,250", "500", "750", "5,000"],
        ["red/blue\nKart", "300\n120", "-\n20", "300\n100", "900\n120"],
        ["", "", "", "", ""],
        ["Zyra 2", "FY25/Q1", None, None, None],
        ["red / blue", "200", None, "200", "200"],
    ]
    assert table_rows(spark, grid) == [
        [
            ("ALPHA QUEST second dawn", "1,250", "500", "750", "5,000", "Zyra", "FY24"),
            ("red/blue", "300", "-", "300", "900", "Zyra", "FY24"),
            ("Kart", "120", "20", "100", "120", "Zyra", "FY24"),
            ("red / blue", "200", "-", "200", "200", "Zyra 2", "FY25"),
        ]
    ]


def test_section_rows_set_platform_and_year_independently(spark):
    year_only_row = ["", "FY22", "a", "b", ""]
    parsed_pages = table_rows(
        spark,
        [COMPLETE_ROW, COMPLETE_ROW],
        [year_only_row, COMPLETE_ROW],
        [
            ["Zyra 2", "soon", "", "", ""],
            COMPLETE_ROW,
            year_only_row,
            COMPLETE_ROW,
            ["Zyra", "", "", "", "x"],
            COMPLETE_ROW,
        ],
    )
    assert [[row[5:] for row in rows] for rows in parsed_pages] == [
        [("-", "-")],
        [("Zyra", "FY22")],
        [("Zyra 2", "soon"), ("Zyra 2", "FY22"), ("Zyra", "FY22")],
    ]


def test_parses_full_text_page(spark):
    page = f"""{HEADING}
        Alpha Quest 2 400 100 300 1,400
        Trivo FY3/2018
        Orbo Beta Party 150 - 150 150
        Orbo X FY3/2019
        Gamma 110 10 100 2,110
    """
    assert text_rows(spark, page, "Gamma 1 1 - 1", "No games here", "") == [
        [
            ("Alpha Quest 2", "Zyra", "FY3/2018"),
            ("Orbo Beta Party", "Trivo", "FY3/2018"),
            ("Gamma", "Orbo X", "FY3/2018"),
        ],
        [("Gamma", "Zyra", "-")],
        [],
        [],
    ]


def test_very_large_pages_are_parsed_completely(spark):
    grid = [HEADER_ROW, COMPLETE_ROW, ["more", "", "", "", ""]] * 10_000
    text = "Trivo\nAlpha 3 1 2 9\n" * 10_000
    table_row_counts = evaluate_column_function(
        spark,
        lambda g: F.size(table_layout.sales_rows(g, DEFAULT_REPORT_FORMAT)),
        [grid],
        GRID_TYPE,
    )
    text_row_counts = evaluate_column_function(
        spark,
        lambda t: F.size(text_layout.sales_rows(t, DEFAULT_REPORT_FORMAT)),
        [text],
    )
    assert table_row_counts == text_row_counts == [10_000]
