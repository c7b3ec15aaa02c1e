"""Parse sales rows from newer reports, which use a five-column table.

Table detection packs multiple rows into one cell and wraps long titles across lines. The parser
reverses both, then forward-fills each section's platform and fiscal year onto its rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import carry_forward, let, split_runs, tail
from tallyhouse.functions.text import cut_to_fiscal_year, strip
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT, ReportFormat
from tallyhouse.schemas import PLACEHOLDER


def table_lines(table: Column) -> Column:
    """Split a table into ``(row_no, line_no, cells)`` structs, one per non-empty printed line."""

    def expand_row(row: Column, row_index: Column) -> Column:
        def build_line(line_no: Column) -> Column:
            cells = F.transform(
                row,
                lambda cell_lines: strip(
                    F.coalesce(F.try_element_at(cell_lines, line_no), F.lit(""))
                ),
            )
            row_no = (row_index + 1).alias("row_no")
            return F.struct(row_no, line_no.alias("line_no"), cells.alias("cells"))

        line_count = F.coalesce(F.array_max(F.transform(row, F.array_size)), F.lit(1))
        return F.transform(F.sequence(F.lit(1), line_count), build_line)

    split_rows = F.transform(
        table, lambda row: F.transform(row, lambda cell: F.split(cell, "\n"))
    )
    lines = F.flatten(F.transform(split_rows, expand_row))
    return F.filter(lines, lambda line: F.array_max(line["cells"]) != "")


def merged_rows(table: Column) -> Column:
    """Return a table's rows with wrapped titles and header fragments merged into the line above."""

    def merge_lines(lines: Column) -> Column:
        cells = F.aggregate(tail(lines), F.get(lines, 0), _merge_continuation_line)
        return F.transform(
            cells, lambda cell: F.when(cell == "", PLACEHOLDER).otherwise(cell)
        )

    return F.transform(
        split_runs(table_lines(table)["cells"], _starts_row), merge_lines
    )


def rows_with_sections(table: Column, report_format: ReportFormat) -> Column:
    """Return all merged rows as ``(cells, platform, fiscal_year)``, forward-filled by section.

    A section row specifies a platform, a year or both. A year without a platform implies the
    default platform until an explicit one appears.
    """

    def get_explicit_platform(cells: Column) -> Column:
        return F.when(F.get(cells, 0).isin(*report_format.sections), F.get(cells, 0))

    def get_implied_platform(cells: Column) -> Column:
        is_year_row = (F.get(cells, 0) == PLACEHOLDER) & F.get(cells, 1).startswith(
            "FY"
        )
        return F.when(is_year_row, report_format.default_platform)

    def get_fiscal_year(cells: Column) -> Column:
        is_section = F.isnotnull(
            F.coalesce(get_explicit_platform(cells), get_implied_platform(cells))
        )
        label = F.get(cells, 1)
        return F.when(is_section & (label != PLACEHOLDER), cut_to_fiscal_year(label))

    def forward_fill_sections(rows: Column) -> Column:
        return F.arrays_zip(
            rows.alias("cells"),
            carry_forward(F.transform(rows, get_explicit_platform)).alias("named"),
            carry_forward(F.transform(rows, get_implied_platform)).alias("implied"),
            carry_forward(F.transform(rows, get_fiscal_year)).alias("year"),
        )

    return F.transform(
        let(merged_rows(table), forward_fill_sections),
        lambda row: F.struct(
            row["cells"].alias("cells"),
            F.coalesce(row["named"], row["implied"], F.lit(PLACEHOLDER)).alias(
                "platform"
            ),
            F.coalesce(row["year"], F.lit(PLACEHOLDER)).alias("fiscal_year"),
        ),
    )


def sales_rows(table: Column, report_format: ReportFormat) -> Column:
    """Filter :func:`rows_with_sections` to title rows, always skipping the first as a header."""
    return F.filter(
        tail(rows_with_sections(table, report_format)),
        lambda row: ~F.get(row["cells"], 0).isin(PLACEHOLDER, *report_format.sections),
    )


def expand_cells(pages: DataFrame) -> DataFrame:
    """Explode the :func:`table_lines` of each page's first table into one row per line."""
    return pages.select(
        "source", "page_no", F.inline(table_lines(F.get("page_tables", 0)))
    )


def merge_rows(pages: DataFrame) -> DataFrame:
    """Explode the :func:`merged_rows` of each page's first table, numbered per page."""
    rows = F.posexplode(merged_rows(F.get("page_tables", 0)))
    return pages.select("source", "page_no", rows).selectExpr(
        "source", "page_no", "pos + 1 AS merged_no", "col AS cells"
    )


def fill_sections(
    pages: DataFrame, report_format: ReportFormat = DEFAULT_REPORT_FORMAT
) -> DataFrame:
    """Explode the :func:`rows_with_sections` of each page's first table, numbered per page."""
    rows = F.posexplode(rows_with_sections(F.get("page_tables", 0), report_format))
    return pages.select("source", "page_no", rows).selectExpr(
        "source", "page_no", "pos + 1 AS merged_no", "col.*"
    )


def _is_blank(cell: Column) -> Column:
    return cell.isin("", PLACEHOLDER)


def _starts_row(cells: Column) -> Column:
    """Check whether a line starts a row: at least two non-blank cells, or three if untitled."""
    non_blank_count = F.array_size(
        F.array_remove(F.array_remove(cells, ""), PLACEHOLDER)
    )
    return non_blank_count >= F.when(_is_blank(F.get(cells, 0)), 3).otherwise(2)


def _merge_continuation_line(row: Column, line: Column) -> Column:
    """Append a line's fragments to the row's cells, truncating to the shorter of the two arrays."""

    def append_fragment(text: Column, fragment: Column) -> Column:
        return (
            F.when(_is_blank(fragment), text)
            .when(_is_blank(text), F.concat(text, fragment))
            .otherwise(F.concat_ws(" ", text, fragment))
        )

    width = F.least(F.array_size(row), F.array_size(line))
    return F.slice(F.zip_with(row, line, append_fragment), 1, width)
