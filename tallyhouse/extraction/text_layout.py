"""Parse sales rows from older reports, where titles and figures appear only in the page text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.extraction.pages import ROW_WIDTH
from tallyhouse.functions.arrays import carry_forward, let
from tallyhouse.functions.text import (
    find_fiscal_year,
    match_name_prefix,
    repair_glyphs,
    split_off_figures,
    text_lines,
)
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT, ReportFormat
from tallyhouse.schemas import PLACEHOLDER, PRINTED_COLUMNS


def data_lines(text: Column | str) -> Column:
    """Return the lines that contain a title and four figures, each as a five-element array."""
    return F.filter(F.transform(text_lines(text), split_off_figures), is_data_line)


def is_data_line(cells: Column) -> Column:
    """Check whether ``split_off_figures`` found a title and four figures."""
    return F.array_size(cells) == ROW_WIDTH


def sales_rows(text: Column, report_format: ReportFormat) -> Column:
    """Parse the data lines of glyph-repaired text into ``(cells, platform, fiscal_year)`` structs.

    The platform is forward-filled from the preceding header line. A data line is never a header,
    even if its title starts with a platform name. The page's first fiscal year applies to all rows.
    """

    def parse_line(line: Column) -> Column:
        def with_header(cells: Column) -> Column:
            header = F.when(
                ~is_data_line(cells), match_name_prefix(line, report_format.platforms)
            )
            return F.struct(cells.alias("cells"), header.alias("header"))

        return let(split_off_figures(line), with_header)

    def build_rows(page: Column) -> Column:
        return F.zip_with(
            page["lines"]["cells"],
            carry_forward(page["lines"]["header"]),
            lambda cells, header: F.struct(
                cells.alias("cells"),
                F.coalesce(header, F.lit(report_format.default_platform)).alias(
                    "platform"
                ),
                F.coalesce(page["year"], F.lit(PLACEHOLDER)).alias("fiscal_year"),
            ),
        )

    def parse_page(page_text: Column) -> Column:
        lines = F.transform(text_lines(page_text), parse_line)
        return F.struct(lines.alias("lines"), find_fiscal_year(page_text).alias("year"))

    rows = let(let(text, parse_page), build_rows)
    return F.filter(rows, lambda row: is_data_line(row["cells"]))


def parse_lines(
    pages: DataFrame, report_format: ReportFormat = DEFAULT_REPORT_FORMAT
) -> DataFrame:
    """Return one row per page line, classified as ``data``, ``platform`` or ``other``."""
    lines = F.posexplode(text_lines(repair_glyphs("page_text"))).alias("index", "line")
    cells = split_off_figures("line")
    return (
        pages.select("source", "page_no", lines)
        .withColumns(
            {
                "cells": cells,
                "is_data": is_data_line(cells),
                "header": match_name_prefix("line", report_format.platforms),
            }
        )
        .selectExpr(
            "source",
            "page_no",
            "index + 1 AS line_no",
            "CASE WHEN is_data THEN 'data' WHEN header IS NULL THEN 'other' ELSE 'platform' END"
            " AS kind",
            *(
                f"if(is_data, cells[{i}], NULL) AS {name}"
                for i, name in enumerate(PRINTED_COLUMNS)
            ),
            "if(is_data, NULL, header) AS platform",
        )
    )
