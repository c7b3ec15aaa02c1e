"""Diagnostics for silent data loss and corruption during extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.extraction.pages import (
    TABLE_LAYOUT,
    first_per_report,
    has_heading,
    has_table,
)
from tallyhouse.extraction.reports import compute_page_outcomes
from tallyhouse.extraction.text_layout import data_lines, is_data_line
from tallyhouse.functions.text import (
    repair_glyphs,
    split_off_figures,
    squeeze,
    text_lines,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT, ReportFormat
from tallyhouse.schemas import FIGURE_COLUMNS
from tallyhouse.storage.scratch import materialize


def find_missed_pages(
    pages: DataFrame,
    report_format: ReportFormat = DEFAULT_REPORT_FORMAT,
    min_data_lines: int = 3,
) -> DataFrame:
    """Find pages that appear to contain sales data but are not selected for extraction."""
    repaired = pages.withColumn("text", repair_glyphs("page_text"))
    page_profiles = materialize(
        repaired.select(
            "source",
            "page_no",
            F.array_size(data_lines("text")).cast("bigint").alias("data_lines"),
            has_heading("text", report_format).alias("has_heading"),
            has_table("page_tables").alias("has_table"),
        )
    )
    selected_pages = (
        page_profiles.filter("has_heading AND has_table")
        .groupBy("source")
        .agg(F.expr("min(page_no) AS chosen_page_no"))
    )
    candidate_pages = page_profiles.filter(F.col("data_lines") >= min_data_lines)
    return (
        lookup(candidate_pages, selected_pages, ["source"], hot_in=candidate_pages)
        .filter("page_no IS DISTINCT FROM chosen_page_no")
        .selectExpr(
            "source",
            "page_no",
            "data_lines",
            """
            CASE
                WHEN NOT has_heading THEN 'no_heading'
                WHEN NOT has_table THEN 'no_table'
                ELSE 'later_page'
            END AS reason
            """,
            "chosen_page_no",
        )
    )


def find_glyph_repair_damage(
    pages: DataFrame, report_format: ReportFormat = DEFAULT_REPORT_FORMAT
) -> DataFrame:
    """Find data lines altered by glyph repair on pages whose heading already decodes correctly."""

    def extract_figures(line_col: str) -> Column:
        return F.substring_index(squeeze(line_col), " ", -len(FIGURE_COLUMNS))

    lines = F.posexplode(text_lines("page_text")).alias("index", "line_before")
    return (
        pages.filter(has_heading("page_text", report_format))
        .select("source", "page_no", lines)
        .withColumn("line_after", repair_glyphs("line_before"))
        .filter(
            F.expr("line_after != line_before")
            & is_data_line(split_off_figures("line_before"))
        )
        .select(
            "source",
            "page_no",
            F.expr("index + 1 AS line_no"),
            "line_before",
            "line_after",
            (extract_figures("line_before") != extract_figures("line_after")).alias(
                "figures_changed"
            ),
        )
    )


def crosscheck_layouts(
    pages: DataFrame, report_format: ReportFormat = DEFAULT_REPORT_FORMAT
) -> DataFrame:
    """Reconcile the rows parsed from each table-layout report's table with those from its text."""
    is_table = F.col("layout") == TABLE_LAYOUT
    text_rows = F.when(is_table, data_lines(repair_glyphs("page_text"))).alias(
        "in_text"
    )
    parsed_rows = (
        compute_page_outcomes(pages, report_format, [TABLE_LAYOUT])
        .filter("as_of IS NOT NULL")
        .select("source", "page_no", "layout", "sales", text_rows)
        .transform(first_per_report)
        .filter(is_table)
        .selectExpr(
            "source",
            """
            inline_outer(concat(
                transform(sales, sale -> struct(sale.cells AS cells, true AS is_table)),
                transform(in_text, cells -> struct(cells AS cells, false AS is_table))
            ))
            """,
        )
    )
    row_counts = parsed_rows.groupBy(
        "source", squeeze(F.get("cells", 0)), F.slice("cells", 2, len(FIGURE_COLUMNS))
    ).agg(
        F.expr("count_if(is_table) AS in_table"),
        F.expr("count_if(NOT is_table) AS in_text"),
    )
    return (
        row_counts.groupBy("source")
        .agg(
            F.expr("sum(in_table) AS table_rows"),
            F.expr("sum(in_text) AS text_rows"),
            F.expr("sum(least(in_table, in_text)) AS matched_rows"),
        )
        .selectExpr(
            "*", "table_rows = matched_rows AND text_rows = matched_rows AS agrees"
        )
    )
