"""Train a classifier that detects sales pages without relying on their headings."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.extraction.pages import (
    ROW_WIDTH,
    has_heading,
    has_table,
    heading_pattern,
)
from tallyhouse.extraction.text_layout import data_lines
from tallyhouse.functions.text import find_fiscal_year, repair_glyphs, text_lines
from tallyhouse.learning.linear import EvaluationResult, classify
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT, ReportFormat

logger = logging.getLogger(__name__)

# Use structural rather than lexical features so the model generalizes to unseen headings.
_FEATURES = {
    "has_table": "has_table",
    "has_text": "lines > 0",
    "log_data_lines": "log1p(data_lines)",
    "data_share": "data_lines / greatest(lines, 1)",
    "has_table_and_data": "has_table AND data_lines > 0",
    "has_year_in_text": "year_in_text IS NOT NULL",
    "has_year_in_table": "year_in_table IS NOT NULL",
    "log_table_rows": "log1p(size(table_rows))",
    "has_full_row": f"exists(table_rows, cells -> size(cells) = {ROW_WIDTH})",
}


def detect_sales_pages(
    pages: DataFrame,
    held_out: Column,
    report_format: ReportFormat = DEFAULT_REPORT_FORMAT,
) -> EvaluationResult:
    """Score every page with a classifier trained on labels from the heading rule.

    Headings are excluded from the features. A high-scoring page that is not ``is_sales_page``
    probably has a new or malformed heading. Pages where ``held_out`` is true are not trained on.
    """
    examples = (
        pages.select(
            "source",
            "page_no",
            held_out.alias("held_out"),
            repair_glyphs(F.expr("coalesce(page_text, '')")).alias("text"),
            has_table("page_tables").alias("has_table"),
            F.expr(
                "array_compact(coalesce(get(page_tables, 0), array())) AS table_rows"
            ),
        )
        .withColumn(
            "body", F.regexp_replace("text", heading_pattern(report_format), "")
        )
        .withColumns(
            {
                "is_sales_page": F.col("has_table")
                & has_heading("text", report_format),
                "lines": F.size(text_lines("body")),
                "data_lines": F.size(data_lines("body")),
                "year_in_text": find_fiscal_year("body"),
                "year_in_table": find_fiscal_year(
                    F.expr("array_join(flatten(table_rows), ' ')")
                ),
            }
        )
        .selectExpr(
            "source",
            "page_no",
            "is_sales_page",
            "held_out",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
    )
    result = classify(examples, list(_FEATURES), "is_sales_page")
    logger.info("sales page detection on held-out pages: %s", result.metrics)
    return result
