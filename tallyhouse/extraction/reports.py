"""Extraction job: parse each report into sales rows, or record why it has none.

Each report remains a single row from raw bytes to its array of sales rows. A landing folder is
therefore extracted in one pass without a shuffle, and reports are isolated from each other.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import NoReportsError, RejectedReportsError
from tallyhouse.extraction import table_layout, text_layout
from tallyhouse.extraction.pages import (
    LAYOUTS,
    ROW_WIDTH,
    TABLE_LAYOUT,
    find_candidate_pages,
    evaluate_once,
    decode_reports,
    first_per_report,
    is_sales_page,
    layout_of,
)
from tallyhouse.functions.dates import report_date
from tallyhouse.functions.text import repair_glyphs
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_offsets
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT, ReportFormat
from tallyhouse.schemas import PRINTED_COLUMNS, RAW_COLUMNS
from tallyhouse.sources.decoders import Decoder, decode_page_dump
from tallyhouse.storage.scratch import write_scratch

logger = logging.getLogger(__name__)

_OUTCOME_COLUMNS = [
    "source",
    "row_count",
    "as_of",
    "page_no",
    "layout",
    "reason",
    "sales",
]
_REASON_EXPR = f"""
    CASE
        WHEN as_of IS NULL THEN 'bad_name'
        WHEN NOT is_decoded THEN 'undecodable'
        WHEN page_no IS NULL THEN 'no_sales_page'
        WHEN exists(sales, sale -> size(sale.cells) != {ROW_WIDTH}) THEN 'bad_width'
        WHEN coalesce(array_size(sales), 0) = 0 THEN 'no_rows'
    END
"""
# A report with no sales page or no rows is still valid: it just lists no titles.
_IS_REJECTED = "reason IN ('bad_name', 'undecodable', 'bad_width')"


@dataclass(frozen=True)
class ExtractOptions:
    """Options for report extraction.

    Attributes:
        report_format: The headings, platforms and section names to look for.
        decoder: Decodes a document's bytes into pages.
        strict: Fail on a rejected report instead of recording it and continuing.
        allow_empty: Accept a landing folder with no reports.
        allow_repeats: Accept duplicate file names and deduplicate them to one report each.
    """

    report_format: ReportFormat = DEFAULT_REPORT_FORMAT
    decoder: Decoder = decode_page_dump
    strict: bool = False
    allow_empty: bool = False
    allow_repeats: bool = False


DEFAULT_OPTIONS = ExtractOptions()


@dataclass(frozen=True)
class ExtractionResult:
    """The result of an extraction. Its views read materialized outcomes without decoding again."""

    outcomes: DataFrame
    report_count: int
    rejected_count: int
    row_count: int

    @property
    def rows(self) -> DataFrame:
        """The raw sales rows, with the nine ``schemas.RAW_COLUMNS``."""
        return self.numbered_rows.drop("row_no")

    @property
    def numbered_rows(self) -> DataFrame:
        """The raw sales rows with ``row_no``, their position within the report."""
        return _explode_sales(self.outcomes)

    @property
    def audit(self) -> DataFrame:
        """One row per report, with its extracted row count and the reason if that is zero."""
        return self.outcomes.selectExpr(
            "source",
            "row_count",
            "if(reason IS NULL, 'OK', '--') AS status",
            "reason",
            *(
                f"if(as_of IS NULL, NULL, {name}) AS {name}"
                for name in ("page_no", "layout")
            ),
        )

    @property
    def rejected(self) -> DataFrame:
        """The reports that could not be read, with the rejection reason."""
        return self.outcomes.filter(_IS_REJECTED).select("source", "reason")

    def in_report_order(self) -> DataFrame:
        """Return all rows with a global ``row_position``, numbered by file name and ``row_no``."""
        non_empty = self.outcomes.filter("row_count > 0")
        offsets = with_offsets(
            non_empty["source", "row_count"], order="source", size="row_count"
        )
        reports = lookup(non_empty, offsets.drop("row_count"), ["source"])
        return _explode_sales(reports, "offset", "layout").selectExpr(
            "offset + row_no AS row_position", *RAW_COLUMNS, "row_no", "layout"
        )


def extract_files(
    files: DataFrame, options: ExtractOptions = DEFAULT_OPTIONS
) -> ExtractionResult:
    """Extract every report in a landing folder."""
    sales_pages = (
        decode_reports(files, options.decoder)
        .documents.withColumn("is_decoded", F.isnotnull("pages"))
        .select("source", "is_decoded", _first_sales_page(options.report_format))
        .withColumn("layout", F.when(F.isnotnull("page_no"), layout_of("page_tables")))
    )
    outcomes = _compute_outcomes(sales_pages, options.report_format, LAYOUTS)
    extraction = _run_extraction(
        _select_largest_outcome(outcomes) if options.allow_repeats else outcomes,
        options.strict,
    )
    if not extraction.report_count and not options.allow_empty:
        raise NoReportsError("the landing folder holds no report")
    return extraction


def extract_pages(
    pages: DataFrame,
    options: ExtractOptions = DEFAULT_OPTIONS,
    layouts: Sequence[str] = LAYOUTS,
) -> ExtractionResult:
    """Extract the reports in a decoded archive whose sales page has one of the given layouts."""
    outcomes = first_per_report(
        compute_page_outcomes(pages, options.report_format, layouts)[_OUTCOME_COLUMNS]
    )
    return _run_extraction(
        outcomes.filter(F.col("layout").isin(*layouts)), options.strict
    )


def compute_page_outcomes(
    pages: DataFrame, report_format: ReportFormat, layouts: Sequence[str]
) -> DataFrame:
    """Compute ``sales``, ``row_count`` and ``reason`` for every candidate sales page."""
    candidates = find_candidate_pages(pages, report_format).withColumn(
        "is_decoded", F.lit(True)
    )
    return _compute_outcomes(candidates, report_format, layouts)


def _compute_outcomes(
    sales_pages: DataFrame, report_format: ReportFormat, layouts: Sequence[str]
) -> DataFrame:
    sales = F.coalesce(
        *(_parse_sales_for_layout(layout, report_format) for layout in layouts)
    )
    return (
        sales_pages.withColumn("as_of", report_date("source").cast("string"))
        .select("*", evaluate_once(sales).alias("sales"))
        .withColumn("reason", F.expr(_REASON_EXPR))
        .withColumns(
            {
                "sales": F.expr("if(reason IS NULL, sales, array())"),
                "row_count": F.expr("if(reason IS NULL, size(sales), 0L)"),
            }
        )
    )


def _select_largest_outcome(outcomes: DataFrame) -> DataFrame:
    """Deduplicate outcomes by ``source``, keeping the one with the most rows."""
    largest_outcome = F.max(F.struct(*_OUTCOME_COLUMNS[1:])).alias("outcome")
    return outcomes.groupBy("source").agg(largest_outcome).select("source", "outcome.*")


def _run_extraction(outcomes: DataFrame, strict: bool) -> ExtractionResult:
    scratch = write_scratch(
        outcomes[_OUTCOME_COLUMNS],
        F.expr(f"count_if({_IS_REJECTED}) AS rejected"),
        F.expr("coalesce(sum(row_count), 0) AS sales_rows"),
    )
    extraction = ExtractionResult(
        outcomes=scratch.read(),
        report_count=scratch.row_count,
        rejected_count=scratch.metrics["rejected"],
        row_count=scratch.metrics["sales_rows"],
    )
    logger.info(
        "extracted %d rows from %d reports",
        extraction.row_count,
        extraction.report_count,
    )
    if extraction.rejected_count:
        message = f"{extraction.rejected_count} of {extraction.report_count} reports are rejected"
        if strict:
            example = extraction.rejected.first()
            raise RejectedReportsError(
                f"{message}, such as {example.source}: {example.reason}"
            )
        logger.warning("%s; the audit lists them with the reason", message)
    return extraction


def _explode_sales(outcomes: DataFrame, *extra_columns: str) -> DataFrame:
    return outcomes.selectExpr("*", "posexplode(sales) AS (index, sale)").selectExpr(
        *(
            f"sale.cells[{index}] AS {name}"
            for index, name in enumerate(PRINTED_COLUMNS)
        ),
        "sale.platform",
        "sale.fiscal_year",
        "as_of",
        "source",
        "index + 1 AS row_no",
        *extra_columns,
    )


# Cache the two large expressions below, or streaming would rebuild them for every micro-batch.
@cache
def _first_sales_page(report_format: ReportFormat) -> Column:
    numbered_pages = F.expr("""
        transform(pages, (page, index) ->
            struct(index + 1 AS page_no, page.text AS page_text, page.tables AS page_tables))
        """)
    candidates = F.filter(
        numbered_pages,
        lambda page: is_sales_page(
            page["page_text"], page["page_tables"], report_format
        ),
    )
    return F.inline_outer(F.slice(candidates, 1, 1))


@cache
def _parse_sales_for_layout(layout: str, report_format: ReportFormat) -> Column:
    if layout == TABLE_LAYOUT:
        sales = table_layout.sales_rows(F.get("page_tables", 0), report_format)
    else:
        sales = text_layout.sales_rows(repair_glyphs("page_text"), report_format)
    return F.when(F.col("layout") == layout, sales)
