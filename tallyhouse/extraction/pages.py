"""Decode reports into pages and locate the page that contains the sales list."""

import logging
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import RejectedReportsError
from tallyhouse.functions.text import build_alternation_pattern, repair_glyphs
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT, ReportFormat
from tallyhouse.schemas import PRINTED_COLUMNS
from tallyhouse.sources.decoders import Decoder, decode_page_dump
from tallyhouse.sources.landing import filter_report_files
from tallyhouse.storage.scratch import write_scratch

logger = logging.getLogger(__name__)

ROW_WIDTH = len(PRINTED_COLUMNS)
TABLE_LAYOUT = "table"
TEXT_LAYOUT = "text"
LAYOUTS = (TABLE_LAYOUT, TEXT_LAYOUT)


@dataclass(frozen=True)
class DecodedReports:
    """Decoded reports as ``(source, pages)`` rows. ``pages`` is null if decoding failed."""

    documents: DataFrame

    @property
    def pages(self) -> DataFrame:
        """One row per page, with the ``schemas.REPORT_PAGES`` schema."""
        return self.documents.selectExpr(
            "source", "posexplode(pages) AS (index, page)"
        ).selectExpr(
            "source",
            "index + 1 AS page_no",
            "coalesce(page.text, '') AS page_text",
            "coalesce(page.tables, array()) AS page_tables",
        )

    @property
    def undecodable(self) -> DataFrame:
        return self.documents.filter("pages IS NULL").select("source")

    def checked(self, *, strict: bool = False) -> "DecodedReports":
        """Materialize to scratch storage and log decoding failures, or raise if ``strict``."""
        failed_source = F.when(F.isnull("pages"), F.col("source"))
        scratch = write_scratch(
            self.documents,
            F.count(failed_source).alias("count"),
            F.min(failed_source).alias("example"),
        )
        if scratch.metrics["count"]:
            message = "{count} reports are undecodable, such as {example}".format(
                **scratch.metrics
            )
            if strict:
                raise RejectedReportsError(message)
            logger.warning("%s; they give no pages", message)
        return DecodedReports(scratch.read())


def decode_reports(
    files: DataFrame, decoder: Decoder = decode_page_dump, *, strict: bool = False
) -> DecodedReports:
    """Decode every report in a landing folder. In strict mode, raise if any fails to decode."""
    decoded = DecodedReports(
        filter_report_files(files).select("source", _pages_column(decoder))
    )
    return decoded.checked(strict=True) if strict else decoded


@cache
def _pages_column(decoder: Decoder) -> Column:
    return evaluate_once(decoder(F.col("content"))).alias("pages")


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def heading_pattern(report_format: ReportFormat) -> str:
    """Build a case-insensitive regex that matches the report format's headings."""
    return f"(?iu){build_alternation_pattern(report_format.headings)}"


def has_heading(text: Column | str, report_format: ReportFormat) -> Column:
    return F.coalesce(
        F.rlike(text, F.lit(heading_pattern(report_format))), F.lit(False)
    )


def has_table(tables: Column | str) -> Column:
    return F.coalesce(F.array_size(tables), F.lit(0)) > 0


def is_sales_page(
    text: Column | str, tables: Column | str, report_format: ReportFormat
) -> Column:
    """Check whether a page has a table and, after glyph repair, a known heading."""
    return has_table(tables) & has_heading(repair_glyphs(text), report_format)


def layout_of(tables: Column | str) -> Column:
    """Detect a page's layout: ``text`` if its table is too narrow for titles, else ``table``."""
    table = F.get(tables, 0)
    width = F.coalesce(F.array_size(F.get(table, 0)), F.lit(0))
    is_narrow = (F.array_size(table) > 0) & (width < ROW_WIDTH)
    return F.when(is_narrow, TEXT_LAYOUT).otherwise(TABLE_LAYOUT)


def repair_pages(pages: DataFrame) -> DataFrame:
    """Return each page's text after glyph repair, with the number of characters removed."""
    text = F.expr("coalesce(page_text, '')")
    repaired = repair_glyphs(text)
    removed_chars = F.length(text) - F.length(repaired)
    return pages.select(
        "source",
        "page_no",
        repaired.alias("repaired_text"),
        removed_chars.alias("removed_chars"),
    )


def find_candidate_pages(
    pages: DataFrame, report_format: ReportFormat = DEFAULT_REPORT_FORMAT
) -> DataFrame:
    """Return every page that qualifies as a sales page, with a ``layout`` column added."""
    candidates = pages.filter(is_sales_page("page_text", "page_tables", report_format))
    return candidates.withColumn("layout", layout_of("page_tables"))


def first_per_report(pages: DataFrame) -> DataFrame:
    """Return the row with the lowest ``page_no`` for each ``source``.

    Partial aggregation reduces each task's pages to one per report before the shuffle, so a very
    long report does not cause partition skew.
    """
    page = F.struct(*(name for name in pages.columns if name != "source"))
    first_pages = pages.groupBy("source").agg(F.min_by(page, "page_no").alias("page"))
    return first_pages.select("source", "page.*")


def find_sales_pages(
    pages: DataFrame, report_format: ReportFormat = DEFAULT_REPORT_FORMAT
) -> DataFrame:
    """Return the number and layout of each report's first candidate page, the one extracted."""
    return first_per_report(
        find_candidate_pages(pages, report_format)["source", "page_no", "layout"]
    )
