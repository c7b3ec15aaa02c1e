"""Jobs that extract raw sales rows from report files and decoded pages."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.extraction import diagnostics, pages, table_layout, text_layout
from tallyhouse.extraction.reports import (
    DEFAULT_OPTIONS,
    ExtractOptions,
    extract_files,
    extract_pages,
)
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.sources import landing
from tallyhouse.sources.tables import read_table


def scan_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports in the landing folder, with the date parsed from each file name."""
    return landing.list_reports(read_table(spark, data_dir, "report_files"))


def newest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report whose file name sorts last."""
    return landing.newest_report(read_table(spark, data_dir, "report_files"))


def decode_pages(
    spark: SparkSession, data_dir: str, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the text and tables of each page of every decodable report."""
    decoded = pages.decode_reports(_files(spark, data_dir), options.decoder)
    return decoded.checked(strict=options.strict).pages


def extract_reports(
    spark: SparkSession, data_dir: str, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Extract raw sales rows from all reports in the landing folder, regardless of layout."""
    return extract_files(_files(spark, data_dir), options).rows


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows extracted from each report, with the reason if there are none."""
    return extract_files(
        _files(spark, data_dir), ExtractOptions(allow_empty=True)
    ).audit


def repair_repeated_glyphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair page text from fonts that repeat every character four times."""
    return pages.repair_pages(_read_pages(spark, data_dir))


def filter_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages with a known heading and a table, and each page's layout.

    Includes every matching page of a report, not just the first.
    """
    return pages.find_candidate_pages(_read_pages(spark, data_dir)).select(
        "source", "page_no", "layout"
    )


def select_sales_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page selected for extraction from each report, and its layout."""
    return pages.find_sales_pages(_read_pages(spark, data_dir))


def expand_multiline_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multiline cells in each page's first table into one row per line."""
    return table_layout.expand_cells(_read_pages(spark, data_dir))


def merge_continuation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge wrapped titles and header fragments back into their rows in each page's first table."""
    return table_layout.merge_rows(_read_pages(spark, data_dir))


def fill_section_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill platform and fiscal year onto each merged table row, including section rows."""
    return table_layout.fill_sections(_read_pages(spark, data_dir))


def parse_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line of page text as a sales line, a platform header or neither."""
    return text_layout.parse_lines(_read_pages(spark, data_dir))


def extract_table_layout(
    spark: SparkSession, data_dir: str, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Extract sales rows from archived reports that list them in a table."""
    return extract_pages(
        _read_pages(spark, data_dir), options, [pages.TABLE_LAYOUT]
    ).numbered_rows


def extract_text_layout(
    spark: SparkSession, data_dir: str, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Extract sales rows from archived reports that list them only in the page text."""
    return extract_pages(
        _read_pages(spark, data_dir), options, [pages.TEXT_LAYOUT]
    ).numbered_rows


def extract_in_report_order(
    spark: SparkSession, data_dir: str, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Extract sales rows from all archived reports, numbered by file name and position."""
    return extract_pages(_read_pages(spark, data_dir), options).in_report_order()


def missed_sales_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that look like sales lists but are skipped by extraction, with the reason."""
    return diagnostics.find_missed_pages(_read_pages(spark, data_dir))


def glyph_repair_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid sales lines that glyph repair corrupts, such as 10000 becoming 10."""
    return diagnostics.find_glyph_repair_damage(_read_pages(spark, data_dir))


def layout_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report's table yields the same rows as the text of the same page."""
    return diagnostics.crosscheck_layouts(_read_pages(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "report_files"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "report_pages"))
