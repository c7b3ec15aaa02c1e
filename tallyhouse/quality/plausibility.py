"""Plausibility checks on cleaned rows: inconsistent figures, wrong years and duplicate reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.series import (
    SERIES_KEYS,
    filter_series_rows,
    aggregate_by_quarter,
)
from tallyhouse.functions.cleaning import UNITS_PER_FIGURE
from tallyhouse.functions.dates import quarter_number
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import MEASURE_COLUMNS, PLACEHOLDER
from tallyhouse.storage.scratch import materialize

FINGERPRINT_COLUMNS = ("distinct_rows", "part_1", "part_2", "part_3", "part_4")

_ROW_ID_COLUMNS = (*SERIES_KEYS, "snapshot_date", "source")


def find_inconsistent_figures(
    silver_df: DataFrame, tolerance: int = UNITS_PER_FIGURE
) -> DataFrame:
    """Return rows whose four figures are inconsistent, allowing for rounding in the regional sum."""
    gap_expr = "CAST(global_sales AS DECIMAL(20)) - japan_sales - outside_japan_sales"
    return silver_df.selectExpr(
        *_ROW_ID_COLUMNS,
        f"try_cast({gap_expr} AS BIGINT) AS regional_gap",
        f"abs({gap_expr}) > {tolerance:d} AS regions_disagree",
        "global_sales > ltd_global_sales AS exceeds_lifetime",
        f"least({', '.join(MEASURE_COLUMNS)}) < 0 AS has_negative",
    ).filter("regions_disagree OR exceeds_lifetime OR has_negative")


def find_ltd_discontinuities(
    silver_df: DataFrame, tolerance: int = UNITS_PER_FIGURE
) -> DataFrame:
    """Return rows whose life-to-date figure is not the previous quarter's plus the new sales."""
    previous_df = aggregate_by_quarter(silver_df, "ltd_global_sales", "previous_ltd")
    current_df = filter_series_rows(silver_df).withColumn(
        "quarter", quarter_number("snapshot_date") - 1
    )
    gap_expr = "CAST(ltd_global_sales AS DECIMAL(20)) - previous_ltd - global_sales"
    return (
        lookup(current_df, previous_df, [*SERIES_KEYS, "quarter"], hot_in=current_df)
        .filter(f"abs({gap_expr}) > {tolerance:d}")
        .selectExpr(
            *_ROW_ID_COLUMNS,
            "ltd_global_sales",
            "previous_ltd",
            f"try_cast({gap_expr} AS BIGINT) AS gap",
            "if(ltd_global_sales < previous_ltd, 'decreased', 'mismatch') AS problem",
        )
    )


def find_mislabelled_years(silver_df: DataFrame) -> DataFrame:
    """Return reports whose fiscal-year label is missing, malformed or inconsistent with their date.

    Fiscal years end in March and a report covers the quarter before its date, so the label
    rolls over with the July reports.
    """
    expected_year = "year(snapshot_date) + if(month(snapshot_date) >= 7, 1, 0)"
    problem_expr = rf"""
        CASE
            WHEN coalesce(fiscal_year, '{PLACEHOLDER}') = '{PLACEHOLDER}' THEN 'missing'
            WHEN fiscal_year RLIKE r'\AFY[0-9][0-9]\z' THEN 'wrong_year'
            ELSE 'malformed'
        END AS problem
    """
    return (
        silver_df.filter("snapshot_date IS NOT NULL")
        .withColumn(
            "expected_label", F.expr(f"'FY' || right('0' || ({expected_year}), 2)")
        )
        .filter("fiscal_year IS DISTINCT FROM expected_label")
        .groupBy(
            "source",
            "snapshot_date",
            "fiscal_year",
            "expected_label",
            F.expr(problem_expr),
        )
        .agg(F.expr("count(*) AS row_count"))
    )


def find_duplicate_reports(silver_df: DataFrame) -> DataFrame:
    """Return reports that have the same set of rows as a report with a different file name."""
    fingerprints_df = compute_report_fingerprints(silver_df)
    groups_df = fingerprints_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.expr("min(source) AS original_source"), F.expr("count(*) AS group_size")
    )
    duplicates_df = lookup(
        fingerprints_df, groups_df, FINGERPRINT_COLUMNS, hot_in=fingerprints_df
    ).filter("group_size > 1")
    return duplicates_df.select(
        "source", "original_source", "group_size", "distinct_rows"
    )


def compute_report_fingerprints(silver_df: DataFrame) -> DataFrame:
    """Return each ``source`` with the :data:`FINGERPRINT_COLUMNS` computed from its content.

    A report's fingerprint is the sum of the SHA-256 digests of its distinct rows, taken in four
    60-bit parts. Sums are order-independent, so no report has to be collected into one partition.
    """
    row_json = F.to_json(
        F.struct(*(name for name in silver_df.columns if name != "source"))
    )
    digests_df = silver_df.filter("source IS NOT NULL").select(
        "source", F.sha2(row_json, 256).alias("hex")
    )
    sum_exprs = {
        name: f"sum(CAST(conv(substr(hex, {15 * index + 1}, 15), 16, 10) AS DECIMAL(28)))"
        for index, name in enumerate(FINGERPRINT_COLUMNS[1:])
    }
    return materialize(
        digests_df.distinct()
        .groupBy("source")
        .agg(
            F.expr("count(*) AS distinct_rows"),
            *(F.expr(f"{sum_expr} AS {name}") for name, sum_expr in sum_exprs.items()),
        )
    )
