"""Find missing publisher reports and figures that changed between report versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.series import SERIES_KEYS, convert_quarters_to_dates
from tallyhouse.functions.cleaning import publisher_of
from tallyhouse.functions.dates import quarter_number, report_date
from tallyhouse.operators.joins import lookup
from tallyhouse.quality.plausibility import (
    FINGERPRINT_COLUMNS,
    compute_report_fingerprints,
)
from tallyhouse.schemas import MEASURE_COLUMNS
from tallyhouse.storage.scratch import materialize

_REPORT_KEY = ("publisher", "report_date")


def find_report_gaps(bronze_df: DataFrame) -> DataFrame:
    """Return the quarters with no loaded report between each publisher's first and last report.

    Publisher and date are parsed from the file name. The reports before and after each gap are
    included to help identify which file to request and from whom.
    """
    quarter_window = "(PARTITION BY publisher ORDER BY quarter)"
    gaps_df = (
        bronze_df.select("source")
        .distinct()
        .groupBy(
            publisher_of("source").alias("publisher"),
            quarter_number(report_date("source")).alias("quarter"),
        )
        .agg(F.expr("min(source) AS source"))
        .dropna()
        .selectExpr(
            "*",
            f"lead(quarter) OVER {quarter_window} AS next_quarter",
            f"lead(source) OVER {quarter_window} AS next_source",
        )
        .filter("next_quarter > quarter + 1")
        .selectExpr(
            "publisher",
            "explode(sequence(quarter + 1, next_quarter - 1)) AS quarter_start",
            "source AS previous_source",
            "next_source",
        )
    )
    return convert_quarters_to_dates(gaps_df, "quarter_start")


def get_report_versions(
    silver_df: DataFrame, *, publisher: Column, date: Column
) -> DataFrame:
    """Return ``(publisher, report_date, first_source, last_source)`` for each report.

    Files whose ``source`` yields the same ``publisher`` and ``date`` are versions of one report,
    and a reissue's name sorts after the original's. Files with identical rows are deduplicated
    first, keeping the shortest name and breaking ties lexicographically.
    """
    return (
        compute_report_fingerprints(silver_df)
        .withColumns({"publisher": publisher, "report_date": date})
        .dropna(subset=_REPORT_KEY)
        .groupBy(*_REPORT_KEY, *FINGERPRINT_COLUMNS)
        .agg(F.expr("min(struct(length(source), source)).source AS source"))
        .groupBy(*_REPORT_KEY)
        .agg(
            F.expr("min(source) AS first_source"), F.expr("max(source) AS last_source")
        )
    )


def get_report_entries(silver_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the ``figures`` per title and platform for the report versions ``(source, ...)``.

    If a version lists an entry more than once, the row with the highest figures is kept.
    """
    joined_df = lookup(
        silver_df, materialize(versions_df), ["source"], hot_in=silver_df
    )
    return (
        joined_df.filter("publisher IS NOT NULL")
        .groupBy(*versions_df.columns, *SERIES_KEYS)
        .agg(F.max(F.struct(*MEASURE_COLUMNS)).alias("figures"))
    )


def find_revised_figures(silver_df: DataFrame) -> DataFrame:
    """Return each figure that differs between the first and last versions of a report.

    Entries present in only one of the two versions are excluded.
    """
    versions_df = get_report_versions(
        silver_df, publisher=publisher_of("source"), date=report_date("source")
    )
    reissued_df = versions_df.filter("first_source != last_source")
    first_last_df = reissued_df.selectExpr(
        *_REPORT_KEY, "explode(array(first_source, last_source)) AS source"
    )
    stack_args = ", ".join(
        f"'{m}', original.figures.{m}, revised.figures.{m}" for m in MEASURE_COLUMNS
    )
    return (
        get_report_entries(silver_df, first_last_df)
        .groupBy(*_REPORT_KEY, *SERIES_KEYS)
        .agg(
            F.expr("min(struct(source, figures)) AS original"),
            F.expr("max(struct(source, figures)) AS revised"),
        )
        .selectExpr(
            *_REPORT_KEY,
            *SERIES_KEYS,
            "original.source AS original_source",
            "revised.source AS revised_source",
            f"stack({len(MEASURE_COLUMNS)}, {stack_args}) AS (measure, original_units, revised_units)",
        )
        .filter("original_units != revised_units")
    )
