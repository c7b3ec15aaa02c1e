"""Bronze layer audits: column profiles, effects of cleaning, and rows skipped during loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import clean_fiscal_year, clean_title, try_units
from tallyhouse.functions.dates import iso_date
from tallyhouse.operators.joins import (
    lookup,
    semi_join,
    missing_from,
    prefilter_by_keys,
)
from tallyhouse.operators.loading import REPORT_KEY, get_load_key
from tallyhouse.operators.ordered import with_offsets
from tallyhouse.operators.silver import filter_titled_rows
from tallyhouse.schemas import FIGURE_COLUMNS, PLACEHOLDER, RAW_COLUMNS
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.storage.scratch import materialize


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, row_count)`` for the columns in one pass, including nulls."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.expr("count(*) AS row_count")
    )


def profile_columns(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Profile each string column: null, empty and placeholder counts, cardinality and mode."""
    # Zero-count seed rows keep every column in the profile even when the table is empty.
    seed_rows = [{"column_name": name, "row_count": 0} for name in columns]
    seed_df = create_literal_df(
        df.sparkSession, seed_rows, "column_name STRING, value STRING, row_count BIGINT"
    )
    sort_key = "if(value IS NULL, NULL, struct(-row_count AS rarity, value))"
    return (
        value_counts(df, columns)
        .unionByName(seed_df)
        .groupBy("column_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(if(value IS NULL, row_count, 0)) AS null_count"),
            F.expr("sum(if(value = '', row_count, 0)) AS empty_count"),
            F.expr(f"sum(if(value = '{PLACEHOLDER}', row_count, 0)) AS dash_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(f"min({sort_key}).value AS top_value"),
            F.expr(f"-min({sort_key}).rarity AS top_count"),
        )
    )


def audit_title_spellings(bronze_df: DataFrame) -> DataFrame:
    """Return each raw title, its cleaned form, and the number of spellings with that form."""
    spellings_df = materialize(
        filter_titled_rows(bronze_df)
        .groupBy(F.expr("game_title AS raw_title"))
        .agg(F.expr("count(*) AS row_count"))
        .select("raw_title", clean_title("raw_title").alias("clean_title"), "row_count")
    )
    counts_df = spellings_df.groupBy("clean_title").agg(F.expr("count(*) AS spellings"))
    return lookup(spellings_df, counts_df, ["clean_title"], hot_in=spellings_df)


def audit_figure_parsing(bronze_df: DataFrame) -> DataFrame:
    """Return each raw figure with its parsed units, flagging non-numeric text that becomes 0."""
    parsed_df = value_counts(bronze_df, FIGURE_COLUMNS).withColumn(
        "parsed", try_units("value")
    )
    return parsed_df.selectExpr(
        "column_name",
        "value AS raw_text",
        "coalesce(parsed, 0) AS units",
        "parsed IS NOT NULL AS is_number",
        "row_count",
    )


def audit_fiscal_year_parsing(bronze_df: DataFrame) -> DataFrame:
    """Count rows per raw fiscal-year label and check that its cleaned form looks like FY24."""
    counts_df = bronze_df.groupBy("fiscal_year").count().toDF("raw_label", "row_count")
    is_regular = r"(clean_label RLIKE r'\AFY[0-9]{2}\z') IS TRUE AS is_regular"
    cleaned_df = counts_df.withColumn("clean_label", clean_fiscal_year("raw_label"))
    return cleaned_df.selectExpr("raw_label", "clean_label", is_regular, "row_count")


def audit_date_parsing(bronze_df: DataFrame) -> DataFrame:
    """Return each raw report date with its parsed value (null if invalid) and row count."""
    counts_df = bronze_df.groupBy("as_of").agg(F.expr("count(*) AS row_count"))
    return counts_df.select(
        "as_of", iso_date("as_of").alias("snapshot_date"), "row_count"
    )


def compute_load_lags(bronze_df: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Return each past load's row count, cumulative table size and report ingestion lag."""
    reports_df = bronze_df.groupBy("ingested_at", *REPORT_KEY).count()
    loads_df = (
        reports_df.withColumn(
            "lag", F.date_diff(F.to_date("ingested_at"), iso_date("as_of"))
        )
        .groupBy("ingested_at")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS reports"),
            F.expr("count_if(lag IS NULL) AS undated_reports"),
            F.count_if(F.col("lag") > late_after_days).alias("late_reports"),
            F.expr("max(lag) AS max_lag_days"),
        )
    )
    return with_offsets(loads_df, order="ingested_at", size="row_count").selectExpr(
        "ingested_at",
        "row_count",
        "offset + row_count AS total_rows",
        "reports",
        "undated_reports",
        "late_reports",
        "max_lag_days",
    )


def audit_skipped_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming rows that a load would skip even though they contain new data.

    The ``verdict`` is ``other_platform`` if no stored row with the same load key has the row's
    platform, and ``changed`` if one does but its figures or fiscal year differ.
    """
    keys = get_load_key(RAW_COLUMNS)
    candidates_df = prefilter_by_keys(stored_df, incoming_df, REPORT_KEY).select(
        *RAW_COLUMNS
    )
    known_df = materialize(
        semi_join(candidates_df, incoming_df, REPORT_KEY, hot_in=candidates_df)
    )
    platforms_df = known_df.selectExpr(
        *keys, "platform", "'changed' AS verdict"
    ).distinct()
    new_df = missing_from(incoming_df, known_df, RAW_COLUMNS, hot_in=incoming_df)
    skipped_df = semi_join(new_df, known_df, keys, hot_in=incoming_df)
    classified_df = lookup(
        skipped_df, platforms_df, [*keys, "platform"], hot_in=incoming_df
    )
    return classified_df.fillna({"verdict": "other_platform"})
