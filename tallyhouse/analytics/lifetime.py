"""Life-to-date sales: where each title stands now, and where it stood when."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.analytics.series import (
    DATE_WINDOW,
    QUARTER_WINDOW,
    SERIES_PARTITION,
    SERIES_KEYS,
    convert_quarters_to_dates,
    aggregate_lifetime_by_date,
    filter_series_rows,
    aggregate_by_quarter,
)

MILESTONES = (1_000_000, 5_000_000, 10_000_000, 20_000_000)

# Sort order for selecting a series' latest record; columns after the first are tiebreakers.
_RECENCY_ORDER = (
    "snapshot_date",
    "source",
    "ltd_global_sales",
    "global_sales",
    "japan_sales",
    "outside_japan_sales",
    "fiscal_year",
)


def get_latest_records(silver: DataFrame) -> DataFrame:
    """Return the latest record per series, with its first report date and distinct date count."""
    return (
        filter_series_rows(silver)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(F.struct(*_RECENCY_ORDER)).alias("latest"),
            F.expr("min(snapshot_date) AS first_date"),
            F.expr("bigint(size(collect_set(snapshot_date))) AS snapshots"),
        )
        .select("*", "latest.*")
        .select(*schemas.SILVER.names, "first_date", "snapshots")
    )


def build_lifetime_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of life-to-date sales per series; ``valid_to`` is exclusive."""
    return (
        aggregate_lifetime_by_date(silver)
        .selectExpr("*", f"lag(ltd) OVER ({DATE_WINDOW}) AS previous")
        .filter("ltd IS DISTINCT FROM previous")
        .selectExpr(
            *SERIES_KEYS,
            "snapshot_date AS valid_from",
            f"lead(snapshot_date) OVER ({DATE_WINDOW}) AS valid_to",
            f"row_number() OVER ({DATE_WINDOW}) AS version_no",
            "ltd AS ltd_global_sales",
        )
    )


def build_fiscal_year_end_snapshots(silver: DataFrame) -> DataFrame:
    """Compute each platform's title count and lifetime units as of 31 March of every report year.

    A title is stale if no report has listed it for a year. To avoid replicating every series per
    cutoff date, deltas are aggregated by the fiscal year that reported them and summed cumulatively.
    """
    year_window = f"({SERIES_PARTITION} ORDER BY closing_year)"
    closing_year = (
        "year(snapshot_date) + if(month(snapshot_date) > 3, 1, 0) AS closing_year"
    )
    yearly_deltas = (
        filter_series_rows(silver)
        .groupBy(*SERIES_KEYS, F.expr(closing_year))
        .agg(
            F.expr(
                "max(struct(snapshot_date, ltd_global_sales)).ltd_global_sales AS ltd"
            )
        )
        .selectExpr("*", f"lag(ltd) OVER {year_window} AS previous")
        .groupBy("platform_name", "closing_year")
        .agg(
            F.expr("count_if(previous IS NULL) AS debuts"),
            F.expr("sum(CAST(ltd AS DECIMAL(20)) - coalesce(previous, 0)) AS growth"),
            F.expr("count(*) AS reported"),
        )
    )
    report_years = (
        filter_series_rows(silver)
        .selectExpr("collect_set(year(snapshot_date))")
        .scalar()
    )
    return (
        yearly_deltas.withColumn("years", report_years)
        .selectExpr("*", "explode(filter(years, year -> year >= closing_year)) AS year")
        .groupBy("platform_name", F.expr("make_date(year, 3, 31) AS cutoff_date"))
        .agg(
            F.expr("sum(debuts) AS titles"),
            F.expr("CAST(sum(growth) AS BIGINT) AS ltd_units"),
            F.expr(
                "sum(debuts - if(closing_year = year, reported, 0)) AS stale_titles"
            ),
        )
    )


def without_gaps(silver: DataFrame) -> DataFrame:
    """Fill missing quarters within each series with forward-filled and interpolated LTD values."""
    filled = (
        aggregate_by_quarter(silver, "ltd_global_sales", "ltd")
        .selectExpr(
            "*",
            f"coalesce(lead(quarter) OVER ({QUARTER_WINDOW}) - quarter, 1) AS steps",
            f"coalesce(lead(ltd) OVER ({QUARTER_WINDOW}) - double(ltd), 0) AS rise",
        )
        .selectExpr("*", "explode(sequence(0, steps - 1)) AS step")
        .selectExpr(
            *SERIES_KEYS,
            "quarter + step AS quarter_start",
            "step = 0 AS is_reported",
            "ltd AS carried_ltd",
            "ltd + rise * step / steps AS interpolated_ltd",
        )
    )
    return convert_quarters_to_dates(filled, "quarter_start")


def find_milestone_dates(
    silver: DataFrame, thresholds: Sequence[int] = MILESTONES
) -> DataFrame:
    """Find the first report date on which each series reached each lifetime units threshold."""
    preceding_window = (
        f"({DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        aggregate_lifetime_by_date(silver)
        .selectExpr(
            "*",
            f"max(ltd) OVER {preceding_window} AS record",
            f"min(snapshot_date) OVER ({DATE_WINDOW}) AS debut",
        )
        .withColumn(
            "milestone", F.explode(F.lit(list(thresholds)).cast("array<bigint>"))
        )
        .filter("ltd >= milestone AND (record IS NULL OR record < milestone)")
        .selectExpr(
            *SERIES_KEYS,
            "milestone",
            "snapshot_date AS reached_on",
            "ltd AS ltd_then",
            "date_diff(snapshot_date, debut) AS days_from_debut",
        )
    )
