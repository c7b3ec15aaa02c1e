"""Quarterly sales chart analytics: listing streaks, entries and exits, ranks and cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.series import (
    QUARTER_WINDOW,
    SERIES_PARTITION,
    SERIES_KEYS,
    convert_quarters_to_dates,
    filter_series_rows,
    aggregate_by_quarter,
    quarter_range_window,
)
from tallyhouse.functions.dates import quarter_number
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import integer_block, with_running_sums


def get_listing_streaks(silver: DataFrame) -> DataFrame:
    """Return each series' streaks of consecutive listed quarters and the gap before each streak."""
    streaks = (
        aggregate_by_quarter(silver)
        .selectExpr(
            "*",
            f"quarter - row_number() OVER ({QUARTER_WINDOW}) AS run",
            f"quarter - lag(quarter) OVER ({QUARTER_WINDOW}) - 1 AS pause",
        )
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.expr("min(quarter) AS first_quarter"),
            F.expr("max(quarter) AS last_quarter"),
            F.expr("int(count(*)) AS quarters"),
            F.expr("sum(units) AS run_units"),
            F.expr("min_by(pause, quarter) AS pause_quarters"),
        )
    )
    return convert_quarters_to_dates(
        streaks.drop("run"), "first_quarter", "last_quarter"
    )


def get_listing_changes(silver: DataFrame) -> DataFrame:
    """Return the quarters in which each series entered, dropped off or re-entered the chart."""
    latest_quarter = (
        filter_series_rows(silver)
        .select(quarter_number(F.max("snapshot_date")))
        .scalar()
    )
    changes = (
        aggregate_by_quarter(silver)
        .selectExpr(
            "*",
            f"lag(quarter) OVER ({QUARTER_WINDOW}) AS earlier",
            f"lead(quarter) OVER ({QUARTER_WINDOW}) AS later",
        )
        .selectExpr(
            *SERIES_KEYS,
            """
            stack(2,
                quarter,
                if(earlier IS NULL, 'entered', if(earlier < quarter - 1, 'returned', NULL)),
                earlier,
                quarter + 1,
                if(later <=> quarter + 1, NULL, 'dropped'),
                quarter
            ) AS (quarter_start, movement, last_listed)
            """,
        )
        .filter(F.isnotnull("movement") & (F.col("quarter_start") <= latest_quarter))
    )
    return convert_quarters_to_dates(changes, "quarter_start", "last_listed")


def compute_rank_changes(silver: DataFrame) -> DataFrame:
    """Rank all titles per platform and quarter, with each one's rank change and best rank to date."""
    chart_keys = ["platform_name", "quarter"]
    quarterly_units = aggregate_by_quarter(silver)
    histogram = _build_units_histogram(quarterly_units, chart_keys)
    ranks = histogram.selectExpr(*chart_keys, "units", "ties_before + 1 AS chart_rank")
    previous_rank = f"max(chart_rank) OVER {quarter_range_window(-1, -1)}"
    rank_changes = lookup(quarterly_units, ranks, [*chart_keys, "units"]).selectExpr(
        *SERIES_KEYS,
        "quarter AS quarter_start",
        "units",
        "chart_rank",
        f"{previous_rank} AS previous_rank",
        f"{previous_rank} - chart_rank AS places_gained",
        f"min(chart_rank) OVER ({QUARTER_WINDOW}) AS best_rank",
    )
    return convert_quarters_to_dates(rank_changes, "quarter_start")


def compute_cohort_curves(silver: DataFrame) -> DataFrame:
    """Compute chart retention and unit sales by platform, cohort year and age in quarters."""
    group_cols = ["platform_name", "cohort_year", "age_quarters"]
    first_quarter = f"min(quarter) OVER ({SERIES_PARTITION})"
    cohort_rows = aggregate_by_quarter(silver).selectExpr(
        "*",
        f"int({first_quarter} DIV 4) AS cohort_year",
        f"quarter - {first_quarter} AS age_quarters",
    )

    def units_at_rank(rank: str) -> str:
        return f"double(max(if(ties_before + ties >= {rank}, units, NULL)))"

    middle_values = units_at_rank("(ties_total + 1) DIV 2"), units_at_rank(
        "ties_total DIV 2 + 1"
    )
    # Every title is listed at age 0, so the maximum title count equals the cohort size.
    cohort_size = "max(titles) OVER (PARTITION BY platform_name, cohort_year)"
    return (
        _build_units_histogram(cohort_rows, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(ties) AS titles"),
            F.expr("sum(units * ties) AS total_units"),
            F.expr(f"({' + '.join(middle_values)}) / 2 AS median_units"),
        )
        .selectExpr(
            *group_cols,
            "titles",
            f"titles / {cohort_size} AS listed_share",
            "total_units",
            "median_units",
        )
    )


def _build_units_histogram(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per group and ``units`` value (``ties``), and the rows with higher ``units``.

    The histogram gives exact ranks and medians without sorting a whole group in a single task.
    """
    histogram = df.groupBy(*group_cols, "units").agg(F.expr("count(*) AS ties"))
    return with_running_sums(
        histogram,
        ["ties"],
        by=group_cols,
        order="units",
        block=integer_block("units"),
        descending=True,
    )
