"""Quarterly sales trends per title: growth, spikes and decay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.series import (
    SERIES_PARTITION,
    SERIES_KEYS,
    convert_quarters_to_dates,
    aggregate_by_quarter,
    quarter_range_window,
)


def compute_growth(silver: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year ratios and trailing four-quarter units."""

    def growth_ratio(offset: int) -> str:
        return f"units / max(if(units > 0, units, NULL)) OVER {quarter_range_window(offset, offset)}"

    growth = aggregate_by_quarter(silver).selectExpr(
        *SERIES_KEYS,
        "quarter AS quarter_start",
        "units",
        f"{growth_ratio(-1)} AS quarter_ratio",
        f"{growth_ratio(-4)} AS year_ratio",
        f"sum(units) OVER {quarter_range_window(-3, 0)} AS trailing_units",
        f"int(count(*) OVER {quarter_range_window(-3, 0)}) AS trailing_quarters",
    )
    return convert_quarters_to_dates(growth, "quarter_start")


def detect_spikes(silver: DataFrame, factor: float = 4.0, radius: int = 2) -> DataFrame:
    """Find quarters selling over ``factor`` times the median of neighbours within ``radius``."""
    positive_units = "collect_list(if(units > 0, double(units), NULL))"
    median = "(around[(size(around) - 1) DIV 2] + around[size(around) DIV 2]) / 2"
    spikes = (
        aggregate_by_quarter(silver)
        .selectExpr(
            "*",
            f"{positive_units} OVER {quarter_range_window(-radius, -1)} AS before",
            f"{positive_units} OVER {quarter_range_window(1, radius)} AS after",
        )
        .selectExpr(
            "*",
            "if(size(before) * size(after) > 0, sort_array(before || after), NULL) AS around",
        )
        .selectExpr(
            *SERIES_KEYS, "quarter AS quarter_start", "units", f"{median} AS baseline"
        )
        .filter(F.col("units") > F.col("baseline") * factor)
        .selectExpr("*", "units / baseline AS spike_ratio")
    )
    return convert_quarters_to_dates(spikes, "quarter_start")


def fit_decay_curves(silver: DataFrame, min_points: int = 4) -> DataFrame:
    """Fit a power law to each series' quarters with positive sales, by log-log least squares.

    ``retention`` is the factor by which sales change whenever the title's age doubles: near 1
    for steady sales, near 0 for rapid decay.
    """
    return (
        aggregate_by_quarter(silver.filter("global_sales > 0"))
        .selectExpr("*", f"quarter - min(quarter) OVER ({SERIES_PARTITION}) + 1 AS age")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("int(count(*)) AS points"),
            F.expr("regr_intercept(ln(units), ln(age)) AS level"),
            F.expr("regr_slope(ln(units), ln(age)) AS slope"),
            F.expr("max(age) + 1 AS next_age"),
        )
        .filter(F.col("points") >= min_points)
        .selectExpr(
            *SERIES_KEYS,
            "points",
            "exp(level) AS start_units",
            "power(2, slope) AS retention",
            "exp(level + slope * ln(next_age)) AS next_units",
        )
    )
