"""Time series helpers. A series is the report history of one title on one platform.

A licensed title can heavily skew the table, so every analysis first aggregates each series to one
row per date or quarter, which benefits from map-side aggregation. Series size is then bounded by
the number of periods, so window functions partitioned by series are safe from skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import quarter_number, quarter_start

SERIES_KEYS = ("game_title", "platform_name")
SERIES_PARTITION = f"PARTITION BY {', '.join(SERIES_KEYS)}"
QUARTER_WINDOW = f"{SERIES_PARTITION} ORDER BY quarter"
DATE_WINDOW = f"{SERIES_PARTITION} ORDER BY snapshot_date"


def filter_series_rows(silver: DataFrame) -> DataFrame:
    """Keep rows with a non-null platform and snapshot date."""
    return silver.filter("platform_name IS NOT NULL AND snapshot_date IS NOT NULL")


def aggregate_by_quarter(
    silver: DataFrame, measure: str = "global_sales", alias: str = "units"
) -> DataFrame:
    """Return max ``measure`` per series and ``quarter`` number, so reissued reports count once."""
    quarter = quarter_number("snapshot_date").alias("quarter")
    return (
        filter_series_rows(silver)
        .groupBy(*SERIES_KEYS, quarter)
        .agg(F.expr(f"max({measure}) AS {alias}"))
    )


def aggregate_lifetime_by_date(silver: DataFrame) -> DataFrame:
    """Return max life-to-date sales per series and report date, as ``ltd``."""
    grouped = filter_series_rows(silver).groupBy(*SERIES_KEYS, "snapshot_date")
    return grouped.agg(F.expr("max(ltd_global_sales) AS ltd"))


def quarter_range_window(start: int, end: int) -> str:
    """Build a per-series SQL range window from ``start`` to ``end`` quarters after the current."""

    def format_bound(offset: int) -> str:
        return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"

    return f"({QUARTER_WINDOW} RANGE BETWEEN {format_bound(start)} AND {format_bound(end)})"


def convert_quarters_to_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Convert quarter number columns to quarter start dates."""
    return df.withColumns({name: quarter_start(F.col(name)) for name in columns})
