"""Bronze to silver: parse raw text into typed, cleaned values, row by row and without a shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import clean_fiscal_year, clean_title, units
from tallyhouse.functions.dates import iso_date
from tallyhouse.schemas import FIGURE_COLUMNS, MEASURE_COLUMNS, PLACEHOLDER


def filter_titled_rows(bronze_df: DataFrame) -> DataFrame:
    """Drop raw rows whose title is null, empty or the placeholder."""
    return bronze_df.filter(f"game_title NOT IN ('', '{PLACEHOLDER}')")


def clean_rows(bronze_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Convert raw rows to ``schemas.SILVER``, followed by any ``passthrough_cols``."""
    return filter_titled_rows(bronze_df).select(*_silver_columns(), *passthrough_cols)


@cache
def _silver_columns() -> tuple[Column, ...]:
    return (
        clean_title("game_title").alias("game_title"),
        F.expr("platform AS platform_name"),
        clean_fiscal_year("fiscal_year").alias("fiscal_year"),
        iso_date("as_of").alias("snapshot_date"),
        *(
            units(raw_col).alias(measure_col)
            for raw_col, measure_col in zip(FIGURE_COLUMNS, MEASURE_COLUMNS)
        ),
        F.col("source"),
    )
