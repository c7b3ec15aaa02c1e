"""Silver to gold: a star schema with a sales fact table and game and platform dimensions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import name_key, sale_key
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import MEASURE_COLUMNS


def dim_game(silver_df: DataFrame) -> DataFrame:
    """Build the game dimension, with one row per distinct title."""
    return _build_dimension(silver_df, "game_title", key="game_id", label="title")


def dim_platform(silver_df: DataFrame) -> DataFrame:
    """Build the platform dimension, with one row per platform, including placeholder and null."""
    return _build_dimension(silver_df, "platform_name", key="platform_id", label="name")


def fct_sales(silver_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Build one fact per silver row. Duplicate keys are kept for the quality checks to report."""
    return silver_df.select(
        sale_key("game_title", "platform_name", F.col("snapshot_date")).alias(
            "sale_id"
        ),
        name_key("game_title").alias("game_id"),
        name_key("platform_name").alias("platform_id"),
        "snapshot_date",
        "fiscal_year",
        *MEASURE_COLUMNS,
        "source",
        *passthrough_cols,
    )


def with_title(
    df: DataFrame, games_df: DataFrame, hot_in: DataFrame | None = None
) -> DataFrame:
    """Add ``title`` by looking up ``game_id`` in the game dimension."""
    titles_df = _deduplicate_labels(games_df, "game_id", "min(title) AS title")
    return lookup(df, titles_df, ["game_id"], hot_in=hot_in)


def with_platform_name(
    df: DataFrame, platforms_df: DataFrame, hot_in: DataFrame | None = None
) -> DataFrame:
    """Add ``platform_name`` by looking up ``platform_id`` in the platform dimension."""
    names_df = _deduplicate_labels(
        platforms_df, "platform_id", "min(name) AS platform_name"
    )
    return lookup(df, names_df, ["platform_id"], hot_in=hot_in)


def denormalize_facts(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its dimensions to add the title and platform name."""
    facts_df = star_tables["fct_sales"]
    with_title_df = with_title(facts_df, star_tables["dim_game"], hot_in=facts_df)
    return with_platform_name(
        with_title_df, star_tables["dim_platform"], hot_in=facts_df
    )


def _build_dimension(
    silver_df: DataFrame, column: str, *, key: str, label: str
) -> DataFrame:
    labels_df = silver_df.selectExpr(f"{column} AS {label}").distinct()
    return labels_df.select(name_key(label).alias(key), label)


def _deduplicate_labels(dimension_df: DataFrame, key: str, label: str) -> DataFrame:
    """Return one label per key, since an unvalidated dimension may contain duplicate keys."""
    return dimension_df.filter(F.isnotnull(key)).groupBy(key).agg(F.expr(label))
