"""Jobs that return sketch-based approximations or model predictions.

A model's evaluation metrics on held-out rows are printed to stderr and attached to the
predictions as metadata on the last column.
"""

import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import sketches
from tallyhouse.learning.forecast import forecast_units
from tallyhouse.learning.lifecycles import cluster_lifecycles
from tallyhouse.learning.page_detection import detect_sales_pages
from tallyhouse.learning.title_matching import match_titles
from tallyhouse.operators.key_filter import build_key_filter, probe_key_filter
from tallyhouse.operators.loading import get_load_key
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.queries.trial import create_scratch_warehouse
from tallyhouse.schemas import RAW_COLUMNS
from tallyhouse.sources.tables import read_table

FORECAST_FROM = date(2023, 1, 1)


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles per platform and fiscal year."""
    return sketches.estimate_distinct_titles(
        read_table(spark, data_dir, "silver_sellers")
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of quarterly units for each platform."""
    return sketches.estimate_unit_quantiles(
        read_table(spark, data_dir, "silver_sellers")
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw titles in the bronze layer, with estimated row counts."""
    return sketches.find_frequent_titles(read_table(spark, data_dir, "bronze_sellers"))


def approx_stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an approximate membership filter of bronze load keys; probe it with incoming keys."""
    keys = get_load_key(RAW_COLUMNS)
    key_filter = create_scratch_warehouse(spark, data_dir).table("summaries/load_keys")
    build_key_filter(read_table(spark, data_dir, "bronze_sellers"), keys, key_filter)
    incoming_by_key = read_table(spark, data_dir, "extract_batches").groupBy(*keys)
    return probe_key_filter(
        incoming_by_key.agg(F.expr("count(*) AS incoming_rows")), keys, key_filter
    )


def forecast_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each title's units one quarter ahead, for years held out from training."""
    result = forecast_units(
        read_table(spark, data_dir, "silver_sellers"), FORECAST_FROM
    )
    return _attach_metrics("forecast", result.predictions, result.metrics)


def lifecycle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles by their first-year sales curve, from front-loaded to long-tailed."""
    return cluster_lifecycles(read_table(spark, data_dir, "silver_sellers"))


def title_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each pair of titles refers to the same game, holding out every fifth pair."""
    reviews_df = read_table(spark, data_dir, "title_reviews")
    result = match_titles(reviews_df, held_out=F.expr("pmod(review_id, 5) = 0"))
    predictions_df = result.predictions.selectExpr(
        "review_id",
        "same_game",
        "held_out",
        "score AS match_score",
        "predicted AS predicted_same",
    )
    return _attach_metrics("title matching", predictions_df, result.metrics)


def sales_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each page is a sales page, holding out about 25% of reports."""
    pages_df = repartition_if_small(read_table(spark, data_dir, "report_pages"))
    result = detect_sales_pages(pages_df, held_out=F.expr("md5(source) < '4'"))
    predictions_df = result.predictions.selectExpr(
        "source",
        "page_no",
        "is_sales_page",
        "held_out",
        "score AS page_score",
        "predicted",
    )
    return _attach_metrics("sales page detection", predictions_df, result.metrics)


def _attach_metrics(
    model_name: str, df: DataFrame, metrics: dict[str, float | None]
) -> DataFrame:
    print(f"{model_name} on held-out rows: {metrics}", file=sys.stderr)
    return df.withMetadata(df.columns[-1], metrics)
