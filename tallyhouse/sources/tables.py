"""Readers for input tables, each stored as a ``<name>.parquet`` file or folder in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas

INPUT_SCHEMAS = {
    "report_files": schemas.REPORT_FILES,
    "report_pages": schemas.REPORT_PAGES,
    "extract_batches": schemas.EXTRACT_BATCHES,
    "bronze_sellers": schemas.BRONZE,
    "silver_sellers": schemas.SILVER,
    "mart_games": schemas.DIM_GAME,
    "mart_platforms": schemas.DIM_PLATFORM,
    "mart_sales": schemas.FCT_SALES,
    "title_reviews": schemas.TITLE_REVIEWS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_piece: int | None = 2**40,
) -> DataFrame:
    """Read an input table as a stream of its existing and new files, oldest first.

    A backlog is processed in micro-batches of at most ``max_bytes_per_piece``, so a restart
    reprocesses only one micro-batch.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_bytes_per_piece:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_piece)
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
