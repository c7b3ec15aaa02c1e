"""Helpers for temporary warehouses and streams scoped to a single Spark application."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import INPUT_SCHEMAS, read_table, table_path
from tallyhouse.storage.scratch import create_scratch_folder
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import StreamOptions

# Maps each table of the published star schema to its input table.
MART_TABLES = {
    "dim_game": "mart_games",
    "dim_platform": "mart_platforms",
    "fct_sales": "mart_sales",
}


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, **seed_tables: str
) -> Warehouse:
    """Create a temporary warehouse, seeding the given layers from input tables without copying."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    for layer, input_name in seed_tables.items():
        getattr(warehouse, layer).adopt(
            table_path(data_dir, input_name), INPUT_SCHEMAS[input_name]
        )
    return warehouse


def available_now_options(warehouse: Warehouse) -> StreamOptions:
    """Return options for a stream that processes all available input and then stops."""
    return StreamOptions(f"{warehouse.root}/checkpoint")


def read_mart(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the published star schema, keyed by the table names used in its constraints."""
    return {
        table: read_table(spark, data_dir, input_name)
        for table, input_name in MART_TABLES.items()
    }
