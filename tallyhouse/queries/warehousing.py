"""Queries that run the end-to-end ELT pipeline and load or build individual warehouse layers.

Failed data quality checks are logged as errors instead of raised, so the rows can be inspected.
"""

from contextlib import suppress
from datetime import datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.extraction.reports import DEFAULT_OPTIONS, ExtractOptions, extract_files
from tallyhouse.operators import loading, merging, star
from tallyhouse.operators.counting import count_total_and_distinct_rows
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.operators.silver import clean_rows
from tallyhouse.plans import elt, incremental, publishing, upkeep, withdrawal
from tallyhouse.queries.trial import read_mart, create_scratch_warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.parquet import Written
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import LAYER_TABLES, Warehouse, view_name

# Simulates an earlier snapshot of the landing folder, which may be empty.
_EARLY_FILES_FILTER = "modified_at < TIMESTAMP_NTZ '2021-01-01 00:00:00'"
_ALLOW_EMPTY_OPTIONS = ExtractOptions(allow_empty=True)
_EARLY_BATCHES_FILTER = "extracted_at < TIMESTAMP_NTZ '2026-08-01 00:00:00'"

# Analytical query over all five tables. Facts are aggregated before joining the dimensions.
_PLATFORM_OVERVIEW = """
    WITH games AS (
        SELECT game_id, platform_id, count(*) AS fact_rows, max(ltd_global_sales) AS units
        FROM {prefix}gold_fct_sales GROUP BY ALL
    ),
    platforms AS (
        SELECT platform_id, sum(fact_rows) AS fact_rows, count(*) AS titles,
            min(struct(-CAST(units AS DECIMAL(20)), title)).title AS top_title,
            max(units) AS top_units
        FROM games JOIN {prefix}gold_dim_game USING (game_id) GROUP BY platform_id
    ),
    raw AS (
        SELECT platform AS name, count(*) AS bronze_rows FROM {prefix}bronze_sellers GROUP BY 1
    ),
    cleaned AS (
        SELECT platform_name AS name, count(*) AS silver_rows FROM {prefix}silver_sellers GROUP BY 1
    )
    SELECT :stage AS stage, name AS platform_name, bronze_rows, silver_rows, fact_rows, titles,
        top_title, top_units
    FROM {prefix}gold_dim_platform
    JOIN platforms USING (platform_id) JOIN raw USING (name) JOIN cleaned USING (name)
"""


class _FailingTable(Table):
    """A table that fails after a partial write, used to simulate crash recovery."""

    def stage(self, df: DataFrame, *metrics: Column) -> Written:
        super().stage(df.filter("hash(*) % 2 = 0"), *metrics)
        raise InterruptedError


def elt_run(
    spark: SparkSession, data_dir: str, options: ExtractOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Run the full pipeline on top of the existing bronze table and return denormalized facts."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    elt.run_elt(_files(spark, data_dir), warehouse, options, raise_on_failure=False)
    return star.denormalize_facts(warehouse.star())


def elt_reset_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the facts, rebuilt from the landing folder only."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    elt.run_elt(_files(spark, data_dir), warehouse, reset=True, raise_on_failure=False)
    return warehouse.fct_sales.read()


def elt_rerun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the early files, then twice on all files; return per-run stage counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files_df = _files(spark, data_dir)
    for input_df in (files_df.filter(_EARLY_FILES_FILTER), files_df, files_df):
        elt.run_elt(input_df, warehouse, _ALLOW_EMPTY_OPTIONS, raise_on_failure=False)
    return warehouse.run_audit.read()


def elt_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two interrupted runs, recover with a third, and return the silver table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files_df = _files(spark, data_dir)

    # The first attempt stops between stages, after loading bronze but before building silver.
    elt.load_extraction(
        warehouse,
        extract_files(files_df.filter(_EARLY_FILES_FILTER), _ALLOW_EMPTY_OPTIONS),
    )

    # The second attempt fails mid-load, leaving each new report partially written to disk.
    extracted_df = extract_files(files_df).rows
    with suppress(InterruptedError):
        loading.append_new_rows(
            _FailingTable(spark, warehouse.bronze.path), extracted_df
        )

    elt.run_elt(files_df, warehouse, raise_on_failure=False)
    return warehouse.silver.read()


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by returning the extracted rows whose load key is not yet in bronze."""
    bronze_df = read_table(spark, data_dir, "bronze_sellers")
    return loading.filter_new_rows(_read_extract_batches(spark, data_dir), bronze_df)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new rows from the extracted batches to bronze and return the full table."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    elt.load_batches(warehouse, {"sellers": _read_extract_batches(spark, data_dir)})
    return warehouse.bronze.read()


def bronze_load_custom_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches into two new bronze tables with custom columns; return per-load counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    batches_df = _read_extract_batches(spark, data_dir)
    columns_by_table = {
        "by_title": ["game_title", "global_text", "japan_text", "source", "as_of"],
        "by_platform": ["platform", "fiscal_year", "as_of", "source"],
    }
    batches_by_table = {
        name: batches_df.select(*columns, "extracted_at")
        for name, columns in columns_by_table.items()
    }
    elt.load_batches(warehouse, batches_by_table)
    return loading.with_table_sizes(warehouse.load_audit.read())


def bronze_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batches into bronze to apply corrected figures and return the full table."""
    bronze = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers").bronze
    merging.apply_corrections(bronze, _read_extract_batches(spark, data_dir))
    return bronze.read()


def replace_reloaded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite reloaded reports in bronze with their latest extraction; return the full table."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    quarantine = warehouse.table("quarantine/rows_without_source")
    merging.replace_reports(
        warehouse.bronze, _read_extract_batches(spark, data_dir), quarantine
    )
    return warehouse.bronze.read()


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed, cleaned silver table from bronze."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    elt.rebuild_silver(warehouse)
    return warehouse.silver.read()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both dimensions and the fact table from silver and return the facts."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver="silver_sellers")
    elt.rebuild_star(warehouse)
    return warehouse.fct_sales.read()


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the facts derived from bronze in a single pass, without writing anything."""
    return star.fct_sales(
        clean_rows(repartition_if_small(read_table(spark, data_dir, "bronze_sellers")))
    )


def build_dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the game dimension."""
    dim_game = create_scratch_warehouse(spark, data_dir).dim_game
    dim_game.replace(star.dim_game(read_table(spark, data_dir, "silver_sellers")))
    return dim_game.read()


def build_dim_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the platform dimension."""
    dim_platform = create_scratch_warehouse(spark, data_dir).dim_platform
    dim_platform.replace(
        star.dim_platform(read_table(spark, data_dir, "silver_sellers"))
    )
    return dim_platform.read()


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, load the batches, refresh incrementally and return the new facts."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    elt.rebuild_silver(warehouse)
    elt.rebuild_star(warehouse)
    loading.append_batches(warehouse.bronze, _read_extract_batches(spark, data_dir))
    return incremental.refresh(warehouse)


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches, build the star schema, roll back the oldest batch; return changed facts."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    batches_df = _read_extract_batches(spark, data_dir)
    loading.append_batches(warehouse.bronze, batches_df)
    elt.rebuild_silver(warehouse)
    elt.rebuild_star(warehouse)
    (min_extracted_at,) = batches_df.agg(F.min("extracted_at")).first()
    return withdrawal.withdraw(warehouse, min_extracted_at or datetime.min, batches_df)


def publish_valid_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the facts that satisfy every constraint, and quarantine the rest."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    quarantine = warehouse.table("quarantine/fct_sales")
    publishing.publish_facts(
        read_mart(spark, data_dir), warehouse.fct_sales, quarantine
    )
    return warehouse.fct_sales.read()


def sales_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a wide table partitioned by report year and read it back."""
    export_path = f"{create_scratch_warehouse(spark, data_dir).root}/export/sales"
    return publishing.export_by_year(read_mart(spark, data_dir), export_path).read()


def warehouse_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the warehouse views in SQL before and after a load and return both results."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    prefix = f"trial_{uuid4().hex}_"
    warehouse.register_views(prefix)

    def rebuild_and_query(stage: str) -> DataFrame:
        elt.rebuild_silver(warehouse)
        elt.rebuild_star(warehouse)
        return spark.sql(_PLATFORM_OVERVIEW.format(prefix=prefix), {"stage": stage})

    before_df = rebuild_and_query("before")
    loading.append_batches(warehouse.bronze, _read_extract_batches(spark, data_dir))
    result_df = before_df.union(rebuild_and_query("after"))
    for name in LAYER_TABLES:
        spark.catalog.dropTempView(prefix + view_name(name))
    return result_df


def warehouse_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, rebuild and compact twice; return each table's row and file counts after each run."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.bronze.append(read_table(spark, data_dir, "bronze_sellers"))

    def run_cycle(run_no: int, incoming_df: DataFrame) -> DataFrame:
        loading.append_batches(warehouse.bronze, incoming_df)
        elt.rebuild_silver(warehouse)
        elt.rebuild_star(warehouse)
        file_counts_df = upkeep.run_maintenance(warehouse)
        count_dfs = run_concurrently(
            spark,
            *(partial(_count_table_rows, warehouse, name) for name in LAYER_TABLES),
        )
        row_counts_df = reduce(DataFrame.union, count_dfs)
        stats_df = row_counts_df.join(file_counts_df, "table_name").selectExpr(
            f"{run_no} AS run_no",
            "regexp_replace(table_name, 'gold/|/sellers', '') AS table_name",
            *("row_count", "distinct_rows", "live_files", "superseded_files"),
        )
        return materialize(stats_df)

    batches_df = _read_extract_batches(spark, data_dir)
    return run_cycle(1, batches_df.filter(_EARLY_BATCHES_FILTER)).union(
        run_cycle(2, batches_df)
    )


def _count_table_rows(warehouse: Warehouse, name: str) -> DataFrame:
    return count_total_and_distinct_rows(warehouse.table(name).read()).select(
        F.lit(name).alias("table_name"), "*"
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "report_files"))


def _read_extract_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_batches")
