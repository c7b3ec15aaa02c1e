"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.series import SERIES_KEYS
from tallyhouse.operators.loading import read_rows_since
from tallyhouse.operators.merging import read_current_rows
from tallyhouse.operators.star import denormalize_facts
from tallyhouse.queries.trial import (
    read_mart,
    create_scratch_warehouse,
    available_now_options,
)
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming import aggregates, ingest


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming report once into an empty bronze table and return the stored rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files_df = stream_table(spark, data_dir, "report_files")
    ingest.ingest_reports(
        files_df, warehouse, available_now_options(warehouse)
    ).awaitTermination()
    return warehouse.bronze.read().drop("ingested_at")


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream extracted rows into bronze, skipping replays, and return the appended rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    start_version = warehouse.bronze.version
    # The table's files are not in time order, so read all available files in one micro-batch.
    extracted_df = stream_table(
        spark, data_dir, "extract_batches", max_bytes_per_piece=None
    )
    ingest.load_bronze(
        extracted_df, warehouse, available_now_options(warehouse)
    ).awaitTermination()
    return read_rows_since(warehouse.bronze, start_version).withColumnRenamed(
        "ingested_at", "extracted_at"
    )


def stream_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows into silver and the star schema and return the denormalized facts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    bronze_df = stream_table(spark, data_dir, "bronze_sellers")
    ingest.start_star_stream(
        bronze_df, warehouse, available_now_options(warehouse)
    ).awaitTermination()
    return denormalize_facts(warehouse.star())


def stream_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running unit totals per platform and report quarter."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    totals_table = warehouse.table("gold/quarter_totals")
    silver_df = stream_table(spark, data_dir, "silver_sellers")
    aggregates.track_quarter_totals(
        silver_df, totals_table, available_now_options(warehouse)
    ).awaitTermination()
    return totals_table.read()


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest life-to-date sales for each title and platform."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    latest_table = warehouse.table("gold/latest_figures")
    silver_df = stream_table(spark, data_dir, "silver_sellers")
    aggregates.track_latest_figures(
        silver_df, latest_table, available_now_options(warehouse)
    ).awaitTermination()
    return read_current_rows(latest_table, SERIES_KEYS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running failure counts for the fact table's constraints."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    report_table = warehouse.check_audit
    violations_table = warehouse.table("audit/offending_values")
    mart = read_mart(spark, data_dir)
    facts_df = stream_table(spark, data_dir, "mart_sales")
    options = available_now_options(warehouse)
    aggregates.monitor_facts(
        facts_df, mart, report_table, violations_table, options
    ).awaitTermination()
    return report_table.read().select("column_name", "check_name", "failures")
