"""Streaming ingestion into the warehouse layers.

Reports can arrive years late and be redelivered at any time, so these queries use no watermark.
Deduplication relies only on the stored tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.extraction.reports import DEFAULT_OPTIONS, ExtractOptions, extract_files
from tallyhouse.operators.joins import lookup, prefilter_by_keys
from tallyhouse.operators.loading import (
    REPORT_KEY,
    get_first_arrivals,
    get_load_key,
    prepare_new_rows,
    select_arrival_rows,
)
from tallyhouse.operators.merging import upsert
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.operators.silver import clean_rows
from tallyhouse.plans.incremental import refresh_star
from tallyhouse.session import run_concurrently
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import BRONZE, LAYER_TABLES, Warehouse
from tallyhouse.streaming.runner import MicroBatch, StreamOptions, start_stream

_EPOCH_MICROS_SQL = (
    "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})"
)


def ingest_reports(
    files: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    extract_options: ExtractOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Extract incoming report files into bronze and record each in the report audit table."""
    extract_options = replace(extract_options, allow_empty=True, allow_repeats=True)

    def write_batch(batch: MicroBatch) -> None:
        extraction = extract_files(repartition_if_small(batch.rows), extract_options)
        bronze = warehouse.bronze
        run_concurrently(
            warehouse.spark,
            lambda: upsert(warehouse.report_audit, extraction.audit, ["source"]),
            lambda: batch.append_once(
                bronze, prepare_new_rows(bronze, extraction.rows)
            ),
        )
        for table in (bronze, warehouse.report_audit):
            batch.tidy(table, cluster_by=["source"])

    return start_stream(files, write_batch, options)


def load_bronze(
    rows: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Stream extracted rows into bronze with the same semantics as ``loading.append_batches``.

    Rows must arrive in ascending ``extracted_at`` order. A micro-batch may span several extraction
    batches or end partway through one. The timestamp of the last extraction batch that inserted a
    row is therefore committed with bronze's progress, where it survives file rewrites. Keys first
    stored at that timestamp keep accepting rows from the rest of that batch.
    """

    def write_batch(batch: MicroBatch) -> None:
        bronze = warehouse.bronze
        open_batch_key = f"{batch.stream} open batch"
        if batch.is_in(bronze):
            return
        batch_df = batch.rows.persist()
        try:
            arrivals_df = get_first_arrivals(batch_df)
            if bronze.exists:
                arrivals_df = _filter_new_or_open_keys(
                    arrivals_df, batch_df, bronze, bronze.progress.get(open_batch_key)
                )
            new_rows_df = select_arrival_rows(
                batch_df, arrivals_df
            ).sortWithinPartitions("source")
            last_batch_micros = F.expr(
                _EPOCH_MICROS_SQL.format("max(ingested_at)")
            ).alias("last")
            staged = bronze.stage(new_rows_df, last_batch_micros)
        finally:
            batch_df.unpersist()
        open_batch_progress = (
            {open_batch_key: staged.metrics["last"]} if staged.row_count else {}
        )
        bronze.append(staged, progress=batch.mark | open_batch_progress)
        batch.tidy(bronze, cluster_by=["source"])

    return start_stream(rows, write_batch, options)


def start_star_stream(
    bronze_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Incrementally update silver, both dimensions and the fact table from a bronze stream."""

    def write_batch(batch: MicroBatch) -> None:
        batch.append_once(
            warehouse.silver, clean_rows(repartition_if_small(batch.rows))
        )
        refresh_star(warehouse)
        for name in LAYER_TABLES:
            if name != BRONZE:
                batch.tidy(warehouse.table(name))

    return start_stream(bronze_df, write_batch, options)


def _filter_new_or_open_keys(
    arrivals_df: DataFrame,
    rows: DataFrame,
    bronze: Table,
    open_batch_micros: int | None,
) -> DataFrame:
    """Keep keys that are new or were first stored by the extraction batch still in progress."""
    keys = get_load_key(rows.columns)
    existing_keys_df = (
        prefilter_by_keys(bronze.read(), rows, REPORT_KEY)
        .groupBy(*keys)
        .agg(F.expr("min(ingested_at) AS stored_at"), F.expr("true AS is_stored"))
    )
    is_open_batch = F.expr(_EPOCH_MICROS_SQL.format("extracted_at")) == F.lit(
        open_batch_micros
    )
    return (
        lookup(arrivals_df, existing_keys_df, keys)
        .filter(
            F.isnull("is_stored") | (is_open_batch & F.expr("stored_at = extracted_at"))
        )
        .drop("stored_at", "is_stored")
    )
