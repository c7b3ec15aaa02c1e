"""Append-only loading of raw tables.

A row is identified by its load key: the raw values of its first column, the report file name and
the report date. A load inserts every row whose key was not stored before the load started. Loads
are therefore idempotent, but duplicates within a single batch are all inserted.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    semi_join,
    missing_from,
    prefilter_by_keys,
    quoted,
)
from tallyhouse.operators.ordered import with_running_sums
from tallyhouse.storage.table import LOAD_NO, Table

logger = logging.getLogger(__name__)

REPORT_KEY = ("source", "as_of")


def get_load_key(columns: Sequence[str]) -> list[str]:
    """Return the load key columns for a raw table with the given columns."""
    if missing_columns := [name for name in REPORT_KEY if name not in columns]:
        raise ValueError(
            f"the header of a raw table must contain {' and '.join(missing_columns)}"
        )
    return list(dict.fromkeys([columns[0], *REPORT_KEY]))


def read_rows_since(table: Table, version: int | None) -> DataFrame:
    """Read the rows added after ``version``, or all rows if the table has since been replaced.

    Filtering on the load number lets Parquet skip the files from earlier loads.
    """
    if not table.has_grown_from(version):
        return table.read()
    return table.numbered().filter(F.col(LOAD_NO) > version).drop(LOAD_NO)


def filter_new_rows(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming rows whose load key is not already stored."""
    keys = get_load_key(incoming_df.columns)
    return missing_from(
        incoming_df,
        prefilter_by_keys(stored_df, incoming_df, REPORT_KEY),
        keys,
        hot_in=incoming_df,
    )


def get_first_arrivals(batches: DataFrame) -> DataFrame:
    """Return each load key with the ``extracted_at`` of the earliest batch that contains it."""
    keys = map(quoted, get_load_key(_get_data_columns(batches)))
    return batches.groupBy(*keys).agg(F.expr("min(extracted_at) AS extracted_at"))


def select_arrival_rows(batches: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    """Select rows matching the given keys and batches, with the batch time as ``ingested_at``."""
    matched_df = semi_join(batches, arrivals_df, arrivals_df.columns, hot_in=batches)
    return matched_df.withColumnRenamed("extracted_at", "ingested_at")


def prepare_new_rows(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows :func:`append_new_rows` would write, as strings plus ``ingested_at``."""
    get_load_key(df.columns)
    ingested_at_expr = "convert_timezone('UTC', localtimestamp()) AS ingested_at"
    timestamped_df = df.selectExpr(*_build_string_casts(df.columns), ingested_at_expr)
    return (
        filter_new_rows(timestamped_df, table.read())
        if table.exists
        else timestamped_df
    )


def append_new_rows(table: Table, df: DataFrame) -> int:
    """Append the new rows of any raw schema as one batch and return the number inserted.

    The table is created by the first non-empty load.
    """
    new_df = prepare_new_rows(table, df)
    inserted_count = table.append(new_df) if table.exists or not df.isEmpty() else 0
    logger.info("inserted %d rows into %s", inserted_count, table.path)
    return inserted_count


def append_batches(table: Table, batches: DataFrame) -> DataFrame:
    """Load multiple batches, with the same result as loading them sequentially, oldest first.

    Rows with the same ``extracted_at`` form a batch and use it as their ingestion time. Only the
    first batch that contains a key can insert it, so a backlog of any size needs one pass over the
    stored keys and one commit.

    Returns:
        ``(extracted_at, offered_rows, inserted_rows)`` for each batch.
    """
    incoming_df = batches.selectExpr(
        *_build_string_casts(_get_data_columns(batches)), "extracted_at"
    )
    arrivals_df = get_first_arrivals(incoming_df)
    if table.exists:
        stored_df = prefilter_by_keys(table.read(), incoming_df, REPORT_KEY)
        arrivals_df = missing_from(
            arrivals_df, stored_df, get_load_key(incoming_df.columns)
        )
    inserted_df = select_arrival_rows(incoming_df, arrivals_df)
    if table.exists or not incoming_df.isEmpty():
        staged = table.stage(inserted_df)
        logger.info("inserted %d rows into %s", table.append(staged), table.path)
        inserted_df = staged.read()
    return (
        incoming_df.selectExpr("extracted_at", "false AS is_inserted")
        .union(inserted_df.selectExpr("ingested_at", "true"))
        .groupBy("extracted_at")
        .agg(
            F.expr("count_if(NOT is_inserted) AS offered_rows"),
            F.expr("count_if(is_inserted) AS inserted_rows"),
        )
    )


def with_table_sizes(loads_df: DataFrame) -> DataFrame:
    """Add ``stored_rows``, the table's row count after each batch, to a complete load history."""
    cumulative_df = with_running_sums(
        loads_df,
        ["inserted_rows"],
        by=["table_name"],
        order="extracted_at",
        block=F.to_date("extracted_at"),
    )
    return cumulative_df.selectExpr(
        *loads_df.columns, "inserted_rows_before + inserted_rows AS stored_rows"
    )


def _get_data_columns(batches: DataFrame) -> list[str]:
    return [name for name in batches.columns if name != "extracted_at"]


def _build_string_casts(columns: Sequence[str]) -> list[str]:
    return [f"CAST({name} AS STRING) AS {name}" for name in map(quoted, columns)]
