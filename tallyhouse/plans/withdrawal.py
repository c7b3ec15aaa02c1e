"""Roll back a faulty batch from every layer, as if it had never been delivered."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import semi_join, missing_from, prefilter_by_keys
from tallyhouse.operators.loading import (
    REPORT_KEY,
    get_first_arrivals,
    get_load_key,
    select_arrival_rows,
)
from tallyhouse.operators.merging import apply_revision, get_revised_sources
from tallyhouse.plans.incremental import refresh_silver, refresh_star, filter_by_reports
from tallyhouse.storage.scratch import materialize, write_scratch
from tallyhouse.storage.table import LOAD_NO, Table
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_WITHDRAWN_PREFIX = "withdrawn "


def withdraw(
    warehouse: Warehouse, extracted_at: datetime, batches_df: DataFrame
) -> DataFrame:
    """Withdraw a batch from bronze, refresh the downstream layers, and return the changed facts.

    Only the reports that the batch contributed to are recomputed. The operation is idempotent:
    rerunning completes an interrupted withdrawal and is a no-op after a finished one.

    Args:
        warehouse: The warehouse into which the batch was loaded.
        extracted_at: The UTC timestamp that identifies the batch.
        batches_df: The extracted rows loaded so far. Later batches may backfill the deleted keys.

    Returns:
        Each distinct fact in those reports whose row count changed, with ``rows_before`` and
        ``rows_after``.
    """
    fact_table = warehouse.fct_sales
    before_df = fact_table.read()
    roll_back_batch(warehouse.bronze, extracted_at, batches_df)
    revised_sources = get_revised_sources(
        warehouse.bronze, fact_table.progress.get("bronze", 0)
    )
    if revised_sources is None:
        return diff_row_counts(before_df.limit(0), before_df.limit(0))
    refresh_silver(warehouse)
    refresh_star(warehouse)
    reports_df = materialize(revised_sources)
    after_df = warehouse.fct_sales.read()
    return diff_row_counts(
        filter_by_reports(before_df, reports_df),
        filter_by_reports(after_df, reports_df),
    )


def roll_back_batch(
    table: Table, extracted_at: datetime, batches_df: DataFrame
) -> None:
    """Atomically delete a batch from a raw table and insert the rows skipped as its duplicates.

    Each of the batch's load keys is backfilled from the earliest later batch that contains it and
    has not been withdrawn. Adopted rows belong to no batch and are kept regardless of load time.
    """
    marker = {f"{_WITHDRAWN_PREFIX}{extracted_at.isoformat()}": 1}
    keys = sorted(get_load_key(table.schema.names), key=lambda name: name != "source")
    in_batch = F.isnotnull(LOAD_NO) & F.col("ingested_at").eqNullSafe(
        _timestamp_literal(extracted_at.isoformat())
    )
    batch_keys = write_scratch(
        table.numbered().filter(in_batch).select(*keys, "ingested_at").distinct()
    )
    if not batch_keys.row_count:
        if not marker.keys() <= table.progress.keys():
            table.append(progress=marker)
        return

    marker_names = (
        name
        for name in {**table.progress, **marker}
        if name.startswith(_WITHDRAWN_PREFIX)
    )
    withdrawn_times = [
        _timestamp_literal(name.removeprefix(_WITHDRAWN_PREFIX))
        for name in marker_names
    ]
    batch_time = F.col("extracted_at")
    later_df = batches_df.filter(
        (batch_time > _timestamp_literal(extracted_at.isoformat()))
        & ~batch_time.isin(withdrawn_times)
    )
    # A correction may have stored other rows under a key, in which case it must not be backfilled.
    retained_df = prefilter_by_keys(
        table.numbered().filter(~in_batch), batch_keys.read(), REPORT_KEY
    )
    backfill_df = missing_from(
        semi_join(get_first_arrivals(later_df), batch_keys.read(), keys),
        retained_df,
        keys,
    )
    staged = table.stage(select_arrival_rows(later_df, backfill_df))
    apply_revision(table, batch_keys.read(), staged, marker)
    logger.info(
        "withdrew %d load keys and admitted %d rows",
        batch_keys.row_count,
        staged.row_count,
    )


def diff_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose count changed, with ``rows_before`` and ``rows_after``."""
    return (
        before_df.withColumn("is_after", F.lit(False))
        .union(after_df.withColumn("is_after", F.lit(True)))
        .groupBy(before_df.columns)
        .agg(
            F.expr("count_if(NOT is_after) AS rows_before"),
            F.expr("count_if(is_after) AS rows_after"),
        )
        .filter("rows_before != rows_after")
    )


def _timestamp_literal(iso_timestamp: str) -> Column:
    return F.lit(iso_timestamp).cast("timestamp_ntz")
