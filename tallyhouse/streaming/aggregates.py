"""Streaming queries that maintain aggregate tables.

Spark's state store holds the aggregates and emits the full value of each updated one, so
micro-batch writes are idempotent. State never expires, because reports can arrive arbitrarily late.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.series import SERIES_KEYS, filter_series_rows
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.merging import read_current_rows, append_changes, upsert
from tallyhouse.quality.constraints import (
    FACT_CONSTRAINTS,
    Constraint,
    Relationship,
    Tables,
    collect_value_stats,
    find_failing_values,
    aggregate_value_stats,
    sum_failures,
    union_all,
)
from tallyhouse.storage.scratch import write_scratch
from tallyhouse.storage.table import Table
from tallyhouse.streaming.runner import MicroBatch, StreamOptions, start_stream

VIOLATION_KEY = ("value", "check_id")


def track_quarter_totals(
    silver: DataFrame, totals: Table, options: StreamOptions
) -> StreamingQuery:
    """Maintain row counts and unit sales totals per platform and report quarter."""
    measures = ("global_sales", "japan_sales", "outside_japan_sales")
    totals_df = silver.groupBy(
        "platform_name", F.expr("trunc(snapshot_date, 'quarter') AS quarter_start")
    ).agg(
        F.expr("count(*) AS row_count"),
        *(F.expr(f"sum({name}) AS {name}") for name in measures),
    )

    def write_batch(batch: MicroBatch) -> None:
        upsert(totals, batch.rows, ["platform_name", "quarter_start"])
        batch.tidy(totals)

    return start_stream(totals_df, write_batch, options, "update")


def track_latest_figures(
    silver: DataFrame, latest: Table, options: StreamOptions
) -> StreamingQuery:
    """Maintain the latest life-to-date sales per title and platform.

    Late-arriving reports never overwrite a newer value. ``latest`` is a changelog; read it with
    ``merging.read_current_rows(latest, SERIES_KEYS)``.
    """
    latest_df = (
        filter_series_rows(silver)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("max(struct(snapshot_date, source, ltd_global_sales)) AS newest"),
            F.expr("count(*) AS rows_seen"),
        )
        .select(*SERIES_KEYS, "newest.*", "rows_seen")
    )

    def write_batch(batch: MicroBatch) -> None:
        append_changes(latest, batch.rows, SERIES_KEYS)
        batch.tidy(latest, cluster_by=SERIES_KEYS)

    return start_stream(latest_df, write_batch, options, "update")


def monitor_facts(
    facts: DataFrame,
    dimensions: Tables,
    report: Table,
    offenders: Table,
    options: StreamOptions,
    constraints: Sequence[Constraint] = FACT_CONSTRAINTS,
) -> StreamingQuery:
    """Validate streaming facts against static dimensions.

    ``report`` holds the cumulative failure count per constraint. ``offenders`` is a changelog of
    the violating values; read it with ``merging.read_current_rows(offenders, VIOLATION_KEY)``.
    Each micro-batch looks up only its own values in the dimensions and the changelog, then applies
    the delta to the totals.
    """

    def get_parent_stats(updates_df: DataFrame, constraint: Relationship) -> DataFrame:
        keys_df = updates_df.filter(f"check_id = {constraint.check_id}")[
            ["value"]
        ].toDF(constraint.parent_column)
        parent_df = prefilter_by_keys(
            dimensions[constraint.parent_table], keys_df, [constraint.parent_column]
        )
        return collect_value_stats(constraint.parent_table, parent_df, [constraint])

    def write_batch(batch: MicroBatch) -> None:
        updates_df = replace(write_scratch(batch.rows), spark=report.spark).read()
        parent_stats = (
            get_parent_stats(updates_df, c)
            for c in constraints
            if isinstance(c, Relationship)
        )
        violations_df = write_scratch(
            find_failing_values(union_all([updates_df, *parent_stats]), constraints)
        ).read()
        # Commit the totals first, because the delta depends on the changelog's previous state.
        if not batch.is_in(report):
            count_dfs = [violations_df]
            if offenders.exists:
                is_same_stream = batch.stream in report.progress
                totals_df = (
                    report.read()
                    if is_same_stream
                    else read_current_rows(offenders, VIOLATION_KEY)
                )
                previous_df = read_current_rows(
                    offenders, VIOLATION_KEY, of=violations_df
                )
                count_dfs += [
                    totals_df,
                    previous_df.withColumn("failures", -F.col("failures")),
                ]
            combined_df = union_all(df["check_id", "failures"] for df in count_dfs)
            report.replace(sum_failures(combined_df, constraints), progress=batch.mark)
        append_changes(offenders, violations_df, VIOLATION_KEY)
        batch.tidy(offenders, cluster_by=VIOLATION_KEY)

    value_stats_df = aggregate_value_stats(
        collect_value_stats("fct_sales", facts, constraints)
    )
    return start_stream(value_stats_df, write_batch, options, "update")
