"""Running sums and nearest neighbours over groups of any size.

A plain window sorts an entire group in one task. These operators split the sort order into blocks,
scan each block independently, and adjust the results using a scan over one summary row per block.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

_BLOCK_BITS = 20


def integer_block(value: Column | str) -> Column:
    """Bucket integers into blocks of about a million consecutive values."""
    return F.shiftright(value, _BLOCK_BITS)


def with_running_sums(
    df: DataFrame,
    sum_columns: Sequence[str],
    *,
    by: Sequence[str],
    order: str,
    block: Column,
    descending: bool = False,
) -> DataFrame:
    """Add ``<column>_before``, the sum over a group's preceding rows, and ``<column>_total``.

    Args:
        df: Input with one row per group and value of ``order``.
        sum_columns: The columns to sum.
        by: The columns to group by.
        order: The column to sort by within each group.
        block: An order-preserving bucketing of ``order``, such as the date of a timestamp.
        descending: Whether to sort in descending order.
    """
    sort_order = F.desc if descending else F.asc
    blocked_df = df.withColumn("_block", block)
    block_keys = [*by, "_block"]

    def sum_preceding(
        column: str, partition_by: Sequence[str], position: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(sort_order(position))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    block_sums_df = blocked_df.groupBy(*block_keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in sum_columns)
    )
    offsets_df = block_sums_df.select(
        *block_keys,
        *(
            sum_preceding(name, by, "_block").alias(f"_{name}_offset")
            for name in sum_columns
        ),
        *(
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in sum_columns
        ),
    )
    within_block_df = blocked_df.withColumns(
        {f"{c}_before": sum_preceding(c, block_keys, order) for c in sum_columns}
    )
    return (
        lookup(within_block_df, offsets_df, block_keys)
        .withColumns(
            {f"{c}_before": F.expr(f"{c}_before + _{c}_offset") for c in sum_columns}
        )
        .drop("_block", *(f"_{name}_offset" for name in sum_columns))
    )


def with_offsets(df: DataFrame, *, order: str, size: str) -> DataFrame:
    """Add ``offset``, the sum of ``size`` over all preceding rows by the unique ``order`` column.

    The blocks are Spark range partitions. Their boundaries are sampled, so they are materialised
    before use. Only one sum per partition is collected to the driver.
    """
    repartitioned_df = df.repartitionByRange(order)
    materialized_df = materialize(
        repartitioned_df.withColumn("_range", F.spark_partition_id())
    )
    range_sums = dict(materialized_df.groupBy("_range").sum(size).collect())
    range_starts = accumulate(
        (range_sums.get(index, 0) for index in range(max(range_sums, default=0))),
        initial=0,
    )
    range_start_expr = (
        f"array({', '.join(f'{start}L' for start in range_starts)})[_range]"
    )
    local_offset_expr = (
        f"sum({size}) OVER (PARTITION BY _range ORDER BY {order}) - {size}"
    )
    return materialized_df.selectExpr(
        *df.columns, f"{range_start_expr} + {local_offset_expr} AS offset"
    )


def with_neighbours(
    df: DataFrame, *, by: Sequence[str], position: str, value: str
) -> DataFrame:
    """Add ``below`` and ``above``: the nearest rows in the group with a non-null ``value``.

    Each is a ``(position, value)`` struct, or null if there is no such row on that side. A row with
    a value is its own neighbour. ``df`` must have one row per group and integer ``position``.
    """
    point = F.expr(
        f"if({value} IS NULL, NULL, struct({position} AS position, {value} AS value))"
    )
    blocked_df = df.withColumn("_block", integer_block(position))
    block_keys = [*by, "_block"]

    def build_window(
        partition_by: Sequence[str], order: Column, frame_end: int
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)

    block_bounds_df = blocked_df.groupBy(*block_keys).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    cross_block_df = block_bounds_df.select(
        *block_keys,
        F.max("last").over(build_window(by, F.asc("_block"), -1)).alias("_far_below"),
        F.min("first").over(build_window(by, F.desc("_block"), -1)).alias("_far_above"),
    )
    within_block_df = blocked_df.withColumns(
        {
            "below": F.max(point).over(build_window(block_keys, F.asc(position), 0)),
            "above": F.min(point).over(build_window(block_keys, F.desc(position), 0)),
        }
    )
    return (
        lookup(within_block_df, cross_block_df, block_keys)
        .withColumns(
            {side: F.coalesce(side, f"_far_{side}") for side in ("below", "above")}
        )
        .drop("_block", "_far_below", "_far_above")
    )
