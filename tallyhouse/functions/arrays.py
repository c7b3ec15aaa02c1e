"""Order-dependent operations on array columns, linear in the array length.

A page's lines are already ordered within a single row, so merging continuation lines and
forward-filling headers require neither a shuffle nor a sort.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def split_runs(items: Column, is_run_start: Callable[[Column], Column]) -> Column:
    """Split an array into runs that begin at the first element and each ``is_run_start`` match."""

    def build_runs(array: Column) -> Column:
        size = F.array_size(array)
        start_indexes = F.filter(
            F.sequence(F.lit(0), size),
            lambda index: (index < size)
            & ((index == 0) | is_run_start(F.get(array, index))),
        )

        def slice_run(start: Column, next_start: Column) -> Column:
            indexes = F.sequence(start, F.coalesce(next_start, size) - 1)
            return F.transform(indexes, lambda index: F.get(array, index))

        return let(
            start_indexes, lambda starts: F.zip_with(starts, tail(starts), slice_run)
        )

    return let(items, build_runs)


def carry_forward(values: Column) -> Column:
    """Forward-fill nulls with the last non-null value. Leading nulls are preserved."""
    runs = split_runs(values, F.isnotnull)
    return F.flatten(
        F.transform(runs, lambda run: F.array_repeat(F.get(run, 0), F.size(run)))
    )


def tail(items: Column) -> Column:
    """Return all elements except the first."""
    return F.filter(items, lambda _, index: index > 0)
