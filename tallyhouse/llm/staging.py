"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.parquet import Written, write_folder
from tallyhouse.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_scratch,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Limits broadcasts to 50 MB, assuming under 200 bytes per row, or 50 bytes per key-only row.
_MOST_BROADCAST_ROWS = 250_000
_KEYS_PER_ROW = 4

_conf_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> Written:
    """Write rows to scratch storage, collect ``metrics``, and clean up the query's shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return write_scratch(rows, *metrics)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete a query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection, and a multi-step job would need disk
    space for all of them at once. The last thread to exit restores the session's original setting.
    """
    with _conf_lock:
        _original_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _original_settings.pop(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage and read them back, so they are computed only once."""
    return materialize_with_metrics(rows).read()


def materialize_and_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a job and delete its intermediate tables."""
    output_path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(), releasing_shuffles(spark):
        return write_folder(job(), output_path).read()


def broadcast_if_small(table: Written) -> DataFrame:
    """Read a table with a broadcast hint if its row count allows, or a sort-merge hint otherwise.

    Assumes narrow rows of a few numbers and digests. If rows contain arrays, their total length
    must have been recorded in the ``items`` metric.
    """
    return table.read().hint("broadcast" if _is_broadcastable(table) else "merge")


def join_lookup(
    rows: DataFrame,
    values: Written,
    keys: Sequence[str],
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table whose join keys are unique and non-null.

    ``values`` must meet the requirements of :func:`broadcast_if_small`. If it is too large to
    broadcast, this falls back to a shuffle join that salts the hot keys found in ``hot_in``.
    """
    if _is_broadcastable(values):
        return rows.join(broadcast_if_small(values), list(keys), "left")
    return lookup(rows, broadcast_if_small(values), keys, hot_in=hot_in)


def join_with_prefilter(scan: DataFrame, values: Written, key: str) -> DataFrame:
    """Join a plain table scan to ``values`` on a 64-bit ``key``, keeping only matching rows.

    As long as the keys alone are small enough to broadcast, unmatched rows are never shuffled.
    """
    if (
        not _is_broadcastable(values)
        and values.row_count <= _KEYS_PER_ROW * _MOST_BROADCAST_ROWS
    ):
        scan = materialize(
            scan.join(F.broadcast(values.read().select(key)), key, "left_semi")
        )
    value_cols = values.read().drop(key).columns
    return join_lookup(scan, values, [key], hot_in=scan).dropna(
        "all", subset=value_cols
    )


def _is_broadcastable(table: Written) -> bool:
    return max(table.row_count, table.metrics.get("items") or 0) <= _MOST_BROADCAST_ROWS
