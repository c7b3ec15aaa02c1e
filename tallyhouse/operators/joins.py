"""Skew-aware joins that keep or drop left-side rows and never duplicate them.

Join keys are compared with null-safe equality. Either side may be heavily skewed:

* The right side is deduplicated to one row per key before it is shuffled.
* Hot keys on the left side are salted. ``hot_in`` is the DataFrame to scan for hot keys: the left
  side itself if it is a plain scan, or otherwise the stored data it is derived from.
* Moderate skew is left to adaptive query execution. Spark splits skewed partitions only if both
  sides come directly from a shuffle, which a null-safe join ensures because it hashes derived keys.

Spark chooses the join strategy unless the caller adds a hint to the right side.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.partitioning import is_small_scan, get_shuffle_partitions

# Each hash is eight bytes, so at most 32 MB of keys are broadcast.
MAX_BROADCAST_HASHES = 4_000_000
# Maximum number of literals in a pushed-down IN filter, which lets Parquet skip whole files.
_MAX_PUSHDOWN_VALUES = 200
# Keys with fewer rows than this are too small to overload a task.
MIN_HOT_ROWS = 1_000
_MAX_HOT_KEYS = 500


def lookup(
    rows: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Left join ``values``, which must have one row per key. Unmatched rows get nulls."""
    return _skew_aware_join(rows, values, keys, "left", hot_in)


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return _skew_aware_join(
        rows, other.select(*map(quoted, keys)).distinct(), keys, "left_semi", hot_in
    )


def missing_from(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return _skew_aware_join(
        rows, other.select(*map(quoted, keys)).distinct(), keys, "left_anti", hot_in
    )


def prefilter_by_keys(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cheaply drop rows of a large table that cannot match ``incoming_df``, ahead of a join.

    If ``incoming_df`` has few distinct values in the first key column, they are pushed down as a
    scan filter. Otherwise, if its distinct key count is within the broadcast limit, the key hashes
    are broadcast to filter the table without a shuffle. Failing both, it is returned unfiltered.
    """
    return split_by_prefilter(stored_df, incoming_df, keys)[0]


def split_by_prefilter(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows :func:`prefilter_by_keys` keeps and the rest, which cannot match."""
    if is_small_scan(stored_df):
        return stored_df, stored_df.limit(0)
    first_key = F.col(quoted(keys[0]))
    first_key_df = incoming_df.select(
        first_key.try_cast(stored_df.schema[keys[0]].dataType)
    )
    values = [
        value for (value,) in first_key_df.distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        in_values = first_key.isin([value for value in values if value is not None])
        may_match = in_values | first_key.isNull() if None in values else in_values
        return stored_df.filter(may_match), stored_df.filter(
            ~F.coalesce(may_match, F.lit(False))
        )
    key_hash = _hash_join_keys(keys, typed_as=stored_df)
    hashes_df = incoming_df.select(key_hash.alias("_hash")).distinct()
    if hashes_df.count() > MAX_BROADCAST_HASHES:
        return stored_df, stored_df.limit(0)
    join_hashes = partial(
        stored_df.join, F.broadcast(hashes_df), key_hash == F.col("_hash")
    )
    return join_hashes("left_semi"), join_hashes("left_anti")


def has_hot_key(scan_df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key in a plain scan has too many rows for a single task."""
    return not is_small_scan(scan_df) and bool(_find_hot_key_hashes(scan_df, keys))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _skew_aware_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_in: DataFrame | None,
) -> DataFrame:
    if (
        hot_in is not None
        and not is_small_scan(hot_in)
        and (hot_hashes := _find_hot_key_hashes(hot_in, keys))
    ):
        is_hot = _hash_join_keys(keys, typed_as=rows).isin(hot_hashes)
        num_salts = F.when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(
            1
        )
        # Salting by input partition ID also spreads exact duplicates and is stable on task retry.
        rows = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
        other = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop("_salt", *key_aliases.values())


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys with at least one partition's share of rows, using a top-k sketch."""
    top_keys, total_rows = (
        rows.select(_hash_join_keys(keys, typed_as=rows).alias("key"))
        .selectExpr(f"approx_top_k(key, {_MAX_HOT_KEYS})", "count(*)")
        .first()
    )
    threshold = max(
        MIN_HOT_ROWS, total_rows / get_shuffle_partitions(rows.sparkSession)
    )
    return [key for key, count in top_keys if count >= threshold]


def _hash_join_keys(keys: Sequence[str], typed_as: DataFrame) -> Column:
    """Hash the keys, cast to the types in ``typed_as`` so that both sides of a join agree."""
    fields = (typed_as.schema[key] for key in keys)
    cast_exprs = (
        f"try_cast({quoted(field.name)} AS {field.dataType.simpleString()})"
        for field in fields
    )
    return F.expr(f"xxhash64({', '.join(cast_exprs)})")
