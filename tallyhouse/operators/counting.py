"""Exact distinct row counts without shuffling the full table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import MAX_BROADCAST_HASHES, quoted
from tallyhouse.storage.scratch import write_scratch


def count_total_and_distinct_rows(df: DataFrame) -> DataFrame:
    """Return one row with the ``row_count`` and ``distinct_rows`` of a scan; nulls compare equal.

    A row with a unique hash cannot be a duplicate, so it is counted map-side. Only rows with a
    repeated hash are shuffled and compared in full. If there are too many repeated hashes to
    broadcast, all rows are shuffled instead.
    """
    columns = [quoted(name) for name in df.columns]
    row_hash = F.xxhash64(*columns)
    hash_counts = df.groupBy(row_hash.alias("_hash")).count()
    duplicate_hashes = write_scratch(hash_counts.filter("count > 1").select("_hash"))
    group_key = F.struct(*columns)
    if duplicate_hashes.row_count <= MAX_BROADCAST_HASHES:
        df = df.join(
            F.broadcast(duplicate_hashes.read()), row_hash == F.col("_hash"), "left"
        )
        group_key = F.when(F.isnotnull("_hash"), group_key)
    return (
        df.groupBy(group_key.alias("row"))
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(if(row IS NULL, count, 1)), 0) AS distinct_rows",
        )
    )
