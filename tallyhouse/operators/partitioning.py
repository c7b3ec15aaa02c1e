"""Helpers for scans of a few megabytes, which need no skew handling but leave most cores idle."""

from pyspark.sql import DataFrame, SparkSession

# Spark uses 4 MB file splits until every core has one, so fewer than 8 splits is under 32 MB.
_SMALL_SCAN_MAX_SPLITS = 8


def is_small_scan(scan_df: DataFrame) -> bool:
    """Return whether a plain scan has only a few file splits, and fewer splits than cores."""
    return _count_splits(scan_df) < min(_cores(scan_df), _SMALL_SCAN_MAX_SPLITS)


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Repartition a small plain scan across idle cores before expensive per-row work.

    A scan with more than a few splits, and enough to use half the cores, is returned unchanged.
    """
    num_splits = _count_splits(scan_df)
    num_cores = _cores(scan_df)
    should_repartition = (
        0 < num_splits < max(min(num_cores, _SMALL_SCAN_MAX_SPLITS), num_cores / 2)
    )
    return (
        scan_df.repartition(min(num_cores, num_splits * _SMALL_SCAN_MAX_SPLITS))
        if should_repartition
        else scan_df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _count_splits(scan_df: DataFrame) -> int:
    return scan_df.select().rdd.getNumPartitions()


def _cores(scan_df: DataFrame) -> int:
    return scan_df.sparkSession.sparkContext.defaultParallelism
