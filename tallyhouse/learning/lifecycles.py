"""Cluster titles by their quarterly sales distribution in their first listed year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.series import (
    SERIES_PARTITION,
    SERIES_KEYS,
    aggregate_by_quarter,
)
from tallyhouse.storage.scratch import write_scratch

SHARE_COLUMNS = ("share_1", "share_2", "share_3", "share_4")


def compute_first_year_shares(silver: DataFrame) -> DataFrame:
    """Compute each quarter's share of first-year units for series with sales in all four."""
    shares = (
        F.expr(f"max(if(age = {age}, units, NULL)) / sum(double(units)) AS {name}")
        for age, name in enumerate(SHARE_COLUMNS)
    )
    return (
        aggregate_by_quarter(silver)
        .selectExpr("*", f"quarter - min(quarter) OVER ({SERIES_PARTITION}) AS age")
        .filter(f"age < {len(SHARE_COLUMNS)} AND units > 0")
        .groupBy(*SERIES_KEYS)
        .agg(*shares)
        .dropna()
    )


def cluster_lifecycles(
    silver: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_no`` to :func:`compute_first_year_shares`; 1 is most front-loaded."""
    scratch = write_scratch(compute_first_year_shares(silver))
    if not scratch.row_count:
        return scratch.read().withColumn("cluster_no", F.lit(1))
    points = scratch.read().withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    # The default block solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
        points
    )

    first_quarter_shares = [centroid[0] for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(first_quarter_shares)),
        key=first_quarter_shares.__getitem__,
        reverse=True,
    )
    cluster_ranks = F.lit(
        [
            ranked_clusters.index(cluster) + 1
            for cluster in range(len(first_quarter_shares))
        ]
    )
    cluster_no = F.get(cluster_ranks, F.col("prediction")).alias("cluster_no")
    return model.transform(points).select(*SERIES_KEYS, *SHARE_COLUMNS, cluster_no)
