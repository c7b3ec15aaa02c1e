"""Build verified duplicate clusters from candidate buckets, without materializing pairs.

Exact duplicates are collapsed first. Hot buckets are pruned by :mod:`tallyhouse.llm.crowds`,
small buckets are compared exactly by :mod:`tallyhouse.llm.tiles`, and the links from both are
merged into connected components.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.crowds import prune_hot_buckets
from tallyhouse.llm.documents import text_digest
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.staging import (
    broadcast_if_small,
    join_lookup,
    materialize_with_metrics,
    materialize,
)
from tallyhouse.llm.tiles import find_verified_links
from tallyhouse.operators.components import connected_components
from tallyhouse.storage.parquet import Written

# Buckets with more texts than this are treated as hot. The value does not affect the links found.
_CROWD = 64


@dataclass(frozen=True)
class DuplicateClusters:
    """The ``(place, digest)`` of all ``items``, and a lookup ``table`` of the linked digests."""

    items: DataFrame
    table: Written

    def added_to(self, df: DataFrame) -> DataFrame:
        """Left join ``first`` and ``links`` on ``digest``; both are null for unlinked texts.

        ``first`` is the minimum ``place`` in the text's connected component, and ``links`` is the
        number of other items similar to the text.
        """
        return join_lookup(df, self.table, ["digest"], hot_in=self.items)

    @property
    def later_items(self) -> DataFrame:
        """The ``(place, first)`` of every item except the first in each cluster."""
        return (
            self.added_to(self.items).filter("place != first").select("place", "first")
        )


def cluster_duplicates(
    items: DataFrame,
    sketch: Column,
    assign_buckets: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DuplicateClusters:
    """Cluster similar items. Exact duplicates are collapsed before any comparison.

    Args:
        items: ``(place, text)`` rows. Every text must have at least one word, and rows with the
            same ``place`` must have the same text.
        sketch: Expression that computes the sketch of ``text`` used for bucketing.
        assign_buckets: Maps the distinct texts ``(id, name, sketch)`` to
            ``(bucket, leader, members, id)`` for buckets with multiple ``members``, where
            ``leader`` is the minimum ``name``.
        similarity: Shingling and similarity threshold settings.
    """
    sketches = materialize(
        items.select(
            "place", text_digest("text").alias("digest"), sketch.alias("sketch")
        )
    )
    deduplicated = sketches.groupBy("digest").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    with_ids = deduplicated.withColumn("id", F.monotonically_increasing_id())
    # Unlike ids, names are deterministic across runs. A hash collision only merges two homes.
    texts = materialize(with_ids).withColumn("name", F.xxhash64("digest"))

    near_duplicates = _find_near_duplicates(
        items, texts, assign_buckets(texts), similarity
    )
    clusters = join_lookup(texts, near_duplicates, ["id"]).selectExpr(
        "digest",
        "coalesce(first, place) AS first",
        "copies - 1 + coalesce(links, 0) AS links",
    )
    return DuplicateClusters(
        sketches.select("place", "digest"),
        materialize_with_metrics(clusters.filter("links > 0")),
    )


def _find_near_duplicates(
    items: DataFrame,
    texts: DataFrame,
    bucket_entries: DataFrame,
    similarity: SimilarityConfig,
) -> Written:
    """Return ``(id, first, links)`` for each text that is similar to a different text."""
    candidates = _find_candidates(items, texts, bucket_entries, similarity)
    if candidates.metrics["crowded_shingles"]:
        members, resolved_links = prune_hot_buckets(
            candidates, similarity.threshold, _CROWD
        )
        verified_links = materialize(
            find_verified_links(members, similarity.threshold).union(resolved_links)
        )
    else:
        verified_links = materialize(
            find_verified_links(candidates.read(), similarity.threshold)
        )

    edges = verified_links.filter("id != root").selectExpr("root AS a", "id AS b")
    components = materialize_with_metrics(
        connected_components(edges).toDF("id", "component")
    )
    positions = (
        candidates.read()
        .select("id", "place")
        .join(broadcast_if_small(components), "id")
    )
    first_positions = materialize_with_metrics(
        positions.groupBy("component").agg(F.min("place").alias("first"))
    )
    link_counts = verified_links.groupBy("id").agg(F.sum("links").alias("links"))
    with_component = join_lookup(link_counts, components, ["id"])
    near_duplicates = join_lookup(
        with_component, first_positions, ["component"], hot_in=components.read()
    )
    return materialize_with_metrics(near_duplicates.select("id", "first", "links"))


def _find_candidates(
    items: DataFrame,
    texts: DataFrame,
    bucket_entries: DataFrame,
    similarity: SimilarityConfig,
) -> Written:
    """Return a member row, with small buckets and ``is_crowded``, for each text sharing a bucket.

    ``is_crowded`` marks texts in a hot bucket. It is propagated to their small-bucket neighbours,
    as each of those would otherwise pull the text into a tile.
    """
    is_small_bucket = F.col("members") <= _CROWD
    neighbour_window = Window.partitionBy(
        F.when(is_small_bucket, F.col("bucket")).otherwise(F.col("id"))
    )
    bucketed = (
        materialize(bucket_entries)
        .withColumn(
            "is_crowded", F.max(~is_small_bucket).over(Window.partitionBy("id"))
        )
        .withColumn("is_crowded", F.max("is_crowded").over(neighbour_window))
        .groupBy("id")
        .agg(
            F.max("is_crowded").alias("is_crowded"),
            F.collect_list(F.when(is_small_bucket, F.struct("leader", "bucket"))).alias(
                "buckets"
            ),
        )
        .join(texts.select("id", "name", "place", "copies").hint("merge"), "id")
    )
    members = (
        items.join(bucketed.hint("merge"), "place")
        .dropDuplicates(["id"])
        .withColumn("shingles", similarity.shingle_sets(F.col("text")))
        .selectExpr("* EXCEPT (text)", "size(shingles) AS size", "0L AS settled")
        .withColumn("core", F.lit(None).cast("long"))
    )
    return materialize_with_metrics(
        members, F.expr("sum(if(is_crowded, size, 0)) AS crowded_shingles")
    )
