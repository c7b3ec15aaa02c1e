"""Exact prefix filtering for texts in hot buckets, such as pages generated from one template.

All-pairs comparison is quadratic in the bucket size. Instead, each text's shingles are sorted by
ascending frequency: if two texts are similar, their first shared shingle must be followed by enough
others to reach the threshold (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Those prefix shingles become the new bucket keys, and no link is lost.

A shingle is *common* if its document frequency exceeds a cutoff. A text's common shingles and its
size form its *profile*. There are then two kinds of link:

* The common shingles alone reach the threshold. This depends only on the two profiles, and a
  template produces few of them, so it is evaluated once per pair of profiles.
* A rare shingle is also needed. The two texts then share the small bucket of a rare shingle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import build_list_array
from tallyhouse.llm.staging import (
    join_with_prefilter,
    join_lookup,
    materialize_with_metrics,
    materialize,
)
from tallyhouse.llm.tiles import find_cores, find_verified_links
from tallyhouse.storage.parquet import Written

# Tolerance on the bounds, so that floating-point rounding never drops a candidate.
_EPSILON = 1e-6
_COMMON_SHINGLES_EXPR = "slice(shingles, int(size - settled) + 1, int(settled))"
_PROFILE_HASH_EXPR = f"array(xxhash64(size, {_COMMON_SHINGLES_EXPR}), xxhash64({_COMMON_SHINGLES_EXPR}, size))"
_BLOCK_SHINGLES = 2**18


def prune_hot_buckets(
    table: Written, threshold: float, frequency_cutoff: int
) -> tuple[DataFrame, DataFrame]:
    """Resolve the links that need only common shingles, leaving small buckets for the rest.

    Args:
        table: Members as described in :mod:`tallyhouse.llm.tiles`, plus a ``name`` column. Hot
            buckets are replaced by the ``is_crowded`` flag, and the ``crowded_shingles`` metric
            is the total size of the flagged members.
        threshold: Minimum similarity for a link.
        frequency_cutoff: A shingle is common if it occurs in more than this many flagged texts.

    Returns:
        The members that still need comparing, and ``(id, links, root)`` for the resolved links.
    """
    candidates = table.read()
    sorted_texts = _sort_shingles_by_frequency(
        candidates.filter("is_crowded"),
        table.metrics["crowded_shingles"],
        frequency_cutoff,
    )
    texts = materialize(
        sorted_texts.join(
            _build_prefix_buckets(sorted_texts, threshold).hint("merge"), "id", "left"
        )
    )
    profiles = _build_profiles(texts, threshold)
    profile_links = materialize(_compute_profile_links(profiles, threshold))

    link_counts = materialize_with_metrics(
        profile_links.groupBy("id").agg(F.sum("links").alias("links"))
    )
    profile_stats = join_lookup(profiles, link_counts, ["id"]).selectExpr(
        "profile",
        "id AS root",
        "coalesce(links, 0) + if(is_clique, copies, 0) AS reach",
        "coalesce(core, if(is_clique, id, NULL)) AS clique",
    )
    text_keys = texts.select("id", "copies", "profile", "rare_buckets")
    text_stats = materialize(
        join_lookup(
            text_keys,
            materialize_with_metrics(profile_stats),
            ["profile"],
            hot_in=text_keys,
        )
    )
    text_links = text_stats.selectExpr(
        "id", "reach - if(clique IS NULL, 0, copies) AS links", "root"
    )
    resolved_links = text_links.filter("links > 0").union(
        profile_links.selectExpr("id", "0L", "root")
    )

    columns = ["id", "copies", "size", "settled", "shingles", "core"]
    members = candidates.filter("NOT is_crowded")[columns].union(texts[columns])
    return (
        materialize(
            members.join(
                _filter_unresolved_buckets(candidates, text_stats).hint("merge"), "id"
            )
        ),
        resolved_links,
    )


def _sort_shingles_by_frequency(
    texts: DataFrame, total_shingles: int, frequency_cutoff: int
) -> DataFrame:
    """Sort each text's ``shingles`` by ascending frequency and add a 128-bit ``profile`` hash.

    Texts are partitioned into blocks. Each block pre-aggregates its counts to one row per distinct
    shingle, and global counts are joined back only for shingles that occur more than once.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        values, counts = pc.value_counts(pc.list_flatten(block["shingles"])).flatten()
        block_ids = pa.repeat(block["block"][0], len(values))
        return pa.table({"block": block_ids, "shingle": values, "count": counts})

    def sort_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        shingle_lists = block["shingles"].combine_chunks()
        values = shingle_lists.flatten()
        parent_indices = pc.list_parent_indices(shingle_lists).to_numpy()
        matched_counts = frequencies["count"].take(
            pc.index_in(values, frequencies["shingle"])
        )
        counts = matched_counts.fill_null(1).to_numpy()
        sorted_shingles = build_list_array(
            values.take(np.lexsort((values, counts, parent_indices))),
            parent_indices,
            len(block),
        )
        num_common = np.bincount(
            parent_indices[counts > frequency_cutoff], minlength=len(block)
        )
        other_columns = block.drop_columns("shingles")
        return other_columns.append_column("shingles", sorted_shingles).append_column(
            "settled", [num_common]
        )

    block_id = (
        F.pmod("name", total_shingles // _BLOCK_SHINGLES + 1)
        .cast("long")
        .alias("block")
    )
    blocked_texts = texts.select(
        block_id, "id", "name", "copies", "size", "core", "shingles"
    )
    blocks = blocked_texts.groupBy("block")
    block_counts = materialize(
        blocks.applyInArrow(
            count_shingles, "block BIGINT, shingle BIGINT, count BIGINT"
        )
    )
    global_counts = (
        block_counts.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    shingle_frequencies = join_with_prefilter(
        block_counts.drop("count"), materialize_with_metrics(global_counts), "shingle"
    )
    return materialize(
        blocks.cogroup(shingle_frequencies.groupBy("block"))
        .applyInArrow(sort_shingles, f"{blocked_texts.schema.toDDL()}, settled BIGINT")
        .withColumn("profile", F.expr(_PROFILE_HASH_EXPR))
    )


def _build_prefix_buckets(sorted_texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text's ``rare_buckets`` and ``common_buckets``, keyed by its prefix shingles.

    A link needs an overlap of ``overlap_ratio`` times the sum of the two sizes, and from the first
    shared shingle onward each text has only ``remaining`` shingles. A text stays in a bucket if it
    could reach that overlap with both the bucket's smallest text and the one with the most slack.
    """
    overlap_ratio = threshold / (1 + threshold)
    size, remaining, min_size, max_slack = map(
        F.col, ("size", "left", "smallest", "spare")
    )
    prefix = F.slice(
        "shingles", 1, F.floor((1 - threshold) * size + _EPSILON).cast("int") + 1
    )
    prefix_entries = sorted_texts.select(
        "id", "name", "size", "settled", F.posexplode(prefix).alias("index", "bucket")
    ).withColumn("left", size - F.col("index"))
    bucket_stats = prefix_entries.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("name").alias("leader"),
        F.min("size").alias("smallest"),
        (F.max(remaining - overlap_ratio * size) + _EPSILON).alias("spare"),
    )
    candidate_buckets = bucket_stats.filter(
        (F.col("members") > 1) & (max_slack >= overlap_ratio * min_size)
    )
    bucket = F.struct("leader", "bucket")
    is_common = remaining <= F.col("settled")
    return (
        join_with_prefilter(
            prefix_entries, materialize_with_metrics(candidate_buckets), "bucket"
        )
        .filter(
            (remaining + _EPSILON >= overlap_ratio * (size + min_size))
            & (max_slack >= overlap_ratio * size)
        )
        .groupBy("id")
        .agg(
            F.collect_list(F.when(~is_common, bucket)).alias("rare_buckets"),
            F.collect_list(F.when(is_common, bucket)).alias("common_buckets"),
        )
    )


def _build_profiles(texts: DataFrame, threshold: float) -> DataFrame:
    """Return one representative member for each profile that may have a link.

    ``is_clique`` is true if the texts with that profile are all linked to each other.
    """
    profiles = materialize(
        texts.filter("size(common_buckets) > 0")
        .groupBy("profile", "size", "settled", "core")
        .agg(
            F.min("id").alias("id"),
            F.sum("copies").alias("copies"),
            F.first(F.expr(_COMMON_SHINGLES_EXPR)).alias("shingles"),
            F.first("common_buckets").alias("buckets"),
        )
        .withColumn("is_clique", F.expr("settled / (2 * size - settled)") >= threshold)
        .withColumn("settled", F.lit(0))
    )
    return materialize(
        join_lookup(
            profiles.drop("core"),
            materialize_with_metrics(find_cores(profiles, threshold)),
            ["id"],
        )
    )


def _compute_profile_links(profiles: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id, links, root)``, counting common-shingle links to texts of other profiles."""
    core_members = profiles.filter("core IS NOT NULL").select("id", "copies", "core")
    core_totals = core_members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    intra_core_links = join_lookup(
        core_members,
        materialize_with_metrics(core_totals),
        ["core"],
        hot_in=core_members,
    ).selectExpr("id", "total - copies AS links", "root")
    return find_verified_links(profiles, threshold).union(
        intra_core_links.filter("links > 0")
    )


def _filter_unresolved_buckets(
    candidates: DataFrame, hot_texts: DataFrame
) -> DataFrame:
    """Return each text's small ``buckets``, dropping those whose pairs are all handled elsewhere.

    The prefix filter covers all pairs of hot-bucket texts, and links within a clique are already
    counted.
    """
    original_buckets = candidates.select(
        "id", F.expr("if(is_crowded, -1, id) AS party"), F.inline("buckets")
    )
    rare_buckets = hot_texts.select(
        "id", F.coalesce("clique", "id"), F.inline("rare_buckets")
    )
    bucket_window = Window.partitionBy("bucket")
    return (
        original_buckets.union(rare_buckets)
        .withColumn(
            "is_open",
            F.min("party").over(bucket_window) != F.max("party").over(bucket_window),
        )
        .filter("is_open")
        .groupBy("id")
        .agg(F.collect_list(F.struct("leader", "bucket")).alias("buckets"))
    )
