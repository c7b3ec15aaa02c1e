"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize, write_scratch

# This many edges take about 50 MB, so a single task can finish them without another iteration.
_MOST_EDGES_IN_ONE_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the ``(a, b)`` edges (64-bit integer ids).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration maps every node to the lowest-ranked node reachable within one
    partition of the edges. New random ranks shrink the graph by a constant factor per iteration
    regardless of its shape, so long chains converge in logarithmically many iterations. No task
    has to hold a whole component or all the edges of a high-degree node. Once the remaining edge
    count is small enough, a single task finishes the computation.
    """
    mappings = []
    for seed in count():
        local_roots = write_scratch(
            _find_local_roots(edges.hint("rebalance", "a"), seed)
        )
        star_edges = local_roots.read().toDF("a", "b")
        if local_roots.row_count <= _MOST_EDGES_IN_ONE_TASK:
            roots = materialize(_find_local_roots(star_edges.coalesce(1), seed))
            mappings.append(roots.toDF("node", "component"))
            break
        min_rank_root = F.expr(f"min_by(root, xxhash64(root, {seed})) AS component")
        mappings.append(
            mapping := local_roots.read().groupBy("node").agg(min_rank_root)
        )
        contracted_edges = _relabel_nodes(star_edges, mapping, "a", "b").filter(
            "a != b"
        )
        canonical_edges = contracted_edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining_edges = write_scratch(canonical_edges.distinct())
        if not remaining_edges.row_count:
            break
        edges = remaining_edges.read()

    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel_nodes(materialize(mappings.pop()), components, "component")
        )
    return components


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Apply ``mapping`` to the node ``columns`` of a materialized ``df``, keeping unmapped ids."""
    relabeled = df
    for column in columns:
        joined = lookup(
            relabeled,
            mapping.toDF(column, "_target").hint("merge"),
            [column],
            hot_in=df,
        )
        relabeled = joined.withColumn(column, F.coalesce("_target", column)).drop(
            "_target"
        )
    return relabeled


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, root)`` per partition, where ``root`` is the lowest-ranked connected node."""

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batch_list)
        )
        nodes, first_indexes, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.append(rank_a, rank_b)[first_indexes])
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})

    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    return ranked_edges.mapInArrow(find_partition_roots, "node BIGINT, root BIGINT")
