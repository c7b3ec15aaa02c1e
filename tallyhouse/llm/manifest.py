"""Build and verify Merkle manifests: one root digest per dataset and an inclusion proof per row.

Each row is a leaf, and leaves are sorted by id within each source. Consecutive groups of 16 nodes
are hashed into a parent (the last group may have as few as one) until a single node remains: the
source's *subroot*. The subroots, sorted by source with nulls first, are combined into the *root* in
the same way. All hashes are lower-case hex SHA-256, computed over hex-encoded inputs.

No task has to load an entire source. Each *block* of 4,096 consecutive nodes spans three levels and
is hashed independently, and the block roots form the next *tier*. Proofs are built top-down through
the same tiers.
"""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.midstates import (
    FAN_OUT,
    Subtree,
    compute_root_from_path,
    path_from_proof,
)
from tallyhouse.llm.staging import materialize_with_metrics, materialize
from tallyhouse.operators.joins import lookup, missing_from, quoted
from tallyhouse.operators.ordered import with_running_sums

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK_LEVELS = 3
_PROOF_TYPE = "ARRAY<STRUCT<left: STRING, right: STRING>>"
_ARROW_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def leaf_hash(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's fields, encoding nulls as ``-`` and other values as ``<bytes>:<text>``."""
    values = (F.col(quoted(name)).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value), F.lit(":"), value) for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Build the manifest table to publish with a dataset. See :func:`get_merkle_root` for its root.

    Null is a distinct value in every field, and null sources form their own group. Texts are hashed
    in full. Null ids sort first, rows with the same id are sorted by leaf hash, and each duplicate
    row gets its own leaf. Empty input yields an empty manifest. ``fields`` must include the id and
    source columns; all other columns are ignored, regardless of name.

    Returns:
        One row per node in each ``tier``, from tier 0 (the leaves) up to the root. Each node has a
        ``digest`` and a ``position`` among the ``size`` nodes in its tier and tree; leaves also
        have an ``id``. ``is_upper`` flags the tree built over the subroots. ``source`` and
        ``block`` identify the nodes it covers in the tier below.
    """
    if not {id_col, source_col} <= set(fields):
        raise ValueError("the id and the source must be among the hashed fields")
    leaves = docs.select(
        F.col(source_col).cast("string").alias("source"),
        F.lit(None).cast("long").alias("block"),
        F.col(id_col).alias("id"),
        leaf_hash(fields).alias("digest"),
        F.lit(False).alias("is_upper"),
    )
    *lower_tiers, subroots = _build_tiers(
        _with_tree_positions(leaves, F.struct("id", "digest"))
    )
    upper_tiers = _build_tiers(
        _with_tree_positions(
            subroots.withColumn("is_upper", F.lit(True)), F.col("source")
        )
    )
    tiers = (
        tier.withColumn("tier", F.lit(index))
        for index, tier in enumerate(lower_tiers + upper_tiers)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tiers)


def get_merkle_root(manifest: DataFrame) -> str | None:
    """Return the root digest to publish or sign, or ``None`` for an empty dataset."""
    return manifest.agg(F.max_by("digest", "tier")).first()[0]


def verify(
    manifest: DataFrame,
    dataset_copy: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    id_col: str = "doc_id",
) -> DataFrame:
    """Verify a copy of the dataset against its manifest, returning one row per leaf.

    Each row has the id and the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``. The proof
    lists the ``left`` and ``right`` sibling digests from the bottom up. ``folded_root`` is the root
    recomputed from the copy's row and that proof, and ``verified`` is true if it equals ``root``.

    If the id is missing from the copy, ``folded_root`` is null. If the id is duplicated, the
    unchanged row is used when there is one, otherwise the row with the smallest leaf hash. Use
    :func:`find_unlisted_rows` to detect rows added to the copy. An empty manifest yields no rows.
    """
    row_hashes = materialize(
        dataset_copy.select(
            F.col(id_col).alias("id"), leaf_hash(fields).alias("digest")
        )
    )
    distinct_digests = (
        row_hashes.selectExpr("digest", "true AS is_intact").distinct().hint("merge")
    )
    min_digest_by_id = (
        row_hashes.groupBy("id").agg(F.min("digest").alias("found")).hint("merge")
    )
    leaves = manifest.filter("tier = 0")
    joined = lookup(leaves, distinct_digests, ["digest"], hot_in=leaves)
    joined = lookup(joined, min_digest_by_id, ["id"], hot_in=leaves)
    resolved_leaves = joined.withColumn("found", F.expr("if(is_intact, digest, found)"))

    root_tier = manifest.agg(F.max("tier")).first()[0] or 1
    parent_nodes = manifest.filter(F.col("tier") == root_tier).withColumns(
        {"proof": F.array().cast(_PROOF_TYPE), "subroot": F.col("digest")}
    )
    for tier in range(root_tier - 1, 0, -1):
        nodes = manifest.filter(F.col("tier") == tier)
        parent_nodes = _with_proofs(
            nodes.withColumn("found", F.lit(None).cast("string")), parent_nodes
        )
    return _with_proofs(resolved_leaves, parent_nodes).select(
        F.col("id").alias(id_col),
        F.col("digest").alias("leaf"),
        *("subroot", "root", "proof", "folded_root"),
        F.expr("folded_root <=> root AS verified"),
    )


def find_unlisted_rows(
    manifest: DataFrame,
    dataset_copy: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the id and ``leaf`` of each row added or modified since the manifest was built."""
    row_hashes = materialize(
        dataset_copy.select(id_col, leaf_hash(fields).alias("leaf"))
    )
    manifest_leaves = (
        manifest.filter("tier = 0").selectExpr("digest AS leaf").hint("merge")
    )
    return missing_from(row_hashes, manifest_leaves, ["leaf"], hot_in=row_hashes)


def _tree_key() -> Column:
    return F.when(~F.col("is_upper"), F.col("source"))


def _with_tree_positions(nodes: DataFrame, order_by: Column) -> DataFrame:
    """Add ``position`` and ``size`` per tree, range partitioning with a unique tie-breaker."""
    sort_key = F.struct(
        order_by.alias("order"), F.monotonically_increasing_id().alias("serial")
    )
    keyed = materialize(
        nodes.withColumns({"tree": _tree_key(), "key": sort_key, "nodes": F.lit(1)})
    )
    partitioned = keyed.repartitionByRange("tree", "key").withColumn(
        "range", F.spark_partition_id()
    )
    running_counts = with_running_sums(
        materialize(partitioned),
        ["nodes"],
        by=["tree"],
        order="key",
        block=F.col("range"),
    )
    passthrough_cols = nodes.drop("position", "size").columns
    return materialize(
        running_counts.selectExpr(
            *passthrough_cols, "nodes_before AS position", "nodes_total AS size"
        )
    )


def _build_tiers(nodes: DataFrame) -> list[DataFrame]:
    """Return ``nodes`` and each tier above it, ending with a single node per tree."""
    block_levels = _BLOCK_LEVELS

    def compute_block_root(block: pa.Table) -> pa.Table:
        block_root = _build_subtree(
            block.sort_by("position"), block_levels
        ).digest.decode()
        return block.select(["tree", "own", "is_upper", "size"])[:1].append_column(
            "top", [[block_root]]
        )

    tiers, max_size = [nodes], None
    while max_size != 1:
        blocks = _group_by_block(
            tiers[-1].select("source", "is_upper", "position", "size", "digest")
        )
        schema = "tree STRING, own BIGINT, is_upper BOOLEAN, size BIGINT, top STRING"
        block_roots = blocks.applyInArrow(compute_block_root, schema).selectExpr(
            *(
                "tree AS source",
                "own AS block",
                "top AS digest",
                "is_upper",
                "own AS position",
            ),
            f"(size - 1) DIV {FAN_OUT**block_levels} + 1 AS size",
        )
        tier = materialize_with_metrics(
            block_roots, F.expr("coalesce(max(size), 1) AS size")
        )
        tiers.append(tier.read())
        max_size = tier.metrics["size"]
    return tiers


def _group_by_block(nodes: DataFrame) -> GroupedData:
    block_index = F.expr(f"position DIV {FAN_OUT**_BLOCK_LEVELS}")
    return nodes.withColumns({"tree": _tree_key(), "own": block_index}).groupBy(
        "tree", "own"
    )


def _build_subtree(block: pa.Table, block_levels: int) -> Subtree:
    """Build a block's subtree, with fewer levels for a small tree and none for a one-node tree."""
    size = block["size"][0].as_py()
    num_levels = sum(size > FAN_OUT**level for level in range(block_levels))
    return Subtree(block["digest"].cast(pa.binary()).to_pylist(), num_levels)


def _with_proofs(nodes: DataFrame, parent_nodes: DataFrame) -> DataFrame:
    """Add each node's proof and the root recomputed from ``found``, given the parent tier."""
    block_levels = _BLOCK_LEVELS
    passthrough_cols = ["source", "block", "id", "digest"]

    def build_block_proofs(block: pa.Table, block_root: pa.Table) -> pa.Table:
        block, (block_root,) = block.sort_by("position"), block_root.to_pylist()
        subtree = _build_subtree(block, block_levels)
        siblings = (
            (step["left"].encode(), step["right"].encode())
            for step in block_root["proof"]
        )
        path_to_root = path_from_proof(subtree.digest, siblings)
        paths = [subtree.path(index) + path_to_root for index in range(len(block))]
        proofs = (
            [(node.left_of(slot), node.right_of(slot)) for node, slot in path]
            for path in paths
        )
        actual_digests = block["found"].cast(pa.binary()).to_pylist()
        recomputed_roots = [
            digest and compute_root_from_path(digest, path)
            for digest, path in zip(actual_digests, paths)
        ]
        is_upper = block["is_upper"][0].as_py()
        results = {
            "subroot": (
                block["digest"] if is_upper else [block_root["subroot"]] * len(paths)
            ),
            "root": [compute_root_from_path(subtree.digest, path_to_root).decode()]
            * len(paths),
            "proof": pa.array(proofs, _ARROW_PROOF_TYPE),
            "folded_root": pa.array(recomputed_roots, pa.string()),
        }
        return pa.table({name: block[name] for name in passthrough_cols} | results)

    block_roots = parent_nodes.selectExpr(
        "source AS tree", "block AS own", "subroot", "proof"
    )
    proof_schema = (
        f"subroot STRING, root STRING, proof {_PROOF_TYPE}, folded_root STRING"
    )
    cogrouped = _group_by_block(nodes).cogroup(block_roots.groupBy("tree", "own"))
    return cogrouped.applyInArrow(
        build_block_proofs, f"{nodes[passthrough_cols].schema.toDDL()}, {proof_schema}"
    )
