"""The n-gram Jaccard self-join of a corpus, through a MinHash LSH forest.

After Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree is a trie over a sequence of
MinHash values, held as sorted labels, so the texts below any node are adjacent. A text starts at
its leaves and shortens the matched prefixes until the forest reaches the target recall. Where a
trie is sparse it climbs further still: that costs little, and there a missed link would split a
class. The texts below the nodes reached are then compared exactly.
"""

from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import build_list_array, map_texts
from tallyhouse.llm.documents import text_digest, document_key, pack_rows, unpack_rows
from tallyhouse.llm.minhash import SimilarityConfig, compute_band_keys
from tallyhouse.llm.staging import (
    join_lookup,
    materialize_with_metrics,
    materialize,
    materialize_and_cleanup,
)
from tallyhouse.llm.text import has_words, split_lines
from tallyhouse.llm.verification import DuplicateClusters, cluster_duplicates
from tallyhouse.llm.words import mix64
from tallyhouse.operators.joins import lookup

_DIGIT_BITS = 8
_MAX_DIGITS = 7


@dataclass(frozen=True)
class LshForest:
    """The shape of the index.

    A label has a ``root``, which hashes the first levels and spreads a trie over the cluster, and
    a ``path`` with one byte for each deeper level.

    Attributes:
        trees: How many independent tries there are.
        depth: MinHash values per label.
        root_depth: The shortest prefix that can be matched. Low thresholds need a small one.
        sparse_node: A text climbs beyond the target recall while its node has at most this many.
    """

    trees: int = 24
    depth: int = 8
    root_depth: int = 4
    sparse_node: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.root_depth <= self.depth <= self.root_depth + _MAX_DIGITS:
            raise ValueError(f"out of range: {self}")

    def prefix_lengths(self, similarity: SimilarityConfig) -> list[int]:
        """Shorten the trees' prefixes in turn until a pair at the threshold reaches the recall."""
        lengths = [self.depth] * self.trees
        while (
            1 - prod(1 - similarity.threshold**length for length in lengths)
            < similarity.recall
        ):
            if max(lengths) == self.root_depth:
                raise ValueError(
                    f"{self} cannot reach {similarity}: add trees or lower root_depth"
                )
            lengths[lengths.index(max(lengths))] -= 1
        return lengths


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row with its ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows that are similar to it, exact copies and repeated rows
    included. ``class_id`` is the least id that can be reached through links, null being the least.
    A null text, or one without words, has no links and is its own class. Texts count in full
    however long, and an empty table gives no rows. Other columns pass through, as
    :mod:`tallyhouse.llm.documents` describes.
    """
    packed = pack_rows(
        docs, doc=document_key(id_col, text_col), digest=text_digest(text_col)
    )
    items = packed.select(
        F.col("doc").alias("place"), F.col("row")[text_col].alias("text")
    )
    return unpack_rows(
        _cluster_near_duplicates(items, similarity, forest).added_to(packed),
        {
            "class_id": F.coalesce("first", "doc")["id"],
            "n_links": F.coalesce("links", F.lit(0)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForest = LshForest(),
    *,
    uncut: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row of the earliest document in each class of :func:`jaccard_join`, unchanged.

    Of a repeated row, the copy with the least other columns stays.

    Deleting repeated lines takes from a near copy just what it shares with its original. After such
    a step, pass the documents as they were as ``uncut``. Their former texts are then joined too,
    and a document goes if it is later in either class. A former text counts only if it has all the
    document's lines, and an id that no other document has.
    """
    keyed = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )

    def later_among(texts: DataFrame) -> DataFrame:
        items = texts.selectExpr(
            "struct(doc, xxhash64(text) AS edition) AS place", "text"
        )
        later = _cluster_near_duplicates(items, similarity, forest).later_items
        return later.filter("place.doc != first.doc").select("place.doc")

    later = materialize_and_cleanup(docs.sparkSession, lambda: later_among(keyed))
    if uncut is not None:
        whole = uncut.select(id_col, text_col).toDF("id", "text")
        formerly = materialize_and_cleanup(
            docs.sparkSession,
            lambda: later_among(_restore_original_texts(keyed, whole)),
        )
        later = later.union(formerly)
    surplus = materialize_with_metrics(
        keyed.selectExpr("doc", "false AS is_later")
        .union(later.selectExpr("doc", "true"))
        .groupBy("doc")
        .agg(F.max("is_later").alias("is_later"), F.count("*").alias("mentions"))
        .filter("mentions > 1"),
        F.expr("count_if(NOT is_later) AS repeated"),
    )

    others = F.to_json(F.struct("*").dropFields(text_col))
    packed = pack_rows(docs, doc=document_key(id_col, text_col), others=others)
    judged = join_lookup(packed, surplus, ["doc"], hot_in=keyed)
    kept = judged.filter("is_later IS NULL").select("row")
    if surplus.metrics["repeated"]:
        once = (
            judged.filter("NOT is_later").groupBy("doc").agg(F.min_by("row", "others"))
        )
        kept = kept.union(once.drop("doc"))
    return kept.select("row.*")


def _restore_original_texts(docs: DataFrame, uncut: DataFrame) -> DataFrame:
    """``(doc, text)`` for each text in ``uncut`` of which a document is what remains."""
    line_hashes = F.transform(split_lines(F.col("text")), lambda line: F.xxhash64(line))
    remnants = (
        docs.select("doc", "doc.id", line_hashes.alias("lines"))
        .groupBy("id")
        .agg(
            F.min("doc").alias("doc"),
            F.max("doc").alias("last"),
            F.first("lines").alias("lines"),
        )
        .filter("doc = last")
    )
    return materialize(
        lookup(uncut, remnants.hint("merge"), ["id"], hot_in=uncut)
        .filter(F.array_size(F.array_except("lines", line_hashes)) == 0)
        .select("doc", "text")
    )


def _cluster_near_duplicates(
    items: DataFrame, similarity: SimilarityConfig, forest: LshForest
) -> DuplicateClusters:
    lengths = forest.prefix_lengths(similarity)
    worded = items.filter(has_words(F.col("text")))
    labels = _compute_forest_labels(forest, F.col("text"), similarity)
    return cluster_duplicates(
        worded, labels, lambda texts: _buckets(forest, texts, lengths), similarity
    )


def _compute_forest_labels(
    forest: LshForest, text: Column, similarity: SimilarityConfig
) -> Column:
    """A text's ``(root, path)`` in each tree."""

    def label(texts: list[bytes]) -> pa.Array:
        owners, minima = similarity.signatures(texts, forest.trees * forest.depth)
        minima = minima.reshape(len(owners), forest.trees, forest.depth)
        roots = compute_band_keys(minima[:, :, : forest.root_depth])
        paths = np.zeros_like(roots)
        for level in range(forest.root_depth, forest.depth):
            digits = mix64(minima[:, :, level]) >> (64 - _DIGIT_BITS)
            paths = paths << _DIGIT_BITS | digits.astype(np.int64)
        labels = pa.StructArray.from_arrays(
            [roots.ravel(), paths.ravel()], ["root", "path"]
        )
        return build_list_array(labels, np.repeat(owners, forest.trees), len(texts))

    return map_texts(label, "ARRAY<STRUCT<root: BIGINT, path: BIGINT>>", text)


def _buckets(forest: LshForest, texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``(bucket, leader, members, id)``: the trie nodes at which several texts stop."""
    unmatched = F.lit([_DIGIT_BITS * (forest.depth - length) for length in lengths])
    entries = (
        texts.select("id", "name", F.posexplode("sketch").alias("tree", "label"))
        .withColumn("bits", unmatched[F.col("tree")])
        .selectExpr("id", "name", "label.root", "(label.path >> bits) << bits AS path")
    )
    # Counted first, a node is one row however many texts lie below it.
    nodes = entries.groupBy("root", "path").agg(
        F.count("*").alias("size"), F.min("name").alias("least")
    )

    def ancestor(length: int) -> Column:
        prefix = F.shiftright("path", _DIGIT_BITS * (forest.depth - length))
        below = Window.partitionBy("root").orderBy(prefix).rangeBetween(0, 0)
        return F.struct(
            F.sum("size").over(below).alias("size"),
            F.min("least").over(below).alias("leader"),
            F.xxhash64("root", prefix, F.lit(length)).alias("bucket"),
        )

    ancestors = F.array(*map(ancestor, range(forest.root_depth, max(lengths) + 1)))
    highest_sparse = (
        f"get(filter(ancestors, node -> node.size <= {forest.sparse_node}), 0)"
    )
    stops = materialize_with_metrics(
        nodes.withColumn("ancestors", ancestors)
        .withColumn(
            "stop", F.expr(f"coalesce({highest_sparse}, element_at(ancestors, -1))")
        )
        .filter("stop.size > 1")
        .selectExpr(
            "root", "path", "stop.bucket", "stop.leader", "stop.size AS members"
        )
    )
    reached = join_lookup(entries, stops, ["root", "path"], hot_in=entries)
    return reached.filter("bucket IS NOT NULL").select(
        "bucket", "leader", "members", "id"
    )
