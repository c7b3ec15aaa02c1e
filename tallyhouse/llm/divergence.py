"""Measure vocabulary divergence between the sources of each language, and the terms behind it.

Each source assigns every term in its language's vocabulary a smoothed *share* (relative frequency)
in parts per billion. Two shares are compared by the triangular discrimination,
``(p - q) ** 2 / (p + q)``. All calculations use exact integer arithmetic.

Most terms are absent from any given source, and these all get the same *floor* share. The
divergence of two sources is therefore never summed term by term. It is the sum of:

1. A baseline that assumes every term is absent from both sources.
2. For each source, the delta from comparing its own terms with the other's floor. This needs only
   a histogram of its shares.
3. A correction for each term present in both. Each term becomes a sparse row of its non-zero
   counts in source order, and the rows are inserted into a frequent-pattern tree. A correction is
   then computed once per node and ancestor, regardless of how many terms share that path.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_slices_by_size
from tallyhouse.llm.pattern_tree import PatternTree
from tallyhouse.llm.staging import (
    broadcast_if_small,
    join_lookup,
    materialize_with_metrics,
    materialize,
)
from tallyhouse.operators.partitioning import get_shuffle_partitions
from tallyhouse.storage.parquet import Written

_SCALE = 10**9
_PRIOR_COUNT = 2
# Terms consist of lowercased ASCII letters and any non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()
_COUNT_BATCH_BYTES = 2**23
_TREE_ITEMS = 2**17


@dataclass(frozen=True)
class TermShares:
    """Term distributions of a corpus, used for both pairwise divergence and distinctive terms.

    Attributes:
        sources: ``(lang, source, id, terms, floor)``. Within a language, ids increase in source
            order, and ``terms`` is the vocabulary size.
        shares: ``(lang, term, source, id, share, floor, lang_share)`` for each term that occurs
            in a source.
    """

    sources: Written
    shares: DataFrame

    def pairs(self) -> DataFrame:
        """Rank the other sources in each source's language by descending divergence.

        Returns ``(lang, source, item, value, rank)``, where ``item`` is the other source.
        """
        pair_keys = ["low", "high"]
        deltas = _compute_floor_deltas(self).withColumns(
            {"low": F.least("id", "other_id"), "high": F.greatest("id", "other_id")}
        )
        pair_delta = F.sum("change").over(Window.partitionBy(pair_keys))
        divergence = (
            F.col("between_floors") + pair_delta + F.coalesce("correction", F.lit(0))
        )
        corrected = deltas.join(
            _compute_pair_corrections(self.shares).hint("merge"), pair_keys, "left"
        )
        return _rank_values(corrected.withColumn("value", divergence))

    def telling_terms(self, top: int = 10) -> DataFrame:
        """Return the terms most overrepresented in each source relative to its language.

        The columns are the same as for :meth:`pairs`, with the term as ``item``.
        """
        overrepresented = self.shares.filter("share > lang_share").withColumns(
            {"item": F.col("term"), "value": _divergence_term("share", "lang_share")}
        )
        return _rank_values(overrepresented).filter(F.col("rank") <= top)


def compute_term_shares(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> TermShares:
    """Compute smoothed term distributions for each language and source from the full texts.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its rows.

    A null text, language or source is treated as the empty string. A source with no vocabulary
    terms still has a floor share, and if a vocabulary is empty its sources have a divergence of 0.
    Duplicate rows are all counted, rank ties are broken by item, and empty input gives empty
    results. No other columns are read, so their names cannot collide.

    The widest row holds one entry per source of a language, for which the audit lists all pairs.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    normalized_docs = docs.select(
        *(
            F.coalesce(F.col(input_col).cast("string"), F.lit("")).alias(alias)
            for alias, input_col in columns.items()
        )
    )
    terms = materialize(
        _aggregate_term_counts(normalized_docs)
        .groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("count").alias("total"),
            F.collect_list(F.struct("source", "count")).alias("counts"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    counts = terms.select("lang", "term", "total", F.inline("counts"))
    sources = _build_source_stats(normalized_docs, terms, counts)
    shares = join_lookup(counts, sources, ["lang", "source"], hot_in=counts).select(
        *("lang", "term", "source", "id", "floor"),
        _scaled_share("count", "mass").alias("share"),
        _scaled_share("total", "lang_mass").alias("lang_share"),
    )
    return TermShares(sources, materialize(shares))


def _scaled_share(count: str, mass: str) -> Column:
    """Return the smoothed share in parts per billion, using DECIMAL to avoid 64-bit overflow."""
    scaled = f"CAST({count} + {_PRIOR_COUNT} AS DECIMAL(20)) * {_SCALE}"
    return F.expr(f"1 + {scaled} DIV greatest({mass}, {_PRIOR_COUNT})")


def _divergence_term(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV ({p} + {q})")


def _rank_values(values: DataFrame) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(window).alias("rank")
    return values.select("lang", "source", "item", "value", rank)


def _aggregate_term_counts(docs: DataFrame) -> DataFrame:
    """Return the term ``count`` and number of ``documents`` for each ``(lang, source, term)``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _COUNT_BATCH_BYTES
            ):
                yield _count_batch_terms(batch[chunk])

    schema = "lang STRING, source STRING, term BINARY, count BIGINT, documents BIGINT"
    return (
        docs.withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(count_terms, schema)
        .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def _count_batch_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])
    lang_ids, source_ids = (
        docs[name].dictionary_encode().indices for name in ("lang", "source")
    )
    group_ids = np.cumsum(
        _find_run_starts(lang_ids.to_numpy()) | _find_run_starts(source_ids.to_numpy())
    )

    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in docs["text"].to_pylist()],
        pa.binary(),
    )
    tokenized = pc.ascii_split_whitespace(normalized.view(pa.string()))
    words = tokenized.flatten().view(pa.binary()).dictionary_encode()
    parent_indices = pc.list_parent_indices(tokenized).to_numpy()
    # Sort by term, then document, so that a term's occurrences within a group are contiguous.
    occurrences = np.sort(
        words.indices.to_numpy().astype(np.int64) << 32 | parent_indices
    )
    term_ids = occurrences >> 32
    doc_indices = occurrences & 0xFFFFFFFF
    starts = np.flatnonzero(
        _find_run_starts(term_ids) | _find_run_starts(group_ids[doc_indices])
    )
    term_counts = pa.record_batch(
        {
            "lang": docs["lang"].take(doc_indices[starts]),
            "source": docs["source"].take(doc_indices[starts]),
            "term": words.dictionary.take(term_ids[starts]),
            "count": np.diff(starts, append=len(occurrences)),
            "documents": np.add.reduceat(
                _find_run_starts(occurrences), starts, dtype=np.int64
            ),
        }
    )
    return term_counts.filter(pc.not_equal(term_counts["term"], b""))


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values, which must be non-negative."""
    return np.diff(values, prepend=-1) != 0


def _build_source_stats(
    docs: DataFrame, terms: DataFrame, counts: DataFrame
) -> Written:
    """Return each language's sources with the share denominators ``mass`` and ``lang_mass``."""
    source_totals = (
        docs.selectExpr("lang", "source", "0L AS count", "0L AS terms")
        .union(counts.selectExpr("lang", "source", "count", "0L"))
        # Attribute each term to one arbitrary source, so that the language total counts it once.
        .union(terms.selectExpr("lang", "counts[0].source", "0L", "1L"))
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("count"), F.sum("terms").alias("terms"))
    )
    lang_window = Window.partitionBy("lang")
    prior_mass = _PRIOR_COUNT * F.col("terms")
    return materialize_with_metrics(
        source_totals.withColumn("terms", F.sum("terms").over(lang_window))
        .withColumn("mass", F.col("count") + prior_mass)
        .withColumn("lang_mass", F.sum("count").over(lang_window) + prior_mass)
        .sortWithinPartitions("lang", "source")
        .withColumns(
            {"id": F.monotonically_increasing_id(), "floor": _scaled_share("0", "mass")}
        )
        .drop("count")
    )


def _compute_floor_deltas(term_shares: TermShares) -> DataFrame:
    """Return the ``change`` from comparing each source's terms with each other source's floor."""
    histogram_keys = ["lang", "source", "id", "floor", "share"]
    # Floor rows contribute a zero delta, but keep sources without any terms in the output.
    floors = term_shares.sources.read().withColumn("share", F.col("floor"))
    histograms = (
        term_shares.shares[histogram_keys]
        .union(floors[histogram_keys])
        .groupBy(histogram_keys)
        .count()
    )
    other_sources = broadcast_if_small(term_shares.sources).selectExpr(
        "lang", "terms", "source AS item", "id AS other_id", "floor AS other_floor"
    )
    floor_divergence = _divergence_term("floor", "other_floor")
    return (
        histograms.repartition(
            get_shuffle_partitions(term_shares.sources.spark), "id", "share"
        )
        .join(other_sources, "lang")
        .filter("id != other_id")
        .groupBy("lang", "source", "item", "id", "other_id")
        .agg(
            F.sum(
                F.col("count")
                * (_divergence_term("share", "other_floor") - floor_divergence)
            ).alias("change"),
            F.max(F.col("terms") * floor_divergence).alias("between_floors"),
        )
    )


def _compute_pair_corrections(shares: DataFrame) -> DataFrame:
    """Return ``(low, high, correction)`` for each pair of source ids with a term in common.

    Counts are represented by their shares. Identical rows are combined before the shuffle, and
    each partition is sorted so that rows with a common prefix go into the same size-bounded tree.
    """

    def compute_corrections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices_by_size(
                pc.list_value_length(batch["row"]).to_numpy(), _TREE_ITEMS
            ):
                yield from _iter_tree_corrections(_build_pattern_tree(batch[chunk]))

    return (
        shares.groupBy("lang", "term")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "share", "floor"))).alias("row")
        )
        .groupBy("row")
        .count()
        .sortWithinPartitions("row")
        .mapInArrow(compute_corrections, "low BIGINT, high BIGINT, change_sum BIGINT")
        .groupBy("low", "high")
        .agg(F.sum("change_sum").alias("correction"))
    )


def _build_pattern_tree(rows: pa.RecordBatch) -> PatternTree:
    tree = PatternTree()
    items = zip(
        *(field.to_numpy().tolist() for field in rows["row"].flatten().flatten())
    )
    for size, count in zip(
        pc.list_value_length(rows["row"]).tolist(), rows["count"].tolist()
    ):
        tree.insert(islice(items, size), count)
    return tree


def _iter_tree_corrections(tree: PatternTree) -> Iterator[pa.RecordBatch]:
    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    ids, shares, floors = np.array(tree.items, np.int64).T
    multiplicities = np.array(tree.multiplicities, np.int64)
    for ancestors, nodes in tree.combinations():
        p, p_floor, q, q_floor = (
            shares[ancestors],
            floors[ancestors],
            shares[nodes],
            floors[nodes],
        )
        corrections = (
            divergence(p, q)
            - divergence(p, q_floor)
            - divergence(p_floor, q)
            + divergence(p_floor, q_floor)
        )
        pairs = {
            "low": ids[ancestors],
            "high": ids[nodes],
            "change": corrections * multiplicities[nodes],
        }
        grouped = pa.table(pairs).group_by(["low", "high"], use_threads=False)
        yield from grouped.aggregate([("change", "sum")]).to_batches()
