"""Remove exact and near-duplicate paragraphs across a corpus using MinHash LSH.

Paragraphs whose MinHash signatures match in any band are compared exactly. The verified pairs form
connected components, and only the earliest paragraph in each component is kept.

Paragraph-level similarity misses a passage pasted into the middle of a long paragraph. The
remaining text is therefore split into *sections*: short chunks whose boundaries are defined by
content rather than layout. Sections that occur more than once go through the same banding,
verification and clustering. The rest are skipped, since a single changed word is enough to make
such a short text dissimilar.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import build_list_array, map_texts
from tallyhouse.llm.cutting import Span, spans_to_tuples, remove_document_spans
from tallyhouse.llm.documents import document_key
from tallyhouse.llm.minhash import SimilarityConfig, compute_band_keys
from tallyhouse.llm.staging import (
    join_with_prefilter,
    join_lookup,
    materialize_with_metrics,
    materialize,
    materialize_and_cleanup,
)
from tallyhouse.llm.text import has_words, merge_spans_by_doc
from tallyhouse.llm.verification import cluster_duplicates
from tallyhouse.llm.words import TokenizedTexts


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a MinHash signature into ``bands`` bands of ``rows`` values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: SimilarityConfig, max_hashes: int) -> "Banding":
        """Return the banding that meets the target recall with the lowest false positive rate."""
        bandings = (
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        )
        feasible = [
            b for b in bandings if b.chance(similarity.threshold) >= similarity.recall
        ]
        if not feasible:
            raise ValueError(f"{max_hashes} hashes cannot reach {similarity}")
        below_threshold = np.linspace(0, similarity.threshold, 100)
        return min(feasible, key=lambda banding: banding.chance(below_threshold).sum())

    def chance(self, jaccard: float | np.ndarray) -> float | np.ndarray:
        """Return the probability that texts with this Jaccard similarity collide in any band."""
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def keys(self, text: Column, similarity: SimilarityConfig) -> Column:
        """Return an array column of each text's LSH bucket keys, one per band."""

        def compute_bucket_keys(texts: list[bytes]) -> pa.Array:
            text_indices, minhashes = similarity.signatures(
                texts, self.bands * self.rows
            )
            keys = compute_band_keys(
                minhashes.reshape(len(text_indices), self.bands, self.rows)
            )
            return build_list_array(
                keys.ravel(), np.repeat(text_indices, self.bands), len(texts)
            )

        return map_texts(compute_bucket_keys, "ARRAY<BIGINT>", text)


def dedup_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    passage_words: int | None = 50,
    separator: str = "\n",
    max_hashes: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove paragraphs that are exact or near duplicates of an earlier one, keeping every row.

    Adds ``removed``, the half-open character ranges removed from the original text, and
    ``n_removed``, their word count. Duplicates within a document are also removed. Null and empty
    texts are unchanged, long texts are processed in full, and empty input yields no rows. Identical
    rows are not treated as duplicates of each other; see :mod:`tallyhouse.llm.documents` for
    details, and for the handling of null ids, ties and other columns.

    Args:
        docs: Input corpus.
        similarity: Near-duplicate settings. Paragraphs of any length are compared; those shorter
            than a shingle only match paragraphs with the same words.
        passage_words: A verbatim passage of this many words is guaranteed to contain a section,
            about half as long, wherever it appears. ``None`` compares whole paragraphs only.
        separator: Whitespace that separates paragraphs.
        max_hashes: Maximum MinHash signature length.
        id_col: Column that determines document order.
        text_col: Column to deduplicate.
    """
    if not separator.encode().isspace():
        raise ValueError("the separator must be white space")
    keyed_docs = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    band_keys = Banding.tuned(similarity, max_hashes).keys(F.col("text"), similarity)
    word_spans = partial(_get_word_spans, separator.encode())

    def find_duplicates(items: DataFrame) -> DataFrame:
        return cluster_duplicates(
            items, band_keys, _find_bucket_collisions, similarity
        ).later_items

    def find_duplicate_paragraphs() -> DataFrame:
        exploded = F.posexplode(F.split("text", re.escape(separator))).alias(
            "index", "text"
        )
        paragraphs = keyed_docs.select("doc", exploded).filter(has_words(F.col("text")))
        locations = find_duplicates(
            paragraphs.selectExpr("struct(doc, index) AS place", "text")
        ).select("place.*")
        return locations.groupBy("doc").agg(F.collect_set("index").alias("paragraphs"))

    def with_duplicate_sections(findings: DataFrame, length: int) -> DataFrame:
        find_sections = partial(
            _find_repeated_sections, keyed_docs, findings, word_spans, length
        )
        # Overlapping sections, such as two that start a word apart, are similar but not duplicates.
        no_overlap = f"place.doc != first.doc OR place.start >= first.start + {length}"
        locations = (
            find_duplicates(materialize_and_cleanup(docs.sparkSession, find_sections))
            .filter(no_overlap)
            .select("place.*")
        )
        spans = merge_spans_by_doc(locations.withColumn("end", F.col("start") + length))
        return findings.join(spans, "doc", "full")

    findings = materialize_and_cleanup(docs.sparkSession, find_duplicate_paragraphs)
    if passage_words:
        add_sections = partial(
            with_duplicate_sections, findings, passage_words // 2 + 1
        )
        findings = materialize_and_cleanup(docs.sparkSession, add_sections)
    return remove_document_spans(docs, findings, word_spans, id_col, text_col)


def _get_word_spans(
    separator: bytes, text: bytes, paragraphs: list | None, sections: list | None = None
) -> list[Span]:
    """Return the word ranges in ``text`` covered by the given paragraphs and sections."""
    if not paragraphs:
        return spans_to_tuples(sections)
    starts = list(
        accumulate(
            (len(paragraph.split()) for paragraph in text.split(separator)), initial=0
        )
    )
    return [
        (starts[index], starts[index + 1]) for index in paragraphs
    ] + spans_to_tuples(sections)


def _find_bucket_collisions(texts: DataFrame) -> DataFrame:
    """Return the entries of LSH buckets with multiple texts, along with each bucket's leader.

    Nearly all buckets hold a single text, so the first shuffle includes only the bucket keys.
    """
    entries = texts.select("id", "name", F.explode("sketch").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("members"))
    collisions = materialize(
        join_with_prefilter(
            entries,
            materialize_with_metrics(bucket_sizes.filter("members > 1")),
            "bucket",
        )
    )
    leaders = materialize_with_metrics(
        collisions.groupBy("bucket").agg(F.min("name").alias("leader"))
    )
    return join_lookup(collisions.drop("name"), leaders, ["bucket"], hot_in=collisions)


def _find_repeated_sections(
    docs: DataFrame,
    findings: DataFrame,
    word_spans: Callable[..., list[Span]],
    length: int,
) -> DataFrame:
    """Return ``(place, text)`` for repeated sections, ignoring those already fully removed."""

    def hash_sections(
        texts: list[bytes], removed_paragraphs: list[list | None]
    ) -> pa.Array:
        words = TokenizedTexts(texts)
        is_retained = np.ones(len(words.hashes), bool)
        for text, paragraphs, offset in zip(
            texts, removed_paragraphs, words.offsets.tolist()
        ):
            for start, end in word_spans(text, paragraphs):
                is_retained[offset + start : offset + end] = False
        retained_prefix_sums = np.append(0, np.cumsum(is_retained))

        text_indices, starts = words.syncmers(length)
        hashes = words.run_hashes(starts, starts + length).astype(np.int64)
        relative_starts = starts - words.offsets[text_indices]
        # Periodic text repeats a section every period. One per `length` words suffices for removal.
        selected = np.sort(
            np.unique(hashes + starts - relative_starts % length, return_index=True)[1]
        )
        selected = selected[
            (retained_prefix_sums[starts + length] > retained_prefix_sums[starts])[
                selected
            ]
        ]
        fields = pa.record_batch(
            {"start": relative_starts[selected], "hash": hashes[selected]}
        )
        return build_list_array(
            fields.to_struct_array(), text_indices[selected], len(texts)
        )

    def extract_sections(texts: list[bytes], starts: list[list[int]]) -> pa.Array:
        excerpts = [
            [(start, b" ".join(words[start : start + length])) for start in doc_starts]
            for words, doc_starts in zip(map(bytes.split, texts), starts)
        ]
        return pa.array(
            excerpts, pa.list_(pa.struct({"start": pa.int64(), "text": pa.binary()}))
        )

    text = F.col("text")
    section_hashes = map_texts(
        hash_sections,
        "ARRAY<STRUCT<start: BIGINT, hash: BIGINT>>",
        text,
        F.col("paragraphs"),
    )
    docs_with_findings = docs.join(findings.hint("merge"), "doc", "left")
    hashes_by_doc = docs_with_findings.select(
        "doc", section_hashes.alias("cut")
    ).dropDuplicates(["doc"])
    sections = materialize(hashes_by_doc).select("doc", F.inline("cut"))
    repeated_hashes = materialize_with_metrics(
        sections.groupBy("hash").count().filter("count > 1")
    )
    repeated_sections = join_with_prefilter(sections, repeated_hashes, "hash")
    starts_by_doc = materialize(
        repeated_sections.groupBy("doc").agg(F.collect_list("start").alias("starts"))
    )
    section_texts = map_texts(
        extract_sections,
        "ARRAY<STRUCT<start: BIGINT, text: BINARY>>",
        text,
        F.col("starts"),
    )
    return (
        docs.join(starts_by_doc.hint("merge"), "doc")
        .select("doc", section_texts.alias("quotes"))
        .select("doc", F.inline("quotes"))
        .selectExpr("struct(doc, start) AS place", "string(text) AS text")
    )
