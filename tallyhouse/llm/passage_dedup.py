"""Exact deduplication of long passages using a sparse suffix array.

Each window of ``min_words`` words selects a *minimiser*: the start position of its lowest-hashing
short n-gram, called the *head*. Identical windows select the same position, so only the suffixes
that start at minimisers need sorting, about one in eighteen.

1. Count the heads and drop suffixes whose head occurs only once.
2. Range-sort the remaining suffixes by their words, which also mitigates skew from common passages.
3. Compare adjacent suffixes to the right and extend the matches to the left. Where the combined
   match covers a full window, mark every occurrence except the earliest as a duplicate.
4. Merge overlapping duplicate windows into maximal passages and remove them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import build_list_array, map_texts, iter_text_chunks
from tallyhouse.llm.cutting import spans_to_tuples, remove_document_spans
from tallyhouse.llm.documents import document_key
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.text import SPANS_TYPE, merge_spans_by_doc
from tallyhouse.llm.words import TokenizedTexts, mix64
from tallyhouse.operators.joins import semi_join


def dedup_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each text every window of ``min_words`` words that occurred earlier.

    The earlier window may be in the same document and may differ in whitespace. All rows are
    returned, with two added columns: ``removed``, the passages as half-open character ranges of the
    original text, and ``n_removed``, their word count. Null, empty and short texts are unchanged,
    long texts are not truncated, and empty input returns no rows. Identical rows are not treated as
    duplicates of each other; see :mod:`tallyhouse.llm.documents` for how those, null ids, ties and
    other columns are handled.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    keyed = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    sample = map_texts(
        partial(_sample_minimisers, min_words),
        f"heads ARRAY<BIGINT>, echoes {SPANS_TYPE}",
        F.col("text"),
    )
    sampled = materialize(
        keyed.select("doc", sample.alias("sample")).select("doc", "sample.*")
    )
    # Materialize first: a range sort reads its input twice, once to sample the partition bounds.
    duplicates = _find_duplicate_windows(
        materialize(_find_shared_suffixes(keyed, sampled, min_words)), min_words
    )
    passages = materialize(
        merge_spans_by_doc(duplicates.union(sampled.select("doc", F.inline("echoes"))))
    )
    return remove_document_spans(
        docs, passages, lambda _, spans: spans_to_tuples(spans), id_col, text_col
    )


class _Minimisers:
    """Minimisers of a batch of texts, as parallel arrays. Word offsets are relative to each text.

    Attributes:
        owner: Index of the source text.
        position: Word offset at which the suffix starts.
        head: Hash of the suffix's leading words.
        start: Start offset of the first window that selects this minimiser.
        end: End offset of the last window that selects it.
        is_echo: Whether this span already occurred in the same text, as happens at every word of
            periodic text. Such a suffix is a known duplicate and does not need sorting.
    """

    def __init__(self, texts: list[bytes], min_words: int) -> None:
        words = TokenizedTexts(texts)
        self.owner, position, start, end = words.minimisers(
            min_words, _choose_head_length(min_words)
        )
        self.head = words.run_hashes(
            position, position + _choose_head_length(min_words)
        ).astype(np.int64)
        span_keys = words.run_hashes(start, end) + self.owner.astype(np.uint64)
        self.is_echo = np.ones(len(span_keys), bool)
        self.is_echo[np.unique(span_keys, return_index=True)[1]] = False
        text_start = words.offsets[self.owner]
        self.position = position - text_start
        self.start = start - text_start
        self.end = end - text_start


def _choose_head_length(min_words: int) -> int:
    """Return the head length in words.

    Longer heads produce fewer chance matches, while shorter heads produce fewer minimisers.
    """
    return max(min_words // 3, 1)


def _sample_minimisers(min_words: int, texts: list[bytes]) -> pa.Array:
    """Return each text's head hashes and the word ranges duplicated within that text."""
    minimisers = _Minimisers(texts, min_words)
    is_repeat = minimisers.is_echo
    continues_run = (
        is_repeat[1:] & is_repeat[:-1] & (minimisers.owner[1:] == minimisers.owner[:-1])
    )
    is_start = is_repeat & np.append(True, ~continues_run)
    is_end = is_repeat & np.append(~continues_run, True)
    repeat_spans = pa.StructArray.from_arrays(
        [minimisers.start[is_start], minimisers.end[is_end]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [
            build_list_array(
                minimisers.head[~is_repeat], minimisers.owner[~is_repeat], len(texts)
            ),
            build_list_array(repeat_spans, minimisers.owner[is_start], len(texts)),
        ],
        ["heads", "echoes"],
    )


def _find_shared_suffixes(
    docs: DataFrame, sampled: DataFrame, min_words: int
) -> DataFrame:
    """Return the suffixes whose head occurs more than once, with the words their windows cover.

    Those windows start between ``least`` and ``most`` words to the left of ``position``. Longer
    matches need no extra context, because their other windows have their own minimisers.
    """
    heads = sampled.select("doc", F.explode("heads").alias("head"))
    shared_heads = materialize(
        heads.groupBy("head").count().filter("count > 1").select("head")
    )
    heads_by_doc = materialize(
        semi_join(heads, shared_heads.hint("merge"), ["head"], hot_in=heads)
        .groupBy("doc")
        .agg(F.collect_set("head").alias("heads"))
    )

    def extract_suffix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield _extract_suffixes(batch[chunk], min_words)

    return (
        docs.join(heads_by_doc.hint("merge"), "doc")
        .withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(
            extract_suffix_batches,
            f"{docs.select('doc').schema.toDDL()}, position BIGINT, least BIGINT, most BIGINT,"
            " before BINARY, suffix BINARY",
        )
    )


def _extract_suffixes(docs: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    texts = docs["text"].to_pylist()
    minimisers = _Minimisers(texts, min_words)
    mask = ~minimisers.is_echo & np.isin(minimisers.head, docs["heads"].flatten())
    text_index = minimisers.owner[mask]
    position = minimisers.position[mask]
    start = minimisers.start[mask]
    words = [text.split() for text in texts]

    def join_words(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        spans = zip(text_index.tolist(), starts.tolist(), ends.tolist())
        return pa.array(
            [b" ".join(words[row][a:b]) + b" " for row, a, b in spans], pa.binary()
        )

    return pa.record_batch(
        {
            "doc": docs["doc"].take(text_index),
            "position": position,
            "least": position - (minimisers.end[mask] - min_words),
            "most": position - start,
            "before": join_words(start, position),
            "suffix": join_words(position, position + min_words),
        }
    )


def _find_duplicate_windows(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Return ``(doc, start, end)`` word ranges covered by windows that occurred earlier."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compare_neighbours(batch, min_words) for batch in batches)

    schema = f"{suffixes.select('doc').schema.toDDL()}, start BIGINT, end BIGINT, undecided BIGINT"
    candidates = materialize(
        suffixes.orderBy("suffix", "doc", "position").mapInArrow(
            compare_batches, schema
        )
    )
    location = F.struct("doc", "start")
    cross_batch = (
        candidates.filter("undecided IS NOT NULL")
        .withColumn(
            "is_later", location > F.min(location).over(Window.partitionBy("undecided"))
        )
        .filter("is_later")
    )
    within_batch = candidates.filter("undecided IS NULL")
    return within_batch.select("doc", "start", "end").union(
        cross_batch.select("doc", "start", "end")
    )


def _compare_neighbours(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Find the duplicate windows in one batch of sorted suffixes.

    The first and last head groups may extend into other batches. For these, each window's earliest
    occurrence in the batch is emitted with its hash in ``undecided``, to be resolved across batches.
    """
    position, min_shift, max_shift = (
        suffixes[name].to_numpy() for name in ("position", "least", "most")
    )
    text_parts = zip(suffixes["before"].to_pylist(), suffixes["suffix"].to_pylist())
    words = TokenizedTexts(before + suffix for before, suffix in text_parts)
    starts = words.offsets[:-1] + max_shift
    lcp = _compute_lcp_lengths(words, starts, min_words)
    head_group = np.cumsum(lcp < _choose_head_length(min_words))
    on_boundary = (head_group == head_group[0]) | (head_group == head_group[-1])
    rank = _rank_by_corpus_order(suffixes["doc"], position)
    corpus_order = np.argsort(rank)

    min_dup_shift = np.full(len(starts), min_words)
    max_dup_shift = np.full(len(starts), -1)
    undecided = []
    for shift in range(max_shift.max() + 1):
        rows = corpus_order[((min_shift <= shift) & (shift <= max_shift))[corpus_order]]
        right_group = np.cumsum(lcp < min_words - shift)[rows].astype(np.uint64)
        window_key = mix64(right_group) + words.run_hashes(
            starts[rows] - shift, starts[rows]
        )
        _, earliest, group = np.unique(
            window_key, return_index=True, return_inverse=True
        )
        earliest = rows[earliest]
        duplicates = rows[rank[rows] > rank[earliest][group]]
        min_dup_shift[duplicates], max_dup_shift[duplicates] = (
            np.minimum(min_dup_shift[duplicates], shift),
            shift,
        )
        pending = earliest[on_boundary[earliest]]
        undecided.append(np.stack([pending, np.full_like(pending, shift)]))

    confirmed = np.flatnonzero(max_dup_shift >= 0)
    pending, shift = np.concatenate(undecided, axis=1)
    hashes = words.run_hashes(
        starts[pending] - shift, starts[pending] - shift + min_words
    ).astype(np.int64)
    rows = np.append(confirmed, pending)
    return pa.record_batch(
        {
            "doc": suffixes["doc"].take(rows),
            "start": position[rows] - np.append(max_dup_shift[confirmed], shift),
            "end": position[rows]
            - np.append(min_dup_shift[confirmed], shift)
            + min_words,
            "undecided": pa.concat_arrays(
                [pa.nulls(len(confirmed), pa.int64()), pa.array(hashes)]
            ),
        }
    )


def _compute_lcp_lengths(
    words: TokenizedTexts, starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix with its predecessor, up to ``limit`` words."""
    index = starts[:, None] + np.arange(limit)
    padded = np.where(
        index < words.offsets[1:, None], words.hashes.take(index, mode="clip"), 0
    )
    return np.append(
        0, np.logical_and.accumulate(padded[1:] == padded[:-1], axis=1).sum(axis=1)
    )


def _rank_by_corpus_order(docs: pa.StructArray, position: np.ndarray) -> np.ndarray:
    """Return the dense rank of each ``(doc, position)`` in corpus order."""
    ids = pc.rank(
        docs.field("id"), null_placement="at_start", tiebreaker="dense"
    ).to_numpy()
    sort_keys = np.stack(
        [ids.astype(np.int64), docs.field("version").to_numpy(), position], axis=1
    )
    return np.unique(sort_keys, axis=0, return_inverse=True)[1].ravel()
