"""Recall tests for both MinHash operators on real documents, against an exact inverted index."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import accumulate

import pytest

from tallyhouse.llm import queries
from tests.llm.corpora import shingles


def find_exact_neighbors(
    texts: list[str], query_indices: Iterable[int]
) -> dict[int, list[int]]:
    """Map each query index to the indices of all other texts with Jaccard similarity >= 0.8."""
    query_shingles = {index: shingles(texts[index]) for index in query_indices}
    inverted_index = defaultdict(list)
    neighbors = {index: [] for index in query_shingles}
    for index, shingle_set in query_shingles.items():
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    for candidate, shingle_set in enumerate(map(shingles, texts)):
        for index, n_shared in Counter(
            i for shingle in shingle_set for i in inverted_index.get(shingle, ())
        ).items():
            if (
                index != candidate
                and n_shared
                / (len(query_shingles[index]) + len(shingle_set) - n_shared)
                >= 0.8
            ):
                neighbors[index].append(candidate)
    return neighbors


@pytest.fixture(
    scope="module", params=[("sf0.01", 1), ("sf0.1", 50)], ids=["all", "every 50th"]
)
def corpus(request, spark, data_root) -> tuple[str, list, int]:
    """Return the data directory, its sorted documents, and the stride for sampling query IDs."""
    data_dir = str(data_root / request.param[0])
    stride = request.param[1]
    return (
        data_dir,
        sorted(queries.read_corpus_table(spark, data_dir, "documents").collect()),
        stride,
    )


def test_jaccard_join_counts_all_true_neighbors(spark, corpus, record_property):
    data_dir, docs, stride = corpus
    query_indices = (
        index for index, doc in enumerate(docs) if doc.doc_id % stride == 0
    )
    neighbors = find_exact_neighbors([doc.text for doc in docs], query_indices)
    joined = sorted(queries.ngram_jaccard_join(spark, data_dir).collect())
    record_property("true links", sum(map(len, neighbors.values())))
    assert any(neighbors.values())
    for index, matches in neighbors.items():
        assert joined[index].n_links == len(matches)
        assert all(
            joined[neighbor].class_id == joined[index].class_id for neighbor in matches
        )


def test_paragraph_dedup_meets_target_recall(spark, corpus, record_property):
    data_dir, docs, stride = corpus
    paragraphs = [
        (doc.doc_id, start + len(text) - len(text.lstrip()), text.strip())
        for doc in docs
        for lines in [doc.text.split("\n")]
        for start, text in zip(
            accumulate((len(line) + 1 for line in lines), initial=0), lines
        )
    ]
    query_indices = (
        index
        for index, paragraph in enumerate(paragraphs)
        if paragraph[0] % stride == 0
    )
    neighbors = find_exact_neighbors([text for _, _, text in paragraphs], query_indices)
    duplicates = [
        paragraphs[index]
        for index, matches in neighbors.items()
        if matches and matches[0] < index
    ]

    removed_spans = dict(
        queries.paragraph_dedup(spark, data_dir)["doc_id", "removed"].collect()
    )
    n_removed = sum(
        any(
            span.start <= start and start + len(text) <= span.end
            for span in removed_spans[doc_id]
        )
        for doc_id, start, text in duplicates
    )
    record_property("removed of later paragraphs", (n_removed, len(duplicates)))
    assert n_removed >= 0.999 * len(duplicates) > 100
