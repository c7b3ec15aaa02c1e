"""Tests for sparse suffix array deduplication against a brute-force sliding-window lookup."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.llm.cutting import remove_word_spans
from tallyhouse.llm.passage_dedup import dedup_passages
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    distinct_documents_in_order,
    edge_case_documents,
    random_text,
)


def brute_force(rows: list[tuple], width: int) -> Counter:
    seen, results = set(), {}
    for row in distinct_documents_in_order(rows):
        words, duplicate_indices = row[1].encode().split(), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                duplicate_indices.update(range(start, start + width))
            seen.add(window)
        results[row] = tuple(
            w for n, w in enumerate(words) if n not in duplicate_indices
        ), len(duplicate_indices)
    return Counter((row[0], *results.get(row, ((), 0))) for row in rows)


@pytest.mark.parametrize("width", [7, 50])
def test_removes_exactly_the_words_in_previously_seen_windows(spark, crowded, width):
    rng = Random(7)
    passage = random_text(rng, 3 * width).split()

    def random_excerpt() -> str:
        start = rng.randrange(2 * width)
        return " ".join(passage[start : start + rng.randint(width - 3, width + 3)])

    texts = [
        f"{random_text(rng, rng.randrange(9))}\n{random_excerpt()}  {random_text(rng, 5)}"
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, " ".join(passage), 2) for _ in range(10)]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(10)]
    texts += ["ha " * 200, f"start {'tick tock ' * 90}end", " ".join(passage * 2)]
    rows = [*enumerate(texts), *edge_case_documents()]

    deduped = collect_and_check_passthrough(
        dedup_passages(documents(spark, rows), min_words=width)
    )
    actual = (
        (r.doc_id, tuple((r.text or "").encode().split()), r.n_removed) for r in deduped
    )
    assert Counter(actual) == brute_force(rows, width)
    assert {(r.doc_id, r.text) for r in deduped if not r.n_removed} <= set(rows)
    for row in deduped:
        if row.doc_id in range(len(texts)):
            removed_words = (
                texts[row.doc_id][start:end].split() for start, end in row.removed
            )
            assert sum(map(len, removed_words)) == row.n_removed


def test_empty_input_returns_no_rows(spark):
    assert dedup_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("spans", "expected"),
    [
        ([(1, 2)], ("é\nc d", 1, [(2, 3)])),
        ([(2, 3)], ("é b\nd", 1, [(4, 5)])),
        ([(3, 4), (0, 1)], ("b\nc", 2, [(0, 1), (6, 7)])),
        ([(0, 3), (2, 4)], ("", 4, [(0, 7)])),
    ],
)
def test_span_removal_preserves_line_breaks_and_reports_character_offsets(
    spans, expected
):
    assert remove_word_spans("é b\nc d", spans) == expected
