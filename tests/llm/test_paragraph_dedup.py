"""Tests for paragraph deduplication against a brute-force pairwise comparison."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.paragraph_dedup import Banding, dedup_paragraphs
from tallyhouse.llm.words import TokenizedTexts
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    distinct_documents_in_order,
    find_connected_components,
    edge_case_documents,
    random_text,
    find_similar_pairs,
)


def find_duplicate_paragraphs(rows: list[tuple]) -> set[tuple]:
    occurrences = [
        (row, index, paragraph)
        for row in distinct_documents_in_order(rows)
        for index, paragraph in enumerate(row[1].split("\n"))
        if paragraph.split()
    ]
    component_ids = find_connected_components(
        len(occurrences),
        find_similar_pairs([occurrence[2] for occurrence in occurrences]),
    )
    return {
        occurrence[:2]
        for i, occurrence in enumerate(occurrences)
        if component_ids[i] != i
    }


def brute_force(rows: list[tuple]) -> list[tuple]:
    duplicates = find_duplicate_paragraphs(rows)

    def remove_duplicates(row: tuple) -> str:
        return "\n".join(
            p for i, p in enumerate(row[1].split("\n")) if (row, i) not in duplicates
        )

    return [(row[0], row[1] and remove_duplicates(row)) for row in rows]


def find_duplicate_section_words(rows: list[tuple]) -> set[tuple]:
    """Return ``(row, word index)`` for each word in a duplicate section, by brute force."""
    sections = {}
    duplicate_paragraphs = find_duplicate_paragraphs(rows)
    for row in distinct_documents_in_order(rows):
        words, paragraphs = row[1].encode().split(), enumerate(row[1].split("\n"))
        is_removed = [
            (row, index) in duplicate_paragraphs
            for index, paragraph in paragraphs
            for _ in paragraph.split()
        ]
        hashes = TokenizedTexts(words).hashes.tolist()
        for start in range(len(words) - 25):
            window = slice(start, start + 26)
            if min(hashes[window]) in (hashes[start], hashes[start + 25]) and not all(
                is_removed[window]
            ):
                text = b" ".join(words[window]).decode()
                sections.setdefault((row, text, start // 26), (row, start, text))
    counts = Counter(text for _, _, text in sections.values())
    doc_order = {row: i for i, row in enumerate(distinct_documents_in_order(rows))}
    repeated = [section for section in sections.values() if counts[section[2]] > 1]
    repeated.sort(key=lambda section: (doc_order[section[0]], section[1]))
    component_ids = find_connected_components(
        len(repeated), find_similar_pairs([text for _, _, text in repeated])
    )
    return {
        (row, word_index)
        for (row, start, _), first_index in zip(repeated, component_ids)
        if row != repeated[first_index][0] or start >= repeated[first_index][1] + 26
        for word_index in range(start, start + 26)
    }


def test_default_settings_match_brute_force_paragraph_and_section_dedup(spark):
    rng = Random(5)
    passages = [random_text(rng, n_words) for n_words in (20, 30, 50, 51, 75, 140)]
    pool = [
        *passages,
        *(
            replace_random_words(rng, passages[5], n_changes)
            for n_changes in (1, 2, 3, 5, 8)
        ),
    ]
    pool += ["la " * 300, "tick tock tack " * 60, "Read more"]

    def random_paragraph() -> str:
        prefix, suffix = (random_text(rng, rng.choice([0, 0, 3, 90])) for _ in range(2))
        return (
            f"{prefix} {rng.choice(pool).replace(' ', rng.choice('   \n'), 1)} {suffix}"
        )

    rows = [
        (n, "\n".join(random_paragraph() for _ in range(rng.randint(1, 3))))
        for n in range(60)
    ]
    rows += [(60, rows[7][1]), *edge_case_documents()]
    duplicate_paragraphs = find_duplicate_paragraphs(rows)
    duplicate_words = find_duplicate_section_words(rows)

    deduped = collect_and_check_passthrough(
        dedup_paragraphs(documents(spark, rows).withColumn("was", F.col("text")))
    )
    assert Counter((row.doc_id, row.was) for row in deduped) == Counter(rows)
    for result in deduped:
        row = result.doc_id, result.was
        paragraphs = enumerate((result.was or "").split("\n"))
        words = [
            (index, word)
            for index, paragraph in paragraphs
            for word in paragraph.split()
        ]
        expected_words = [
            word
            for word_index, (index, word) in enumerate(words)
            if (row, index) not in duplicate_paragraphs
            and (row, word_index) not in duplicate_words
        ]
        assert ((result.text or "").split(), result.n_removed) == (
            expected_words,
            len(words) - len(expected_words),
        )


def test_keeps_only_first_paragraph_per_connected_component(spark, crowded):
    rng = Random(3)
    common_text, chained_text = random_text(rng, 80), random_text(rng, 70)
    pool = [common_text] * 20 + [
        replace_random_words(rng, common_text, rng.randint(1, 3)) for _ in range(30)
    ]
    pool += [chained_text := replace_random_words(rng, chained_text) for _ in range(10)]
    pool += (
        [random_text(rng, 19)] * 5
        + [random_text(rng, 20)] * 5
        + [random_text(rng, 30) for _ in range(40)]
    )
    rows = [
        (doc_id, "\n".join(rng.sample(pool, rng.randint(1, 4)))) for doc_id in range(60)
    ]
    rows += edge_case_documents()

    deduped = collect_and_check_passthrough(
        dedup_paragraphs(documents(spark, rows), passage_words=None)
    )
    assert Counter((row.doc_id, row.text) for row in deduped) == Counter(
        brute_force(rows)
    )


def test_removes_duplicate_short_paragraphs_and_documents(spark):
    rng = Random(7)
    paragraphs = [random_text(rng, n_words) for n_words in (1, 4, 5, 19)]
    text = "\n".join(paragraphs)
    unique_text = random_text(rng, 3)
    rows = [
        (1, text),
        (2, text),
        (3, paragraphs[0]),
        (4, f"{unique_text}\n{paragraphs[1]}"),
        (5, f"{paragraphs[3]} more"),
        (6, f"{paragraphs[1]} more"),
    ]
    deduped = collect_and_check_passthrough(dedup_paragraphs(documents(spark, rows)))
    assert sorted((row.doc_id, row.text, row.n_removed) for row in deduped) == [
        (*rows[0], 0),
        (2, "", 29),
        (3, "", 1),
        (4, unique_text, 4),
        (5, "", 20),
        (*rows[5], 0),
    ]


def test_removes_embedded_duplicate_passage_and_keeps_surrounding_text(spark):
    rng = Random(4)
    passages = [random_text(rng, n_words) for n_words in (50, 60, 200)]
    doc_parts = [
        (random_text(rng, 300), passage, random_text(rng, 300))
        for passage in passages * 3
    ]
    rows = [
        (doc_id, " ".join(parts)) for doc_id, parts in enumerate(doc_parts)
    ] + edge_case_documents()
    deduped_by_id = {
        row.doc_id: row
        for row in collect_and_check_passthrough(
            dedup_paragraphs(documents(spark, rows))
        )
    }

    for index, (prefix, passage, suffix) in enumerate(doc_parts):
        row = deduped_by_id[index]
        if index < len(passages):
            assert (row.text, row.n_removed, row.removed) == (rows[index][1], 0, [])
            continue
        ((start, end),) = row.removed
        assert rows[index][1][start:end] in passage
        assert row.n_removed >= max(26, len(passage.split()) - 48)
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
    assert [deduped_by_id[doc_id].text for doc_id in (9001, 9002, 9007)] == [
        None,
        "",
        "",
    ]
    assert deduped_by_id[9005].n_removed == deduped_by_id[-9008].n_removed == 0


def test_empty_input_returns_no_rows(spark):
    assert dedup_paragraphs(documents(spark, [])).count() == 0


def test_banding_uses_fewest_bands_that_meet_target_recall():
    banding = Banding.tuned(SimilarityConfig(), max_hashes=64)
    assert banding == Banding(bands=14, rows=4)
    assert Banding(13, 4).chance(0.8) < 0.999 <= banding.chance(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(SimilarityConfig(), max_hashes=3)
