"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from math import prod
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import tiles
from tallyhouse.llm.jaccard_join import LshForest, drop_near_duplicates, jaccard_join
from tallyhouse.llm.minhash import SimilarityConfig
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    find_connected_components,
    edge_case_documents,
    random_text,
    find_similar_pairs,
)


def corpus() -> list[tuple]:
    rng = Random(1)
    base, chain_text, prefix, boundary_text = (
        random_text(rng, 150),
        random_text(rng, 90),
        random_text(rng, 60),
        random_text(rng, 14),
    )
    texts = [base] * 30 + [
        replace_random_words(rng, base, rng.choice((1, 1, 1, 2, 3))) for _ in range(90)
    ]
    texts += [chain_text := replace_random_words(rng, chain_text) for _ in range(12)]
    texts += [f"{prefix} {random_text(rng, rng.randint(2, 30))}" for _ in range(40)]
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 2)[0],
        "Two words",
        "two\n\tWORDS",
        "two words more",
    ]
    texts += [random_text(rng, 50) for _ in range(20)] + rng.sample(texts, 15)
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_documents(), (9010, "")]
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))


ROWS = corpus()
SIMILAR_PAIRS = find_similar_pairs([text for _, text in ROWS])
COMPONENT_IDS = find_connected_components(len(ROWS), SIMILAR_PAIRS)


def assert_matches_brute_force(spark, rows: list[tuple]) -> None:
    pairs = find_similar_pairs([text for _, text in rows])
    component_ids = find_connected_components(len(rows), pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    expected = [
        (*row, rows[component_ids[index]][0], degrees[index])
        for index, row in enumerate(rows)
    ]

    actual = collect_and_check_passthrough(
        jaccard_join(documents(spark, rows).withColumn("N_Links", F.lit("stale")))
    )
    assert Counter(
        (r.doc_id, r.text, r.class_id, r.n_links) for r in actual
    ) == Counter(expected)


@pytest.fixture
def tiled(monkeypatch) -> list[int]:
    """Record how many rows each comparison replicates to its tiles."""
    row_counts, original_tiles = [], tiles._tiles

    def tiles_spy(df):
        row_counts.append(original_tiles(df).count())
        return original_tiles(df)

    monkeypatch.setattr(tiles, "_tiles", tiles_spy)
    return row_counts


@pytest.mark.parametrize("crowd", [3, 1_000])
def test_clusters_and_link_counts_match_brute_force(spark, crowded, monkeypatch, crowd):
    monkeypatch.setattr(tiles, "_SMALL_CELL_TEXTS", 16)
    monkeypatch.setattr("tallyhouse.llm.crowds._BLOCK_SHINGLES", 3_000)
    monkeypatch.setattr("tallyhouse.llm.verification._CROWD", crowd)
    assert_matches_brute_force(spark, ROWS)


def test_templated_pages_with_shared_phrases_match_brute_force(spark):
    rng = Random(19)
    templates = [random_text(rng, 100), random_text(rng, 40)]
    templates.append(replace_random_words(rng, templates[0]))
    phrases = [random_text(rng, rng.randint(1, 14)) for _ in range(120)]

    def make_page() -> str:
        page_phrases = rng.choices(
            phrases, [1 / rank for rank in range(1, 121)], k=rng.randint(0, 3)
        )
        return " ".join(
            [rng.choice(templates), *page_phrases, random_text(rng, rng.randint(0, 12))]
        )

    assert_matches_brute_force(spark, [(doc_id, make_page()) for doc_id in range(900)])


def test_dense_cluster_is_counted_without_tiling(spark, tiled):
    rng = Random(18)
    template = random_text(rng, 150)
    docs_df = documents(
        spark,
        [(doc_id, replace_random_words(rng, template)) for doc_id in range(3_000)],
    )

    counts_df = jaccard_join(docs_df).groupBy("class_id", "n_links").count()
    assert counts_df.collect() == [(0, 2_999, 3_000)]
    assert tiled and not any(tiled)


@pytest.mark.parametrize(
    "own_words", [[30], range(3, 33)], ids=["no links", "many links"]
)
def test_loosely_similar_group_replicates_few_rows_to_tiles(spark, tiled, own_words):
    rng = Random(20)
    pages_per_length = 6_000 // len(own_words)
    template = random_text(rng, 100)
    rows = [
        (doc_id, f"{template} page{doc_id} {random_text(rng, num_unique - 1)}")
        for doc_id, num_unique in enumerate([*own_words] * pages_per_length)
    ]
    joined_df = jaccard_join(documents(spark, rows))
    actual = (
        joined_df.selectExpr("size(split(text, ' ')) - 100", "n_links")
        .distinct()
        .collect()
    )
    # Any two pages share 96 shingles, so they are similar if their unique shingles total at most 24.
    assert sorted(actual) == [
        (
            num_unique,
            sum(
                pages_per_length - (num_unique == other)
                for other in own_words
                if num_unique + other <= 24
            ),
        )
        for num_unique in own_words
    ]
    assert sum(tiled) < len(rows) / 10


def test_near_duplicates_match_on_original_text_but_ignore_unrelated_originals(spark):
    rng = Random(21)
    lines = [random_text(rng, 40) for _ in range(5)]
    other_text = random_text(rng, 50)
    full_text = "\n".join(lines)
    edited_line = replace_random_words(rng, lines[2])
    original_rows = [
        (1, full_text),
        (2, full_text.replace(lines[2], edited_line)),
        (3, full_text),
        (0, other_text),
        (4, other_text),
    ]
    rows = [
        (1, full_text),
        (2, edited_line),
        (3, random_text(rng, 50)),
        (4, other_text),
        (5, None),
        (None, "x"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), uncut=documents(spark, original_rows)
    )
    assert {row.doc_id for row in collect_and_check_passthrough(deduped_df)} == {
        1,
        3,
        4,
        5,
        None,
    }


def test_keeps_one_row_per_cluster(spark):
    deduped_rows = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, ROWS))
    )
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(
        ROWS[i] for i in set(COMPONENT_IDS)
    )


def test_empty_input_returns_no_rows(spark):
    joined_df = jaccard_join(documents(spark, []))
    assert joined_df.count() == 0 and joined_df.columns[-2:] == ["class_id", "n_links"]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.999), (0.8, 0.9999), (0.75, 0.99)]
)
def test_prefixes_are_longest_that_meet_target_recall(threshold, recall):
    def collision_probability(lengths: list[int]) -> float:
        return 1 - prod(1 - threshold**length for length in lengths)

    shortest, *others = sorted(
        LshForest().prefix_lengths(SimilarityConfig(threshold, recall=recall))
    )
    assert (
        collision_probability([shortest + 1, *others])
        < recall
        <= collision_probability([shortest, *others])
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="add trees"):
        LshForest().prefix_lengths(SimilarityConfig(threshold=0.3))


def test_minhashes_collide_independently_at_jaccard_similarity_rate():
    rng = Random(2)
    texts = []
    for _ in range(400):
        prefix = random_text(rng, 84)
        texts += [f"{prefix} {random_text(rng, 10)}".encode() for _ in range(2)]
    _, minhashes = SimilarityConfig().signatures(texts, 192)
    collisions = minhashes[::2] == minhashes[1::2]
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert np.all(collisions.reshape(400, -1, 6), axis=2).mean() == pytest.approx(
        0.8**6, abs=0.015
    )
