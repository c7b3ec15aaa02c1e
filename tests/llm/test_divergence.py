"""Test the divergence audit against a brute-force sum over all terms and source pairs."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import divergence
from tallyhouse.llm.divergence import compute_term_shares
from tallyhouse.llm.pattern_tree import PatternTree
from tests.builders import tuples
from tests.llm.corpora import documents, edge_case_documents, random_text

SCHEMA = "lang STRING, source STRING, text STRING"
TERM_PATTERN = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows: list[tuple], min_documents: int = 10) -> tuple[list, list]:
    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    def smoothed_shares(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def rank_items(group_key: tuple, scores: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group_key, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = TERM_PATTERN.findall(text.encode().lower().decode())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    pairs, distinctive_terms = [], []
    for lang, source_counts in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        shares = {
            source: smoothed_shares(source_counts[source], vocab)
            for source in source_counts
        }
        q = smoothed_shares(sum(source_counts.values(), Counter()), vocab)
        for source, p in shares.items():
            other_sources = shares.keys() - {source}
            divergences = {
                other: sum(
                    term_divergence(p[term], shares[other][term]) for term in vocab
                )
                for other in other_sources
            }
            overrepresented = {
                t: term_divergence(p[t], q[t])
                for t in vocab
                if source_counts[source][t] and p[t] > q[t]
            }
            pairs += rank_items((lang, source), divergences)
            distinctive_terms += rank_items((lang, source), overrepresented)[:10]
    return sorted(pairs, key=repr), sorted(distinctive_terms, key=repr)


def corpus() -> list[tuple]:
    rng = Random(21)
    words = [
        *random_text(rng, 300).split(),
        "ÉCOLE",
        "École",
        "école",
        "a1b",
        "x_y",
        "\uffff",
        "🎮",
    ]
    weights = [1 / (rank % 60 + 1) for rank in range(len(words))]
    rows = [
        (
            rng.choice(["en", "en", "de", None, ""]),
            rng.choice(["hot"] * 4 + ["a", "B", "é", "\uffff", "🎮", "", None]),
            rng.choice(" ,\n").join(rng.choices(words, weights, k=rng.randint(1, 80))),
        )
        for _ in range(700)
    ]
    rows += [("en", "odd", text) for _, text in edge_case_documents()]
    rows += [
        ("en", "mute", "12 + 3"),
        ("en", "mute too", None),
        ("en", "loud", "la " * 50_000),
    ]
    rows += [("en", "twin", "tie untie la")] * 10 + [("en", "rare", "almost")] * 9
    return rows + [("few", "a", "word"), ("few", "b", ""), ("lone", "a", "word")]


def test_divergences_and_ranks_match_brute_force(spark, crowded, monkeypatch):
    monkeypatch.setattr(divergence, "_TREE_ITEMS", 60)
    rows = corpus()
    conflicting_columns = dict.fromkeys(
        ("id", "term", "count", "share", "item", "rank"), F.lit(0)
    )
    shares = compute_term_shares(
        documents(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )
    expected_pairs, expected_terms = brute_force(rows)
    assert (
        tuples(shares.pairs()) == expected_pairs
        and ("few", "a", "b", 0, 1) in expected_pairs
    )
    assert tuples(shares.telling_terms()) == expected_terms


def test_column_names_and_min_documents_are_configurable(spark):
    rows = corpus()[:80]
    docs_df = documents(spark, rows, "source STRING, site STRING, body STRING")
    column_kwargs = {"lang_col": "source", "source_col": "site", "text_col": "body"}
    shares = compute_term_shares(docs_df, min_documents=1, **column_kwargs)
    assert (tuples(shares.pairs()), tuples(shares.telling_terms())) == brute_force(
        rows, 1
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (None, "a", "")]], ids=["none", "blank"]
)
def test_corpus_without_terms_has_zero_divergence(spark, rows):
    shares = compute_term_shares(documents(spark, rows, SCHEMA))
    assert (tuples(shares.pairs()), tuples(shares.telling_terms())) == brute_force(rows)


def test_scaled_share_is_exact_for_very_large_counts(spark):
    count, total = 7 * 10**12 + 1, 3 * 10**13 + 11
    share = (
        spark.range(1)
        .select(divergence._scaled_share(f"{count}L", f"{total}L"))
        .first()[0]
    )
    assert share == 1 + 10**9 * (count + 2) // total


def test_pattern_tree_counts_all_pairs_and_visits_shared_prefixes_once():
    rows = {"abc": 5, "abd": 2, "ab": 1, "bc": 3, "e": 4}
    tree = PatternTree()
    expected = Counter()
    actual = Counter()
    num_visits = 0
    for row, multiplicity in rows.items():
        tree.insert(row, multiplicity)
        expected.update(dict.fromkeys(combinations(row, 2), multiplicity))
    for ancestors, nodes in tree.combinations():
        for ancestor, node in zip(ancestors, nodes):
            actual[tree.items[ancestor], tree.items[node]] += tree.multiplicities[node]
            num_visits += 1
    assert actual == expected and num_visits == 6
