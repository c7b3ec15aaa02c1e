"""Tests for mixture budgets against hand-computed values and sampling against a per-leaf sort."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    compute_leaf_budgets,
    sample_mixture,
)
from tallyhouse.llm.queries import build_default_recipe
from tests.builders import make_df, tuples
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    edge_case_documents,
    random_text,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
MIXTURE_LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1}, default=0),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]
LEAVES = ("web/en/a", "web/en/b", "web/de/a", "books/en/c", "spam/en/d")


@pytest.mark.parametrize(
    ("available", "total", "budgets"),
    [
        ((900, 900, 900, 900, 900), 1200, (300, 300, 300, 300)),
        ((50, 900, 900, 900, 900), 1200, (100, 500, 300, 300)),
        ((50, 100, 900, 900, 900), 1200, (100, 200, 600, 300)),
        ((50, 100, 25, 900, 900), 1200, (100, 200, 50, 850)),
        ((50, 100, 25, 5, 900), 1200, (100, 200, 50, 10)),
        ((900, 900, 900, 900, 900), 13, (4, 3, 3, 3)),
    ],
    ids=[
        "plenty",
        "source short",
        "language short",
        "domain short",
        "all short",
        "rounding",
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, available, total, budgets
):
    rows = [(leaf.split("/"), tokens) for leaf, tokens in zip(LEAVES, available)]
    leaves_df = make_df(spark, rows, "leaf ARRAY<STRING>, available BIGINT")
    actual = compute_leaf_budgets(
        leaves_df, MixtureRecipe(MIXTURE_LEVELS, total, max_epochs=2)
    ).collect()
    assert {"/".join(row.leaf): row.budget for row in actual} == dict(
        zip(LEAVES, budgets)
    )


def test_samples_full_epochs_then_partial_epoch_per_leaf(
    spark, crowded, monkeypatch, assert_native
):
    monkeypatch.setattr("tallyhouse.llm.mixing._MOST_SORTED_ROWS", 2)
    rng = Random(12)
    sources = ["hot"] * 2_000 + ["small"] * 35 + [None] * 100
    rows = [
        (n, random_text(rng, rng.randint(1, 19)), source)
        for n, source in enumerate(sources)
    ]
    rows += rows[::7] + [(*row, "odd") for row in edge_case_documents()]
    docs_df = documents(spark, rows, SCHEMA)
    recipe = MixtureRecipe(
        [MixtureLevel("source", {"hot": 5, "odd": 73})], 80_000, max_epochs=4, seed=3
    )

    candidates_by_source = defaultdict(list)
    draws = (
        F.expr(f"xxhash64(3L, {epoch}L, xxhash64(doc_id, text))") for epoch in range(4)
    )
    for row in docs_df.withColumn("draws", F.array(*draws)).collect():
        if n_tokens := len((row.text or "").encode().split()):
            candidates_by_source[row.source] += [
                ((*draw,), row.doc_id, n_tokens) for draw in enumerate(row.draws)
            ]
    expected = Counter()
    for source, candidates in candidates_by_source.items():
        remaining_budget = {"hot": 5_000, "odd": 73_000}.get(source, 1_000)
        for _, ties in groupby(sorted(candidates, key=lambda x: x[0]), lambda x: x[0]):
            for (epoch, draw), doc_id, n_tokens in ties if remaining_budget > 0 else ():
                expected[doc_id, epoch, draw, n_tokens] += 1
                remaining_budget -= n_tokens

    sampled_df = sample_mixture(docs_df, recipe)
    assert (
        Counter(
            (r.doc_id, r.epoch, r.draw, r.n_tokens)
            for r in collect_and_check_passthrough(sampled_df)
        )
        == expected
    )
    assert {epoch for _, epoch, _, _ in expected} == {0, 1, 2}
    assert_native(sampled_df)


def allocate_expected_budgets(
    total_budget: float, leaf_capacities: dict[tuple, int], levels: list[MixtureLevel]
) -> dict[tuple, float]:
    """Allocate leaf budgets by weight, redistributing any excess over a node's capacity."""
    if not levels:
        return {(): total_budget}
    subtrees, allocated = defaultdict(dict), {}
    for (name, *subpath), capacity in leaf_capacities.items():
        subtrees[name][tuple(subpath)] = capacity
    while unallocated := subtrees.keys() - allocated.keys():
        weights = {
            name: levels[0].weights.get(name, levels[0].default) for name in unallocated
        }
        budget_per_weight = (total_budget - sum(allocated.values())) / sum(
            weights.values()
        )
        capacities = {name: sum(subtrees[name].values()) for name in unallocated}
        saturated = {
            name: capacities[name]
            for name in unallocated
            if budget_per_weight * weights[name] >= capacities[name]
        }
        allocated |= saturated or {
            name: budget_per_weight * weights[name] for name in unallocated
        }
    return {
        (name, *subpath): budget
        for name in subtrees
        for subpath, budget in allocate_expected_budgets(
            allocated[name], subtrees[name], levels[1:]
        ).items()
    }


def test_default_recipe_matches_recursive_budget_allocation(spark):
    rng, recipe = Random(13), build_default_recipe()
    sources = ["src0", "src1", "src2", "src4", "src8", None]
    languages = ["en", "de", "fr", None]
    rows = [
        (
            n,
            random_text(rng, 3),
            *rng.choices(sources, (30, 9, 1, 2, 9, 1)),
            *rng.choices(languages),
        )
        for n in range(3_000)
    ]
    leaf_path = F.struct(*(level.name for level in recipe.levels))
    docs_df = make_df(spark, rows, f"{SCHEMA}, lang STRING").withColumn(
        "path", leaf_path
    )
    capacities = {
        path: 6 * n_docs for path, n_docs in docs_df.groupBy("path").count().collect()
    }

    sampled_tokens = dict(
        sample_mixture(docs_df, recipe).groupBy("path").sum("n_tokens").collect()
    )
    assert sampled_tokens == pytest.approx(
        allocate_expected_budgets(9_000, capacities, recipe.levels), abs=5
    )
    assert (
        0
        < sum(sampled_tokens[path] == capacities[path] for path in sampled_tokens)
        < len(sampled_tokens)
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(spark, [(n, None, "only") for n in range(200)], SCHEMA)
    recipe = MixtureRecipe([MixtureLevel("source")], total_tokens=500)

    def sample_doc_ids(df, recipe: MixtureRecipe) -> list[tuple]:
        return tuples(sample_mixture(df, recipe, tokens=F.lit(10)), "doc_id")

    baseline_ids = sample_doc_ids(docs_df, recipe)
    assert len(baseline_ids) == 50
    assert (
        baseline_ids
        == sample_doc_ids(docs_df.repartition(7), recipe)
        != sample_doc_ids(docs_df, replace(recipe, seed=1))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            documents(spark, [], SCHEMA), MixtureRecipe([MixtureLevel("source")])
        ).count()
        == 0
    )
