"""Test automaton-based decontamination against brute-force n-gram matching."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.automaton import Automaton
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import make_df, tuples
from tests.comparison import get_physical_plan, written_plans
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    edge_case_documents,
    random_text,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RNG = Random(16)
QUESTION = random_text(RNG, 30)
ANSWER = random_text(RNG, 10)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, ANSWER),
    (10, f"{random_text(RNG, 5)} {QUESTION[:100]}"),
    (10, f"{random_text(RNG, 5)} {QUESTION[:100]}"),
    (3, "École, No. 9?"),
    (4, " ?! "),
    (5, None),
    (6, "la " * 12),
    (None, "nameless item"),
]
ROWS = [
    (
        1,
        f"\U0001f3ae {random_text(RNG, 20)} {QUESTION.upper().replace(' ', ',\n ')}. {random_text(RNG, 3)}",
    ),
    (2, " ".join(QUESTION.split()[-9:])),
    (3, f"x{ANSWER} and {ANSWER}x"),
    (4, f"{ANSWER}_{ANSWER} then (ÉCOLE no 9) but not école no 9"),
    (5, "la " * 40),
    (6, "a nameless item"),
    (7, f"{random_text(RNG, 100_000)} {ANSWER}"),
    *edge_case_documents(),
]


def find_words(text: str | None) -> list[re.Match]:
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def brute_force(text: str | None) -> tuple:
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in BENCHMARK_ITEMS:
        words = [match[0] for match in find_words(item_text)]
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    word_matches = find_words(text)
    words = [match[0] for match in word_matches]
    hit_indexes = set()
    item_ids = set()
    for width in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - width + 1):
            if matched_ids := item_ids_by_ngram.get(
                tuple(words[start : start + width])
            ):
                hit_indexes.update(range(start, start + width))
                item_ids |= matched_ids
    starts = [
        word_matches[i].start() for i in sorted(hit_indexes) if i - 1 not in hit_indexes
    ]
    ends = [
        word_matches[i].end() for i in sorted(hit_indexes) if i + 1 not in hit_indexes
    ]
    return (
        len(words),
        len(hit_indexes),
        sorted(map(str, item_ids - {None})),
        list(zip(starts, ends)),
    )


def test_hit_counts_item_ids_and_offsets_match_brute_force(spark):
    docs_df = documents(spark, ROWS).withColumn("hits", F.lit("stale"))
    benchmark_df = documents(spark, BENCHMARK_ITEMS * 2, BENCHMARK_SCHEMA)
    rows = collect_and_check_passthrough(find_contamination(docs_df, benchmark_df))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids, row.hits) == brute_force(row.text)
    assert {row.doc_id for row in rows if row.n_hit} == {1, 4, 5, 6, 7}


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.text("123", min_size=1, max_size=6)),
    strategies.integers(0, 400),
)
def test_automaton_finds_all_occurrences_of_overlapping_patterns(patterns, text_length):
    text = "".join(Random(text_length).choices("0111222333", k=text_length))
    pattern_symbols, text_symbols = (
        np.array(list(map(int, s)), int) for s in ("".join(patterns), text)
    )
    lengths = np.array(list(map(len, patterns)), int)
    automaton = Automaton(pattern_symbols, np.cumsum(lengths) - lengths, lengths)
    expected = {
        (start, start + len(pattern), state)
        for pattern, state in zip(patterns, automaton.final_states)
        for start in range(text_length)
        if text.startswith(pattern, start)
    }
    actual = [
        match for batch in automaton.matches(text_symbols) for match in zip(*batch)
    ]
    assert sorted(actual) == sorted(expected)


def test_multi_megabyte_benchmark_scans_corpus_once(spark, tmp_path):
    words = random_text(RNG, 30_000).split()
    items = [(item_id, " ".join(RNG.choices(words, k=60))) for item_id in range(10_000)]
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    rows = [
        (1, f"{items[0][1]} and {items[-1][1]}"),
        (2, " ".join(RNG.choices(words, k=500))),
    ]
    documents(spark, rows).coalesce(1).write.parquet(str(tmp_path / "corpus.parquet"))
    docs_df = spark.read.parquet(str(tmp_path / "corpus.parquet"))

    with written_plans() as plans:
        result_df = find_contamination(docs_df, benchmark_df)
    assert "".join([*plans, get_physical_plan(result_df)]).count("corpus.parquet") == 1
    assert "Exchange" not in get_physical_plan(result_df)
    assert tuples(result_df, "doc_id", "n_hit", "item_ids") == [
        (1, 120, ["0", "9999"]),
        (2, 0, []),
    ]
    with pytest.raises(TallyhouseError, match="max_benchmark_bytes"):
        find_contamination(docs_df, benchmark_df, max_benchmark_bytes=3_000_000)


def test_drop_contaminated_leaves_clean_documents_unchanged(spark):
    docs_df = documents(spark, ROWS).withColumn("n_hit", F.lit("own"))
    clean_df = drop_contaminated(
        docs_df, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert tuples(clean_df) == tuples(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 4, 5, 6, 7)")
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, ROWS[1:2]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert tuples(result_df, "n_words", "n_hit", "item_ids", "hits") == [(9, 0, [], [])]
