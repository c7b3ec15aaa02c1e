"""Test byte-level BPE against a naive implementation, against tiktoken, and by round trip."""

from random import Random
from time import process_time

import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Vocabulary, decode, encode
from tallyhouse.llm.rank_queue import RankQueue, merge_pairs
from tests.builders import make_df, tuples
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    edge_case_documents,
    random_text,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read("byte_bpe_50k.tiktoken")


def make_tiktoken_encoder(vocabulary: Vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def naive_bpe_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        _, index = min(candidates)
        parts[index : index + 2] = [pairs[index]]


def byte_string_strategy(**size_bounds):
    return strategies.text("ab", **size_bounds).map(str.encode)


@settings(database=None, deadline=None, max_examples=300)
@given(
    strategies.lists(byte_string_strategy(min_size=2, max_size=5), unique=True),
    strategies.lists(byte_string_strategy(min_size=1, max_size=40)),
)
def test_merge_pairs_matches_naive_bpe_even_if_long_tokens_rank_first(tokens, pieces):
    ranks = BYTE_RANKS | {token: 256 + 97 * index for index, token in enumerate(tokens)}
    merged = merge_pairs(pieces, ranks, max(ranks.values()) + 1)
    assert merged == [naive_bpe_encode(piece, ranks) for piece in pieces]


def test_rank_queue_pops_minimum_including_entries_pushed_during_iteration():
    queue, popped = RankQueue(70_000), []
    for entry in [(69_999, 0), (300, 9), (300, 2), (300, 5)]:
        queue.push(*entry)
    for entry in queue:
        popped.append(entry)
        if entry == (300, 2):
            queue.push(0, 7)
            queue.push(300, 6)
    assert popped == [(300, 2), (0, 7), (300, 5), (300, 6), (300, 9), (69_999, 0)]


def test_merge_time_is_roughly_linear_in_pre_token_length(vocabulary):
    def time_merge(length: int) -> float:
        piece = "".join(Random(0).choices("aeinrst", k=length)).encode()
        start_time = process_time()
        merge_pairs([piece], vocabulary.ranks, len(vocabulary.ranks))
        return process_time() - start_time

    assert time_merge(400_000) < 100 * time_merge(20_000)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, crowded, name):
    vocabulary = Vocabulary.read(name)
    texts = [
        "It's  'Tis we'LL 12345 ½²  \n\n x\u00a0\u2003y\x1c\x00 \u0301e <|endoftext|>  ",
        "a" * 20_000 + " " * 3_000 + "=" * 5_000,
        random_text(Random(1), 4_000).replace(" ", ""),
    ]
    rows = [*edge_case_documents(), *enumerate(texts)]
    docs_df = documents(spark, rows).withColumn("token_ids", F.lit("stale"))
    results = collect_and_check_passthrough(
        decode(encode(docs_df, vocabulary), vocabulary)
    )
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert len(results) == len(rows)
    for row in results:
        text = row.text or ""
        assert (row.token_ids, row.decoded) == (tiktoken_encode(text), text.encode())


def test_pre_token_cache_eviction_does_not_change_token_ids(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.bpe._MEMORY_BYTES", 0)
    # No merge produces the last token, so it only matches as a whole pre-token.
    custom_vocabulary = Vocabulary(BYTE_RANKS | {b"ab": 256, b" xyz": 900})
    docs_df = spark.range(200, numPartitions=1).selectExpr("'abc xyz xyzz' AS text")
    token_ids_df = encode(docs_df, custom_vocabulary).select("token_ids").distinct()
    assert tuples(token_ids_df) == [([256, 99, 900, 32, 120, 121, 122, 122],)]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 300], [], None, [104, None], [104, 299], [-1], [2**40], [195]]
    df = make_df(
        spark, enumerate(id_lists), "number INT, token_ids ARRAY<BIGINT>"
    ).coalesce(1)
    decoded = (
        decode(df, Vocabulary(BYTE_RANKS | {b"ey": 300})).orderBy("number").collect()
    )
    assert [row.decoded for row in decoded] == [b"hey", b"", *[None] * 5, b"\xc3"]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
    docs_df = spark.range(3).selectExpr("string(id) AS text")
    assert "Exchange" not in get_physical_plan(
        decode(encode(docs_df, vocabulary), vocabulary)
    )


@pytest.mark.parametrize(
    ("arguments", "problem"),
    [
        ([{b"a": 0}], "single byte"),
        ([BYTE_RANKS | {b"ab": 7}], "distinct"),
        ([BYTE_RANKS, "(.)"], "group"),
    ],
)
def test_rejects_invalid_vocabulary(arguments, problem):
    with pytest.raises(ValueError, match=problem):
        Vocabulary(*arguments)
