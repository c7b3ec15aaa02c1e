"""Test batch tokenization and hashing against splitting each text individually."""

from itertools import accumulate

from hypothesis import given, settings, strategies

from tallyhouse.llm.words import TokenizedTexts

BYTE_FRAGMENTS = strategies.sampled_from(
    [b"a", b"b", b"\0", b"\xa0", b"seven..", b" ", b"\n", b"\x0b"]
)


@settings(database=None, deadline=None, max_examples=500)
@given(strategies.lists(strategies.lists(BYTE_FRAGMENTS, max_size=60).map(b"".join)))
def test_hashes_match_if_and_only_if_tokens_match(texts):
    texts += [
        b"x" * size + suffix for size in (7, 8, 23, 24, 99) for suffix in (b"y", b"z")
    ] * len(texts)
    expected_tokens = [text.split() for text in texts]
    tokenized = TokenizedTexts(texts)
    assert tokenized.offsets.tolist() == list(
        accumulate(map(len, expected_tokens), initial=0)
    )
    pairs = set(zip(sum(expected_tokens, []), tokenized.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
