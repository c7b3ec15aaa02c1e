"""Byte-level BPE encoding and decoding with a published table of token ranks.

A regex splits each text into pre-tokens, and :mod:`tallyhouse.llm.rank_queue` merges each one
independently. Rows are independent too, so both directions run in a single pass without a shuffle.
Most pre-tokens in a corpus repeat, so each worker keeps a size-bounded cache of their token ids.
"""

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    WorkerSingleton,
    decoded,
    map_texts,
    iter_slices_by_size,
)
from tallyhouse.llm.rank_queue import merge_pairs

# Pre-tokenizer of the public 50k vocabularies: contractions, words, numbers, symbols and spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Four times the size of the largest public vocabularies, and about 20 MB to broadcast.
_RANK_LIMIT = 2**20
_MEMORY_BYTES = 160 * 2**20
# Python's memory overhead per cached pre-token, excluding its characters and ids.
_CACHE_ENTRY_BYTES = 140


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) >= _RANK_LIMIT:
            raise ValueError(
                f"ranks must be distinct and lie from 0 to {_RANK_LIMIT - 1}"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the pattern must have no capturing group")

    @classmethod
    def read(
        cls,
        name: str,
        directory: str | Path | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Load a vocabulary from a file with one base64 token and its rank per line.

        ``directory`` defaults to ``TOKENIZER_DIR``. The file is read only on the driver.
        """
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add each text's token ids as ``ids_col``. Special tokens are encoded as ordinary text.

    A null or empty text produces an empty list, and invalid UTF-8 is treated as U+FFFD. Texts and
    pre-tokens are never truncated. Among pairs of equal rank, the leftmost merges first. Duplicate
    rows get the same result, and empty input returns no rows. Other columns pass through, but an
    existing ``ids_col`` is overwritten.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, _Encoder, dict(vocabulary.ranks), vocabulary.pattern
    )
    ids = map_texts(
        lambda texts: encoder.get().encode(texts), "ARRAY<INT>", F.col(text_col)
    )
    return docs.withColumn(ids_col, ids)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    out_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids and add the resulting bytes as ``out_col``.

    The output is binary because a slice of ids may end mid-character. An empty list decodes to
    empty bytes. A null list, or one containing a null or unknown id, decodes to null, so invalid
    ids are never skipped silently. Other columns pass through, but an existing ``out_col`` is
    overwritten.
    """
    decode_table = WorkerSingleton(
        df.sparkSession, _build_decode_table, dict(vocabulary.ranks)
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([*_decode_token_ids(id_lists, decode_table.get())])

    decode_udf = F.arrow_udf(decode_batch, "BINARY").asNondeterministic()
    return df.withColumn(out_col, decode_udf(F.col(ids_col)))


class _Encoder:
    """Caching batch encoder. A batch's uncached pre-tokens are merged in one rank queue."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._limit = max(ranks.values()) + 1
        self._pattern = regex.compile(pattern)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> pa.Array:
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        pretokenized = [
            self._pattern.findall(decoded(text), concurrent=False) for text in texts
        ]
        self._learn(set(chain.from_iterable(pretokenized)).difference(self._known))
        packed = [
            b"".join(map(self._known.__getitem__, pretokens))
            for pretokens in pretokenized
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _learn(self, pretokens: set[str]) -> None:
        pretoken_by_bytes = {pretoken.encode(): pretoken for pretoken in pretokens}
        # A pre-token in the vocabulary maps to a single id, even if no merge sequence produces it.
        token_ids = {
            piece: [self._ranks[piece]]
            for piece in pretoken_by_bytes
            if piece in self._ranks
        }
        to_merge = [piece for piece in pretoken_by_bytes if piece not in token_ids]
        token_ids.update(zip(to_merge, merge_pairs(to_merge, self._ranks, self._limit)))
        for piece, ids in token_ids.items():
            self._known[pretoken_by_bytes[piece]] = packed = array("i", ids).tobytes()
            self._known_bytes += _CACHE_ENTRY_BYTES + len(piece) + len(packed)


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
    token_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(token_by_id.get, range(max(token_by_id) + 2)), pa.binary())


def _decode_token_ids(id_lists: pa.Array, decode_table: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    unknown_id = len(decode_table) - 1
    for chunk in iter_slices_by_size(sizes):
        ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
        tokens = decode_table.take(
            np.where((0 <= ids) & (ids < unknown_id), ids, np.int64(unknown_id))
        )
        offsets = pa.array(np.cumsum(np.append(0, sizes[chunk])), pa.int32())
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens, mask=id_lists[chunk].is_null()
        )
        yield pc.binary_join(token_lists, b"")
