"""Word shingling and MinHash signatures."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm.batches import decoded, build_list_array, map_texts
from tallyhouse.llm.words import TokenizedTexts, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two texts.
        shingle_words: Words per shingle, compared in lower case. A shorter text is one shingle.
        recall: Minimum probability that a pair exactly at the threshold becomes a candidate. More
            similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"out of range: {self}")

    def shingles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle."""
        lowercased = (decoded(text).lower().encode() for text in texts)
        return TokenizedTexts(lowercased).shingles(self.shingle_words)

    def shingle_sets(self, text: Column) -> Column:
        """Return an array column of each text's distinct shingle hashes."""

        def compute_distinct_hashes(texts: list[bytes]) -> pa.Array:
            text_indices, hashes = self.shingles(texts)
            order = np.lexsort((hashes, text_indices))
            text_indices = text_indices[order]
            hashes = hashes[order].astype(np.int64)
            is_first = (np.diff(text_indices, prepend=-1) != 0) | (
                np.diff(hashes, prepend=0) != 0
            )
            return build_list_array(
                hashes[is_first], text_indices[is_first], len(texts)
            )

        return map_texts(compute_distinct_hashes, "ARRAY<BIGINT>", text)

    def signatures(
        self, texts: Sequence[bytes], num_hashes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of texts with any words, and ``num_hashes`` MinHash values each."""
        text_indices, shingles = self.shingles(texts)
        starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        values = shingles.astype(np.uint32)
        seeds = mix64(np.arange(1, 2 * num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        minhashes = np.empty((num_hashes, len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for row, (multiplier, offset) in zip(minhashes, seeds.reshape(num_hashes, 2)):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=row)
        return text_indices[starts], minhashes.T.astype(np.uint64)


def compute_band_keys(minhashes: np.ndarray) -> np.ndarray:
    """Hash a (text, band, row) array of MinHash values to a signed 64-bit key per text and band."""
    keys = mix64(np.arange(1, minhashes.shape[1] + 1, dtype=np.uint64))
    for row in range(minhashes.shape[2]):
        keys = mix64(keys + minhashes[:, :, row])
    return keys.astype(np.int64)
