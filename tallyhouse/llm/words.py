"""Vectorized hashing of words and word n-grams over a batch of texts."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = bytes(bytes([code]).isspace() for code in range(256))
_LEADING_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
# Longer words are rare, so they are hashed individually.
_SHORT_WORD_BYTES = 24


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of each word, splitting on ASCII whitespace."""
    is_space = np.frombuffer((b" %b " % text).translate(_IS_SPACE), bool)
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Attributes:
        hashes: One 64-bit hash per word.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Iterable[bytes]) -> None:
        texts = list(texts)
        starts, ends = find_word_boundaries(joined := b" ".join(texts)).T
        self.hashes = _hash_words(joined, starts, ends - starts)
        self.offsets = starts.searchsorted(
            np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

        powers = np.cumprod(np.full(len(self.hashes) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros_like(powers)
        np.cumsum(self.hashes * powers[:-1], out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(pow(_HASH_BASE, -len(powers), 2**64))

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent rolling hash of each word range ``[start, end)``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def minimisers(self, width: int, ngram_size: int) -> tuple[np.ndarray, ...]:
        """Select the n-gram with the minimum hash in every window of ``width`` words.

        Identical windows select the same n-gram regardless of position. Returns each minimiser's
        text index and first word index, and the start and end of the word range covered by the
        windows that select it.
        """
        positions = np.arange(max(len(self.hashes) - ngram_size + 1, 0))
        packed_keys = self.run_hashes(
            positions, positions + ngram_size
        ) >> 32 << 32 | positions.astype(np.uint64)
        text_indexes, window_starts = self._first_words(
            np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        min_keys = _sliding_window_min(packed_keys, width - ngram_size + 1)[
            window_starts
        ]
        min_positions = (min_keys & 0xFFFFFFFF).astype(np.int64)
        first = np.flatnonzero(np.diff(min_positions, prepend=-1))
        last = np.flatnonzero(np.diff(min_positions, append=-1))
        return (
            text_indexes[first],
            min_positions[first],
            window_starts[first],
            window_starts[last] + width,
        )

    def syncmers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each closed syncmer of ``width`` words.

        A closed syncmer is an n-gram whose minimum word hash is at either end. Selection depends
        only on the n-gram's own words, and any ``2 * width - 2`` consecutive words contain one
        (Edgar, "Syncmers are more sensitive than minimizers", 2021).
        """
        text_indexes, starts = self._first_words(
            np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        endpoint_min = np.minimum(self.hashes[starts], self.hashes[starts + width - 1])
        is_syncmer = endpoint_min == _sliding_window_min(self.hashes, width)[starts]
        return text_indexes[is_syncmer], starts[is_syncmer]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle of ``width`` words.

        A non-empty text with fewer words produces a single shingle.
        """
        word_counts = np.diff(self.offsets)
        text_indexes, starts = self._first_words(
            np.maximum(word_counts - width + 1, word_counts > 0)
        )
        return text_indexes, self.run_hashes(
            starts, np.minimum(starts + width, self.offsets[text_indexes + 1])
        )

    def _first_words(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_indexes = np.repeat(np.arange(len(counts)), counts)
        skipped_words = self.offsets[:-1] - (np.cumsum(counts) - counts)
        return text_indexes, np.arange(len(text_indexes)) + skipped_words[text_indexes]


def _hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words with vectorized operations, eight bytes at a time."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
    hashes, active = lengths.astype(np.uint64) * _HASH_BASE, slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        chunk = uint64_view[starts[active] + offset] & _LEADING_BYTE_MASKS.take(
            lengths[active] - offset, mode="clip"
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
        active = np.flatnonzero(lengths > offset + 8)
    ends = starts[active] + lengths[active]
    hashes[active] = [
        xxh3_64_intdigest(text[start:end]) for start, end in zip(starts[active], ends)
    ]
    return hashes


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
