"""Byte-pair encoding (BPE) merges using a bucket queue keyed by rank.

Rescanning a pre-token for its best pair is quadratic in its length. Instead, each pair is stored in
the bucket for its rank, and a two-level bitmap finds the lowest non-empty bucket in two steps,
so a megabyte of text without spaces costs no more per byte than a single word.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

# Bitmap words are 256 bits wide, so a single summary word covers 65,536 ranks.
_WORD_SHIFT = 8
_WORD_MASK = 2**_WORD_SHIFT - 1


class RankQueue:
    """A bucket priority queue of positions, ordered by rank.

    One bit per rank marks non-empty buckets, and one summary bit per word marks non-zero words.
    """

    def __init__(self, rank_limit: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * ((rank_limit >> _WORD_SHIFT) + 1)
        self._summary = 0
        self._unsorted: set[int] = set()
        self._rank = rank_limit
        self._open: list[int] = []

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(position)
            self._unsorted.add(rank)
        else:
            self._buckets[rank] = [position]
            self._words[rank >> _WORD_SHIFT] |= 1 << (rank & _WORD_MASK)
            self._summary |= 1 << (rank >> _WORD_SHIFT)
        if rank <= self._rank:
            self._open = []

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """Pop each ``(rank, position)``, lowest first, including those pushed during iteration."""
        while self._summary:
            word_index = _lowest_set_bit(self._summary)
            rank = word_index << _WORD_SHIFT | _lowest_set_bit(self._words[word_index])
            self._rank, self._open = rank, self._buckets[rank]
            if rank in self._unsorted:
                self._unsorted.remove(rank)
                self._open.sort(reverse=True)
            while self._open:
                yield rank, self._open.pop()
            if not self._buckets[rank]:
                del self._buckets[rank]
                self._words[word_index] ^= 1 << (rank & _WORD_MASK)
                if not self._words[word_index]:
                    self._summary ^= 1 << word_index


def merge_pairs(
    pieces: Sequence[bytes], ranks: Mapping[bytes, int], rank_limit: int
) -> list[list[int]]:
    """Tokenize each piece by repeatedly merging its lowest-ranked pair, leftmost first on ties.

    The pieces are concatenated and share one queue. Their tokens form a linked list of start
    positions. Deletion is lazy: a merge leaves the entries for its neighbouring pairs in the queue,
    and they are skipped as stale because the pair at their position now has a different rank.

    Args:
        pieces: The pre-tokens, all non-empty.
        ranks: The rank of every token, which must include all single bytes.
        rank_limit: An exclusive upper bound on the ranks.
    """
    text = b"".join(pieces)
    boundaries = list(accumulate(map(len, pieces), initial=0))
    is_boundary = bytearray(len(text) + 1)
    next_start = list(range(1, len(text) + 1))
    prev_start = list(range(-1, len(text)))
    pair_ranks: list[int | None] = [None] * len(text)
    queue, get_rank = RankQueue(rank_limit), ranks.get
    push = queue.push

    for start, end in pairwise(boundaries):
        is_boundary[start] = is_boundary[end] = True
        for left in range(start, end - 1):
            pair_ranks[left] = rank = get_rank(text[left : left + 2])
            if rank is not None:
                push(rank, left)

    for rank, left in queue:
        if pair_ranks[left] != rank:
            continue
        right = next_start[left]
        next_start[left] = end = next_start[right]
        prev_start[end] = left
        pair_ranks[left] = pair_ranks[right] = None
        if not is_boundary[end]:
            pair_ranks[left] = rank = get_rank(text[left : next_start[end]])
            if rank is not None:
                push(rank, left)
        if not is_boundary[left]:
            prev = prev_start[left]
            pair_ranks[prev] = rank = get_rank(text[prev:end])
            if rank is not None:
                push(rank, prev)

    def collect_token_ids(start: int, end: int) -> list[int]:
        token_ids = []
        while start < end:
            token_ids.append(ranks[text[start : (start := next_start[start])]])
        return token_ids

    return [collect_token_ids(start, end) for start, end in pairwise(boundaries)]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
