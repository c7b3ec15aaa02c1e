"""Merkle tree nodes that cache the SHA-256 midstate before each child.

A hex digest is 64 bytes, exactly one SHA-256 block. The midstate before a child's slot therefore
covers all of its left siblings, so replacing that child only rehashes it and its right siblings.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256
from itertools import batched

FAN_OUT = 16
_DIGEST_BYTES = 64


class ParentNode:
    """An internal node that hashes its children's digests and caches the midstate before each."""

    def __init__(self, children: bytes) -> None:
        self._children, self._states = children, []
        state = sha256()
        for start in range(0, len(children), _DIGEST_BYTES):
            self._states.append(state.copy())
            state.update(children[start : start + _DIGEST_BYTES])
        self.digest = state.hexdigest().encode()

    def left_of(self, slot: int) -> bytes:
        return self._children[: slot * _DIGEST_BYTES]

    def right_of(self, slot: int) -> bytes:
        return self._children[(slot + 1) * _DIGEST_BYTES :]

    def with_child(self, slot: int, replacement: bytes) -> bytes:
        """Return the digest this node would have if the child at ``slot`` were replaced."""
        state = self._states[slot].copy()
        state.update(replacement + self.right_of(slot))
        return state.hexdigest().encode()


# A node's ancestors from the bottom up, each paired with the child slot the path passes through.
Path = list[tuple[ParentNode, int]]


class Subtree:
    """A subtree of height ``num_levels`` over consecutive nodes, which must reduce to one root."""

    def __init__(self, digests: Sequence[bytes], num_levels: int) -> None:
        self._levels: list[list[ParentNode]] = []
        for _ in range(num_levels):
            self._levels.append(
                [
                    ParentNode(b"".join(children))
                    for children in batched(digests, FAN_OUT)
                ]
            )
            digests = [parent.digest for parent in self._levels[-1]]
        (self.digest,) = digests

    def path(self, index: int) -> Path:
        steps = []
        for parents in self._levels:
            index, slot = divmod(index, FAN_OUT)
            steps.append((parents[index], slot))
        return steps


def path_from_proof(digest: bytes, proof: Iterable[tuple[bytes, bytes]]) -> Path:
    """Rebuild a node's path to the root from its left and right siblings at each level."""
    steps = []
    for left, right in proof:
        steps.append(
            (parent := ParentNode(left + digest + right), len(left) // _DIGEST_BYTES)
        )
        digest = parent.digest
    return steps


def compute_root_from_path(digest: bytes, path: Path) -> bytes:
    """Compute the root digest by hashing ``digest`` up through ``path``."""
    for parent, slot in path:
        digest = parent.with_child(slot, digest)
    return digest
