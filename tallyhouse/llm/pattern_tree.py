"""Frequent-pattern tree (FP-tree), which counts item pairs in a shared prefix only once."""

from collections.abc import Hashable, Iterable, Iterator

import numpy as np

_ROOT = -1


class PatternTree:
    """A trie of ordered rows, based on Han, Pei and Yin (2000).

    Attributes:
        items: The item stored at each node.
        multiplicities: The number of rows that pass through each node.
    """

    def __init__(self) -> None:
        self.items: list[Hashable] = []
        self.multiplicities: list[int] = []
        self._parents: list[int] = []
        self._children: dict[tuple[int, Hashable], int] = {}

    def insert(self, row: Iterable[Hashable], multiplicity: int) -> None:
        parent = _ROOT
        for item in row:
            node = self._children.setdefault((parent, item), len(self.items))
            if node == len(self.items):
                self.items.append(item)
                self.multiplicities.append(0)
                self._parents.append(parent)
            self.multiplicities[node] += multiplicity
            parent = node

    def combinations(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all ancestor-node pairs, as one ``(ancestors, nodes)`` tuple per distance.

        A pair's co-occurrence count is the multiplicity of its descendant node.
        """
        parents = np.array(self._parents, np.int64)
        nodes = np.arange(len(parents))
        ancestors = parents
        while (has_ancestor := ancestors != _ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield ancestors, nodes
            ancestors = parents[ancestors]
