"""An array-backed Aho-Corasick automaton over integer word ids.

A pointer-based trie over the bytes of overlapping windows takes hundreds of times the memory of
its text. Here each state takes 16 bytes across three arrays, and each transition consumes a whole
word. No state is deeper than the longest pattern, so the input can be split into lanes that
overlap by that length, and all lanes advance together in vectorized NumPy operations.
"""

from collections.abc import Iterator

import numpy as np

# Symbol 0 occurs in no pattern, and state 0 is the root.
_SYMBOLS_PER_LANE = 96


class Automaton:
    """Multi-pattern matcher for the non-empty patterns ``symbols[start : start + length]``.

    Attributes:
        final_states: The accepting state of each pattern. Identical patterns share a state.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._alphabet = np.int64(symbols.max(initial=0) + 1)
        self._longest = int(lengths.max(initial=1))

        # States are numbered breadth-first, so their incoming edges are already sorted.
        levels, self._level_ends = [np.array([-1])], [1]
        states = np.zeros(len(starts), np.int32)
        for depth in range(self._longest):
            is_active = lengths > depth
            edges = (
                states[is_active] * self._alphabet + symbols[starts[is_active] + depth]
            )
            unique_edges, edge_indices = np.unique(edges, return_inverse=True)
            states[is_active] = self._level_ends[-1] + edge_indices
            levels.append(unique_edges)
            self._level_ends.append(self._level_ends[-1] + len(unique_edges))
        self.final_states = states
        self._edges = np.concatenate(levels)
        levels.clear()

        self._failure = np.zeros(len(self._edges), np.int32)
        # Output links: the longest pattern that ends at each state or along its failure chain.
        self._output = np.zeros_like(self._failure)
        self._output[states] = states
        for level in map(slice, self._level_ends[1:], self._level_ends[2:]):
            parents, edge_symbols = np.divmod(self._edges[level], self._alphabet)
            self._failure[level] = fallback = self._step(
                self._failure[parents], edge_symbols
            )
            direct_output = self._output[level]
            self._output[level] = np.where(
                direct_output, direct_output, self._output[fallback]
            )

    def matches(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, end offsets and final states of all matches, in batches."""
        outputs = self._output[self._states_along(symbols)]
        ends = np.arange(1, len(symbols) + 1)
        while (is_match := outputs != 0).any():
            outputs, ends = outputs[is_match], ends[is_match]
            yield ends - np.searchsorted(
                self._level_ends, outputs, "right"
            ), ends, outputs
            outputs = self._output[self._failure[outputs]]

    def _states_along(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state reached after each symbol."""
        overlap = self._longest - 1
        num_lanes = -(-len(symbols) // _SYMBOLS_PER_LANE)
        padded = np.pad(symbols, (overlap, _SYMBOLS_PER_LANE))
        steps = [np.zeros(num_lanes, np.int32)]
        for offset in range(overlap + _SYMBOLS_PER_LANE):
            steps.append(
                self._step(steps[-1], padded[offset::_SYMBOLS_PER_LANE][:num_lanes])
            )
        return np.stack(steps[-_SYMBOLS_PER_LANE:], axis=1).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, following failure links as needed."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = states * self._alphabet + symbols[pending]
            edge_indices = self._edges.searchsorted(edge_keys, "right") - 1
            has_edge = self._edges[edge_indices] == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge]
            needs_fallback = ~has_edge & (states != 0)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states
