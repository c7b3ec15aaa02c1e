"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts are normalized to lowercase words, so matching ignores punctuation and layout. Every sliding
window of the benchmark is a pattern in a single automaton, which scans each document once. Matched
words are then mapped back to character ranges in the original text.
"""

import re
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.automaton import Automaton
from tallyhouse.llm.batches import WorkerSingleton, decoded, map_texts
from tallyhouse.llm.cutting import ARROW_SPANS_TYPE, Span
from tallyhouse.llm.documents import with_struct_fields
from tallyhouse.llm.staging import materialize_with_metrics
from tallyhouse.llm.text import SPANS_TYPE

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_FINDINGS_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, hits {SPANS_TYPE}"
)
_ARROW_FINDINGS_TYPE = pa.struct(
    dict(
        n_words=pa.int64(),
        n_hit=pa.int64(),
        item_ids=pa.list_(pa.string()),
        hits=ARROW_SPANS_TYPE,
    )
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_benchmark_bytes: int = 64 * 2**20,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hits`` to every row.

    A word is a hit if it is part of a match for any benchmark window. ``item_ids`` lists the
    matched items as sorted strings, and ``hits`` gives the half-open character ranges.

    Null and empty texts have no words in either input, and long texts are never truncated. A window
    shared by several items reports all their ids, and null ids are omitted. Duplicate rows get the
    same result. An empty corpus returns no rows, and an empty benchmark produces no hits. Other
    columns pass through, but any with the name of a result column is overwritten.

    Args:
        docs: The corpus.
        benchmark: ``(item_id, text)``. A question and its answers may be rows with the same id.
        window_words: Words per window. A shorter benchmark text forms a single window.
        max_benchmark_bytes: Size limit for the benchmark, which is broadcast. Exceeding it raises
            ``TallyhouseError``. Each Python worker builds the automaton once, using about 40
            times the benchmark's size in memory.
        text_col: The column to search.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS STRING)", "CAST(text AS BINARY)"
    ).distinct()
    total_bytes = F.expr(
        "coalesce(sum(length(text) + coalesce(length(item_id), 0)), 0) AS bytes"
    )
    items_table = materialize_with_metrics(
        items.filter("text IS NOT NULL"), total_bytes
    )
    if (total_bytes := items_table.metrics["bytes"]) > max_benchmark_bytes:
        raise TallyhouseError(
            f"the benchmark has {total_bytes} bytes, more than max_benchmark_bytes"
        )
    columns = items_table.read().toArrow().to_pydict()
    matcher = WorkerSingleton(
        docs.sparkSession, _BenchmarkMatcher, *columns.values(), window_words
    )
    findings = map_texts(
        lambda texts: matcher.get().scan(texts), _FINDINGS_SCHEMA, F.col(text_col)
    )
    return with_struct_fields(docs, findings)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` reports no hits, unchanged."""
    packed = docs.select(F.struct("*").alias("whole"), F.col(text_col).alias("text"))
    return find_contamination(packed, benchmark).filter("n_hit = 0").select("whole.*")


class _BenchmarkMatcher:
    """Matches texts against all benchmark windows, using an automaton over integer word ids."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        self._numbers: dict[bytes, int] = {}
        words = chain.from_iterable(map(_words, texts))
        word_ids = (
            self._numbers.setdefault(word, len(self._numbers) + 1) for word in words
        )
        symbols = np.fromiter(word_ids, np.int32)

        word_counts = np.array([len(_words(text)) for text in texts], np.int64)
        window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        skipped_words = np.cumsum(word_counts - window_counts) - (
            word_counts - window_counts
        )
        starts = np.arange(len(text_indices)) + skipped_words[text_indices]
        self._automaton = Automaton(
            symbols, starts, np.minimum(word_counts, window_words)[text_indices]
        )

        state_order = np.argsort(self._automaton.final_states)
        self._states = self._automaton.final_states[state_order]
        self._item_ids = np.array(item_ids, object)[text_indices[state_order]]

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return each text's findings.

        The texts are scanned as one sequence, with an out-of-vocabulary separator after each.
        """
        tokenized = [_words(text) + [b""] for text in texts]
        offsets = np.cumsum([0, *map(len, tokenized)])
        word_ids = map(self._numbers.get, chain.from_iterable(tokenized), repeat(0))
        coverage_deltas = np.zeros(offsets[-1], np.int64)
        states_by_text: list[set[int]] = [set() for _ in texts]
        for starts, ends, final_states in self._automaton.matches(
            np.fromiter(word_ids, np.int32)
        ):
            np.add.at(coverage_deltas, starts, 1)
            coverage_deltas[ends] -= 1
            for row, state in zip(
                offsets.searchsorted(ends).tolist(), final_states.tolist()
            ):
                states_by_text[row - 1].add(state)

        hit_masks = np.split(np.cumsum(coverage_deltas) > 0, offsets[1:-1])
        findings = [
            (
                len(is_hit) - 1,
                is_hit.sum(),
                self._items(states),
                _get_hit_char_spans(text, is_hit) if states else [],
            )
            for text, is_hit, states in zip(texts, hit_masks, states_by_text)
        ]
        return pa.array(findings, _ARROW_FINDINGS_TYPE)

    def _items(self, states: set[int]) -> list[str]:
        state_ids = np.fromiter(states, np.int32)
        item_slices = map(
            slice,
            *(self._states.searchsorted(state_ids, side) for side in ("left", "right")),
        )
        return sorted(
            {
                item_id
                for item_slice in item_slices
                for item_id in self._item_ids[item_slice]
            }
            - {None}
        )


def _get_hit_char_spans(text: bytes, is_hit: np.ndarray) -> list[Span]:
    """Return the character range in the original text for each run of matched words."""
    word_spans = [match.span() for match in _WORD_PATTERN.finditer(decoded(text))]
    hit_runs = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
    return [(word_spans[start][0], word_spans[end - 1][1]) for start, end in hit_runs]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
