"""Remove word spans from text while preserving its layout."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import decoded, map_texts
from tallyhouse.llm.documents import unpack_rows, join_findings
from tallyhouse.llm.text import SPANS_TYPE
from tallyhouse.llm.words import find_word_boundaries

Span = tuple[int, int]

ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_document_spans(
    docs: DataFrame,
    findings: DataFrame,
    get_word_spans: Callable[..., Iterable[Span]],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Remove the spans given by ``get_word_spans(text, *findings)`` from documents with findings.

    Adds ``n_removed``, the number of words removed, and ``removed``, their character ranges.
    """

    def process_batch(texts: list[bytes], *columns: list) -> pa.Array:
        results = [
            (
                remove_word_spans(decoded(text), get_word_spans(text, *doc_findings))
                if text
                else (None, 0, [])
            )
            for text, *doc_findings in zip(texts, *columns)
        ]
        fields = {
            "text": pa.string(),
            "n_removed": pa.int64(),
            "removed": ARROW_SPANS_TYPE,
        }
        return pa.array(results, pa.struct(fields))

    text = F.col("row")[text_col]
    removal_result = map_texts(
        process_batch,
        f"text STRING, n_removed BIGINT, removed {SPANS_TYPE}",
        F.when(F.col("touched"), text),
        *map(F.col, findings.drop("doc").columns),
    )
    joined = join_findings(
        docs, findings.withColumn("touched", F.lit(True)), id_col, text_col
    )
    return unpack_rows(
        joined.withColumn("cut", removal_result),
        {
            text_col: F.coalesce("cut.text", text),
            "n_removed": F.col("cut.n_removed"),
            "removed": F.col("cut.removed"),
        },
    )


def remove_word_spans(text: str, spans: Iterable[Span]) -> tuple[str, int, list[Span]]:
    """Return the remaining text, the number of words removed, and their character ranges.

    Of the two separators around a removed span, the one with more line breaks is kept.
    """
    spans = merge_overlapping_spans(spans)
    # Encode one byte per character so that byte offsets equal character offsets.
    boundaries = find_word_boundaries(text.encode("latin-1", "replace"))
    segments, removed_spans, cursor = [], [], 0
    for start_word, end_word in spans:
        start, end = boundaries.item(start_word, 0), boundaries.item(end_word - 1, 1)
        prev_end = boundaries.item(start_word - 1, 1) if start_word else 0
        next_start = (
            boundaries.item(end_word, 0) if end_word < len(boundaries) else len(text)
        )
        segments.append(text[cursor:prev_end])
        if start_word and end_word < len(boundaries):
            segments.append(
                max(
                    text[end:next_start],
                    text[prev_end:start],
                    key=lambda sep: sep.count("\n"),
                )
            )
        removed_spans.append((start, end))
        cursor = next_start
    return (
        "".join(segments) + text[cursor:],
        sum(end - start for start, end in spans),
        removed_spans,
    )


def merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def spans_to_tuples(spans: list[dict] | None) -> list[Span]:
    """Convert Spark span structs to ``(start, end)`` tuples, treating null as empty."""
    return [(span["start"], span["end"]) for span in spans or ()]
