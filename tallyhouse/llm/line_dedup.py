"""Deduplicate repeated runs of lines, such as boilerplate, using a suffix array over line ids.

A repeated run cannot contain a unique line, so only the *segments* between unique lines are
indexed, and identical segments only once. In their suffix array, the occurrences of a run form an
interval whose longest common prefix is the maximal run they all share. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import let
from tallyhouse.llm.documents import (
    text_digest,
    document_key,
    unpack_rows,
    join_findings,
)
from tallyhouse.llm.staging import join_lookup, materialize_with_metrics, materialize
from tallyhouse.llm.suffix_array import build_suffix_array, with_intervals
from tallyhouse.llm.text import (
    array_indexes,
    split_lines,
    merge_spans_by_doc,
    total_span_length,
    remove_at_indexes,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.parquet import Written

_TRIM_CHARS = " \t\r\f\v"


def dedup_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row, with later occurrences of repeated runs of lines removed from its text.

    Starting at each line, take the shortest run with at least ``min_lines`` lines and ``min_chars``
    characters. If it occurs more than once, within or across documents, it is extended for as long
    as all its occurrences match, and all but the earliest are removed. By default every duplicate
    line qualifies; for source code, raise ``min_chars`` to preserve lines such as a lone ``}``.
    Lines are trimmed before comparison. Blank lines are ignored, and removed only when they lie
    between two removed lines.

    Adds ``removed``, the half-open ranges of removed zero-based line numbers, and ``n_removed``,
    the number of lines in those ranges. Null and empty texts are unchanged, long texts are not
    truncated, and empty input produces empty output. Duplicate rows are not deduplicated against
    each other; see :mod:`tallyhouse.llm.documents` for how duplicate rows, null ids, ties and other
    columns are handled.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be at least 1")
    keyed_df = docs.select(
        document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    segments_df = _find_duplicate_line_segments(keyed_df)
    repeated_runs = _find_repeated_runs(
        build_suffix_array(_build_line_symbols(segments_df, min_lines, min_chars))
    )
    lines_df = segments_df.selectExpr(
        "doc", "sequence", "posexplode(lines.number) AS (offset, number)"
    )
    duplicate_spans_df = (
        join_lookup(lines_df, repeated_runs, ["sequence", "offset"], hot_in=lines_df)
        .filter("doc != earliest.doc OR number != earliest.line")
        .selectExpr("doc", "number AS start", "number + length AS end")
    )

    text = F.col("row")[text_col]
    removed_spans = F.col("removed")
    with_spans_df = join_findings(
        docs, materialize(merge_spans_by_doc(duplicate_spans_df)), id_col, text_col
    )
    original_spans = F.when(
        F.isnotnull("spans"), _to_original_line_spans(text, F.col("spans"))
    )
    removed_indices = F.flatten(
        F.transform(
            removed_spans, lambda span: F.sequence(span["start"], span["end"] - 1)
        )
    )
    cleaned_text = F.array_join(
        remove_at_indexes(split_lines(text), removed_indices), "\n"
    )
    return unpack_rows(
        with_spans_df.withColumn("removed", original_spans),
        {
            text_col: F.when(removed_spans.isNull(), text).otherwise(cleaned_text),
            "n_removed": total_span_length(removed_spans),
            "removed": F.coalesce(removed_spans, F.array()),
        },
    )


def _find_duplicate_line_segments(docs: DataFrame) -> DataFrame:
    """Return ``(doc, start, sequence, lines)`` for each contiguous segment of non-unique lines."""
    non_blank_lines = F.array_remove(
        F.transform(split_lines(F.col("text")), _trim_line), ""
    )
    lines_df = materialize(
        docs.select(
            "doc", F.posexplode(non_blank_lines).alias("number", "line")
        ).select(
            "doc",
            "number",
            text_digest("line").alias("digest"),
            F.length("line").alias("chars"),
        )
    )
    duplicate_digests_df = lines_df.groupBy("digest").count().filter("count > 1")
    line_ids_df = materialize(
        duplicate_digests_df.select(
            "digest", F.monotonically_increasing_id().alias("symbol")
        )
    )
    segment_key = F.col("number") - F.dense_rank().over(
        Window.partitionBy("doc").orderBy("number")
    )
    return materialize(
        lookup(lines_df, line_ids_df.hint("merge"), ["digest"], hot_in=lines_df)
        .filter("symbol IS NOT NULL")
        .withColumn("gaps", segment_key)
        .groupBy("doc", "gaps")
        .agg(
            F.sort_array(F.collect_set(F.struct("number", "symbol", "chars"))).alias(
                "lines"
            )
        )
        .select(
            "doc",
            "lines",
            F.expr("lines[0].number AS start"),
            text_digest(F.col("lines.symbol").cast("string")).alias("sequence"),
        )
    )


def _build_line_symbols(
    segments_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Explode each distinct segment into one row per line.

    ``needed`` is the length of the shortest run from that line that meets both minimums, or null
    if the rest of the segment is too short.
    """
    distinct_segments_df = segments_df.groupBy("sequence").agg(
        F.first("lines").alias("lines"),
        F.min(F.struct("doc", "start")).alias("first"),
        F.count("*").alias("copies"),
    )
    lines_df = distinct_segments_df.selectExpr(
        "sequence", "copies", "first", "size(lines) AS size", "lines"
    ).selectExpr(
        "sequence", "copies", "first", "size", "posexplode(lines) AS (offset, line)"
    )
    sequence_window = Window.partitionBy("sequence")
    remaining_chars = F.sum("line.chars").over(
        sequence_window.orderBy(F.desc("offset"))
    )
    min_chars_window = sequence_window.orderBy(F.desc("chars_left")).rangeBetween(
        0, min_chars - 1
    )
    min_run_length = F.greatest(F.count("*").over(min_chars_window), F.lit(min_lines))
    is_long_enough = F.expr(
        f"chars_left >= {min_chars} AND size - offset >= {min_lines}"
    )
    return lines_df.withColumn("chars_left", remaining_chars).select(
        "sequence",
        "offset",
        "line.symbol",
        "copies",
        F.expr("size - offset AS lines_left"),
        F.expr("struct(first.doc AS doc, first.start + offset AS line) AS first"),
        F.when(is_long_enough, min_run_length).alias("needed"),
    )


def _find_repeated_runs(suffixes_df: DataFrame) -> Written:
    """Return the ``length`` and ``earliest`` occurrence of the run at each ``(sequence, offset)``."""
    is_interval_start = F.expr("lcp < needed")
    members_df = materialize(
        with_intervals(suffixes_df.filter("needed IS NOT NULL"), is_interval_start)
    )
    intervals_df = members_df.groupBy("interval").agg(
        F.min(
            F.when(is_interval_start, F.col("lines_left")).otherwise(F.col("lcp"))
        ).alias("length"),
        F.min("first").alias("earliest"),
        F.sum("copies").alias("occurrences"),
    )
    repeated_intervals = materialize_with_metrics(
        intervals_df.filter("occurrences > 1")
    )
    runs_df = join_lookup(
        members_df, repeated_intervals, ["interval"], hot_in=members_df
    ).filter("occurrences > 1")
    return materialize_with_metrics(
        runs_df.select("sequence", "offset", "length", "earliest")
    )


def _to_original_line_spans(text: Column, spans: Column) -> Column:
    """Convert spans over non-blank lines to spans over the original line numbers."""

    def get_non_blank_indices(lines: Column) -> Column:
        return F.filter(
            array_indexes(lines), lambda index: _trim_line(lines[index]) != ""
        )

    def remap_spans(line_numbers: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                line_numbers[span["start"]].alias("start"),
                (line_numbers[span["end"] - 1] + 1).alias("end"),
            ),
        )

    return let(let(split_lines(text), get_non_blank_indices), remap_spans)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))
