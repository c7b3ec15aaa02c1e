"""Spark expressions for words, lines and spans. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import let

WORD_PATTERN = r"\S+"
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def has_words(text: Column, min_words: int = 1) -> Column:
    """Check whether the text has at least ``min_words`` words, stopping once they are found."""
    return text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}")


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def array_indexes(items: Column) -> Column:
    return F.transform(items, lambda _, index: index)


def remove_at_indexes(items: Column, indexes: Column) -> Column:
    """Remove the array elements at the given indexes, in time linear in both arrays."""

    def select_remaining(array: Column) -> Column:
        remaining_indexes = F.array_except(
            array_indexes(array), indexes.cast("ARRAY<INT>")
        )
        return F.transform(remaining_indexes, lambda index: array[index])

    return let(items, select_remaining)


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans, or 0 for null."""
    zero = F.lit(0).cast("long")
    total_length = F.aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.coalesce(total_length, zero)


def merge_spans_by_doc(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent half-open ``(doc, start, end)`` spans into ``(doc, spans)``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("opens").over(doc_window))
        .groupBy("doc", "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).cast(SPANS_TYPE).alias("spans"))
    )
