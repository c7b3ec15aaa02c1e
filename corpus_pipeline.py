"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables, and processes the full output of the previous stage. All stages except the last return the
``documents`` schema.

Every stage processes texts without truncation, returns no rows for empty input, and drops any
extra columns regardless of name. Documents are ordered by id ascending, nulls first, with a hash
of the text as the tiebreaker; "first" and "earlier" refer to this order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language import (
    UNDETERMINED,
    identify_language,
    train_language_model,
)
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.mixing import sample_mixture
from tallyhouse.llm.queries import read_corpus_table, build_default_recipe
from tallyhouse.llm.staging import materialize_and_cleanup
from tallyhouse.llm.text import has_words

MIN_LANGUAGE_SCORE = 0.65
_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and set ``lang`` to its prediction.

    Drops documents with no letters (including null and empty texts) and those with a low-confidence
    or tied prediction. If no document is labelled, all are dropped. Unlabelled documents also get
    a prediction, and nulls in other columns pass through. Duplicate rows are kept or dropped
    together and count once in training.
    """
    predictions = identify_language(docs[_COLUMNS], train_language_model(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).withColumn("lang", F.col("lang_pred"))[_COLUMNS]


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence, and recompute ``n_chars``.

    Drops documents with null or empty text or no remaining words. Nulls in other columns pass
    through. Duplicate rows are not deduplicated against each other: all copies are kept, with the
    same lines removed.
    """
    cleaned = dedup_lines(docs[_COLUMNS]).filter(has_words(F.col("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))[_COLUMNS]


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and one copy of each duplicate row.

    Line deduplication has already removed the lines that near duplicates share, so documents are
    compared on both their current text and their original text in ``documents``. Null and empty
    texts never match and are kept. Nulls in other columns pass through.
    """
    return drop_near_duplicates(
        docs[_COLUMNS], uncut=read_corpus_table(spark, sf_dir, "documents")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from the benchmark.

    Rows are evaluated independently, so no tiebreaking is needed and duplicate rows get the same
    result. Null and empty texts are kept, and nulls in other columns pass through.
    """
    return drop_contaminated(
        docs[_COLUMNS], read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mixture, returning one row per sampled document and ``epoch``.

    Null and empty texts have no tokens and are never sampled. A null source is treated as web text,
    and a null language as a minority language. Duplicate rows always tie and are sampled together.
    """
    return sample_mixture(docs[_COLUMNS], build_default_recipe())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
