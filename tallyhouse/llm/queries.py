"""Queries that run each operator with its production settings, given ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, language, quality, warc
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.divergence import compute_term_shares
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import MixtureLevel, MixtureRecipe, sample_mixture
from tallyhouse.llm.paragraph_dedup import dedup_paragraphs
from tallyhouse.llm.passage_dedup import dedup_passages
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.sources.tables import table_path
from tallyhouse.storage.scratch import create_scratch_folder

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
}

# Default data mixture. Sources not listed here are treated as general web text.
_SOURCES_BY_DOMAIN = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
_DOMAIN_WEIGHTS = {"web": 0.4, "reference": 0.25, "news": 0.2, "forums": 0.15}
_LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
_OTHER_LANGUAGE_WEIGHT = 0.05


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning small ones that would otherwise run on a single core."""
    return repartition_if_small(
        spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def build_default_recipe() -> MixtureRecipe:
    """Build a recipe with fixed domain and language weights, and equal source weights within each."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in _SOURCES_BY_DOMAIN.items()
    )
    return MixtureRecipe(
        [
            MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), _DOMAIN_WEIGHTS),
            MixtureLevel("lang", _LANGUAGE_WEIGHTS, default=_OTHER_LANGUAGE_WEIGHT),
            MixtureLevel("source"),
        ]
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads and read the records back."""
    archive_dir = f"{create_scratch_folder(spark)}/archive"
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs that are exact or near duplicates of those in an earlier document."""
    return dedup_paragraphs(_read_texts(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier, regardless of length."""
    return dedup_lines(_read_texts(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes all quality rules."""
    docs_with_metrics = quality.with_text_metrics(
        _read_texts(spark, data_dir)
    ).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    # The metrics are in the output anyway, so reuse them rather than recompute them in size rules.
    rules = {"base_failed": F.col("base_failed")} | quality.build_style_rules(
        F.col("text")
    )
    return quality.apply_quality_rules(docs_with_metrics, rules).drop(
        "text", "rejected_by"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default mixture, returning each document once per epoch it is used in."""
    return sample_mixture(
        read_corpus_table(spark, data_dir, "documents"), build_default_recipe()
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(_read_texts(spark, data_dir)).drop("text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr("crc32(CAST(doc_id AS STRING)) % 4 = 2")
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occurred earlier."""
    return dedup_passages(_read_texts(spark, data_dir))


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergence per language and each source's ten most distinctive terms."""
    shares = compute_term_shares(read_corpus_table(spark, data_dir, "documents"))
    pairs = shares.pairs().withColumn("part", F.lit("pair"))
    terms = shares.telling_terms().withColumn("part", F.lit("term"))
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
