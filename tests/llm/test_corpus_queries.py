"""Test the queries with production settings against reference SQL, labels and held-out data."""

import html
import re
from hashlib import sha256

import duckdb
import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.test_bpe import make_tiktoken_encoder


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
        (queries.decontamination, queries_sql.DECONTAMINATION),
        (queries.source_divergence, queries_sql.SOURCE_DIVERGENCE),
    ],
    ids=["warc", "decontamination", "divergence"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    connection = duckdb.connect()
    for name in queries.CORPUS_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    result_df = query(spark, data_dir)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_extracted_text_matches_article_element(spark, data_dir):
    pages_df = queries.read_corpus_table(spark, data_dir, "pages")
    rows = (
        queries.html_extraction(spark, data_dir)
        .join(pages_df, ["page_id", "url"])
        .collect()
    )
    assert len(rows) == pages_df.count()
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert (row.text, row.n_chars) == (text, len(text))


def test_token_digests_match_tiktoken(spark, data_dir):
    encode = make_tiktoken_encoder(Vocabulary.read("byte_bpe_50k.tiktoken"))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        joined_ids = " ".join(map(str, ids := encode(text)))
        return (
            doc_id,
            len(ids),
            *(sha256(s.encode()).hexdigest() for s in (joined_ids, text)),
        )

    doc_rows = queries.read_corpus_table(spark, data_dir, "documents").collect()
    expected = [build_expected_row(row.doc_id, row.text or "") for row in doc_rows]
    assert_same_rows(queries.byte_bpe(spark, data_dir).collect(), expected)


def test_quality_rules_agree_with_labels(spark, data_dir):
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    rows = queries.quality_rules(spark, data_dir).join(labels_df, "doc_id").collect()
    assert not any(row.kept for row in rows if row.base_failed)
    matches_label = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(matches_label) > 0.99 * len(matches_label) > 100


def test_language_id_is_accurate_and_calibrated_on_held_out_documents(spark, data_dir):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    held_out_df = (
        queries.language_id(spark, data_dir).filter("held_out").join(docs_df, "doc_id")
    )
    num_rows, accuracy, confidence = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))", "avg(score)"
    ).first()
    assert num_rows > 200 and accuracy > 0.98 and abs(confidence - accuracy) < 0.03
