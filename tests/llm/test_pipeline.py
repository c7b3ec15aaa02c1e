"""Tests that each pipeline stage removes only the dirty data it targets."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.queries import CORPUS_SCHEMAS, line_dedup, read_corpus_table
from tallyhouse.llm.staging import materialize
from tallyhouse.sources.tables import table_path
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)

RNG = Random(17)
ALPHABETS = {"en": "aeioulmnrstk", "de": "aeioubdgzfhw"}
NOTICE = random_text(RNG, 8)
QUESTION = random_text(RNG, 25)
CLEAN_ROWS = [
    (n, random_text(RNG, 120, ALPHABETS[lang]), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]
LINES = [random_text(RNG, 30) for _ in range(6)]
DIRTY_ROWS = [
    (100, None, "en"),
    (101, "", None),
    (102, "1234 5678", "de"),
    (103, f"{random_text(RNG, 90)}\n{NOTICE}", "en"),
    (104, f"{NOTICE}\n{random_text(RNG, 90)}", None),
    (105, CLEAN_ROWS[0][1], "en"),
    (106, replace_random_words(RNG, CLEAN_ROWS[2][1]), "en"),
    (107, f"{random_text(RNG, 90)} {QUESTION}", "en"),
    (108, "\n".join(LINES), "en"),
    (
        109,
        "\n".join([*LINES[:3], replace_random_words(RNG, LINES[3]), *LINES[4:]]),
        "en",
    ),
    (None, random_text(RNG, 50_000), "en"),
    CLEAN_ROWS[5],
]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    document_rows = [(*row, RNG.choice(["src0", "src1", None]), None) for row in rows]
    for name, table_rows in (
        ("documents", document_rows),
        ("benchmark", [(1, QUESTION)]),
    ):
        make_df(spark, table_rows, CORPUS_SCHEMAS[name]).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    *filter_stages, (_, mix_sources) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{100, 101, 102}, {105}, {106, 109}, {107}], strict=True
    ):
        extra_columns_df = documents(
            spark, docs_df.collect(), CORPUS_SCHEMAS["documents"]
        )
        result_df = materialize(stage(spark, extra_columns_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert {r.doc_id for r in docs_df.collect()} - {
            r.doc_id for r in result_df.collect()
        } == dropped_ids
        docs_df = result_df

    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert len(docs_by_id) == docs_df.count()
    assert [docs_by_id[doc_id][:3] for doc_id, _, _ in CLEAN_ROWS] == CLEAN_ROWS
    assert NOTICE in docs_by_id[103].text and NOTICE not in docs_by_id[104].text
    assert (docs_by_id[104].lang, docs_by_id[104].n_chars) == (
        "en",
        len(docs_by_id[104].text),
    )

    mixed_rows = mix_sources(spark, docs_df, data_dir).collect()
    assert {row[:5] for row in mixed_rows} <= set(map(tuple, docs_by_id.values()))
    assert {row.epoch for row in mixed_rows} == {0, 1}


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [9001, 9002, 9003, None]),
        ("line_dedup", [9001, 9002, 9003, 9007, None]),
        ("ngram_jaccard_join", [9005, 9007]),
        ("decontamination", []),
        ("source_mixing", [9001, 9002, 9003, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_conflicts(
    spark, tmp_path, name, gone
):
    stage = dict(corpus_pipeline.STAGES)[name]
    schema = CORPUS_SCHEMAS["documents"]
    lang_by_id = {9005: "en"} if name == "language_id" else {}
    rows = [(*row, lang_by_id.get(row[0]), None, None) for row in edge_case_documents()]
    data_dir = write_tables(spark, tmp_path, [row[:3] for row in rows])
    conflicting_columns = (
        "lang_pred",
        "score",
        "removed",
        "n_hit",
        "epoch",
        "draw",
        "is_later",
    )
    docs_df = documents(spark, rows, schema).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("stale"))
    )

    result_df = stage(spark, docs_df, data_dir)
    added_columns = ["epoch", "n_tokens", "draw"] if name == "source_mixing" else []
    assert result_df.columns == [*docs_df.columns[:5], *added_columns]
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts == Counter(row[0] for row in rows) - Counter(gone)


def test_keeps_repeated_short_footer_only_in_first_document(spark, tmp_path):
    rng = Random(18)
    bodies = [random_text(rng, 12) for _ in range(30)]
    footers = ["Read more", "x", "x"] + ["Read more"] * 27
    rows = [(n, f"{body}\n{footers[n]}", "en") for n, body in enumerate(bodies)]
    data_dir = write_tables(spark, tmp_path, rows)
    docs_df = read_corpus_table(spark, data_dir, "documents")

    stage_output_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, data_dir)
    for result_df in (stage_output_df, line_dedup(spark, data_dir)):
        texts = [row.text for row in result_df.orderBy("doc_id").collect()]
        assert texts == [rows[0][1], rows[1][1], *bodies[2:]]


@pytest.mark.parametrize("rows", [[], CLEAN_ROWS[:1]], ids=["no document", "one"])
def test_empty_and_single_document_corpora_pass_through(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert [row[:3] for row in result_df.collect()] == rows
