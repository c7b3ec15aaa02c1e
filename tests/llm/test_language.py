"""Test language identification on synthetic languages with different alphabets."""

from collections import Counter
from math import copysign, log, sqrt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language
from tallyhouse.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from tallyhouse.llm.language import identify_language, train_language_model
from tests.builders import tuples
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    edge_case_documents,
    random_text,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
ALPHABETS = {"aa": "aeioulmnrstk", "bb": "aeioulmnbdgz", "cc": "аеолм"}


def make_labelled_rows(seed: int, num_rows: int) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(ALPHABETS), (20, 5, 1), k=num_rows)
    return [
        (i, random_text(rng, rng.randint(5, 60), ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]


TRAINING_ROWS = [
    *make_labelled_rows(13, 600),
    (None, None, "zz"),
    (1, "123", "zz"),
    (2, "unlabelled", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, TRAINING_ROWS, SCHEMA), sample_rows=150
    )


def test_classifies_unseen_texts_including_rare_language(spark, model):
    rows = collect_and_check_passthrough(
        identify_language(documents(spark, make_labelled_rows(14, 300), SCHEMA), model)
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and 1 / 3 < row.score <= 1 for row in rows)


def test_edge_case_rows_get_a_prediction(spark, model):
    rows = [*edge_case_documents(), (1, "12 + 3 = ?")]
    docs_df = documents(spark, rows).withColumn("score", F.lit("stale"))
    results = collect_and_check_passthrough(identify_language(docs_df, model))
    assert len(results) == len(rows)
    for row in results:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_prediction_uses_full_text(model):
    rng = Random(15)
    assert (
        model.predict(f"{'lama ' * 3_000}{random_text(rng, 30_000, ALPHABETS['cc'])}")[
            0
        ]
        == "cc"
    )


def test_model_is_independent_of_ids_and_row_order(spark, model):
    reordered_rows = [(None, text, lang) for _, text, lang in reversed(TRAINING_ROWS)]
    retrained = train_language_model(
        documents(spark, reordered_rows, SCHEMA), sample_rows=150
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_duplicate_rows_do_not_change_sample_or_model(spark, monkeypatch):
    rng = Random(16)
    samples = []
    original_fit = language._fit
    monkeypatch.setattr(
        language,
        "_fit",
        lambda *args: samples.append(tuples(args[0])) or original_fit(*args),
    )
    rare_df = documents(
        spark, [(i, random_text(rng, 40, "wxyzqj"), "dd") for i in range(2)], SCHEMA
    )
    train_df = documents(spark, TRAINING_ROWS, SCHEMA).union(rare_df)
    copy_index = F.explode(
        F.sequence(F.lit(1), F.when(F.col("doc_id") < 2, 5_000).otherwise(1))
    )

    baseline = train_language_model(train_df, sample_rows=200)
    model = train_language_model(
        train_df.withColumn("copy", copy_index), sample_rows=200
    )
    assert (
        samples[0] == samples[1] and Counter(row[0] for row in samples[0])["aa"] == 50
    )
    assert np.array_equal(model.idf, baseline.idf) and np.array_equal(
        model.weights, baseline.weights
    )
    assert model.temperature == baseline.temperature
    assert tuples(identify_language(rare_df, model), "lang_pred") == [("dd",)] * 2


def test_hashed_features_match_reference_tf_idf(spark):
    texts = ["Abab", "abc ab", "çd"]
    model = train_language_model(
        documents(spark, [(1, text, "aa") for text in texts], SCHEMA)
    )
    ngram_counts = [
        Counter(
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        )
        for text in (f" {text.lower()} " for text in texts)
    ]
    for text, counts in zip(texts, ngram_counts):
        idf = {
            ngram: 1 + log(4 / (1 + sum(ngram in other for other in ngram_counts)))
            for ngram in counts
        }
        expected = np.array(
            [(1 + log(count)) * idf[ngram] for ngram, count in counts.items()]
        )
        _, values = language._tf_idf(*language._count_ngrams(text), model.idf)
        assert sorted(values) == pytest.approx(
            sorted(expected / np.linalg.norm(expected)), rel=1e-5
        )


def test_sparse_ftrl_updates_match_dense_reference():
    rng = np.random.default_rng(2)
    optimizer = FtrlOptimizer()
    dense = rng.random((40, 8)) * (rng.random((40, 8)) < 0.4)
    labels = dense[:, :3].argmax(axis=1)
    z, n = np.zeros((2, 8, 3))

    @np.vectorize
    def compute_weight(z: float, n: float) -> float:
        numerator = 0.0 if abs(z) <= optimizer.l1 else copysign(optimizer.l1, z) - z
        return numerator / ((optimizer.beta + sqrt(n)) / optimizer.alpha + optimizer.l2)

    shuffle_rng = np.random.default_rng(0)
    for row in np.concatenate(
        [shuffle_rng.permutation(40) for _ in range(optimizer.epochs)]
    ):
        gradient = np.outer(
            dense[row],
            softmax(dense[row] @ compute_weight(z, n)) - np.eye(3)[labels[row]],
        )
        z += gradient - (
            np.sqrt(n + gradient**2) - np.sqrt(n)
        ) / optimizer.alpha * compute_weight(z, n)
        n += gradient**2
    sparse = [
        (np.flatnonzero(row), row[row > 0], label) for row, label in zip(dense, labels)
    ]
    assert optimizer.fit(sparse, features=8, classes=3) == pytest.approx(
        compute_weight(z, n), abs=1e-4
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).count() == 0
    predictions_df = identify_language(documents(spark, [(1, "word")]), model)
    assert tuples(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_l1_zeroes_noise_features_and_l2_shrinks_weights():
    rng = np.random.default_rng(0)
    values = np.ones(2, np.float32)
    examples = [
        (np.array([i % 3, rng.integers(3, 50)]), values, i % 3) for i in range(300)
    ]
    unregularised, l1_only, elastic_net = (
        FtrlOptimizer(l1=l1, l2=l2).fit(examples, features=50, classes=3)
        for l1, l2 in ((0, 0), (3, 0), (3, 9))
    )
    assert np.count_nonzero(unregularised[3:]) > 100 and not l1_only[3:].any()
    assert l1_only[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert 0 < elastic_net.max() < l1_only.max()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(5_000, 3)) * 2
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.1)
