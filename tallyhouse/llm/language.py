"""Language identification using logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all distinct labelled texts. A single task trains the weights
on a bounded sample, a fifth of which is held out for probability calibration. The model has a fixed
size, so prediction is one pass over the corpus without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.batches import decoded, map_texts
from tallyhouse.llm.documents import with_struct_fields
from tallyhouse.llm.ftrl import Example, FtrlOptimizer, fit_temperature, softmax
from tallyhouse.llm.staging import join_lookup, materialize_with_metrics, materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# The weights take one megabyte per language.
_MAX_LANGUAGES = 256
_CALIBRATION_FOLDS = 5
# Oversample by this many texts so that even the smallest quota is almost always met.
_SPARE_TEXTS = 50


@dataclass(frozen=True)
class LanguageModel:
    """A trained, picklable language identification model."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        indices, values = _tf_idf(*_count_ngrams(text), self.idf)
        logits = values @ self.weights.take(indices, axis=0)
        probabilities = softmax(logits.astype(float) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    labelled_df: DataFrame,
    *,
    sample_rows: int = 6_000,
    optimiser: FtrlOptimizer = FtrlOptimizer(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on the rows that have a label and whose text contains a letter.

    Only the text and label columns are read. The weights are trained on at most ``sample_rows``
    distinct, untruncated texts, sampled by hash with an equal quota per language. Duplicate rows
    count once throughout. If there are no usable rows, the model predicts ``und`` for every text.
    Raises ``TallyhouseError`` if there are more than 256 distinct labels.
    """
    examples_df = labelled_df.filter(
        F.isnotnull(label_col) & F.col(text_col).rlike(_LETTER_PATTERN)
    ).select(
        F.col(label_col).cast("string").alias("label"),
        F.col(text_col).cast("binary").alias("text"),
    )
    examples_df = examples_df.withColumn("hash", F.xxhash64("text"))
    distinct_df = materialize(
        examples_df.groupBy("label", "hash").agg(F.count("*").alias("copies"))
    )
    label_counts = dict(distinct_df.groupBy("label").count().take(_MAX_LANGUAGES + 1))
    if len(label_counts) > min(_MAX_LANGUAGES, sample_rows):
        raise TallyhouseError(f"{label_col} has more values than can be learned")
    languages = sorted(label_counts)
    duplicate_counts = materialize_with_metrics(distinct_df.filter("copies > 1"))
    with_counts_df = join_lookup(
        examples_df, duplicate_counts, ["label", "hash"], hot_in=examples_df
    )
    idf = 1 + np.log(
        (1 + sum(label_counts.values()))
        / (1 + _compute_document_frequencies(with_counts_df))
    )
    idf = idf.astype(np.float32)
    weights, temperature = _fit(
        _sample_per_language(examples_df, label_counts, sample_rows),
        languages,
        idf,
        optimiser,
    )
    return LanguageModel(languages, idf, weights, temperature)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full text.

    A text that is null, empty or has no letters gets ``und`` with score 0. Ties are broken by
    language name. Rows are scored independently, so duplicates get the same result and empty input
    produces empty output. Other columns pass through, unless they share an output column's name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(texts: list[bytes]) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        predictions = [local_model.predict(decoded(text)) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return with_struct_fields(
        docs,
        map_texts(predict_batch, "lang_pred STRING, score DOUBLE", F.col(text_col)),
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-gram hashes of the lowercased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hash_state = np.full_like(code_points, 0x811C9DC5)
    ngrams = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hash_state = (
            hash_state[: len(code_points) - offset] ^ code_points[offset:]
        ) * 0x9E3779B1
        ngrams.append(hash_state >> (32 - _FEATURE_BITS))
        hash_state ^= hash_state >> 15
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _tf_idf(
    indices: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(indices)
    return indices, values / np.sqrt(values @ values)


def _compute_document_frequencies(examples_df: DataFrame) -> np.ndarray:
    """Return each feature's document frequency, weighting duplicate texts by ``1 / copies``.

    Counts are pre-aggregated within each partition before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(_NUM_FEATURES)
        for batch in batches:
            for text, copies in zip(batch["text"], batch["copies"].to_pylist()):
                partial_counts[_count_ngrams(decoded(text.as_py()))[0]] += 1 / (
                    copies or 1
                )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(partial_counts),
                "texts": partial_counts[partial_counts > 0],
            }
        )

    partial_counts_df = examples_df.select("text", "copies").mapInArrow(
        count_partition, "feature BIGINT, texts DOUBLE"
    )
    features, frequencies = (
        partial_counts_df.groupBy("feature").sum("texts").toArrow().columns
    )
    return np.bincount(
        features.to_numpy(), frequencies.to_numpy(), _NUM_FEATURES
    ).round()


def _sample_per_language(
    examples_df: DataFrame, label_counts: dict[str, int], sample_rows: int
) -> DataFrame:
    """Return a stratified ``(label, turn, text)`` sample of each language's lowest-hash texts.

    ``label_counts`` holds the number of distinct texts per language.
    """
    quota = sample_rows // max(len(label_counts), 1)
    # Pre-filter to about twice the quota to keep the shuffle and the window small.
    count_map = F.create_map(
        *(F.lit(item) for entry in label_counts.items() for item in entry)
    )
    label_count = count_map.cast("MAP<STRING, BIGINT>")[F.col("label")]
    return (
        examples_df.filter(
            (F.col("hash") / 2.0**64 + 0.5) * label_count <= 2 * quota + _SPARE_TEXTS
        )
        .dropDuplicates(["label", "hash"])
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("label").orderBy("hash"))
        )
        .filter(F.col("turn") <= quota)
        .select("label", "turn", "text")
    )


def _fit(
    sample: DataFrame, languages: list[str], idf: np.ndarray, optimiser: FtrlOptimizer
) -> tuple[np.ndarray, float]:
    """Fit the weights and the temperature. Only non-zero weights are collected to the driver."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training_set: list[Example] = []
        calibration_set: list[Example] = []
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            vector = _tf_idf(*_count_ngrams(decoded(row["text"])), idf)
            split = (
                training_set if row["turn"] % _CALIBRATION_FOLDS else calibration_set
            )
            split.append((*vector, languages.index(row["label"])))

        weights = optimiser.fit(training_set, _NUM_FEATURES, len(languages))
        logits = np.array(
            [values @ weights[indices] for indices, values, _ in calibration_set], float
        )
        temperature = fit_temperature(
            logits, np.array([label for _, _, label in calibration_set])
        )
        nonzero_indices = np.flatnonzero(weights)
        columns = [
            nonzero_indices,
            weights.flat[nonzero_indices],
            np.full(len(nonzero_indices), temperature),
        ]
        yield pa.record_batch(columns, ["cell", "weight", "temperature"])

    sorted_df = sample.repartition(1).sortWithinPartitions("label", "turn")
    weights_table = sorted_df.mapInArrow(
        fit_partition, "cell BIGINT, weight FLOAT, temperature DOUBLE"
    ).toArrow()
    weights = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
    weights.flat[weights_table["cell"].to_numpy()] = weights_table["weight"].to_numpy()
    return weights, (
        weights_table["temperature"][0].as_py() if weights_table.num_rows else 1.0
    )
