"""Train a classifier on manual review labels to predict whether two titles are the same game."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.linear import EvaluationResult, classify

logger = logging.getLogger(__name__)

# Matches footnote markers and non-alphanumeric characters.
_TITLE_NOISE_PATTERN = r"\(\*[0-9]*\)|[^\p{L}\p{N}]"
_MEASURES = {
    "edits": "levenshtein(a, b)",
    "shorter": "least(length(a), length(b))",
    "longer": "greatest(length(a), length(b))",
    "ending_edits": "levenshtein(right(a, 2), right(b, 2))",
}
# All features are symmetric in a and b. Misspellings differ by a few edits at any position,
# whereas sequels and editions differ in their numbers or suffixes.
_FEATURES = {
    "log_edits": "log1p(edits)",
    "edit_share": "edits / greatest(longer, 1)",
    "log_length_gap": "log1p(longer - shorter)",
    "log_replacements": "log1p(edits - (longer - shorter))",
    "numbers_differ": "regexp_replace(a, '[^0-9]', '') != regexp_replace(b, '[^0-9]', '')",
    "is_cut_short": "a != b AND (startswith(a, b) OR startswith(b, a))",
    "is_close": "edits <= 4",
    "ending_differs": "ending_edits",
    "is_close_but_for_ending": "edits <= 4 AND ending_edits = 2 AND longer - shorter >= 2",
}


def match_titles(reviews: DataFrame, held_out: Column) -> EvaluationResult:
    """Score every ``title_a``, ``title_b`` pair, training on rows that have a ``same_game`` label.

    Rows where ``held_out`` is true are excluded from training and used for evaluation.
    """
    examples = (
        reviews.withColumn("held_out", held_out)
        .withColumns(
            {
                side: F.regexp_replace(
                    F.lower(f"title_{side}"), _TITLE_NOISE_PATTERN, ""
                )
                for side in "ab"
            }
        )
        .selectExpr(
            "*", *(f"{measure} AS {name}" for name, measure in _MEASURES.items())
        )
        .selectExpr(
            "review_id",
            "same_game",
            "held_out",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
    )
    result = classify(examples, list(_FEATURES), "same_game")
    logger.info("title matching on held-out verdicts: %s", result.metrics)
    return result
