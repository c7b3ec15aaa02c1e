"""Heuristic document quality filters with cost-based rule ordering.

Each rule's runtime and rejections are measured on a sample. The rules are then combined into one
``CASE`` expression, in descending order of rejections per nanosecond, which short-circuits at the
first rule a document fails. Everything runs in the JVM, and the corpus is not shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import let
from tallyhouse.llm.documents import with_struct_fields
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.text import has_words, split_lines, word_count, split_words

_SYMBOL_PATTERN = "[#*$%&|<>]"
_INDEX_BITS = 31


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost and selectivity, estimated from a sample.

    Attributes:
        rule: The rule name.
        cost: Mean nanoseconds per document.
        rejection_rate: The fraction rejected among documents that pass all preceding rules.
    """

    rule: str
    cost: float
    rejection_rate: float


def build_size_rules(text: Column, min_words: int = 50) -> dict[str, Column]:
    """Return rejection conditions for texts that are too short or too repetitive."""
    is_repetitive = let(
        split_words(text), lambda words: 2 * count_repeated_words(words) > F.size(words)
    )
    return {
        "too_few_words": ~has_words(text, min_words),
        "repeated_phrases": is_repetitive,
    }


def build_style_rules(text: Column) -> dict[str, Column]:
    """Return rejection conditions for texts that are not prose.

    Based on Rae et al., "Scaling language models" (2021). The rules do not depend on a language's
    vocabulary, but all assume space-separated words.
    """

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def matching_line_ratio(pattern: str) -> Column:
        matches = F.regexp_count(text, F.lit(f"(?dm){pattern}"))
        return matches / F.greatest(F.size(_non_blank_lines(text)), F.lit(1))

    def mean_length(words: Column) -> Column:
        return _total_chars(words) / F.greatest(F.size(words), F.lit(1))

    def has_excess_duplicates(lines: Column) -> Column:
        return _total_chars(F.array_distinct(lines)) < 0.7 * _total_chars(lines)

    return {
        "word_length": ~let(split_words(text), mean_length).between(3, 12),
        "symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN))
        > 0.1 * word_count(text),
        "capitals": count_matching_chars(r"\p{Lu}+") > 0.3 * F.length(text),
        "few_letters": count_matching_chars(r"[^\p{L}\p{M}\s]+")
        > 0.25 * F.length(text),
        "duplicate_lines": let(_non_blank_lines(text), has_excess_duplicates),
        "bullet_lines": matching_line_ratio(r"^[ \t]*+[-*•‣◦]") > 0.9,
        "cut_off_lines": matching_line_ratio(r"(?:\.\.\.|…)[ \t\r]*+$") > 0.3,
    }


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    *,
    sample_rows: int = 1_000,
    text_col: str = "text",
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in the cascade that a row fails.

    ``rules`` maps rule names to rejection conditions and defaults to :func:`build_size_rules` plus
    :func:`build_style_rules`. A condition that evaluates to null passes. ``kept`` is independent of
    rule order. ``rejected_by`` is not, and can vary between runs because the order uses timings.

    Null text is treated as empty and has too few words. Long texts are not truncated. Rows are
    evaluated independently, so duplicates get the same result and empty input returns no rows.
    Other columns pass through unless their names collide with an output column.
    """
    if rules is None:
        text = F.coalesce(text_col, F.lit(""))
        rules = build_size_rules(text) | build_style_rules(text)
    plan = plan_cascade(_sample_uniformly(docs, sample_rows), rules)
    return apply_cascade(docs, {step.rule: rules[step.rule] for step in plan})


def plan_cascade(sample: DataFrame, rules: Mapping[str, Column]) -> list[RuleEstimate]:
    """Order rules by rejections per unit cost on a sample, which must be small enough to collect.

    Rules overlap, so each is scored only on the documents that pass the preceding rules.
    """
    results = sample.select(*map(_time_rule, rules.values())).collect()
    cost, rejected_rows = {}, {}
    for col_index, rule in enumerate(rules):
        cost[rule] = max(sum(row[col_index].nanos for row in results), 1) / max(
            len(results), 1
        )
        rejected_rows[rule] = {
            row_index for row_index, row in enumerate(results) if row[col_index].fails
        }

    plan, passing = [], set(range(len(results)))
    while rejected_rows:
        scores = {
            rule: (len(rejected_rows[rule] & passing) / cost[rule], -cost[rule])
            for rule in rejected_rows
        }
        best_rule = max(scores, key=scores.get)
        newly_rejected = rejected_rows.pop(best_rule) & passing
        plan.append(
            RuleEstimate(
                best_rule, cost[best_rule], len(newly_rejected) / max(len(passing), 1)
            )
        )
        passing -= newly_rejected
    return plan


def apply_cascade(docs: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Apply rules in the given order, adding the same columns as :func:`apply_quality_rules`."""
    first_failure = F.when(F.lit(False), "")
    for name, fails in rules.items():
        first_failure = first_failure.when(fails, name)

    def build_result(failed_rule: Column) -> Column:
        return F.struct(
            failed_rule.isNull().alias("kept"), failed_rule.alias("rejected_by")
        )

    return with_struct_fields(docs, let(first_failure, build_result))


def with_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the text metrics commonly used in quality rules. All are 0 for null text.

    The columns are ``n_words``; ``word_chars``, the total characters in words; ``n_symbols``;
    ``n_dup_lines``, the number of non-blank lines that duplicate an earlier one; and
    ``n_repeat_words``, computed by :func:`count_repeated_words`.
    """
    text = F.coalesce(text_col, F.lit(""))

    def count_duplicates(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": _total_chars(words),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(_non_blank_lines(text), count_duplicates),
            "n_repeat_words": count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return with_struct_fields(docs, let(split_words(text), build_metrics))


def count_repeated_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by any n-gram of ``width`` words that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by a hash
    packed with their position. Only those with matching hashes are then sorted by their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(width)]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _INDEX_BITS).bitwiseOR(
            start.cast("long")
        )

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_INDEX_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    entries = F.transform(F.sequence(F.lit(0), F.size(words) - width), encode_ngram)
    candidates = _filter_duplicate_keys(
        entries, lambda entry: F.shiftright(entry, _INDEX_BITS)
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda entry: entry["words"]
    )
    covered = F.transform(
        duplicates, lambda ngram: F.sequence(ngram["start"], ngram["start"] + width - 1)
    )
    return F.when(
        F.size(words) > width, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. Sorting the items must also sort them by key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(F.get(sorted_items, index - 1)))
            | (key(item) == key(F.get(sorted_items, index + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: has_words(line))


def _total_chars(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _time_rule(fails: Column) -> Column:
    """Return a rule's result and elapsed nanoseconds. Nested ``let`` enforces evaluation order."""
    nano_time = F.expr("CAST(reflect('java.lang.System', 'nanoTime') AS BIGINT)")

    def evaluate_timed(start: Column) -> Column:
        return let(
            fails,
            lambda result: F.struct(
                result.alias("fails"), (nano_time - start).alias("nanos")
            ),
        )

    return let(nano_time, evaluate_timed)


def _sample_uniformly(docs: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows uniformly from the whole table, duplicate rows included."""
    return materialize(
        docs.sample(min(size / max(docs.count(), 1), 1.0), seed=0).limit(size)
    )
