"""Test the suffix array and line deduplication against brute-force implementations."""

from collections import Counter, defaultdict
from os.path import commonprefix
from random import Random

import pytest

from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.suffix_array import build_suffix_array
from tests.builders import make_df, tuples
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    distinct_documents_in_order,
    edge_case_documents,
    random_text,
)


def brute_force(rows: list[tuple], min_lines: int, min_chars: int) -> list[tuple]:
    occurrences_by_run = defaultdict(list)
    for row in distinct_documents_in_order(rows):
        non_blank = [
            (i, line.strip())
            for i, line in enumerate(row[1].split("\n"))
            if line.strip()
        ]
        lines = tuple(line for _, line in non_blank)
        for start in range(len(lines)):
            runs = (
                lines[start:end] for end in range(start + min_lines, len(lines) + 1)
            )
            if shortest_run := next(
                (run for run in runs if len("".join(run)) >= min_chars), None
            ):
                occurrences_by_run[shortest_run].append((row, start, lines[start:]))
    removed_indexes = defaultdict(set)
    for occurrences in occurrences_by_run.values():
        lcp = (
            len(commonprefix([suffix for _, _, suffix in occurrences]))
            if len(occurrences) > 1
            else 0
        )
        for row, start, _ in occurrences[1:]:
            removed_indexes[row].update(range(start, start + lcp))

    def remove_duplicate_lines(row: tuple) -> str:
        kept_lines, non_blank_index = [], 0
        for line in row[1].split("\n"):
            if (
                not (
                    {non_blank_index}
                    if line.strip()
                    else {non_blank_index - 1, non_blank_index}
                )
                <= removed_indexes[row]
            ):
                kept_lines.append(line)
            non_blank_index += bool(line.strip())
        return "\n".join(kept_lines)

    return [(row[0], row[1] and remove_duplicate_lines(row)) for row in rows]


def test_suffix_array_is_sorted_with_correct_lcp_values(spark, crowded):
    rng = Random(5)
    sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(25)]
    sequences += [[1] * 19, [0, 1] * 6, sequences[0], [2, *sequences[1]]]
    rows = [
        (i, offset, symbol)
        for i, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    symbols_df = make_df(spark, rows, "sequence INT, offset INT, symbol BIGINT")

    suffix_rows = build_suffix_array(symbols_df).orderBy("index").collect()
    suffixes = [sequences[row.sequence][row.offset :] for row in suffix_rows]
    assert [row["index"] for row in suffix_rows] == list(range(len(rows)))
    assert suffixes == sorted(suffixes)
    adjacent_pairs = zip([[], *suffixes], suffixes)
    assert [row.lcp for row in suffix_rows] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 1), (1, 20), (3, 1)])
def test_removes_later_occurrences_of_duplicate_runs(
    spark, crowded, assert_native, min_lines, min_chars
):
    rng = Random(6)
    common_lines = [
        "}",
        "  }\r",
        "else",
        "",
        " ",
        "return none",
        random_text(rng, 5),
        random_text(rng, 9),
    ]

    def random_line() -> str:
        return rng.choice(common_lines) if rng.random() < 0.85 else random_text(rng, 4)

    rows = [
        (i, "\n".join(random_line() for _ in range(rng.randint(1, 12))))
        for i in range(70)
    ]
    rows += [
        (70, rows[3][1]),
        (71, "\n".join(["again and again"] * 9)),
        *edge_case_documents(),
    ]

    deduped_df = dedup_lines(
        documents(spark, rows), min_lines=min_lines, min_chars=min_chars
    )
    actual = Counter(
        (row.doc_id, row.text) for row in collect_and_check_passthrough(deduped_df)
    )
    assert actual == Counter(brute_force(rows, min_lines, min_chars))
    assert_native(deduped_df)


def test_line_below_min_chars_is_removed_only_within_longer_duplicate_run(spark):
    notice = "All rights reserved by nobody."
    rows = [
        (1, f"One\n{notice}\nBye"),
        (2, f"Two\n\n{notice}\n\nBye\n\nEnd"),
        (3, "Three\nBye"),
    ]
    docs_df = make_df(spark, rows, "key INT, body STRING")
    deduped_df = dedup_lines(docs_df, min_chars=20, id_col="key", text_col="body")
    assert tuples(deduped_df) == [
        (*rows[0], 0, []),
        (2, "Two\n\n\nEnd", 3, [(2, 5)]),
        (*rows[2], 0, []),
    ]


def test_keeps_one_of_many_identical_lines(spark):
    docs_df = documents(
        spark, [(1, "\n".join(["again"] * 20_000)), (2, "again\nagain\nnew")]
    )
    assert tuples(dedup_lines(docs_df), "text", "n_removed") == [
        ("again", 19_999),
        ("new", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
