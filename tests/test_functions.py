"""Tests for column functions, using synthetic and deliberately corrupted text."""

from datetime import date
from fractions import Fraction
from random import Random

import pytest

from tallyhouse.functions import arrays, cleaning, dates, text
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT
from tests.builders import evaluate_column_function

EXAMPLES = {
    text.strip: {
        " \t\xa0a b\u3000\x1f\n": "a b",
        "\u200ba": "\u200ba",
        "": "",
        None: None,
    },
    text.squeeze: {" a \t\xa0b\x1cc ": "a b c", "\u2003": ""},
    text.repair_glyphs: {
        "ZZZZyyyyrrrraaaa    2222": "Zyra 2",
        "Zyra 2": "Zyra 2",
        "": "",
        "10000": "10",
        "10,000": "10,000",
        "aaaaa": "aa",
        "a" * 16: "aaaa",
        "aAaA": "aAaA",
        "\n\n\n\n\r\r\r\r": "\n\n\n\n\r",
        "\U0001f3ae" * 4: "\U0001f3ae",
    },
    text.text_lines: {
        "a\r\n\n b \u2028c\x1cd\x1fe\x85": ["a", "b", "c", "d\x1fe"],
        " ": [],
    },
    text.split_off_figures: {
        "Fern  Relay II 1,407 96 1,311 23,518": [
            "Fern Relay II",
            "1,407",
            "96",
            "1,311",
            "23,518",
        ],
        "Loom 64 - - 17 ,": ["Loom 64", "-", "-", "17", ","],
        "Harbour 99 61 48 213": ["Harbour", "99", "61", "48", "213"],
        "Ink \uff15 1 4 9": ["Ink", "\uff15", "1", "4", "9"],
        "1 2 3 4": ["1 2 3 4"],
        "Pages 7 12 31": ["Pages 7 12 31"],
        "Loom 8 5 3 44 (est.)": ["Loom 8 5 3 44 (est.)"],
        "Ink 1.5 2 3 4": ["Ink 1.5 2 3 4"],
        "Ink -1 2 3 4": ["Ink -1 2 3 4"],
    },
    text.find_fiscal_year: {
        "in FY3/2018 and FY24": "FY3/2018",
        "FY24/Q2": "FY24",
        "fy24 FY": None,
    },
    text.cut_to_fiscal_year: {
        "FY24/Q2 Results": "FY24",
        "FY24": "FY24",
        "to FY24": "to FY24",
    },
    cleaning.clean_title: {
        "fERN relay ii": "Fern Relay Ii",
        "o\u2019er hills": "O'er Hills",
        "kid\u02bcs": "Kid's",
        "sea\u2013glass": "Seaglass",
        "up \u2013 down \u2014 out": "Up Down \u2014 Out",
        "ebb/flow": "Ebb / Flow",
        "a  /  b": "A / B",
        "a//b": "A / / B",
        "3D\xa0WORLD (HD)": "3d World (hd)",
        "1-2-Jump": "1-2-jump",
        " \u2013 ": "",
        "\xdfig \u01c4em \ufb01re": "Ssig \u01c5em Fire",
        "\u039f\u0394\u039f\u03a3": "\u039f\u03b4\u03bf\u03c2",
    },
    cleaning.clean_fiscal_year: {
        "FY3/2020": "FY20",
        "FY3/20": "FY",
        "FY3/21": "FY3/21",
        "FY24": "FY24",
        None: None,
    },
    cleaning.units: {"1,250": 12_500_000, "0": 0, "-": 0, "": 0, None: 0},
    cleaning.try_units: {
        "1.99": 10_000,
        "0.50": 0,
        "-1.9": -10_000,
        " +1e3\t": 10_000_000,
        "0." + "9" * 40: 0,
        "0e999999999999": 0,
        "922337203685477.999": 9_223_372_036_854_770_000,
        **dict.fromkeys(
            ["922337203685478", "1e400", "12d", "NaN", "inf", "12 35", "\uff11", ","]
        ),
    },
    cleaning.publisher_of: {
        "240131_acme_q3.pdf": "acme",
        "x_240131_b.pdf": "b",
        "q3.pdf": None,
    },
    dates.iso_date: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-29", "2024-02-29\n", "0000-01-01", "soon", None]
        ),
    },
    dates.report_date: {
        "240115_results.pdf": date(2024, 1, 15),
        "690101.pdf": date(1969, 1, 1),
        "680101.pdf": date(2068, 1, 1),
        "000229.pdf": date(2000, 2, 29),
        **dict.fromkeys(
            ["230229.pdf", "24011.pdf", "_240115.pdf", "\uff1240115.pdf", ""]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, settings, function, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    examples = EXAMPLES[function]
    assert (
        dict(zip(examples, evaluate_column_function(spark, function, examples)))
        == examples
    )


def test_platform_matching_prefers_longest_name_and_requires_word_boundary(spark):
    examples = {
        "Zyra": "Zyra",
        "Zyra 2 titles": "Zyra 2",
        "Zyra 2024": "Zyra",
        "Orbo X": "Orbo X",
        **dict.fromkeys(["Zyras", "zyra", "Zyra\t2", "New Zyra"]),
    }
    actual = evaluate_column_function(
        spark,
        lambda line: text.match_name_prefix(line, DEFAULT_REPORT_FORMAT.platforms),
        examples,
    )
    assert dict(zip(examples, actual)) == examples


def test_try_units_matches_exact_decimal_truncation(spark):
    rng = Random(0)

    def random_digits(min_length: int) -> str:
        return "".join(
            rng.choices(
                rng.choice(["9", "09", "0123456789"]), k=rng.randint(min_length, 22)
            )
        )

    numeric_strings = [
        f"{rng.choice(['', '-'])}{random_digits(1)}.{random_digits(0)}e{rng.randint(-22, 8)}"
        for _ in range(3000)
    ]
    exact_units = [int(Fraction(value)) * 10_000 for value in numeric_strings]
    expected = [units if abs(units) < 2**63 else None for units in exact_units]
    assert (
        evaluate_column_function(spark, cleaning.try_units, numeric_strings) == expected
    )


def test_very_long_strings_are_parsed_completely(spark):
    size = 200_000
    lines = ["1 " * size + "2 3 4 5", " " * size + "x", "x " + "1," * size + "y 1 2 3"]
    actual = evaluate_column_function(spark, text.split_off_figures, lines)
    assert [cells[1:] for cells in actual] == [["2", "3", "4", "5"], [], []]
    numeric_strings = [
        "0" * size + "7",
        "7." + "9" * size,
        "9" * size,
        "1" * size + "x",
    ]
    assert evaluate_column_function(spark, cleaning.try_units, numeric_strings) == [
        70_000,
        70_000,
        None,
        None,
    ]
    assert evaluate_column_function(spark, text.repair_glyphs, ["a" * 4 * size]) == [
        "a" * size
    ]
    assert evaluate_column_function(spark, cleaning.clean_title, ["\xc9A " * size]) == [
        ("\xc9a " * size).strip()
    ]


def test_quarter_number_converts_to_quarter_start_date(spark):
    days = [date(1969, 12, 31), date(2024, 1, 1), date(2024, 6, 30)]
    starts = evaluate_column_function(
        spark, lambda d: dates.quarter_start(dates.quarter_number(d)), days, "date"
    )
    assert starts == [date(1969, 10, 1), date(2024, 1, 1), date(2024, 4, 1)]


def test_split_runs_starts_run_at_first_element_and_each_match(spark):
    values = [[1, 3, 2, 5, 4, 6], [2], [], None]
    runs = evaluate_column_function(
        spark,
        lambda items: arrays.split_runs(items, lambda n: n % 2 == 0),
        values,
        "array<int>",
    )
    assert runs == [[[1, 3], [2, 5], [4], [6]], [[2]], [], None]


def test_carry_forward_fills_nulls_with_previous_value(spark):
    filled = evaluate_column_function(
        spark, arrays.carry_forward, [[None, 1, None, None, 2], []], "array<int>"
    )
    assert filled == [[None, 1, 1, 1, 2], []]
