"""Tests for fuzzy title matching, platform imputation and duplicate reports, using synthetic rows."""

from datetime import date
from itertools import combinations, product
from random import Random

from tallyhouse import schemas
from tallyhouse.quality.platforms import propose_platforms
from tallyhouse.quality.plausibility import find_duplicate_reports
from tallyhouse.quality.title_variants import find_variant_groups, find_variant_pairs
from tests.builders import make_df, silver_row, tuples


def make_silver_df(spark, *titles: str):
    return make_df(spark, map(silver_row, titles), schemas.SILVER)


def is_one_deletion_apart(left: str, right: str) -> bool:
    if list(filter(str.isdigit, left)) != list(filter(str.isdigit, right)):
        return False
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_variant_pairs_match_brute_force_comparison(spark):
    infixes = [
        "".join(chars) for length in range(5) for chars in product("aA1", repeat=length)
    ]
    titles = sorted(
        f"{'a' * prefix_length}{infix}a"
        for prefix_length in (5, 62)
        for infix in infixes
    )
    eligible_titles = [title for title in titles if len(title) >= 8]
    expected = [
        pair
        for pair in combinations(eligible_titles, 2)
        if is_one_deletion_apart(*pair)
    ]
    pairs_df = find_variant_pairs(make_silver_df(spark, *titles))
    assert sorted(tuples(pairs_df, "title_a", "title_b")) == expected


def test_detects_single_edit_at_any_position_in_long_title(spark):
    title = "".join(Random(0).choices("abcdef ", k=30_000))
    variants = ["X" + title, title[:15_000] + title[15_001:], title[:-1] + "X"]
    assert find_variant_pairs(make_silver_df(spark, title, *variants)).count() == 3


def test_transitive_variants_resolve_to_most_frequent_title(spark):
    chain = ["b" * num_edits + "a" * (40 - num_edits) for num_edits in range(41)]
    groups_df = find_variant_groups(
        make_silver_df(spark, *chain, chain[30], chain[20], "Kart", "Kart 2", "")
    )
    assert {row[0]: row[1:] for row in tuples(groups_df)} == {
        **dict.fromkeys(chain, (chain[20], 41, 43)),
        **{title: (title, 1, 1) for title in ("Kart", "Kart 2", "")},
    }


def test_proposes_platform_by_nearest_date_then_nearest_sales_then_name(spark):
    def make_row(
        day: int | None, ltd_sales: int, platform: str | None, source="", title="Kart"
    ) -> dict:
        overrides = {
            "ltd_global_sales": ltd_sales,
            "platform_name": platform,
            "source": source,
        }
        return silver_row(title, day and date(2024, 1, day), **overrides)

    known_rows = [
        make_row(10, 100, "C"),
        make_row(10, 2**62, "D"),
        make_row(20, 300, "B"),
        make_row(20, 300, "E"),
    ]
    unknown_rows = [
        make_row(11, 300, "-", "by date"),
        make_row(15, 150, None, "by figure"),
        make_row(15, 200, None, "by name"),
        make_row(10, 2**61 + 100, "-", "far figure"),
        make_row(None, 100, "-", "undated"),
        make_row(10, 100, "-", "unlisted", title="Ink"),
    ]
    proposals_df = propose_platforms(
        make_df(spark, known_rows + unknown_rows, schemas.SILVER)
    )
    assert tuples(proposals_df, "source", "proposed_platform", "distance_days") == [
        ("by date", "C", 1),
        ("by figure", "C", 5),
        ("by name", "B", 5),
        ("far figure", "D", 0),
        ("undated", None, None),
        ("unlisted", None, None),
    ]


def test_duplicate_detection_ignores_repeated_rows_but_distinguishes_nulls_and_column_positions(
    spark,
):
    reports = {
        "a": [(None, "FY24"), ("Zyra", "")],
        "a copy": [("Zyra", ""), (None, "FY24"), (None, "FY24")],
        "emptied": [("", "FY24"), ("Zyra", "")],
        "moved": [("FY24", None), ("Zyra", "")],
        "shorter": [("Zyra", "")],
    }
    rows = [
        silver_row(source=source, platform_name=platform, fiscal_year=year)
        for source, report_rows in reports.items()
        for platform, year in report_rows
    ]
    duplicates_df = find_duplicate_reports(make_df(spark, rows, schemas.SILVER))
    assert sorted(tuples(duplicates_df)) == [("a", "a", 2, 2), ("a copy", "a", 2, 2)]
