"""Test analytics queries against hand-computed results for ties, nulls, gaps and boundaries."""

from datetime import date

import pytest

from tallyhouse.queries import analytics
from tests.builders import silver_row

A = ("A", "Zyra")
B = ("B", "Zyra")
C = ("C", "Zyra")
GAMES = [("g", "Late"), ("g", "Early"), ("g", None)]
PLATFORMS = [("p", "Box"), ("p", "Zed"), (None, "Nameless")]


def quarter(index: int, day: int = 1) -> date:
    """Return a date in the first month of the given quarter, where index 0 is Q1 2020."""
    return date(2020 + index // 4, index % 4 * 3 + 1, day)


def make_sales_series(title: str, *points: tuple[int, int], **overrides) -> list[dict]:
    """Build silver rows from (quarter, units) pairs, with equal quarterly and life-to-date sales."""
    return [
        silver_row(
            title,
            quarter(n, 28),
            global_sales=units,
            ltd_global_sales=units,
            **overrides,
        )
        for n, units in points
    ]


def fact(game_id: str | None, platform_id: str | None, **columns) -> dict:
    return {"game_id": game_id, "platform_id": platform_id, **columns}


@pytest.fixture
def on_silver(expect):
    """Check a query on the given silver rows plus two rows with a null date or platform."""
    null_key_rows = [
        silver_row("A", None),
        silver_row("A", quarter(30), platform_name=None),
    ]
    return lambda query, rows, *expected: expect(
        query, expected, silver_sellers=rows + null_key_rows
    )


@pytest.fixture
def on_facts(expect):
    def check(query, facts, *expected) -> None:
        expect(
            query,
            expected,
            mart_sales=facts,
            mart_games=GAMES,
            mart_platforms=PLATFORMS,
        )

    return check


def test_cube_distinguishes_null_keys_from_subtotals(on_facts):
    matched_fact = fact("g", "p", fiscal_year="FY20", global_sales=5, japan_sales=2)
    on_facts(
        analytics.sales_cube,
        [matched_fact, matched_fact, fact(None, None, global_sales=1)],
        ("both", "Box", "FY20", 2, 1, 10, 4, 0),
        ("platform", "Box", None, 2, 1, 10, 4, 0),
        ("year", None, "FY20", 2, 1, 10, 4, 0),
        *((grain, None, None, 1, 0, 1, 0, 0) for grain in ("both", "platform", "year")),
        ("total", None, None, 3, 1, 11, 4, 0),
    )


def test_top_titles_includes_ties_for_tenth_place(on_facts):
    units = [
        *((str(n), 100 - n) for n in range(9)),
        ("g", 50),
        ("g", 45),
        ("h", 50),
        ("i", 49),
    ]
    on_facts(
        analytics.top_titles_per_platform,
        [
            fact(game, "p", ltd_global_sales=ltd)
            for game, ltd in [*units, (None, 999), ("j", None)]
        ],
        *(("p", str(n), "Box", None, 100 - n, n + 1) for n in range(9)),
        ("p", "g", "Box", "Early", 50, 10),
        ("p", "h", "Box", None, 50, 10),
    )


def test_previous_market_share_is_null_after_gap(on_facts):
    sales = [
        ("p", 0, 30),
        ("q", 0, 10),
        ("p", 1, 0),
        ("q", 1, 5),
        ("p", 2, 7),
        ("p", 2, -7),
    ]
    on_facts(
        analytics.platform_market_share,
        [
            fact("g", p, snapshot_date=quarter(n, 9), global_sales=units)
            for p, n, units in sales
        ],
        ("p", quarter(0), "Box", 30, 0.75, None, 30),
        ("p", quarter(2), "Box", 7, 1.0, None, 37),
        ("q", quarter(0), None, 10, 0.25, None, 10),
        ("q", quarter(1), None, 5, 1.0, 0.25, 15),
    )


def test_japan_index_skips_invalid_rows_and_is_null_without_japan_sales(on_facts):
    sales = [("g", "p", 3, 1), ("g", "p", -1, 9), ("g", "p", 9, None), ("h", "p", 0, 8)]
    sales += [("i", "p", 0, 0), (None, "p", 9, 9), ("g", "q", 0, 2)]
    on_facts(
        analytics.regional_split,
        [
            fact(g, p, japan_sales=japan, outside_japan_sales=overseas)
            for g, p, japan, overseas in sales
        ],
        ("g", "p", "Early", 3, 1, 0.75, 3.0),
        ("h", "p", None, 0, 8, 0.0, 0.0),
        ("g", "q", "Early", 0, 2, 0.0, None),
    )


def test_same_day_debut_counts_as_first_for_neither_platform(on_facts):
    snapshots = [("g", "p", 1), ("g", "p", 20), ("g", "q", 11)]
    snapshots += [("h", "p", 5), ("h", "q", 5), ("i", "q", 1)]
    on_facts(
        analytics.cross_platform_titles,
        [fact(g, p, snapshot_date=quarter(0, day)) for g, p, day in snapshots]
        + [fact("i", "p")],
        ("p", "q", 2, 2 / 3, 1, 0, 5.0),
    )


def test_concentration_cuts_off_at_exactly_80_percent_with_ties(on_facts):
    units = [("g", 9), ("g", 4), ("none", 0), *((str(n), 1) for n in range(11))]
    on_facts(
        analytics.sales_concentration,
        [fact(game, "p", ltd_global_sales=ltd) for game, ltd in units],
        ("p", 12, 20, 0.9, 8, 92 / 400),
    )


def test_latest_snapshot_orders_by_date_then_source_then_sales(on_silver):
    rows = make_sales_series("A", (0, 99), source="z") + make_sales_series(
        "A", (1, 50), source=None
    )
    rows += make_sales_series("A", (1, 40), source="a") + make_sales_series(
        "A", (1, 7), (1, 6), source="b"
    )
    on_silver(
        analytics.latest_snapshot,
        rows,
        (*A, "FY24", quarter(1, 28), 7, 10_000, 20_000, 7, "b", quarter(0, 28), 2),
    )


def test_ltd_history_starts_new_version_when_value_changes(on_silver):
    on_silver(
        analytics.ltd_history,
        make_sales_series("A", (0, 5), (1, 5), (1, 2), (2, 3), (3, 5)),
        (*A, quarter(0, 28), quarter(2, 28), 1, 5),
        (*A, quarter(2, 28), quarter(3, 28), 2, 3),
        (*A, quarter(3, 28), None, 3, 5),
    )


def test_fiscal_year_end_cutoff_is_inclusive(on_silver):
    snapshots = [
        ("A", date(2020, 3, 31), 5),
        ("A", date(2020, 3, 31), 4),
        ("B", date(2020, 4, 1), 20),
    ]
    snapshots += [("B", date(2021, 4, 1), 10), ("C", date(2023, 4, 1), 1)]
    on_silver(
        analytics.ltd_at_fiscal_year_end,
        [silver_row(title, day, ltd_global_sales=ltd) for title, day, ltd in snapshots],
        ("Zyra", date(2020, 3, 31), 1, 5, 0),
        ("Zyra", date(2021, 3, 31), 2, 25, 1),
        ("Zyra", date(2023, 3, 31), 2, 15, 2),
    )


def test_missing_quarters_are_forward_filled_and_interpolated(on_silver):
    on_silver(
        analytics.fill_missing_quarters,
        make_sales_series("A", (2, 10), (2, 1), (5, 0)),
        (*A, quarter(2), True, 10, 10.0),
        (*A, quarter(3), False, 10, 20 / 3),
        (*A, quarter(4), False, 10, 10 / 3),
        (*A, quarter(5), True, 0, 0.0),
    )


def test_milestone_threshold_is_inclusive(on_silver):
    on_silver(
        analytics.sales_milestones,
        make_sales_series(
            "A", (0, 999_999), (1, 1_000_000), (1, 5_000_000), (2, 0), (3, 9_999_999)
        ),
        (*A, 1_000_000, quarter(1, 28), 5_000_000, 91),
        (*A, 5_000_000, quarter(1, 28), 5_000_000, 91),
    )


def test_growth_compares_calendar_quarters_only(on_silver):
    on_silver(
        analytics.sales_growth,
        make_sales_series("A", (0, 10), (0, 3), (1, 0), (2, 6), (4, 5)),
        (*A, quarter(0), 10, None, None, 10, 1),
        (*A, quarter(1), 0, 0.0, None, 10, 2),
        (*A, quarter(2), 6, None, None, 16, 3),
        (*A, quarter(4), 5, None, 0.5, 11, 3),
    )


def test_spike_exceeds_four_times_median_of_surrounding_quarters(on_silver):
    rows = make_sales_series("A", (0, 1), (1, 2), (2, 11), (3, 3), (4, 9))
    rows += make_sales_series("B", (0, 2), (1, 8), (2, 2)) + make_sales_series(
        "C", (0, 1), (1, 99), (2, 0), (4, 1)
    )
    on_silver(analytics.sales_spikes, rows, (*A, quarter(2), 11, 2.5, 4.4))


def test_decay_fit_requires_four_positive_points(on_silver):
    rows = make_sales_series("A", (0, 0), (1, 60), (2, 30), (3, 20), (5, 12))
    rows += make_sales_series("B", (0, 9), (1, 8), (2, 7), (3, -1))
    on_silver(analytics.sales_decay_fit, rows, (*A, 4, 60.0, 0.5, 10.0))


def test_listing_streaks_break_on_missing_quarters_not_zero_sales(on_silver):
    on_silver(
        analytics.listing_runs,
        make_sales_series("A", (2, 4), (2, 3), (3, 0), (4, 1), (7, 2)),
        (*A, quarter(2), quarter(4), 3, 5, None),
        (*A, quarter(7), quarter(7), 1, 2, 2),
    )


def test_listing_changes_emit_no_drops_after_latest_quarter(on_silver):
    on_silver(
        analytics.list_changes,
        make_sales_series("A", (0, 1), (1, 1), (4, 1)) + make_sales_series("B", (3, 1)),
        (*A, quarter(0), "entered", None),
        (*A, quarter(2), "dropped", quarter(1)),
        (*A, quarter(4), "returned", quarter(1)),
        (*B, quarter(3), "entered", None),
        (*B, quarter(4), "dropped", quarter(3)),
    )


def test_tied_titles_share_rank_and_skip_next_rank(on_silver):
    on_silver(
        analytics.quarterly_rank_moves,
        make_sales_series("A", (0, 5), (1, 1))
        + make_sales_series("B", (0, 5), (2, 1))
        + make_sales_series("C", (0, 4), (1, 2)),
        (*A, quarter(0), 5, 1, None, None, 1),
        (*B, quarter(0), 5, 1, None, None, 1),
        (*C, quarter(0), 4, 3, None, None, 3),
        (*A, quarter(1), 1, 2, 1, -1, 1),
        (*C, quarter(1), 2, 1, 3, 2, 1),
        (*B, quarter(2), 1, 1, None, None, 1),
    )


def test_cohorts_align_titles_by_quarters_since_launch(on_silver):
    on_silver(
        analytics.launch_cohort_curves,
        make_sales_series("A", (0, 5), (2, 1))
        + make_sales_series("B", (3, 2))
        + make_sales_series("C", (4, 7)),
        ("Zyra", 2020, 0, 2, 1.0, 7, 3.5),
        ("Zyra", 2020, 2, 1, 0.5, 1, 1.0),
        ("Zyra", 2021, 0, 1, 1.0, 7, 7.0),
    )


def make_report_rows(reports: dict) -> list[dict]:
    return [
        row
        for index, (source, entries) in enumerate(reports.items())
        for title, units in entries
        for row in make_sales_series(
            title, (index, units), source=source, platform_name=None
        )
    ]


def test_annual_statement_uses_latest_valid_report_per_quarter(expect):
    reports = {
        "200630_acme_q4.pdf": [("A", 1)],
        "200701_acme_q1.pdf": [("A", 50), ("B", 9)],
        "200701_acme_q1_rev.pdf": [("A", 40), ("A", 30)],
        "200701_acme_q1_写し.pdf": [("A", 50), ("B", 9)],
        "210131_acme_q3.pdf": [("A", 6)],
        "210331_acme_q3.pdf": [("A", -2)],
        "210331_acme_summary.pdf": [("A", 999)],
        "211331_acme_q3.pdf": [("A", 999)],
        None: [("A", 999)],
    }
    expected = [
        ("acme", 2020, "A", None, None, None, None, 1, 1, 1),
        ("acme", 2021, "A", None, 40, None, -2, None, 38, -2),
    ]
    expect(
        analytics.annual_sales_statement,
        expected,
        silver_sellers=make_report_rows(reports),
    )


def test_franchise_is_shortest_recurring_title_that_prefixes_others(expect):
    reports = {
        "200701_acme_q1.pdf": [
            ("🎮 K", 10),
            ("🎮 K 2", 20),
            ("🎮", 5),
            ("", 99),
            ("Ink", 999),
        ],
        "200701_acme_q1_rev.pdf": [("🎮 K", 10), ("🎮 K 2", 20), ("🎮", 5), ("", 99)],
        "201001_acme_q2.pdf": [
            ("🎮 K", 10),
            ("🎮 K 2", 10),
            ("🎮 K 2: Gold", 30),
            ("Ink", 20),
        ],
        "210101_acme_q3.pdf": [
            ("🎮 K:Mini", 0),
            ("🎮 Kart", 5),
            ("🎮 k 3", 0),
            ("Ink 2", -10),
        ],
        "200701_bolt_q1.pdf": [("🎮 K 2", 0)],
    }
    expected = [
        ("acme", "🎮 K", 4, 80, 0.8, "🎮 K 2"),
        *(("acme", name, 1, 5, 0.05, name) for name in ("🎮", "🎮 Kart")),
        ("acme", "🎮 k 3", 1, 0, 0.0, "🎮 k 3"),
        ("acme", "Ink", 1, 20, 0.2, "Ink"),
        ("acme", "Ink 2", 1, -10, -0.1, "Ink 2"),
        ("bolt", "🎮 K 2", 1, 0, None, "🎮 K 2"),
    ]
    expect(
        analytics.franchise_sales, expected, silver_sellers=make_report_rows(reports)
    )
