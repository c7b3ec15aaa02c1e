"""Tests that misread repair restores valid rows after they are deliberately corrupted."""

from datetime import date
from random import Random

import duckdb

from tallyhouse import schemas
from tallyhouse.quality.misreads import repair_rows
from tallyhouse.sources.tables import table_path
from tests.builders import make_df, raw_row, tuples

# Each case is (corrupted row template, expected title_fault, expected figure_fault).
MISREAD_CASES = [
    ("{short}|{total}|{japan}|{abroad}|{ltd}", "cut", None),
    ("{title} Other Game|{total}|{japan}|{abroad}|{ltd}", "glued", None),
    ("X{title}|{total}|{japan}|{abroad}|{ltd}", "misspelt", None),
    ("{short}|2|{total}|{abroad}|{ltd}", "cut", "shifted"),
    ("{title}|{total}|-{japan}|{abroad}|{ltd}", None, "garbled"),
    ("{title}|({total})|{japan}|{abroad} 35|{ltd} (*1)", None, "garbled"),
    ("{title}|n/a|{japan}|{abroad}|{ltd}", None, "garbled"),
    ("{title}|{total}|1e3|{abroad}|{ltd}", None, "garbled"),
    ("{title}|{total}|{japan}|{abroad}|", None, "garbled"),
    ("{title}|inf|{japan}|,|{ltd}", None, "garbled"),
]


def make_valid_history() -> list[dict]:
    """Generate eight quarters of random sales for three publishers with the same ten titles."""
    rng, rows = Random(0), []
    for publisher in ("acme", "bolt", "core"):
        for game_index, letter in enumerate("ABCDEFGHIJ"):
            ltd = rng.randrange(100, 3000)
            for quarter_index in range(8):
                japan = rng.randrange(5, 40)
                abroad = rng.randrange(5, 200)
                ltd += japan + abroad
                rows.append(
                    {
                        "game": game_index,
                        "publisher": publisher,
                        "day": date(
                            2020 + quarter_index // 4, quarter_index % 4 * 3 + 1, 28
                        ),
                        "title": f"Quest {letter} 2",
                        "short": f"Quest {letter}",
                        **{
                            "total": japan + abroad,
                            "japan": japan,
                            "abroad": abroad,
                            "ltd": ltd,
                        },
                    }
                )
    return rows


def render_raw_row(
    row: dict, template: str = "{title}|{total}|{japan}|{abroad}|{ltd:,}"
) -> dict:
    source = f"{row['day']:%y%m%d}_{row['publisher']}_q1.pdf"
    raw_values = dict(zip(schemas.PRINTED_COLUMNS, template.format(**row).split("|")))
    return raw_row(as_of=row["day"].isoformat(), source=source, **raw_values)


def test_repairs_every_fault_type_and_skips_valid_rows(spark):
    corruption_dates = {"acme": date(2020, 7, 28), "bolt": date(2021, 10, 28)}
    bronze_rows, expected = [], []
    for row in make_valid_history():
        if row["day"] != corruption_dates.get(row["publisher"]):
            bronze_rows.append(render_raw_row(row))
            continue
        template, *expected_faults = MISREAD_CASES[row["game"]]
        bronze_rows.append(render_raw_row(row, template))
        units = (row[name] * 10_000 for name in ("total", "japan", "abroad", "ltd"))
        expected.append(
            (bronze_rows[-1]["source"], row["title"], *units, *expected_faults)
        )
    bronze_rows += [
        dict.fromkeys(schemas.RAW_COLUMNS),
        raw_row(source=None, as_of=None, platform=None),
    ]

    repaired_df = repair_rows(make_df(spark, bronze_rows, schemas.BRONZE))
    columns = (
        "source",
        "game_title",
        *schemas.MEASURE_COLUMNS,
        "title_fault",
        "figure_fault",
    )
    assert sorted(map(tuple, repaired_df.select(*columns).collect())) == sorted(
        expected
    )


def test_persistent_typo_does_not_replace_correct_spelling(spark):
    def inject_typo(row: dict) -> dict:
        use_typo = row["publisher"] == "acme" and row["day"] > date(2020, 1, 28)
        spellings = {0: ("Quest A 2", "Qeust A 2"), 1: ("Zorvath", "Zorvth")}
        return row | {"title": spellings.get(row["game"], [row["title"]] * 2)[use_typo]}

    bronze_df = make_df(
        spark,
        [render_raw_row(inject_typo(row)) for row in make_valid_history()],
        schemas.BRONZE,
    )
    assert tuples(repair_rows(bronze_df), "raw_title", "game_title") == [
        ("Qeust A 2", "Quest A 2")
    ]


def test_bronze_repairs_have_few_false_negatives_and_false_positives(spark, data_root):
    path = table_path(str(data_root / "sf0.01"), "bronze_sellers")
    # A row is valid if its sales values are plain integers and its life-to-date total
    # reconciles with the previous and next rows for the same title.
    rows = duckdb.sql(rf"""
        SELECT * EXCLUDE (total, ltd), (
            regexp_full_match(game_title, '[A-Z][a-z]+( [A-Z][a-z]+)+')
            AND regexp_full_match(global_text || ' ' || japan_text || ' ' || outside_japan_text,
                                  '\d+ \d+ \d+')
            AND lag(ltd) OVER series + total = ltd AND lead(ltd - total) OVER series = ltd
            AND count(*) OVER (PARTITION BY source, game_title) = 1) AS is_sound
        FROM (SELECT *, try_cast(global_text AS INT) AS total,
                  try_cast(ltd_global_text AS INT) AS ltd FROM '{path}')
        WINDOW series AS (
            PARTITION BY split_part(source, '_', 2), platform, game_title ORDER BY as_of)
        ORDER BY ALL
    """).to_arrow_table().to_pylist()

    def collect_repairs() -> set[tuple]:
        repaired_df = repair_rows(make_df(spark, rows, schemas.BRONZE))
        return set(
            tuples(repaired_df, "source", "raw_title", "game_title", "global_sales")
        )

    baseline, expected = collect_repairs(), set()
    for i, row in enumerate(
        Random(1).sample([row for row in rows if row["is_sound"]], 150)
    ):
        title = row["game_title"]
        units = int(row["global_text"]) * 10_000
        faults = ("game_title", f"{title} Other Game"), ("global_text", "n/a")
        row.update([faults[i % 2]])
        expected.add((row["source"], row["game_title"], title, units))
    actual = collect_repairs()
    assert len(expected - actual) <= 7 and len(actual - baseline - expected) <= 3
