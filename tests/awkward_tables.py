"""Generators for edge-case input tables that are far dirtier than production data.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from small pools
so that ties, nulls, duplicates and boundary cases frequently occur together.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallyhouse.report_format import DEFAULT_REPORT_FORMAT
from tallyhouse.sources.tables import INPUT_SCHEMAS, table_path
from tests.builders import make_arrow_table, week_timestamp

_SPACES = [" ", " ", " ", "  ", "\t", "\xa0", "\u3000", "\x1f", "    "]
_LINE_BREAKS = [
    "\n",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\x0b",
    "\x0c",
    "\x1d",
    "\x85",
    "\u2028",
    "\n\n\n\n\n",
]
_TITLES = [
    *(
        "Moss Kart",
        "MOSS  KART",
        "moss\xa0kart",
        "Moss Kart 3",
        "Zyra Party",
        "Grrrr 1111",
    ),
    *(
        "Kid\u2019s Day",
        "kid\u02bcs day",
        "red/blue",
        "Red / Blue",
        "a//b",
        "Up \u2013 Down",
    ),
    *("1-2-JUMP", "\xc9CLAIR", "\u30ca\u30b9 3D", "\U0001f3ae" * 5, "\uff5e"),
    *("\u2013", " ", "", "-"),
]
_FIGURES = ["12", "7", "1,250", "10000", "-", ",", "\uff11\uff12", "0"]
_MALFORMED_FIGURES = [
    *(
        "1.99",
        "0.50",
        "-1.9",
        "+4",
        "1e3",
        "12e-1",
        ".5e1",
        "5.",
        ".",
        "e3",
        "1e400",
        " 12\t",
    ),
    *(
        "\xa012",
        "12\n",
        "12d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "Infinity",
        "12 35",
        "1_0",
        "",
        None,
    ),
    *("922337203685477", "922337203685478", "-922337203685477", "98765432109876543210"),
]
_YEARS = [
    "FY24",
    "FY3/2018",
    "FY3/20",
    "FY3/21",
    "FY24/Q2 results",
    "FY",
    "FY\uff12",
    "fy24",
    "-",
]
_SECTIONS = ["Zyra", "Zyra 2", "Trivo", None]
_DATE_TEXTS = [
    *(
        "2024-03-31",
        "2024-03-31",
        "2026-06-01",
        "2026-05-31",
        "2027-01-01",
        "2024-02-29",
    ),
    *(
        "2023-02-29",
        "2024-3-31",
        " 2024-03-31",
        "2024-03-31\n",
        "2024-03-31T00:00",
        "",
        None,
    ),
]
_FILE_NAME_PREFIXES = ["240131"] * 12 + [
    "690101",
    "680101",
    "000229",
    "230229",
    "_24013",
    "\uff1240131",
]
_STORED_REPORTS = [
    "230131_a_q3.pdf",
    "240131_a_q3.pdf",
    "240131_a_q3_rev.pdf",
    "241331_a.pdf",
]
_INCOMING_REPORTS = [*_STORED_REPORTS[:2], "240430_b_q4.pdf"]
_MALFORMED_DOCUMENTS = [
    *(b"", b"null", b"[]", b"{}", b'{"pages":null}', b'{"pages":{}}', b'{"pages":[]}'),
    *(
        b'{"pages":[]} x',
        b'{"pages":[]}}',
        b'[{"pages":[]}]',
        b"{'pages':[]}",
        b'{"pages":[{}',
    ),
    *(
        b'{"pages":[null]}',
        b'{"pages":[{},3]}',
        b'{"pages":[{"text":5}]}',
        b'{"pages":[{}],"n":1}',
    ),
    *(b'{"pages":[{"tables":[[["a",1]]]}]}', b'{"pages":[{"tables":[["a"]]}]}'),
    *(
        b'{"pages":[{"tables":[[[["a"]]]]}]}',
        b'{"pages":[{"text":"\xff"}]}',
        b"%PDF-1.4\xff",
    ),
]
_DAYS = [
    date(year, month, day)
    for year in (2019, 2020, 2022, 2023)
    for month, day in ((1, 30), (3, 31), (4, 1), (4, 2), (6, 30), (7, 1), (11, 5))
]
_UNITS = [
    0,
    -10_000,
    1,
    10_000,
    10_001,
    20_000,
    90_000,
    1_000_000,
    5_000_000,
    20_000_000,
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet (empty unless provided) and return the data directory."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "report_files": _generate_report_files(rng),
        "report_pages": [
            (name, page_no, *_generate_page(rng))
            for name in _generate_file_names(rng, 120)
            for page_no in rng.sample(range(1, 9), rng.randint(1, 4))
        ],
        "bronze_sellers": [
            _generate_raw_row(rng, _STORED_REPORTS, range(2)) for _ in range(700)
        ],
        "extract_batches": [
            _generate_raw_row(rng, _INCOMING_REPORTS, range(1, 5)) for _ in range(400)
        ]
        * 2,
        "silver_sellers": _generate_silver_rows(rng),
        **_generate_mart_tables(rng),
    }


def _generate_file_names(rng: Random, count: int) -> list[str]:
    suffixes = ["", " (1)", "%20", "\U0001f3ae", "\uff5e"]
    return [
        f"{rng.choice(_FILE_NAME_PREFIXES)}{rng.choice(suffixes)}_{n}.pdf"
        for n in range(count)
    ]


def _generate_report_files(rng: Random) -> list[tuple]:
    def generate_document() -> bytes:
        pages = [
            dict(zip(("text", "tables"), _generate_page(rng)))
            for _ in range(rng.randint(0, 4))
        ]
        return json.dumps({"pages": pages}, ensure_ascii=rng.random() < 0.5).encode()

    contents = {name: generate_document() for name in _generate_file_names(rng, 100)}
    contents |= {
        name: generate_document()
        for name in (".pdf", "old/240131.pdf", "240131.PDF", "2.pdf.tmp")
    }
    contents |= {
        f"240131_broken{n}.pdf": text for n, text in enumerate(_MALFORMED_DOCUMENTS)
    }
    return [
        (path, datetime(2021, 1, 1) + timedelta(seconds=rng.randint(-1, 1)), content)
        for path, content in contents.items()
    ]


def _generate_page(rng: Random) -> tuple:
    def generate_line() -> str:
        words = rng.choice(
            [
                [
                    rng.choice(_TITLES),
                    *rng.choices(_FIGURES, k=rng.choice([3, 4, 4, 4, 5])),
                ],
                [rng.choice(_TITLES[:3]), "12", "7", "-", "12"],
                [
                    rng.choice(DEFAULT_REPORT_FORMAT.platforms),
                    *rng.choices(_YEARS, k=rng.randint(0, 1)),
                ],
            ]
        )
        return rng.choice(["", " "]) + "".join(
            word + rng.choice(_SPACES) for word in words
        )

    def generate_cell(pool: list) -> str | None:
        lines = rng.choices([*pool, "", "-", " "], k=rng.choice([0, 1, 1, 1, 1, 2, 3]))
        return "\n".join(lines) if lines else None

    def generate_row() -> list | None:
        cells = rng.choice(
            [
                [generate_cell(_TITLES), *(generate_cell(_FIGURES) for _ in range(5))],
                [rng.choice(_TITLES[:3]), "12", "7", None, "12", None],
                [
                    rng.choice(_SECTIONS),
                    generate_cell(_YEARS),
                    *rng.choices(["", "x"], k=4),
                ],
            ]
        )
        width = rng.choice([5] * 40 + [0, 1, 3, 6, None])
        return None if width is None else cells[:width]

    heading = rng.choice(
        [*DEFAULT_REPORT_FORMAT.headings, "MILLION-SELLER HOUSE TITLES", "Best Sellers"]
    )
    text = heading + "".join(
        rng.choice(_LINE_BREAKS) + generate_line() for _ in range(rng.randint(0, 9))
    )
    quadrupled_text = "".join(char if char == "\n" else char * 4 for char in text)
    table = [generate_row() for _ in range(rng.randint(0, 8))]
    return (
        rng.choice([text] * 8 + [quadrupled_text, "", None]),
        rng.choice(
            [[table]] * 6
            + [[[["a", None]], table]] * 3
            + [[None, table], [[None]], [], None]
        ),
    )


def _generate_raw_row(rng: Random, sources: list[str], weeks: range) -> tuple:
    figures = rng.choice([["12"] * 4, rng.choices(_FIGURES + _MALFORMED_FIGURES, k=4)])
    return (
        rng.choice([*_TITLES, *_TITLES[:3] * 4, None]),
        *figures,
        rng.choice(["Zyra", "Zyra", "Trivo", "-", "", None]),
        rng.choice(["FY24"] * 9 + _YEARS + [None]),
        rng.choice(_DATE_TEXTS),
        rng.choice([*sources, "", None]),
        week_timestamp(rng.choice(weeks)),
    )


def _generate_misspellings(rng: Random) -> list[str]:
    """Generate chains of titles one edit apart, editing both ends and 64-character boundaries."""
    titles = []
    for length in (7, 8, 9, 20, 62, 63, 64, 65, 127, 128, 129, 300):
        title = "".join(rng.choices("ab 1\U0001f3ae", k=length))
        for _ in range(rng.randint(5, 25)):
            titles.append(title)
            positions = [0, 62, 63, 64, 127, 128, length, rng.randrange(length)]
            position = min(rng.choice(positions), len(title))
            new_char = rng.choice(["", "", "a", "B", "\uff5e", "\U0001f3ae", "2"])
            title = (
                title[:position]
                + new_char
                + title[position + rng.randint(not new_char, 1) :]
            )
    return titles


def _generate_silver_rows(rng: Random) -> list[tuple]:
    def generate_row(title: str) -> tuple:
        return (
            title,
            rng.choice(["Zyra", "Zyra", "Zyra", "Trivo", "-", "", None]),
            rng.choice(
                ["FY20", "FY23", "FY24", "FY3/21", "FY24\n", "FY", "-", "", None]
            ),
            rng.choice([*_DAYS, None]),
            *rng.choices(_UNITS, k=4),
            rng.choice([None, f"240131_{rng.choice('ab')}_{rng.randrange(100)}.pdf"]),
        )

    rows = [
        generate_row(title)
        for title in rng.choices(_TITLES, k=900) + _generate_misspellings(rng)
    ]
    rows += [generate_row("Moss Kart") for _ in range(200)]
    cross_source_duplicates = [
        (*r[:-1], f"{r[-1]} copy") for r in rows if r[-1] and rng.random() < 0.8
    ]
    return rows + cross_source_duplicates + rng.sample(rows, 100)


def _generate_mart_tables(rng: Random) -> dict[str, list]:
    game_ids = [f"g{n}" for n in range(30)] + ["", None]
    platform_ids = ["p", "P", "q", "r", "", None]
    names = ["b", "a", "A", "\uff5e", "\U0001f3ae", "", None]
    facts = [
        (
            rng.choice([f"s{rng.randrange(60)}"] * 9 + [None]),
            rng.choice(game_ids),
            rng.choice(platform_ids),
            rng.choice([*_DAYS, None]),
            rng.choice(["FY24", "FY25", "", None]),
            *rng.choices([*_UNITS, None], k=4),
            rng.choice(["a", "b", "", None]),
        )
        for _ in range(500)
    ]
    return {
        "mart_sales": facts + rng.sample(facts, 100),
        "mart_games": [(rng.choice(game_ids), rng.choice(names)) for _ in range(60)],
        "mart_platforms": [
            (rng.choice(platform_ids), rng.choice(names)) for _ in range(9)
        ],
    }
