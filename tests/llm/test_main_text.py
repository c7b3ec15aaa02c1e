"""Tests for exact main-text extraction from synthetic HTML pages with various layouts."""

from collections import Counter
from math import exp
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tallyhouse.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from tests.llm.corpora import collect_and_check_passthrough, documents, random_text

RNG = Random(9)
BLOCKS = [
    "A title",
    random_text(RNG, 70),
    "Short.",
    random_text(RNG, 40),
    random_text(RNG, 120),
    "The end.",
]
PARTS = {
    "story": f"<h1>{BLOCKS[0]}</h1>"
    + "".join(f"<p>{block}</p>" for block in BLOCKS[1:]),
    "title": f"<h1>{BLOCKS[0]}</h1>",
    "start": "".join(f"<p>{block}" for block in BLOCKS[1:3]),
    "rest": "".join(f"<p>{block}" for block in BLOCKS[3:]),
    "plain": "<br><br>".join(BLOCKS),
    "links": "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(9))
    + "</ul>",
    "other": random_text(RNG, 300),
    "little": random_text(RNG, 9),
    "notice": random_text(Random(11), 22),
    "comment": f"<div><div>Ann, 3 May</div><div>{random_text(Random(12), 150)}</div></div>",
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS),
    "items": "".join(f"<p>Item {n}</p>" for n in range(8)),
    "prices": "<table>" + "<tr><td>Tin<td>4.20<td>+1%" * 6 + "</table>",
    "ticker": f"<p>{'<b>News</b> <i>flash</i> ' * 40}</p>" * 5,
    "teaser": f"<article><h1>Elsewhere</h1><p>{random_text(Random(10), 30)}</p></article>",
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article>{story}</article>"
    "<aside><p>{other}</aside></main><footer>{little}</footer>",
    "named": "<div id=cookieNotice>{little}</div><div class=menu>{links}</div><div>{story}</div>"
    "<div id=comments><h2>Replies</h2><p>{other}<p>{other}</div><div class=site-footer>{little}",
    "unnamed": "<div><div>{little}</div>{links}</div><div>{story}</div><div>{links}{little}</div>",
    "table": "<table><tr><td>{links}<td>{plain}<td>{links}{little}</table>",
    "flat": "<body>{links}{story}{links}</body>",
    "interrupted": "<article>{title}{start}<div class='ad-slot'>{other}</div>{rest}<form>{little}"
    "<button>Send</button></form><section class=comments><article>{other}</article></section>",
    "sections": "{links}<div>{title}<section>{start}</section><section>{rest}</section></div>",
    "wrapped": "<body class=sidebar><form><div class='wrap has-sidebar'>{links}<div>{story}</div>",
    "misleading": "<article class=comments-open>{story}</article><div class=replies>{other}</div>",
    "own header": "<article><header>{title}<p>By nobody</p></header>{start}{rest}</article>",
    "unnamed replies": "<main><article>{story}</article><div><p>{other}<p>{other}</div></main>",
    "sibling replies": "<article>{story}</article><article><h3>Ann</h3><p>{other}</article>",
    "nested replies": "<article>{story}<div><article><p>{other}</article></div></article>",
    "teaser before": "{teaser}<div>{story}</div>",
    "teaser after": "<div>{story}</div>{teaser}",
    "nested body": "<article>{title}<article>{start}{rest}</article></article>",
    "run-together names": "<div id=cookiebar>{other}</div><div class=commentary>{story}</div>"
    "<ol class=commentlist><li>{other}</ol><div id=rightsidebar><p>{other}</div>",
    "microdata": "<div>{story}<div itemprop=comment><p>{other}</div></div>",
    "unseen": "<title>{little}</title><style>p{{}}</style><script>'</p>{other}'</script>"
    "<!--{other}--><p hidden>{other}<div style='display: none'>{other}</div>"
    "<noscript><p>{other}</noscript>{story}",
    "in a form": "<form>{links}<article><h2>A title</h2>{start}{rest}</article></form>{little}",
    "in a named wrapper": "<div class=content-sidebar-wrap><article><h2>A title</h2>{start}{rest}"
    "</article><div class=sidebar><p>{other}</div></div><div>{little}</div>",
    "form under the site's name": "<div id=header><h1>Site</h1><p>{little}</div>{links}"
    "<form><h2>A title</h2>{start}{rest}</form><div>{little}</div>",
    "under its title": "{links}{title}<div class='layout right-sidebar'>{start}{rest}</div>"
    "<div>{little}</div>",
    "named subject": "{links}<article>{title}{start}<section id=side-effects>{rest}</section>",
    "vague class": "{links}<div>{title}{start}<div class=social-history>{rest}</div></div>",
    "lesser title": "<article><header><h2>A title</h2></header>{start}{rest}</article>{links}",
    "deep title": "<article><header><div>{title}</div></header>{start}{rest}</article>{links}",
    "named header": "<div id=header><h1>Site</h1><p>{little}</div><div><div class=post-header>"
    "{title}<p>By nobody</div><div>{start}{rest}</div></div>",
    "bare notices": "<div>{notice}</div><div>{story}</div><div>{notice}</div><div>{little}</div>",
    "bare sidebar": "<div><div>{story}</div><div><h3>About</h3><p>{notice}</p>{links}</div></div>",
    "bare paragraphs": "<div>{little}</div><div>{divs}</div><div>{little}</div>",
    "bare byline": "{links}<div>{title}<div>By nobody</div></div><div>{start}{rest}</div>{links}",
    "bare and flat": "<body><div>{little}</div>{story}<div>{notice}</div></body>",
    "bare lists": "<div>{items}</div><div>{story}</div><div>{items}</div>",
    "bare untitled": "<div>{items}</div><div>{plain}</div><div>{little}</div>",
    "bare figures": "<div>{story}</div><div>{items}{prices}</div>",
    "bare and tag-heavy": "<div>{ticker}</div><div>{story}</div><div>{ticker}</div>",
    "bare cells": "<table><tr><td>{items}<td>{story}<td>{ticker}</table>",
    "in two parts": "{links}<div>{title}{start}</div><div class=ad>{notice}</div><div>{rest}</div>",
    "counted comments": "<div>{story}</div><div><div>3 comments</div>{comment}{comment}</div>",
    "headed comments": "<div>{story}<h3>3 comments</h3>{comment}{comment}{comment}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout].format(**PARTS)).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "layout",
    [
        "{teaser}<div>{start}{rest}</div>",
        "<div>{start}{rest}</div>{teaser}",
        "<main>{teaser}<div>{story}</div></main>",
        "<article><h1>Elsewhere</h1><p>{other}</article><div>{start}{rest}</div>",
        "<article><h1>Elsewhere</h1><p>{other}<p>{other}</article><div>{start}{rest}</div>",
        "<div>{title}<p>{notice}<div>3 comments</div><div>{start}{rest}</div></div>",
        "<div>{title}<p>{other}<p>{other}<h2>Comments</h2>{start}{rest}</div>",
    ],
)
def test_keeps_article_despite_teaser_or_comments_label(layout):
    assert "\n\n".join(BLOCKS[1:]) in main_text(layout.format(**PARTS))


def test_keeps_full_paragraph_separated_from_long_article():
    page = (
        "<div>{title}" + "<p>{other}" * 40 + "</div>{links}<div><p>{other}</div>{links}"
    )
    assert main_text(page.format(**PARTS)).split("\n\n") == [
        BLOCKS[0],
        *[PARTS["other"]] * 41,
    ]


@pytest.mark.parametrize(
    "name", ["comment", "advertising-history", "newsletter", "page-header"]
)
def test_keeps_sole_article_with_boilerplate_class_name(name):
    page = "{links}<div class={name}><h2>A title</h2>{start}{rest}</div><footer>{little}</footer>"
    assert main_text(page.format(name=name, **PARTS)).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "story", ["<div>{}</div>", "<main>{}</main>", "<article>{}</article>"]
)
def test_prefers_short_article_over_longer_boilerplate(story):
    short_article = story.format("<h1>Hello</h1><div>That is all.</div>")
    page = (
        "<div>{notice}</div>"
        + short_article
        + "<div class=side><p>{other}</div><footer>{notice}"
    )
    assert main_text(page.format(**PARTS)) == "Hello\n\nThat is all."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a&amp;b &lt;p&gt;\n\t&#233;&nbsp;&copy; </p>", "a&b <p> é ©"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a> in<br>a line",
            "unbroken link in a line",
        ),
        ("<article><p><b>open<br><p>next</b> one</p></article>", "open\n\nnext one"),
        ("just text", "just text"),
        (
            "<article><h1>a</h1>one</article><article><h1>b</h1>two",
            "a\n\none\n\nb\n\ntwo",
        ),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        ("<![odd]><p>after", "after"),
        (
            "<p>It closed at <span class=share-price>42</span> today.",
            "It closed at 42 today.",
        ),
        (f"<p>before <span class=ad>{'<i>' * 500}buy</span> after", "before after"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=range(10),
)
def test_strips_markup_and_normalizes_whitespace(html, text):
    assert main_text(html) == text


@settings(database=None, deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            "<p> </p> <div> </div> <a_href=x> </a> <svg> </svg> <li> <td> <br> <nav> <h1> <article>"
            " <script> <!-- <![ &#x < > word _".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments).replace("_", " "))
    for block in text.split("\n\n") if text else ():
        assert block and block == " ".join(block.split())


@pytest.mark.parametrize(
    ("step", "constant"),
    [
        ("cluster_threshold", lambda _: 0),
        ("tag_ratios", lambda lines: np.ones(len(lines))),
    ],
)
def test_most_layouts_depend_on_tag_ratio_clustering(monkeypatch, step, constant):
    monkeypatch.setattr(f"tallyhouse.llm.main_text.{step}", constant)
    texts = (main_text(layout.format(**PARTS)) for layout in LAYOUTS.values())
    assert sum(text.split("\n\n") == BLOCKS for text in texts) < len(LAYOUTS) / 2


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.integers(0, 500), min_size=1, max_size=30))
def test_smoothing_and_clustering_match_reference_implementations(ratios):
    kernel = {offset: exp(-(offset**2) / 2) for offset in range(-3, 4)}
    kernel_sum = sum(kernel.values())
    smoothed = [
        sum(kernel.get(j - i, 0) * ratio for j, ratio in enumerate(ratios)) / kernel_sum
        for i in range(len(ratios))
    ]
    assert gaussian_smooth(np.array(ratios, float), sigma=1) == pytest.approx(smoothed)

    def squared_error(threshold: float) -> float:
        centroid = np.mean([value for value in smoothed if value >= threshold])
        return sum((value - centroid * (value >= threshold)) ** 2 for value in smoothed)

    actual_threshold = cluster_threshold(np.array(smoothed))
    assert squared_error(actual_threshold) == pytest.approx(
        min(map(squared_error, smoothed)), abs=1e-6
    )


def test_smoothing_clusters_short_line_with_long_neighbors():
    ratios = np.array([0, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0, 0, 3, 0, 0], float)
    smoothed = gaussian_smooth(ratios, sigma=1)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


def test_extracts_text_for_every_row(spark):
    long_blocks = [random_text(RNG, 30) for _ in range(5_000)]
    rows = [
        (1, None),
        (None, ""),
        (2, "<p>twice"),
        (2, "<p>twice"),
        (3, "<p>".join(long_blocks)),
    ]
    pages_df = documents(spark, rows, "page_id INT, html STRING").withColumn(
        "text", F.lit(0)
    )
    text_counts = Counter(
        row.text for row in collect_and_check_passthrough(extract_main_text(pages_df))
    )
    assert text_counts == {"": 2, "twice": 2, "\n\n".join(long_blocks): 1}
    assert extract_main_text(pages_df.limit(0)).count() == 0
