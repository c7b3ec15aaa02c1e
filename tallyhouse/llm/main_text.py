"""Extract the main text of a web page using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010).

1. Compute each visible line's ratio of non-link text to tags. Markup hints down-weight the ratio
   but never remove a line.
2. Smooth the ratios over neighbouring lines. Markup between two containers counts as empty lines,
   so sibling paragraphs reinforce each other while an isolated notice scores lower.
3. Find a threshold with two-means clustering and classify the upper cluster as content.
4. Expand each dense region to the boundaries of its element and include its title. This recovers
   the short lines at the start and end of an article.
"""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import decoded, map_texts
from tallyhouse.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines
from tallyhouse.llm.html_weights import BOILERPLATE_WEIGHT, compute_line_weights

# Cap ratios at that of a full paragraph so a very long line does not form its own cluster.
_FULL_RATIO = 500
# With this sigma an isolated line keeps over half its ratio, so a full paragraph is always dense.
_SIGMA = 0.75
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_ARTICLE_TAGS = ("article", "main", "section")
_MIN_MENU_LINKS = 3
_BYLINE_LINES = 3


def extract_main_text(
    pages: DataFrame,
    *,
    sigma: float = _SIGMA,
    html_col: str = "html",
    text_col: str = "text"
) -> DataFrame:
    """Add each page's main text as ``text_col``, with blocks in order and separated by blank lines.

    ``sigma`` is the smoothing width, in lines. Null or empty HTML, or a page with no article,
    yields an empty string. Malformed markup is parsed leniently and long pages are not truncated.
    Regions of equal density are all kept. Rows are processed independently, so duplicate rows yield
    identical text and empty input yields no rows. Other columns pass through, and an existing
    ``text_col`` is overwritten.
    """

    def extract_batch(html_batch: list[bytes]) -> pa.Array:
        return pa.array(
            [main_text(decoded(html), sigma) for html in html_batch], pa.string()
        )

    return pages.withColumn(
        text_col, map_texts(extract_batch, "STRING", F.col(html_col))
    )


def main_text(html: str, sigma: float = _SIGMA) -> str:
    """Extract the main text from a single HTML page."""
    lines, elements = parse_lines(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    ratios = tag_ratios(lines)
    weights = compute_line_weights(lines, elements, ratios)
    is_candidate = weights > BOILERPLATE_WEIGHT
    if not ratios[is_candidate].any():
        return ""

    positions = np.cumsum([0, *map(_line_distance, lines, lines[1:])])
    signal = np.bincount(positions, weights * ratios)
    # Reapply the weights so that an advert does not inherit the density of nearby paragraphs.
    density = weights * gaussian_smooth(signal, sigma)[positions]
    is_dense = density >= cluster_threshold(density)
    is_content = _expand_dense_regions(lines, elements, is_dense, is_candidate)
    return "\n\n".join(line.text for line, keep in zip(lines, is_content) if keep)


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return each line's capped ratio of non-link characters to tags since the previous line."""
    ratios = [(len(line.text) - line.link_chars) / max(line.tags, 1) for line in lines]
    return np.minimum(ratios, _FULL_RATIO)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum, using two-means with the lower centroid fixed at zero."""
    descending = np.sort(values)[::-1]
    explained = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[explained.argmax()]


def _line_distance(line: Line, following: Line) -> int:
    """Return 1 for sibling lines, and a larger distance across a list or container boundary."""
    element = line.element
    next_element = following.element
    return (
        3
        if element.box is not next_element.box
        else 1 + (element.parent is not next_element.parent)
    )


def _expand_dense_regions(
    lines: list[Line],
    elements: list[Element],
    is_dense: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """Return a mask of the dense lines and the surrounding lines from the same article."""
    is_link = np.array([line.is_link for line in lines])
    is_eligible = is_candidate & ~is_link
    is_content = is_dense | (
        is_eligible
        & _mark_content_container_lines(
            lines, elements, is_dense & is_eligible, is_link
        )
    )
    has_title = False
    for prev_index, index in pairwise([-1, *np.flatnonzero(is_content).tolist()]):
        gap = slice(prev_index + 1, index)
        if prev_index >= 0 and not is_link[gap].any():
            is_content[gap] = is_eligible[gap]
        elif not has_title and lines[index].element.tag != "h1":
            is_content[
                _find_title_and_intro(
                    lines, np.flatnonzero(is_candidate[gap]) + gap.start
                )
            ] = True
        has_title |= lines[index].element.tag == "h1"
    return is_content


def _mark_content_container_lines(
    lines: list[Line], elements: list[Element], is_seed: np.ndarray, is_link: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in a dense line's container and the prose directly around it.

    An element that spans the whole page, or adds a menu to the dense content, is treated as a
    layout wrapper. Within a wrapper, only lines outside any nested ``<div>`` can be content.
    """
    link_prefix_sums = list(accumulate(is_link.tolist(), initial=0))

    def is_layout_wrapper(outer: Element, inner: Element | None = None) -> bool:
        inner_links = (
            link_prefix_sums[inner.end] - link_prefix_sums[inner.start] if inner else 0
        )
        has_menu = (
            link_prefix_sums[outer.end] - link_prefix_sums[outer.start] - inner_links
            >= _MIN_MENU_LINKS
        )
        return outer.tag not in _ARTICLE_TAGS and (has_menu or outer.size == len(lines))

    def find_content_root(container: Element) -> Element:
        while container.parent and (container.size == 1 or container.tag == "section"):
            if is_layout_wrapper(container.parent.box, container):
                break
            container = container.parent.box
        return container

    containers = {line.element.box for line, seed in zip(lines, is_seed) if seed}
    roots = {
        container.article or find_content_root(container) for container in containers
    }
    enclosing = set(roots)
    for element in reversed(elements[1:]):
        if element in enclosing and element.tag != "article":
            if not is_layout_wrapper(element.parent.box, element):
                enclosing.add(element.parent.box)

    fully_included = {root for root in roots if not is_layout_wrapper(root)}
    partly_included = set(roots)
    for element in elements:
        if element.parent in fully_included:
            fully_included.add(element)
        elif element.parent in partly_included and element.tag != "div":
            partly_included.add(element)
        elif element.tag in _PROSE_TAGS and element.box in enclosing:
            partly_included.add(element)
    return np.array(
        [
            line.element in fully_included or line.element in partly_included
            for line in lines
        ]
    )


def _find_title_and_intro(
    lines: list[Line], preceding_indices: np.ndarray
) -> list[int]:
    """Return the indices of the title and intro lines before the body, excluding any byline."""
    intro_indices = []
    for distance, index in enumerate(
        preceding_indices[::-1][: _BYLINE_LINES + 1].tolist()
    ):
        line = lines[index]
        if line.element.tag == "h1" or (line.is_heading and not distance):
            return [index, *intro_indices]
        if line.element.tag in _PROSE_TAGS and not line.is_link:
            intro_indices.append(index)
    return []
