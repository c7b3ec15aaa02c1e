"""Per-line weights that lower text-to-tag ratios based on surrounding boilerplate hints."""

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np

from tallyhouse.llm.html_hints import BoilerplateHint
from tallyhouse.llm.html_lines import PAGE_TAGS, Element, Line

# Lines at or below this weight are likely boilerplate, and are only kept on their own text density.
BOILERPLATE_WEIGHT = 0.1
_HINT_WEIGHTS = dict.fromkeys(BoilerplateHint, BOILERPLATE_WEIGHT) | {
    BoilerplateHint.NONE: 1.0,
    BoilerplateHint.VAGUE: 0.8,
}
_NEUTRAL_TAGS = ("article", "div", "section")
_SENTENCE_CHARS = 80
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:readers?'? |user |leave a )?"
    r"(?:comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)(?: \(?\d+\)?)?:?"
    r"|\d+ (?:comments?|responses?|thoughts?)(?: (?:on|to) .{1,80})?",
    re.IGNORECASE,
)


def compute_line_weights(
    lines: list[Line], elements: list[Element], ratios: np.ndarray
) -> np.ndarray:
    """Return a multiplier of at most 1 for each line's text-to-tag ratio."""
    wrappers = _find_content_wrappers(lines, elements, ratios)
    text_weights = {None: 1.0}
    heading_weights = {None: 1.0}
    for element in elements:
        hint_weight = 1.0 if element in wrappers else _HINT_WEIGHTS[element.hint]
        is_article_header = (
            element.hint == BoilerplateHint.HEADER
            and element.parent.tag not in PAGE_TAGS
        )
        text_weights[element] = min(text_weights[element.parent], hint_weight)
        heading_weights[element] = min(
            heading_weights[element.parent], 1.0 if is_article_header else hint_weight
        )

    weights = np.array(
        [
            (heading_weights if line.is_heading else text_weights)[line.element]
            for line in lines
        ]
    )
    weights[list(_find_comment_section_lines(lines, weights))] *= BOILERPLATE_WEIGHT
    weights[list(_find_lines_outside_article(lines, weights))] *= BOILERPLATE_WEIGHT
    return weights


def _find_content_wrappers(
    lines: list[Line], elements: list[Element], ratios: np.ndarray
) -> set[Element]:
    """Return the elements that wrap ``<main>`` or the top-scoring text, whose hints are ignored.

    Text under a ``PLACE`` hint scores half, unless there is a separate titled article with at least
    as many paragraphs. Text under a stronger hint scores half if it contains the page title.
    Otherwise it gets a small score, and only if the page marks no other text as its article.
    """
    ratio_sums = Counter({None: 0})
    paragraph_counts = Counter()
    article_paragraph_counts = Counter()
    titled_elements, title = set(), None
    for line, ratio in zip(lines, ratios):
        hinted_element = line.element.label
        ratio_sums[hinted_element] += ratio
        if line.element.tag == "h1":
            title = line.element
        elif not (line.is_heading or line.is_link):
            paragraph_counts[hinted_element] += 1
            if title and title.box.holds(line.element):
                article_paragraph_counts[title.box] += hinted_element is None
                titled_elements.add(
                    hinted_element if hinted_element is title.label else None
                )
    main_article, main_paragraph_count = max(
        article_paragraph_counts.items(), key=itemgetter(1), default=(elements[0], 0)
    )
    content_tag_flags = (
        element.tag in ("article", "main") and not element.label for element in elements
    )
    has_article = main_paragraph_count or any(content_tag_flags)

    def score_candidate(candidate: Element | None) -> float:
        if candidate is None:
            return ratio_sums[None]
        may_be_content = (
            main_article.holds(candidate)
            or paragraph_counts[candidate] > main_paragraph_count
        )
        if candidate in titled_elements or (
            candidate.hint == BoilerplateHint.PLACE and may_be_content
        ):
            return ratio_sums[candidate] / 2
        is_misnamed = (
            not has_article
            and candidate.tag in _NEUTRAL_TAGS
            and paragraph_counts[candidate] > 1
        )
        return ratio_sums[candidate] * BOILERPLATE_WEIGHT if is_misnamed else 0

    wrappers = {max(ratio_sums, key=score_candidate)}
    for element in reversed(elements):
        if element.tag in PAGE_TAGS or element.tag == "main" or element in wrappers:
            wrappers.update((element, element.parent))
    return wrappers


def _find_comment_section_lines(
    lines: list[Line], weights: np.ndarray
) -> Iterator[int]:
    """Yield line indices from a heading such as "3 comments" to the end of its element or section.

    A match before the article body is ignored, as it is only a comment count under the title. So is
    a match without a number if the article continues in the same element, as it may be a subheading.
    """
    article_container = None
    sentence_count = 0
    section_end = 0
    section_heading_tag = ""
    for index, line in enumerate(lines):
        if line.is_heading and line.element.tag <= section_heading_tag:
            section_end = 0
        if (
            index >= section_end
            and article_container
            and not line.is_link
            and _COMMENTS_HEADING_PATTERN.fullmatch(line.text)
        ):
            article_continues = (
                index + 1 < len(lines)
                and lines[index + 1].element.box is article_container
            )
            has_number = any(map(str.isdigit, line.text))
            if (line.is_heading or sentence_count > 1) and (
                has_number or not article_continues
            ):
                scope = line.element
                while scope.end <= index + 1 and scope.parent:
                    scope = scope.parent
                section_end = scope.end
                section_heading_tag = (
                    min(line.element.tag, "h2") if line.is_heading else "h1"
                )
        if index < section_end:
            yield index
        elif line.element.tag == "h1":
            article_container, sentence_count = None, 0
        elif weights[index] > BOILERPLATE_WEIGHT and not (
            line.is_heading or line.is_link
        ):
            article_container = line.element.box
            sentence_count += len(line.text) >= _SENTENCE_CHARS


def _find_lines_outside_article(
    lines: list[Line], weights: np.ndarray
) -> Iterator[int]:
    """Yield the indices of lines outside the main titled article that are unlikely to continue it.

    These are likely boilerplate, other single-paragraph ``<article>`` elements, and untitled text
    with fewer paragraphs that precedes the title or follows the main article's ``</article>``.
    """

    def get_container(line: Line) -> Element:
        return line.element.article or line.element.box

    title_flags = (
        line.element.tag == "h1" and weight > BOILERPLATE_WEIGHT
        for line, weight in zip(lines, weights)
    )
    titled_containers = {
        get_container(line) for line, is_title in zip(lines, title_flags) if is_title
    }
    main_article = max(
        titled_containers,
        key=lambda container: (container.size, -container.start),
        default=None,
    )
    for index, line in enumerate(lines if main_article else ()):
        if not main_article.start <= index < main_article.end:
            container = get_container(line)
            is_teaser = (
                container.tag == "article" and container.size <= 2 < main_article.size
            )
            is_minor = (
                container not in titled_containers
                and container.size < main_article.size - (index >= main_article.end)
            )
            is_outside_boundary = (
                index < main_article.start or main_article.tag == "article"
            )
            if (
                weights[index] <= BOILERPLATE_WEIGHT
                or is_teaser
                or (is_minor and is_outside_boundary)
            ):
                yield index
