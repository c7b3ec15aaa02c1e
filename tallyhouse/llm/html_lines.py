"""Parse HTML into lines of text with markup metadata, using the standard library's parser.

A line is the text that a browser renders as one block. No DOM tree is built: each line references
its containing element, and each element stores the range of lines it contains.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

from tallyhouse.llm.html_hints import BoilerplateHint, get_element_hint

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu"
    " nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
PAGE_TAGS = frozenset(("", "body", "html"))
_CONTAINER_TAGS = PAGE_TAGS.union(
    "article aside center div footer form main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A block element and the half-open range of lines it contains.

    Attributes:
        box: The nearest container among this element and its ancestors.
        article: The outermost ``<article>`` among this element and its ancestors, if any.
        label: The nearest of those elements with a hint stronger than ``VAGUE``, if any.
    """

    def __init__(
        self, tag: str, parent: "Element | None", start: int, hint: BoilerplateHint
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.hint = hint
        self.start = self.end = start
        self.box = self if tag in _CONTAINER_TAGS else parent.box
        self.article = (parent and parent.article) or (
            self if tag == "article" else None
        )
        self.label = (
            self
            if hint > BoilerplateHint.VAGUE and tag not in PAGE_TAGS
            else parent and parent.label
        )

    @property
    def size(self) -> int:
        return self.end - self.start

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


@dataclass
class Line:
    """A block of text, with the tag count since the previous line and its link text length."""

    text: str
    tags: int
    link_chars: int
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADING_TAGS

    @property
    def is_link(self) -> bool:
        return 2 * self.link_chars > len(self.text) and not self.is_heading


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its block elements, with parents before children."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", None, 0, BoilerplateHint.NONE)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [-1]
        self._last_paragraph = -1
        self._muted = 0
        self._in_link = False
        self._after_break = False
        self._pieces: list[str] = []
        self._tags = 0
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ())
                and not self._in_unshown_inline()
            ):
                self._close(self._block.tag)
        elif tag == "br":
            self._line_break()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        hint = self._hint(tag, attributes)
        suppresses_text = tag in _NON_RENDERED_TAGS or (
            tag not in PAGE_TAGS and _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            self._block = Element(tag, self._block, len(self.lines), hint)
            self.elements.append(self._block)
            self._block_depths.append(len(self._open))
        else:
            # Drop inline ads here, since they have no text-to-tag ratio of their own to filter on.
            suppresses_text |= hint == BoilerplateHint.ADVERT
        self._in_link |= tag == "a" and "href" in attributes
        self._depths[tag].append(len(self._open))
        self._open.append((tag, suppresses_text))
        self._muted += suppresses_text

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag] and (tag in _BLOCK_TAGS or self._can_close_inline(tag)):
            self._close(tag)
        elif tag == "p":
            self._end_line()
        self._in_link &= tag != "a"

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base method rejects unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        self._block.end = len(self.lines)

    def _in_unshown_inline(self) -> bool:
        return self._open[-1][0] in _NON_RENDERED_TAGS

    def _hint(self, tag: str, attributes: dict[str, str]) -> BoilerplateHint:
        outer_article = self._block.article
        # By HTML convention, a nested article after the outer article's text is a user comment.
        if (
            tag == "article"
            and outer_article
            and self._last_paragraph >= outer_article.start
        ):
            return BoilerplateHint.APART
        return (
            BoilerplateHint.NONE
            if tag in HEADING_TAGS
            else get_element_hint(tag, attributes)
        )

    def _can_close_inline(self, tag: str) -> bool:
        """Check that an inline end tag closes no block, unless its element is not rendered."""
        return (
            tag in _NON_RENDERED_TAGS or self._depths[tag][-1] > self._block_depths[-1]
        )

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, suppresses_text = self._open.pop()
            self._depths[closed_tag].pop()
            self._muted -= suppresses_text
            self._in_link &= closed_tag != "a"
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                self._block.end = len(self.lines)
                self._block = self._block.parent
                self._block_depths.pop()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        if self._muted:
            return
        if text := " ".join("".join(self._pieces).split()):
            if self._block.tag == "p":
                self._last_paragraph = len(self.lines)
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), self._block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
