"""Boilerplate hints derived from an element's tag, ARIA role and naming attributes.

A hint only lowers the text-to-tag ratios of the element's lines.
"""

import re
from enum import IntEnum


class BoilerplateHint(IntEnum):
    """Boilerplate categories, ordered from lowest to highest confidence.

    Attributes:
        VAGUE: A name that only shares a word with boilerplate names, such as ``side-effects``.
        PLACE: A layout region such as a form, sidebar or menu. Page wrappers also get such names.
        HEADER: The page header, or an article header, which contains the article's title.
        APART: Comments, notices, and semantic HTML elements that are separate from the article.
        ADVERT: An advertisement.
    """

    NONE = 0
    VAGUE = 1
    PLACE = 2
    HEADER = 3
    APART = 4
    ADVERT = 5


def _build_hint_map(**words_by_hint: str) -> dict[str, BoilerplateHint]:
    return {
        word: BoilerplateHint[hint_name.upper()]
        for hint_name, words in words_by_hint.items()
        for word in words.split()
    }


# HTML tags and ARIA roles that mark boilerplate around an article.
_TAG_HINTS = _build_hint_map(
    place="form", header="header", apart="aside dialog footer menu nav search"
)
_ROLE_HINTS = _build_hint_map(
    place="form",
    apart="alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
    " toolbar",
)
# Keywords that mark boilerplate in a class or id. An ambiguous keyword is only conclusive if the
# rest of the name just describes the element's position or shape.
_UNAMBIGUOUS_WORD_HINTS = _build_hint_map(
    place="nav navbar navigation pager pagination toolbar topbar",
    header="masthead",
    apart="gdpr newsletter popup replies signup subscribe",
    advert="ad ads adv sponsored",
)
_AMBIGUOUS_WORD_HINTS = _build_hint_map(
    place="banner foot menu modal related share sharing side social widget",
    header="header",
    apart="consent cookie cookies copyright notice reply",
    advert="promo sponsor",
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container"
    " content entry form global icons info inner item items left link links list main message"
    " mobile outer page panel post posts primary right secondary section site slot stories text"
    " title top unit wrap wrapper".split()
)
# Stems that are unambiguous even as a substring of a longer word, such as "commentlist".
_STEM_PATTERN = re.compile(
    "(?P<PLACE>breadcrumb|sidebar)"
    "|(?P<APART>comment(?!ar|at)|cookieba|disqus|footer)"
    "|(?P<ADVERT>adsby|advert)"
)
_NAMING_ATTRIBUTES = ("class", "id", "itemprop")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "comments-open" describe an element's context, not its role.
_DESCRIPTIVE_WORDS = frozenset(
    "category closed disabled enabled has layout no open tag with without".split()
)


def get_element_hint(tag: str, attributes: dict[str, str]) -> BoilerplateHint:
    """Return the highest-confidence boilerplate hint for an element."""
    hint = max(
        _TAG_HINTS.get(tag, BoilerplateHint.NONE),
        _ROLE_HINTS.get(attributes.get("role"), BoilerplateHint.NONE),
    )
    for attribute in attributes.keys() & _NAMING_ATTRIBUTES:
        for name in attributes[attribute].split():
            name_hint = _get_name_hint(name)
            # A section id is usually a slug of its heading, so it names a topic rather than a role.
            is_heading_slug = (tag, attribute) == (
                "section",
                "id",
            ) and not _STEM_PATTERN.search(name.lower())
            hint = max(
                hint,
                min(name_hint, BoilerplateHint.VAGUE) if is_heading_slug else name_hint,
            )
    return hint


def _get_name_hint(name: str) -> BoilerplateHint:
    words = set(map(str.lower, _NAME_PART_PATTERN.findall(name)))
    if words & _DESCRIPTIVE_WORDS:
        return BoilerplateHint.NONE
    hints = [
        _UNAMBIGUOUS_WORD_HINTS[word] for word in words & _UNAMBIGUOUS_WORD_HINTS.keys()
    ]
    hints += [
        BoilerplateHint[stem_match.lastgroup]
        for stem_match in map(_STEM_PATTERN.search, words)
        if stem_match
    ]
    ambiguous_words = words & _AMBIGUOUS_WORD_HINTS.keys()
    is_inconclusive = (
        len(ambiguous_words) == 1 and words - ambiguous_words - _LAYOUT_WORDS
    )
    hints += [
        BoilerplateHint.VAGUE if is_inconclusive else _AMBIGUOUS_WORD_HINTS[word]
        for word in ambiguous_words
    ]
    return max(hints, default=BoilerplateHint.NONE)
