"""Expressions for cleaning and parsing report page text.

Whitespace means Unicode whitespace plus the separators U+001C to U+001F, and a digit is any
Unicode decimal digit.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"
_LINE_BREAK_PATTERN = r"[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]"
# Report formats for fiscal years (e.g. FY24 or FY3/2018) and figures (e.g. 1,250 or a dash).
_FISCAL_YEAR_PATTERN = r"FY\p{Nd}+(?:/\p{Nd}+)?"
_FIGURE_PATTERN = r"[\p{Nd},]++|-"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse each internal run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " "))


def repair_glyphs(text: Column | str) -> Column:
    """Collapse characters that some fonts repeat four times. Line feeds are left unchanged.

    Legitimate runs such as the zeros in ``10000`` also collapse, so apply this exactly once.
    """
    return F.regexp_replace(text, r"([^\n])\1\1\1", "$1")


def text_lines(text: Column | str) -> Column:
    """Split text into stripped, non-empty lines, preserving their order."""
    return F.array_remove(F.transform(F.split(text, _LINE_BREAK_PATTERN), strip), "")


def build_alternation_pattern(phrases: Iterable[str]) -> str:
    """Build a regex group that matches any of the phrases literally, preferring earlier ones."""
    return f"({'|'.join(map(re.escape, phrases))})"


def split_off_figures(line: Column | str) -> Column:
    """Split a line that ends in four figures into ``[title, figure, figure, figure, figure]``.

    Any other line yields a single-element array. A figure is digits and commas, or a single dash.
    """
    figures_pattern = f" ({_FIGURE_PATTERN})" * 4 + r"\z"
    return F.split(
        F.regexp_replace(squeeze(line), figures_pattern, "\n$1\n$2\n$3\n$4"), "\n"
    )


def match_name_prefix(line: Column | str, names: Iterable[str]) -> Column:
    """Return the first name that equals the line or is a space-delimited prefix of it, or null."""
    return F.get(
        F.regexp_extract_all(
            line, F.lit(rf"\A{build_alternation_pattern(names)}(?: |\z)")
        ),
        0,
    )


def find_fiscal_year(text: Column | str) -> Column:
    """Extract the first fiscal-year label, such as ``FY24`` or ``FY3/2018``, or null if absent."""
    return F.regexp_substr(text, F.lit(_FISCAL_YEAR_PATTERN))


def cut_to_fiscal_year(cell: Column | str) -> Column:
    """Drop everything after a leading fiscal-year label. Other text is returned unchanged."""
    return F.regexp_replace(cell, rf"(?s)\A({_FISCAL_YEAR_PATTERN}).*", "$1")
