"""Expressions that normalize raw titles, fiscal years and sales figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import squeeze

# Reports state figures in multiples of ten thousand units.
UNITS_PER_FIGURE = 10_000

# Title punctuation that varies between reports, mapped to its normalized form.
_TITLE_PUNCTUATION = {
    "\N{RIGHT SINGLE QUOTATION MARK}": "'",
    "\N{MODIFIER LETTER APOSTROPHE}": "'",
    "\N{EN DASH}": "",
    "/": " / ",
}
_PUBLISHER_PATTERN = r"[0-9]{6}_([^_.]+)"
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,14}\z"
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Matches each mantissa digit after the 15th significant digit.
_EXCESS_DIGIT_PATTERN = r"(?<kept>\A[\s+-]*+[0.]*+(?:[0-9]\.?+){15}|\G(?!\A)\.?)[0-9]"


def clean_title(title: Column | str) -> Column:
    """Normalize a title: ASCII apostrophes, no en dashes, spaced slashes, capitalized words.

    Only whitespace delimits words, so ``1-2-JUMP`` becomes ``1-2-jump``.
    """
    normalized = F.lower(title)
    for char, replacement in _TITLE_PUNCTUATION.items():
        normalized = F.replace(normalized, F.lit(char), F.lit(replacement))
    return F.initcap(squeeze(normalized))


def clean_fiscal_year(label: Column | str) -> Column:
    """Normalize legacy fiscal-year labels: ``FY3/2018`` becomes ``FY18``."""
    return F.replace(label, F.lit("FY3/20"), F.lit("FY"))


def try_units(figure: Column | str) -> Column:
    """Convert a raw sales figure to units, truncating toward zero before scaling.

    Returns null if the figure is not an ASCII decimal number (ignoring commas) or if the result
    overflows 64 bits.
    """
    number_text = F.replace(figure, F.lit(","))
    # A double has 15 digits of precision. Zero the rest so that 0.999... is not rounded up to 1.
    as_double = F.regexp_replace(number_text, _EXCESS_DIGIT_PATTERN, "${kept}0").cast(
        "double"
    )
    unscaled = F.when(
        number_text.rlike(_SHORT_INTEGER_PATTERN), number_text.cast("bigint")
    ).when(number_text.rlike(_DECIMAL_PATTERN), as_double.try_cast("bigint"))
    return F.try_multiply(unscaled, F.lit(UNITS_PER_FIGURE))


def units(figure: Column | str) -> Column:
    """Like :func:`try_units`, but return 0 instead of null."""
    return F.coalesce(try_units(figure), F.lit(0))


def publisher_of(file_name: Column | str) -> Column:
    """The publisher in a file name such as ``240131_acme_q3.pdf``, else null."""
    return F.get(F.regexp_extract_all(file_name, F.lit(_PUBLISHER_PATTERN)), 0)
