"""Expressions for report dates and calendar quarters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Two-digit years at or above the pivot are parsed as 19xx, the rest as 20xx.
_CENTURY_PIVOT = "69"


def iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date, or return null if invalid."""
    return F.when(F.rlike(text, F.lit(_ISO_DATE_PATTERN)), F.try_to_date(text))


def report_date(file_name: Column | str) -> Column:
    """Parse the ``YYMMDD`` prefix of a file name as a date, or return null if invalid."""
    year, month, day = (F.substring(file_name, start, 2) for start in (1, 3, 5))
    century = F.when(year >= _CENTURY_PIVOT, "19").otherwise("20")
    return iso_date(F.concat_ws("-", F.concat(century, year), month, day))


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential calendar quarter index, so consecutive quarters always differ by one."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarter_start(quarter_index: Column) -> Column:
    """Return the first day of the quarter with the given :func:`quarter_number`."""
    return F.add_months(F.expr("DATE '0000-01-01'"), quarter_index * 3)
