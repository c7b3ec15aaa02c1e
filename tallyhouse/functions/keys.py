"""Surrogate keys for the star schema.

Each surrogate key is a hash of the natural key, so fact tables derive their foreign keys without
a join and keys are stable across runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Return the surrogate key for a title or platform name, or null if the name is null."""
    return F.md5(name)


def sale_key(
    title: Column | str, platform: Column | str, snapshot_date: Column
) -> Column:
    """Return the surrogate key for a title, platform and report date, or null if any is null."""
    return F.md5(
        F.concat(title, platform, snapshot_date.cast("string"), F.lit(" 00:00:00"))
    )
