"""Publisher sales by fiscal year and franchise, based on the latest version of each report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.series import SERIES_KEYS
from tallyhouse.functions.dates import report_date
from tallyhouse.operators.joins import lookup, semi_join
from tallyhouse.quality.coverage import get_report_entries, get_report_versions
from tallyhouse.schemas import MEASURE_COLUMNS
from tallyhouse.storage.scratch import materialize

_QUARTERLY_FILENAME_PATTERN = r"\A[0-9]{6}_([^_]+)_q"
# A title listed in fewer quarters may be an extraction error, so it is not a franchise prefix.
_MIN_FRANCHISE_QUARTERS = 2


def get_latest_report_entries(silver: DataFrame) -> DataFrame:
    """Return ``figures`` per title and platform from the latest version of each quarterly report.

    Quarterly files are named ``YYMMDD_<publisher>_q...``. A publisher's files dated in the same
    calendar quarter are versions of one report, whose ``report_date`` is the quarter start. Reissues
    and duplicates are therefore not double-counted, and entries removed by a reissue are excluded.
    """
    sales = silver.select(*SERIES_KEYS, *MEASURE_COLUMNS, "source")
    versions = get_report_versions(
        sales,
        publisher=F.nullif(
            F.regexp_extract("source", _QUARTERLY_FILENAME_PATTERN, 1), F.lit("")
        ),
        date=F.trunc(report_date("source"), "quarter"),
    )
    return get_report_entries(
        sales, versions.selectExpr("publisher", "report_date", "last_source AS source")
    )


def build_annual_statement(silver: DataFrame) -> DataFrame:
    """Compute quarterly and annual units per publisher, fiscal year, title and platform.

    A report covers the quarter before its date, so reports dated July to September map to Q1 of the
    fiscal year ending the following March. Quarters without an entry are null, and ``closing_ltd``
    is the life-to-date value from the last quarter that has one.
    """
    fiscal_date = F.add_months("report_date", 6)
    units_col = "figures.global_sales"
    return (
        get_latest_report_entries(silver)
        .withColumn("quarter", F.quarter(fiscal_date))
        .groupBy("publisher", F.year(fiscal_date).alias("year_ending"), *SERIES_KEYS)
        .agg(
            *(
                F.expr(f"sum(if(quarter = {n}, {units_col}, NULL)) AS q{n}_units")
                for n in range(1, 5)
            ),
            F.expr(f"sum({units_col}) AS year_units"),
            F.expr("max_by(figures.ltd_global_sales, quarter) AS closing_ltd"),
        )
    )


def compute_franchise_totals(silver: DataFrame) -> DataFrame:
    """Compute ``titles``, ``units``, ``share`` of publisher units and ``top_title`` per franchise.

    ``share`` is null unless the publisher's total is positive. Ties for ``top_title`` are broken by
    title in ascending order.
    """
    titles = materialize(
        get_latest_report_entries(silver)
        .filter("game_title != ''")
        .groupBy("publisher", "game_title")
        .agg(
            F.expr("sum(figures.global_sales) AS units"),
            F.expr("count(DISTINCT report_date) AS quarters"),
        )
    )
    by_franchise = with_franchises(titles).groupBy("publisher", "franchise")
    franchise_totals = by_franchise.agg(
        F.expr("count(*) AS titles"),
        F.expr("sum(units) AS units"),
        F.expr(
            "min(struct(-CAST(units AS DECIMAL(20)), game_title)).game_title AS top_title"
        ),
    )
    publisher_totals = titles.groupBy("publisher").agg(
        F.expr("sum(CAST(units AS DECIMAL(28))) AS total")
    )
    share = "if(total > 0, units / double(total), NULL) AS share"
    return lookup(
        franchise_totals, publisher_totals, ["publisher"], hot_in=titles
    ).selectExpr("publisher", "franchise", "titles", "units", share, "top_title")


def with_franchises(titles: DataFrame) -> DataFrame:
    """Add a ``franchise`` column to materialized ``(publisher, game_title, quarters)`` rows.

    The franchise is the shortest prefix, followed by a space or colon, that is itself a title from
    the same publisher listed in at least ``_MIN_FRANCHISE_QUARTERS`` quarters. It defaults to the
    full title. Joining on hashes of each title's few prefixes avoids pairwise comparison and keeps
    the join keys small even for titles with thousands of characters.
    """
    franchise_candidates = titles.filter(
        F.col("quarters") >= _MIN_FRANCHISE_QUARTERS
    ).selectExpr("publisher", "sha2(game_title, 256) AS stem")
    hashed_titles = titles.withColumn("title_id", F.sha2("game_title", 256))
    prefixes = (
        hashed_titles.selectExpr(
            "*", "posexplode(split(game_title, '')) AS (length, next)"
        )
        .filter("next IN (' ', ':')")
        .withColumn("stem", F.expr("sha2(left(game_title, length), 256)"))
    )
    shortest_matches = (
        semi_join(
            prefixes, franchise_candidates, ["publisher", "stem"], hot_in=prefixes
        )
        .groupBy("publisher", "title_id")
        .agg(F.min("length").alias("length"))
    )
    return lookup(
        hashed_titles, shortest_matches, ["publisher", "title_id"]
    ).selectExpr(
        *titles.columns, "coalesce(left(game_title, length), game_title) AS franchise"
    )
