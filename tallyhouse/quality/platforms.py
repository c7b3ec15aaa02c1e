"""Propose values for missing platforms using nearest-neighbour matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, semi_join
from tallyhouse.operators.ordered import with_neighbours
from tallyhouse.schemas import PLACEHOLDER
from tallyhouse.storage.scratch import materialize

_TITLE_DATE_KEY = ["game_title", "snapshot_date"]
_POINT_KEY = [*_TITLE_DATE_KEY, "ltd_global_sales"]


def propose_platforms(silver_df: DataFrame) -> DataFrame:
    """For each row without a platform, propose the nearest known platform for the same title.

    Candidates are ranked by distance in report date, then in life-to-date figure, then by platform
    name. A popular title has many rows per date, so both searches sort instead of joining row pairs.
    """
    df = silver_df.selectExpr(
        *_POINT_KEY, "source", f"nullif(platform_name, '{PLACEHOLDER}') AS platform"
    )
    missing_df = df.filter("platform IS NULL").drop("platform")
    valid_df = df.filter("snapshot_date IS NOT NULL AND game_title != ''")

    missing_keys_df = missing_df.select(*_POINT_KEY).distinct()
    search_keys_df = materialize(
        lookup(
            missing_keys_df,
            _find_nearest_dates(valid_df),
            _TITLE_DATE_KEY,
            hot_in=missing_df,
        ).selectExpr(
            "game_title",
            "explode(nearest_dates) AS snapshot_date",
            "ltd_global_sales",
            "snapshot_date AS own_date",
        )
    )
    proposals_df = (
        lookup(
            search_keys_df, _find_nearest_figures(search_keys_df, valid_df), _POINT_KEY
        )
        .groupBy("game_title", "own_date", "ltd_global_sales")
        .agg(
            F.expr("min(nearest).platform AS proposed_platform"),
            F.expr("min(abs(date_diff(snapshot_date, own_date))) AS distance_days"),
        )
        .withColumnRenamed("own_date", "snapshot_date")
    )
    return lookup(missing_df, proposals_df, _POINT_KEY, hot_in=missing_df)


def _find_nearest_dates(df: DataFrame) -> DataFrame:
    """For each title and date missing a platform, find the one or two nearest dates that have one."""
    known_date = "if(has_known, snapshot_date, NULL)"
    date_window = "PARTITION BY game_title ORDER BY snapshot_date"
    return (
        df.groupBy(*_TITLE_DATE_KEY)
        .agg(
            F.expr("any(platform IS NOT NULL) AS has_known"),
            F.expr("any(platform IS NULL) AS has_unknown"),
        )
        .selectExpr(
            "*",
            f"max({known_date}) OVER ({date_window}) AS earlier",
            f"min({known_date}) OVER ({date_window} DESC) AS later",
        )
        .filter("has_unknown")
        .selectExpr(
            *_TITLE_DATE_KEY,
            """
            filter(array_distinct(array(earlier, later)), other ->
                abs(other - snapshot_date) = least(snapshot_date - earlier, later - snapshot_date)
            ) AS nearest_dates
            """,
        )
    )


def _find_nearest_figures(search_keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """For each title, date and figure, find ``(gap, platform)`` of the nearest row with a platform."""
    known_df = df.filter("platform IS NOT NULL").select(*_POINT_KEY, "platform")
    points_df = materialize(
        semi_join(known_df, search_keys_df, _TITLE_DATE_KEY, hot_in=known_df)
        .unionByName(search_keys_df.select(*_POINT_KEY), allowMissingColumns=True)
        .groupBy(*_POINT_KEY)
        .agg(F.expr("min(platform) AS platform"))
    )
    candidate_exprs = (f"""
        if({side} IS NULL, NULL, struct(
            abs(CAST({side}.position AS DECIMAL(20)) - ltd_global_sales) AS gap,
            {side}.value AS platform
        ))
        """ for side in ("below", "above"))
    neighbours_df = with_neighbours(
        points_df, by=_TITLE_DATE_KEY, position="ltd_global_sales", value="platform"
    )
    return neighbours_df.selectExpr(
        *_POINT_KEY, f"least({', '.join(candidate_exprs)}) AS nearest"
    )
