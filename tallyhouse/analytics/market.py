"""Platform and regional sales comparisons over the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import integer_block, with_running_sums
from tallyhouse.operators.star import with_platform_name, with_title
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.storage.scratch import materialize

_QUARTER_MEASURES = ("global_sales", "japan_sales", "outside_japan_sales")
_HAS_KEYS = "game_id IS NOT NULL AND platform_id IS NOT NULL"


def build_sales_cube(facts: DataFrame, platforms: DataFrame) -> DataFrame:
    """Build a sales cube over platform and fiscal year; ``grain`` gives the aggregation level."""
    measures = ("fact_rows", *_QUARTER_MEASURES)
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    group_cols = ["platform_name", "fiscal_year"]
    grain = "elt(grouping_id() + 1, 'both', 'platform', 'year', 'total') AS grain"
    per_game = (
        with_platform_name(
            facts.selectExpr("*", "1L AS fact_rows"), platforms, hot_in=facts
        )
        .groupBy("game_id", *group_cols)
        .agg(*sum_exprs)
        .groupingSets(
            [
                ["game_id", *cols]
                for cols in (group_cols, group_cols[:1], group_cols[1:], [])
            ],
            "game_id",
            *group_cols,
        )
        .agg(F.expr(grain), *sum_exprs)
    )
    # Emit the grand total row even when the fact table is empty.
    total_placeholder = create_literal_df(
        facts.sparkSession, [{"grain": "total"}], "grain STRING"
    )
    return (
        per_game.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("grain", *group_cols)
        .agg(sum_exprs[0], F.expr("count(game_id) AS games"), *sum_exprs[1:])
    )


def lifetime_units(facts: DataFrame) -> DataFrame:
    """Return max life-to-date sales per game and platform. LTD is cumulative, so is not summed."""
    valid_facts = facts.filter(f"{_HAS_KEYS} AND ltd_global_sales IS NOT NULL")
    return valid_facts.groupBy("platform_id", "game_id").agg(
        F.expr("max(ltd_global_sales) AS lifetime_units")
    )


def get_top_titles(
    facts: DataFrame, games: DataFrame, platforms: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each platform's top titles by lifetime units. Ties share a rank and are all kept.

    Spark applies the rank limit in each task before the shuffle, so only candidates are shuffled.
    """
    rank = "rank() OVER (PARTITION BY platform_id ORDER BY lifetime_units DESC) AS sales_rank"
    top_titles = (
        lifetime_units(facts).selectExpr("*", rank).filter(F.col("sales_rank") <= top_n)
    )
    return with_title(with_platform_name(top_titles, platforms), games).select(
        "platform_id",
        "game_id",
        "platform_name",
        "title",
        "lifetime_units",
        "sales_rank",
    )


def compute_platform_shares(facts: DataFrame, platforms: DataFrame) -> DataFrame:
    """Compute each platform's quarterly units and market share, with its prior-quarter share."""
    platform_window = "(PARTITION BY platform_id ORDER BY quarter_start)"
    is_consecutive = (
        f"add_months(lag(quarter_start) OVER {platform_window}, 3) = quarter_start"
    )
    quarterly_units = (
        facts.filter(
            "platform_id IS NOT NULL AND snapshot_date IS NOT NULL AND global_sales > 0"
        )
        .groupBy(
            "platform_id", F.expr("trunc(snapshot_date, 'quarter') AS quarter_start")
        )
        .agg(F.expr("sum(global_sales) AS units"))
    )
    return (
        with_platform_name(quarterly_units, platforms)
        .selectExpr(
            "*", "units / sum(units) OVER (PARTITION BY quarter_start) AS share"
        )
        .selectExpr(
            "platform_id",
            "quarter_start",
            "platform_name",
            "units",
            "share",
            f"if({is_consecutive}, lag(share) OVER {platform_window}, NULL) AS previous_share",
            f"sum(units) OVER {platform_window} AS cumulative_units",
        )
    )


def compute_regional_split(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each game's Japan sales share and its ratio to the platform's (``japan_index``)."""
    japan_share = "japan_units / (double(japan_units) + outside_units)"
    valid_facts = facts.filter(
        f"{_HAS_KEYS} AND japan_sales >= 0 AND outside_japan_sales >= 0"
    ).filter("japan_sales > 0 OR outside_japan_sales > 0")

    def sum_units_by(*keys: str) -> DataFrame:
        return valid_facts.groupBy(*keys).agg(
            F.expr("sum(japan_sales) AS japan_units"),
            F.expr("sum(outside_japan_sales) AS outside_units"),
        )

    # Materializing this small table gives Spark its actual size, so the join uses a broadcast.
    platform_shares = sum_units_by("platform_id").selectExpr(
        "platform_id", f"{japan_share} AS platform_share"
    )
    per_game = with_title(sum_units_by("game_id", "platform_id"), games)
    return lookup(
        per_game, materialize(platform_shares), ["platform_id"], hot_in=facts
    ).selectExpr(
        "game_id",
        "platform_id",
        "title",
        "japan_units",
        "outside_units",
        f"{japan_share} AS japan_share",
        f"try_divide({japan_share}, platform_share) AS japan_index",
    )


def shared_games(facts: DataFrame) -> DataFrame:
    """Count the games shared by each pair of platforms, and how many each platform listed first.

    Facts are aggregated to one row per game and platform before the self-join, so a game
    contributes at most one row per platform pair regardless of its fact count.
    """
    first_listings = (
        facts.filter(f"{_HAS_KEYS} AND snapshot_date IS NOT NULL")
        .groupBy("game_id", "platform_id")
        .agg(F.min("snapshot_date"))
    )
    left, right = (
        first_listings.toDF("game_id", f"platform_{side}", f"debut_{side}")
        for side in "ab"
    )
    # Keep self-pairs until the end: they give each platform's game count in the same pass.
    game_count_template = (
        "max(if(platform_a = platform_b, shared_games, NULL)) OVER (PARTITION BY {})"
    )
    union_size = f"{game_count_template.format('platform_a')} + {game_count_template.format('platform_b')} - shared_games"
    return (
        left.join(right.hint("merge"), "game_id")
        .filter("platform_a <= platform_b")
        .groupBy("platform_a", "platform_b")
        .agg(
            F.expr("count(*) AS shared_games"),
            F.expr("count_if(debut_a < debut_b) AS a_first"),
            F.expr("count_if(debut_b < debut_a) AS b_first"),
            F.expr("avg(abs(date_diff(debut_a, debut_b))) AS mean_gap_days"),
        )
        .selectExpr(
            "platform_a",
            "platform_b",
            "shared_games",
            f"shared_games / ({union_size}) AS overlap",
            "a_first",
            "b_first",
            "mean_gap_days",
        )
        .filter("platform_a < platform_b")
    )


def compute_sales_concentration(facts: DataFrame) -> DataFrame:
    """Measure how concentrated each platform's lifetime units are in its best sellers.

    Games with equal units are interchangeable, so the metrics are computed from a histogram.
    """
    histogram = (
        lifetime_units(facts.filter("ltd_global_sales > 0"))
        .groupBy("platform_id", F.expr("lifetime_units AS each"))
        .agg(F.expr("count(*) AS games"))
        .selectExpr("*", "games * each AS units")
    )
    cumulative = with_running_sums(
        histogram,
        ["games", "units"],
        by=["platform_id"],
        order="each",
        block=integer_block("each"),
        descending=True,
    )
    # Express the 80% threshold (4/5) in integer arithmetic so that reaching it exactly counts.
    shortfall = "4BD * units_total - 5BD * units_before"
    games_needed = f"({shortfall} + 5BD * each - 1) DIV (5BD * each)"
    games_in_top_ten = "greatest(0, least(games, 10 - games_before))"
    return cumulative.groupBy("platform_id").agg(
        F.expr("sum(games) AS games"),
        F.expr("sum(units) AS total_units"),
        F.expr(f"sum(each * {games_in_top_ten}) / sum(units) AS top_ten_share"),
        F.expr(
            f"sum(greatest(0, least(games, {games_needed}))) AS games_for_80_percent"
        ),
        F.expr("sum(games * power(each / units_total, 2)) AS herfindahl"),
    )
