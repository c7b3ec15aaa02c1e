"""Sales analytics jobs over the published star schema and the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import charts, lifetime, market, statements, trends
from tallyhouse.queries.trial import read_mart, create_scratch_warehouse
from tallyhouse.sources.tables import read_table


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units by platform and fiscal year, with subtotals for each and a grand total."""
    return market.build_sales_cube(
        _read_facts(spark, data_dir), read_table(spark, data_dir, "mart_platforms")
    )


def top_titles_per_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's top ten games by lifetime sales."""
    mart = read_mart(spark, data_dir)
    return market.get_top_titles(
        mart["fct_sales"], mart["dim_game"], mart["dim_platform"]
    )


def platform_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's share of units sold per quarter."""
    platforms_df = read_table(spark, data_dir, "mart_platforms")
    return market.compute_platform_shares(_read_facts(spark, data_dir), platforms_df)


def regional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's share of sales in Japan with that of its platform."""
    return market.compute_regional_split(
        _read_facts(spark, data_dir), read_table(spark, data_dir, "mart_games")
    )


def cross_platform_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games shared by each pair of platforms, and how often each listed them first."""
    return market.shared_games(_read_facts(spark, data_dir))


def sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each platform's sales are in its best-selling games."""
    return market.compute_sales_concentration(_read_facts(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported figures for each title and platform."""
    return lifetime.get_latest_records(_read_silver(spark, data_dir))


def ltd_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history table of life-to-date sales."""
    history_table = create_scratch_warehouse(spark, data_dir).table("gold/ltd_history")
    history_table.replace(
        lifetime.build_lifetime_history(_read_silver(spark, data_dir))
    )
    return history_table.read()


def ltd_at_fiscal_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's lifetime units as of each fiscal year end."""
    return lifetime.build_fiscal_year_end_snapshots(_read_silver(spark, data_dir))


def fill_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill each title's life-to-date series for the quarters in which it was unlisted."""
    return lifetime.without_gaps(_read_silver(spark, data_dir))


def sales_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first report date on which each title reached 1, 5, 10 and 20 million units."""
    return lifetime.find_milestone_dates(_read_silver(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's quarter-over-quarter and year-over-year growth in units."""
    return trends.compute_growth(_read_silver(spark, data_dir))


def sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quarterly sales far above nearby quarters, whether real spikes or parsing errors."""
    return trends.detect_spikes(_read_silver(spark, data_dir))


def sales_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decay curve per title to distinguish steady sellers from short-lived hits."""
    return trends.fit_decay_curves(_read_silver(spark, data_dir))


def listing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's streaks of consecutive listed quarters."""
    return charts.get_listing_streaks(_read_silver(spark, data_dir))


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that entered, re-entered or dropped out of each quarter's list."""
    return charts.get_listing_changes(_read_silver(spark, data_dir))


def quarterly_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles per platform and quarter, with the rank change from the previous quarter."""
    return charts.compute_rank_changes(_read_silver(spark, data_dir))


def launch_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and sales curves for title cohorts by platform and debut year."""
    return charts.compute_cohort_curves(_read_silver(spark, data_dir))


def annual_sales_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's fiscal years by title and quarter, deduplicating reports."""
    return statements.build_annual_statement(_read_silver(spark, data_dir))


def franchise_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each franchise's share of its publisher's sales, including sequels and editions."""
    return statements.compute_franchise_totals(_read_silver(spark, data_dir))


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mart_sales")


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_sellers")
