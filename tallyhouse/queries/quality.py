"""Data quality queries: star schema checks, bronze and silver audits, and proposed repairs.

Failed checks are logged as errors rather than raised, so the check report can still be read.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.loading import append_batches
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.plans import elt
from tallyhouse.quality import (
    coverage,
    declarations,
    misreads,
    platforms,
    plausibility,
    raw_audits,
    reconciliation,
    title_variants,
    violations,
)
from tallyhouse.queries.trial import MART_TABLES, read_mart, create_scratch_warehouse
from tallyhouse.sources.tables import INPUT_SCHEMAS, read_table

INPUT_CHECKS_PATH = Path(__file__).with_name("input_checks.yml")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each of the 14 constraint checks on the published star schema."""
    return elt.check_star(
        create_scratch_warehouse(spark, data_dir, **MART_TABLES), raise_on_failure=False
    ).report


def declared_checks_run(
    spark: SparkSession, data_dir: str, checks_path: Path = INPUT_CHECKS_PATH
) -> DataFrame:
    """Run the checks declared in a YAML file against the input tables and return the results."""
    input_tables = {name: read_table(spark, data_dir, name) for name in INPUT_SCHEMAS}
    result = declarations.run_declared_checks(
        input_tables | read_mart(spark, data_dir),
        declarations.read_declarations(checks_path),
        create_scratch_warehouse(spark, data_dir).check_audit,
    )
    result.signal(raise_on_failure=False)
    return result.report


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and the star schema from bronze and return the constraint check results."""
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    return elt.rebuild(warehouse, raise_on_failure=False).checks.report


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, load pending batches, and reconcile row counts and units per report.

    Silver and the star schema are not refreshed after the load, so reports that gained rows
    are flagged as unbalanced.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, bronze="bronze_sellers")
    elt.rebuild_silver(warehouse)
    elt.rebuild_star(warehouse)
    append_batches(warehouse.bronze, read_table(spark, data_dir, "extract_batches"))
    return reconciliation.reconcile_layers(warehouse)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star schema rows with a null in a required column."""
    return violations.find_null_violations(read_mart(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that violate a uniqueness constraint in the star schema."""
    return violations.find_duplicate_values(read_mart(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan fact rows whose game or platform is missing from its dimension table."""
    return violations.find_orphan_facts(read_mart(spark, data_dir))


def sale_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each duplicate sale key back to its bronze rows and classify the cause."""
    return violations.find_key_collisions(
        repartition_if_small(_read_bronze(spark, data_dir))
    )


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column: missing and distinct counts, max length and top value."""
    return raw_audits.profile_columns(_read_bronze(spark, data_dir))


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw title's normalized form and the number of spellings that share it."""
    return raw_audits.audit_title_spellings(_read_bronze(spark, data_dir))


def parse_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw sales figure into units, flagging those silently coerced to zero."""
    return raw_audits.audit_figure_parsing(_read_bronze(spark, data_dir))


def normalize_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw fiscal-year label, flagging those that remain nonstandard."""
    return raw_audits.audit_fiscal_year_parsing(_read_bronze(spark, data_dir))


def parse_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw report date, including those that parse to null."""
    return raw_audits.audit_date_parsing(_read_bronze(spark, data_dir))


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarters for which a publisher's report has not been loaded."""
    return coverage.find_report_gaps(_read_bronze(spark, data_dir))


def late_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and report ingestion lag of each past load."""
    return raw_audits.compute_load_lags(_read_bronze(spark, data_dir))


def skipped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections and rows for additional platforms that the append-only load would skip."""
    incoming_df = read_table(spark, data_dir, "extract_batches")
    return raw_audits.audit_skipped_rows(incoming_df, _read_bronze(spark, data_dir))


def repair_misread_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that extraction merged, truncated or shifted, with repaired title and figures."""
    return misreads.repair_rows(repartition_if_small(_read_bronze(spark, data_dir)))


def figure_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose four sales figures are inconsistent, a sign of misparsed columns."""
    return plausibility.find_inconsistent_figures(_read_silver(spark, data_dir))


def ltd_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose life-to-date sales do not reconcile with the previous quarter."""
    return plausibility.find_ltd_discontinuities(_read_silver(spark, data_dir))


def fiscal_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose fiscal-year label is missing, malformed or wrong for their date."""
    return plausibility.find_mislabelled_years(_read_silver(spark, data_dir))


def copied_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reports loaded under different file names, which double-count sales."""
    return plausibility.find_duplicate_reports(_read_silver(spark, data_dir))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales figures that changed when a report was reissued."""
    return coverage.find_revised_figures(_read_silver(spark, data_dir))


def fill_unknown_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a platform for each row missing one, using the title's closest report by date."""
    return platforms.propose_platforms(_read_silver(spark, data_dir))


def title_variant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title pairs at edit distance 1, which probably refer to the same game."""
    return title_variants.find_variant_pairs(_read_silver(spark, data_dir))


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each title to its canonical spelling, grouping variants transitively."""
    return title_variants.find_variant_groups(_read_silver(spark, data_dir))


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_sellers")


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_sellers")
