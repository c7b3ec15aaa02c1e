"""The batch ELT job from landing folder to validated star schema. Each stage can also run alone.

Every stage commits atomically and depends only on persisted state. After an interruption at any
point, rerunning the job produces the same warehouse as an uninterrupted run.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.extraction.reports import (
    DEFAULT_OPTIONS,
    ExtractionResult,
    ExtractOptions,
    extract_files,
)
from tallyhouse.operators import star
from tallyhouse.operators.loading import append_batches, append_new_rows
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.operators.silver import clean_rows
from tallyhouse.quality.constraints import (
    STAR_CONSTRAINTS,
    CheckResult,
    Constraint,
    build_check_report,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.literals import create_literal_df, no_rows
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = """
    run_no INT, extracted_rows BIGINT, inserted_rows BIGINT, silver_rows BIGINT,
    game_rows BIGINT, platform_rows BIGINT, fact_rows BIGINT, failed_checks INT
"""


@dataclass(frozen=True)
class StarCounts:
    """The number of rows a stage wrote to each table of the star schema."""

    game_rows: int
    platform_rows: int
    fact_rows: int


@dataclass(frozen=True)
class RebuildResult:
    """The result of rebuilding silver and the star schema."""

    silver_rows: int
    star: StarCounts
    checks: CheckResult


@dataclass(frozen=True)
class RunResult:
    """The result of a full run. ``extraction.rejected`` lists the reports that were not loaded."""

    extraction: ExtractionResult
    inserted_rows: int
    rebuild: RebuildResult

    def counts(self) -> dict[str, int]:
        return {
            "extracted_rows": self.extraction.row_count,
            "inserted_rows": self.inserted_rows,
            "silver_rows": self.rebuild.silver_rows,
            **vars(self.rebuild.star),
            "failed_checks": len(self.rebuild.checks.failed),
        }


def run_elt(
    files_df: DataFrame,
    warehouse: Warehouse,
    options: ExtractOptions = DEFAULT_OPTIONS,
    *,
    reset: bool = False,
    raise_on_failure: bool = True,
) -> RunResult:
    """Extract a landing folder, load new rows, rebuild silver and the star schema, and run checks.

    Args:
        files_df: The files in the landing folder, as described in ``sources.landing``.
        warehouse: The warehouse that stores the layers; it need not exist yet.
        options: Options for extracting reports.
        reset: Discard all layers and reload them from the landing folder alone.
        raise_on_failure: Raise ``QualityError`` if a check fails, instead of only logging it and
            reporting it in the result. Writes are not rolled back in either case.
    """
    # Extract first, so that an empty or rejected folder leaves the warehouse untouched.
    extraction = extract_files(files_df, options)
    if reset:
        warehouse.reset()
    result = RunResult(
        extraction,
        load_extraction(warehouse, extraction),
        _rebuild_and_check(warehouse),
    )
    _log_run(warehouse.run_audit, result)
    result.rebuild.checks.signal(raise_on_failure)
    return result


def load_extraction(warehouse: Warehouse, extraction: ExtractionResult) -> int:
    """Write the extraction audit, append new rows to bronze, and return the number inserted."""
    _, inserted_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.report_audit.replace(extraction.audit),
        lambda: append_new_rows(warehouse.bronze, extraction.rows),
    )
    return inserted_count


def load_batches(
    warehouse: Warehouse, batches_by_table: Mapping[str, DataFrame]
) -> None:
    """Load extracted batches into the named raw tables, and log each batch in the load audit."""

    def load_table(table_name: str) -> DataFrame:
        counts_df = append_batches(
            warehouse.table(f"bronze/{table_name}"), batches_by_table[table_name]
        )
        return counts_df.select(F.lit(table_name).alias("table_name"), "*")

    audit_dfs = run_concurrently(
        warehouse.spark, *(partial(load_table, name) for name in batches_by_table)
    )
    warehouse.load_audit.append(reduce(DataFrame.union, audit_dfs))


def rebuild(warehouse: Warehouse, *, raise_on_failure: bool = True) -> RebuildResult:
    """Rebuild silver and the star schema from the bronze table, and run the quality checks."""
    result = _rebuild_and_check(warehouse)
    result.checks.signal(raise_on_failure)
    return result


def rebuild_silver(warehouse: Warehouse) -> int:
    """Overwrite silver with all cleaned bronze rows. A missing bronze table is treated as empty."""
    bronze = warehouse.bronze
    bronze_df = (
        repartition_if_small(bronze.read())
        if bronze.exists
        else no_rows(warehouse.spark, schemas.BRONZE)
    )
    row_count = warehouse.silver.replace(
        clean_rows(bronze_df), progress={"bronze": bronze.version}
    )
    logger.info("silver holds %d rows", row_count)
    return row_count


def rebuild_star(warehouse: Warehouse) -> StarCounts:
    """Rebuild both dimensions and the fact table from the silver table."""
    silver = warehouse.silver
    silver_df = silver.read()
    games = warehouse.dim_game
    platforms = warehouse.dim_platform
    facts = warehouse.fct_sales
    staged_games, staged_platforms, staged_facts = run_concurrently(
        warehouse.spark,
        lambda: games.stage(star.dim_game(silver_df)),
        lambda: platforms.stage(star.dim_platform(silver_df)),
        lambda: facts.stage(star.fct_sales(repartition_if_small(silver_df))),
    )
    counts = StarCounts(
        games.replace(staged_games),
        platforms.replace(staged_platforms),
        facts.replace(staged_facts, progress=get_upstream_versions(silver, games)),
    )
    logger.info("the star holds %s", counts)
    return counts


def get_upstream_versions(silver: Table, games: Table) -> dict[str, int]:
    """Return the star schema's upstream versions. The fact table, committed last, stores them."""
    return {**silver.progress, "silver": silver.version, "dim_game": games.version}


def check_star(
    warehouse: Warehouse,
    constraints: Sequence[Constraint] = STAR_CONSTRAINTS,
    *,
    raise_on_failure: bool = True,
) -> CheckResult:
    """Validate the stored star schema, write the check report, then raise or log any failures."""
    result = run_checks(warehouse, constraints)
    result.signal(raise_on_failure)
    return result


def run_checks(
    warehouse: Warehouse, constraints: Sequence[Constraint] = STAR_CONSTRAINTS
) -> CheckResult:
    """Like :func:`check_star`, but leave failure handling to the caller."""
    audit_table = warehouse.check_audit
    audit_table.replace(build_check_report(warehouse.star(), constraints))
    return CheckResult.of(audit_table.read())


def _rebuild_and_check(warehouse: Warehouse) -> RebuildResult:
    silver_rows = rebuild_silver(warehouse)
    counts = rebuild_star(warehouse)
    return RebuildResult(silver_rows, counts, run_checks(warehouse))


def _log_run(audit_table: Table, result: RunResult) -> None:
    run_no = audit_table.progress.get("runs", 0) + 1
    entry_df = create_literal_df(
        audit_table.spark, [{"run_no": run_no, **result.counts()}], _RUN_LOG_SCHEMA
    )
    audit_table.append(entry_df, progress={"runs": run_no})
    logger.info("run %d: %s", run_no, result.counts())
