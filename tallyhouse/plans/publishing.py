"""Publish validated facts from the star schema, or export it as one denormalized table."""

import logging
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.errors import TallyhouseError
from tallyhouse.operators.joins import lookup, missing_from
from tallyhouse.operators.star import denormalize_facts
from tallyhouse.quality.constraints import (
    FACT_CONSTRAINTS,
    CheckResult,
    NotNull,
    Relationship,
    Tables,
    build_check_report,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.parquet import Written, write_folder
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table

logger = logging.getLogger(__name__)

_EXPORT_MARKER = "_tallyhouse_export"
# Deduplication keeps the fact that sorts last by these columns for each key. A reissued report
# sorts after the original, so its figures take precedence.
_DEDUP_ORDER = (
    "source",
    "ltd_global_sales",
    "global_sales",
    "japan_sales",
    "outside_japan_sales",
    "fiscal_year",
    "snapshot_date",
    "game_id",
    "platform_id",
)


def publish_facts(star: Tables, published: Table, quarantine: Table) -> None:
    """Publish facts that meet every constraint, and quarantine the others with a ``reason``.

    The reason is ``null_value``, ``orphan`` or ``duplicate``. The staged facts are validated
    before either table is replaced, so consumers never see a table that fails its checks.
    """
    columns = schemas.FCT_SALES.names
    flagged_df = _flag_invalid_facts(star)
    is_valid = F.expr("reason IS NULL AND is_repeated IS NULL")
    # Row IDs distinguish exact duplicates. They are nondeterministic until materialized.
    numbered_df = flagged_df.filter(~is_valid).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    suspect_df = materialize(numbered_df)
    deduplicated_df = materialize(
        suspect_df.filter("reason IS NULL")
        .groupBy("sale_id")
        .agg(F.max(F.struct(*_DEDUP_ORDER, "row_id")).alias("fact"))
        .select("sale_id", "fact.*")
    )
    rejected_df = missing_from(suspect_df, deduplicated_df, ["row_id"]).fillna(
        {"reason": "duplicate"}
    )
    staged_valid, staged_rejected = run_concurrently(
        published.spark,
        lambda: published.stage(
            flagged_df.filter(is_valid)[columns].union(deduplicated_df[columns])
        ),
        lambda: quarantine.stage(rejected_df.select(*columns, "reason")),
    )
    CheckResult.of(
        build_check_report({**star, "fct_sales": staged_valid.read()}, FACT_CONSTRAINTS)
    ).signal()
    logger.info("quarantined %d facts", quarantine.replace(staged_rejected))
    logger.info("published %d facts", published.replace(staged_valid))


def export_by_year(star: Tables, folder: str) -> Written:
    """Export the denormalized facts to ``folder`` as plain Parquet, partitioned by ``report_year``.

    The new export is staged next to the folder and renamed into place. The previous export is
    archived under ``<folder>.history``, and an existing folder that is not an export raises an
    error. The facts are not repartitioned by year, as that would write each year in a single task.
    """
    export_df = denormalize_facts(star).withColumn(
        "report_year", F.year("snapshot_date")
    )
    folder = folder.rstrip("/")
    fs = FileSystem(export_df.sparkSession, folder)
    if fs.exists(folder) and not fs.exists(f"{folder}/{_EXPORT_MARKER}"):
        raise TallyhouseError(f"{folder} exists and is not an export")

    staged = write_folder(
        export_df, f"{folder}.history/{uuid4().hex}", partition_by=["report_year"]
    )
    fs.publish_text(f"{staged.path}/{_EXPORT_MARKER}", "")
    if fs.exists(folder):
        fs.rename(folder, f"{folder}.history/{uuid4().hex}")
    fs.rename(staged.path, folder)
    logger.info("exported %d facts to %s", staged.row_count, folder)
    return replace(staged, path=folder)


def _flag_invalid_facts(star: Tables) -> DataFrame:
    """Add a ``reason`` to facts with nulls or orphaned keys, and ``is_repeated`` to duplicates.

    Invalid keys are usually few, so finding them first avoids shuffling the fact table.
    """
    facts_df = star["fct_sales"]
    duplicate_keys_df = facts_df.groupBy("sale_id").count().filter("count > 1")
    invalid_key_dfs = [duplicate_keys_df.selectExpr("sale_id", "true AS is_repeated")]
    null_conditions, orphan_flags = [], []
    for rule in FACT_CONSTRAINTS:
        if isinstance(rule, NotNull):
            null_conditions.append(f"{rule.column} IS NULL")
        elif isinstance(rule, Relationship):
            parent_keys_df = (
                star[rule.parent_table].select(rule.parent_column).toDF(rule.column)
            )
            orphan_keys_df = missing_from(
                facts_df.select(rule.column).distinct(), parent_keys_df, [rule.column]
            )
            orphan_flags.append(f"lacks_{rule.parent_table}")
            invalid_key_dfs.append(
                orphan_keys_df.withColumn(orphan_flags[-1], F.lit(True))
            )
    flagged_df = facts_df
    for keys_df in invalid_key_dfs:
        flagged_df = lookup(
            flagged_df, materialize(keys_df), keys_df.columns[:1], hot_in=facts_df
        )
    reason_expr = f"""
        CASE
            WHEN {" OR ".join(null_conditions)} THEN 'null_value'
            WHEN {" OR ".join(orphan_flags)} THEN 'orphan'
        END AS reason
    """
    return flagged_df.selectExpr(*schemas.FCT_SALES.names, reason_expr, "is_repeated")
