"""Incremental refresh of silver and the star schema, with the same result as a full rebuild.

Each layer commits a checkpoint together with its rows: the upstream version it has processed. A
refresh reads the rows with a higher load number and reprocesses the reports revised since then. It
can therefore stop and resume at any point, and is unaffected by table maintenance between runs. A
full rebuild happens only if the upstream table was replaced entirely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import star
from tallyhouse.operators.joins import (
    lookup,
    semi_join,
    missing_from,
    prefilter_by_keys,
)
from tallyhouse.operators.loading import read_rows_since
from tallyhouse.operators.merging import (
    delete_and_insert,
    apply_revision,
    get_revised_sources,
)
from tallyhouse.operators.silver import clean_rows
from tallyhouse.plans.elt import (
    StarCounts,
    rebuild_silver,
    rebuild_star,
    get_upstream_versions,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.literals import no_rows
from tallyhouse.storage.parquet import Written
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse


def refresh(warehouse: Warehouse) -> DataFrame:
    """Refresh silver and the star schema, and return the facts for the newly loaded rows.

    Each fact has the ``extracted_at`` of its batch and a ``new_game`` flag, which is true if its
    title first appeared in that batch.
    """
    processed_versions = warehouse.fct_sales.progress
    refresh_silver(warehouse)
    refresh_star(warehouse)

    bronze = warehouse.bronze
    loaded_df = no_rows(warehouse.spark, schemas.BRONZE)
    if bronze.exists:
        loaded_df = read_rows_since(bronze, processed_versions.get("bronze"))
    new_games_df = read_rows_since(
        warehouse.dim_game, processed_versions.get("dim_game")
    )
    facts_df = star.fct_sales(
        clean_rows(loaded_df, "ingested_at"), F.expr("ingested_at AS extracted_at")
    )
    first_seen_df = facts_df.groupBy("game_id").agg(
        F.expr("min(extracted_at) AS debut")
    )
    return (
        lookup(
            facts_df,
            semi_join(first_seen_df, new_games_df, ["game_id"]),
            ["game_id"],
            hot_in=facts_df,
        )
        .withColumn("new_game", F.expr("debut <=> extracted_at"))
        .drop("debut")
    )


def refresh_silver(warehouse: Warehouse) -> int:
    """Clean new bronze rows and revised reports into silver, and return the written row count."""
    bronze = warehouse.bronze
    silver = warehouse.silver
    processed_version = silver.progress.get("bronze")
    progress = {"bronze": bronze.version}
    if not (bronze.exists and bronze.has_grown_from(processed_version)):
        return rebuild_silver(warehouse)
    changes_df, revised_sources_df = _read_changes(bronze, processed_version)
    staged = silver.stage(clean_rows(changes_df))
    _commit(silver, staged, revised_sources_df, progress)
    return staged.row_count


def refresh_star(warehouse: Warehouse) -> StarCounts:
    """Apply new silver rows and revised reports to the star schema, committing dimensions first."""
    silver = warehouse.silver
    games = warehouse.dim_game
    platforms = warehouse.dim_platform
    facts = warehouse.fct_sales
    if not silver.has_grown_from(processed_version := facts.progress.get("silver")):
        return rebuild_star(warehouse)
    changes_df, revised_sources_df = _read_changes(silver, processed_version)
    staged_games, staged_platforms, staged_facts = run_concurrently(
        warehouse.spark,
        lambda: _stage_new_members(games, star.dim_game(changes_df), "title"),
        lambda: _stage_new_members(platforms, star.dim_platform(changes_df), "name"),
        lambda: facts.stage(star.fct_sales(changes_df)),
    )
    if revised_sources_df is None:
        games.append(staged_games)
        platforms.append(staged_platforms)
    else:
        referenced_df = silver.read().selectExpr(
            "game_title AS title", "platform_name AS name"
        )
        delete_and_insert(
            games, _find_unused_members(games, referenced_df, "title"), staged_games
        )
        delete_and_insert(
            platforms,
            _find_unused_members(platforms, referenced_df, "name"),
            staged_platforms,
        )
    _commit(
        facts, staged_facts, revised_sources_df, get_upstream_versions(silver, games)
    )
    return StarCounts(
        staged_games.row_count, staged_platforms.row_count, staged_facts.row_count
    )


def filter_by_reports(stored_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return the stored rows whose ``source`` is in ``reports_df``."""
    return semi_join(
        prefilter_by_keys(stored_df, reports_df, ["source"]), reports_df, ["source"]
    )


def _read_changes(table: Table, version: int) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows to process since ``version`` and the revised sources they replace, if any."""
    new_df = read_rows_since(table, version)
    revised_sources_df = get_revised_sources(table, version)
    if revised_sources_df is None:
        return new_df, None
    revised_sources_df = materialize(revised_sources_df)
    unrevised_df = missing_from(new_df, revised_sources_df, ["source"], hot_in=new_df)
    return (
        unrevised_df.union(filter_by_reports(table.read(), revised_sources_df)),
        revised_sources_df,
    )


def _commit(
    table: Table, staged: Written, revised_sources_df: DataFrame | None, progress: dict
) -> None:
    if revised_sources_df is None:
        table.append(staged, progress=progress)
    else:
        apply_revision(table, revised_sources_df, staged, progress)


def _stage_new_members(
    dimension: Table, members_df: DataFrame, label_col: str
) -> Written:
    stored_df = prefilter_by_keys(dimension.read(), members_df, [label_col])
    return dimension.stage(missing_from(members_df, stored_df, [label_col]))


def _find_unused_members(
    dimension: Table, referenced_df: DataFrame, label_col: str
) -> DataFrame:
    return materialize(
        missing_from(dimension.read().select(label_col), referenced_df, [label_col])
    )
