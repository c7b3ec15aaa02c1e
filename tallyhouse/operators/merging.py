"""Upserts and other merges, for corrections that an append-only load would ignore.

Merges are copy-on-write: the partitions that contain a replaced row are anti-joined, rewritten and
swapped in on commit. Report rows are rewritten into one partition per report quarter, so the first
correction repartitions a load or adopted archive, and later ones touch only the affected quarters.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import report_date
from tallyhouse.operators.joins import (
    has_hot_key,
    semi_join,
    missing_from,
    prefilter_by_keys,
    quoted,
    split_by_prefilter,
)
from tallyhouse.operators.loading import select_arrival_rows
from tallyhouse.session import run_concurrently
from tallyhouse.storage.parquet import Written
from tallyhouse.storage.scratch import write_scratch
from tallyhouse.storage.table import LOAD_NO, PARTITION, Table

CORRECTION_KEY = ("source", "as_of", "game_title", "platform")

_LAST_REVISION_KEY = "last revision"


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``df``, replacing all stored rows with matching keys, in a single commit.

    If all keys are new, this is a plain append. ``df`` is evaluated exactly once.
    """
    staged = table.stage(df)
    delete_and_insert(table, staged.read().select(*keys), staged)


def delete_and_insert(table: Table, delete_keys_df: DataFrame, staged: Written) -> None:
    """Delete the rows matching ``delete_keys_df`` and insert the staged rows in a single commit."""
    affected_partitions = _find_partitions_with_keys(table, delete_keys_df)
    retained_dfs = (
        [_exclude_keys(table.numbered(affected_partitions), delete_keys_df)]
        if affected_partitions
        else []
    )
    table.append(staged, *retained_dfs, instead_of=affected_partitions)


def apply_revision(
    table: Table,
    delete_keys_df: DataFrame,
    staged: Written,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Like :func:`delete_and_insert`, but log the revised reports for :func:`get_revised_sources`.

    The first column of ``delete_keys_df`` must be ``source``. The revised sources are logged before
    the commit, since reprocessing a report unnecessarily is harmless.
    """
    if (
        not table.folders
        or not (
            affected_reports := _find_reports_with_keys(table, delete_keys_df)
        ).row_count
    ):
        table.append(staged, progress=progress)
        return
    affected_partitions = set(affected_reports.metrics["folders"])
    stored_df = table.numbered(affected_partitions)
    version = table.version + 1
    revisions_df = (
        affected_reports.read()
        .selectExpr("source", f"{version}L AS version")
        .distinct()
    )
    retained_df = (
        _exclude_keys(stored_df, delete_keys_df)
        .withColumn(PARTITION, _report_quarter())
        .hint("rebalance", PARTITION)
        .sortWithinPartitions(PARTITION, "source")
    )
    _, staged_retained = run_concurrently(
        table.spark,
        lambda: get_revision_log(table).append(revisions_df),
        lambda: table.stage(retained_df),
    )
    updated_progress = {**(progress or {}), _LAST_REVISION_KEY: version}
    table.append(
        staged,
        staged_retained,
        progress=updated_progress,
        instead_of=affected_partitions,
    )


def get_revised_sources(table: Table, version: int) -> DataFrame | None:
    """Return the ``source`` of each report with rows deleted since ``version``, or ``None``."""
    if table.progress.get(_LAST_REVISION_KEY, 0) <= version:
        return None
    return (
        get_revision_log(table)
        .read()
        .filter(F.col("version") > version)[["source"]]
        .distinct()
    )


def get_revision_log(table: Table) -> Table:
    """Return the companion table that records which ``version`` revised each ``source``."""
    return Table(table.spark, f"{table.path}_revisions")


def append_changes(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append one change per key as a merge-on-read upsert, resolved by :func:`read_current_rows`.

    The table is read and compacted only once it has doubled in size, so the amortised cost of a
    write is proportional to the size of the change.
    """
    staged_changes = table.stage(df.sortWithinPartitions(*keys))
    logged_count = table.progress.get("logged rows", 0) + staged_changes.row_count
    compacted_count = table.progress.get("settled rows") or logged_count
    table.append(
        staged_changes,
        progress={"logged rows": logged_count, "settled rows": compacted_count},
    )
    if logged_count > 2 * compacted_count:
        compacted = table.stage(read_current_rows(table, keys).orderBy(*keys))
        row_counts = dict.fromkeys(("logged rows", "settled rows"), compacted.row_count)
        table.replace(compacted, progress={**table.progress, **row_counts})


def read_current_rows(
    table: Table, keys: Sequence[str], of: DataFrame | None = None
) -> DataFrame:
    """Read the latest row per key from :func:`append_changes`, only for keys in ``of`` if given."""
    changelog_df = table.numbered()
    if of is not None:
        changelog_df = semi_join(prefilter_by_keys(changelog_df, of, keys), of, keys)
    latest_row = F.max_by(F.struct(*map(quoted, table.schema.names)), LOAD_NO).alias(
        "_newest"
    )
    return changelog_df.groupBy(*keys).agg(latest_row).select("_newest.*")


def apply_corrections(table: Table, batches: DataFrame) -> None:
    """Merge batches into a raw table, keeping each report's latest rows per title and platform."""
    staged = table.stage(_get_latest_corrections(batches))
    apply_revision(table, staged.read().select(*CORRECTION_KEY), staged)


def replace_reports(table: Table, batches: DataFrame, quarantine: Table) -> None:
    """Replace each incoming report in a raw table with the rows from its latest batch.

    Rows with a null ``source`` belong to no report and are upserted into ``quarantine`` by batch.
    """
    _, staged = run_concurrently(
        table.spark,
        lambda: upsert(quarantine, batches.filter("source IS NULL"), ["extracted_at"]),
        lambda: table.stage(
            _get_latest_batch_rows(batches.filter("source IS NOT NULL"), ["source"])
        ),
    )
    apply_revision(table, staged.read().select("source"), staged)


def _get_latest_batch_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows from each key's latest batch, which supersedes all earlier ones."""
    latest_df = batches.groupBy(*keys).agg(F.expr("max(extracted_at) AS extracted_at"))
    return select_arrival_rows(batches, latest_df)


def _get_latest_corrections(batches: DataFrame) -> DataFrame:
    """Return the deduplicated rows from each key's latest batch.

    A window needs only one shuffle, but unlike a salted join it cannot split a hot key.
    """
    if has_hot_key(batches, CORRECTION_KEY):
        return _get_latest_batch_rows(batches, CORRECTION_KEY).distinct()
    return (
        batches.withColumn(
            "_last", F.max("extracted_at").over(Window.partitionBy(*CORRECTION_KEY))
        )
        .filter("extracted_at <=> _last")
        .drop("_last")
        .distinct()
        .withColumnRenamed("extracted_at", "ingested_at")
    )


def _report_quarter() -> Column:
    return F.coalesce(
        F.date_format(report_date("source"), "yyyy-QQQ"), F.lit("undated")
    )


def _exclude_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows matching ``keys_df``. Rows ruled out by its first column bypass the join."""
    candidates_df, unmatched_df = split_by_prefilter(
        stored_df, keys_df, keys_df.columns[:1]
    )
    return missing_from(
        candidates_df, keys_df, keys_df.columns, hot_in=stored_df
    ).union(unmatched_df)


def _find_partitions_with_keys(table: Table, keys_df: DataFrame) -> set[str]:
    """Return the partitions in the table's manifest that contain any of the given keys."""
    if not table.folders:
        return set()
    return {
        name
        for (name,) in _locate_keys(table, keys_df)[["_folder"]].distinct().collect()
    }


def _find_reports_with_keys(table: Table, keys_df: DataFrame) -> Written:
    """Return the stored reports containing any of the keys, with their ``folders`` as a metric."""
    reports_df = _locate_keys(table, keys_df).select("source", "_folder").distinct()
    return write_scratch(reports_df, F.collect_set("_folder").alias("folders"))


def _locate_keys(table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the given keys that exist in the table, with one row per ``_folder`` containing them.

    A union and group-by shuffles each side once; deduplicating and joining would shuffle it twice.
    """
    folder_col = table.folder_of("_metadata.file_path").alias("_folder")
    stored_keys_df = prefilter_by_keys(
        table.read().select(*keys_df.columns, folder_col), keys_df, keys_df.columns[:1]
    )
    return (
        stored_keys_df.unionByName(keys_df, allowMissingColumns=True)
        .groupBy(*keys_df.columns)
        .agg(
            F.expr("collect_set(_folder) AS _folders"),
            F.expr("any(_folder IS NULL) AS _wanted"),
        )
        .filter("_wanted")
        .select(*keys_df.columns, F.explode("_folders").alias("_folder"))
    )
