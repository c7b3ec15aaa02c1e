"""Table maintenance for a warehouse that has accumulated many loads.

Maintenance compacts small files and lists the files that loads and rebuilds have superseded. It
deletes nothing: only the storage owner knows whether a running query or a backup still needs an
old file, so the list is stored for a retention job to act on.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.compaction import compact, list_data_files
from tallyhouse.session import run_concurrently
from tallyhouse.storage.warehouse import BRONZE, LAYER_TABLES, LOG_TABLES, Warehouse

# Cluster by lookup key: loads query bronze by report, and refreshes query by title.
_CLUSTER_BY = {
    BRONZE: ["source"],
    "audit/reports": ["source"],
    "gold/dim_game": ["title"],
}


def run_maintenance(warehouse: Warehouse) -> DataFrame:
    """Compact the layer and log tables, and record stale files in ``warehouse.superseded_files``.

    Each table changes in a single commit, so an interrupted run leaves every table consistent.

    Returns:
        ``(table_name, live_files, live_bytes, superseded_files, superseded_bytes)`` per table.
    """

    def compact_and_list_files(name: str) -> DataFrame:
        table = warehouse.table(name)
        compact(table, _CLUSTER_BY.get(name, ()))
        return list_data_files(table)

    def select_superseded(name: str, files_df: DataFrame) -> DataFrame:
        return files_df.filter("is_superseded").select(
            F.lit(name).alias("table_name"), "path", "bytes"
        )

    def summarize_files(name: str, files_df: DataFrame) -> DataFrame:
        totals = (
            F.expr(f"coalesce(sum(if(is_{status}, {amount}, 0)), 0) AS {status}_{unit}")
            for status in ("live", "superseded")
            for unit, amount in (("files", 1), ("bytes", "bytes"))
        )
        return files_df.select(F.lit(name).alias("table_name"), *totals)

    table_names = [
        *LAYER_TABLES,
        *(name for name in LOG_TABLES if warehouse.table(name).exists),
    ]
    listings = run_concurrently(
        warehouse.spark,
        *(partial(compact_and_list_files, name) for name in table_names),
    )
    warehouse.superseded_files.replace(
        reduce(DataFrame.union, map(select_superseded, table_names, listings))
    )
    return reduce(DataFrame.union, map(summarize_files, table_names, listings))
