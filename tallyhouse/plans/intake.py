"""Incremental ingestion of the files added or modified in the landing folder since the last load.

A full run parses every report ever received, even though nearly all rows are already stored. This
job compares the folder's inventory with a ledger of loaded files and reads only the pending ones.
"""

import logging

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.extraction.reports import DEFAULT_OPTIONS, ExtractOptions, extract_files
from tallyhouse.operators.loading import append_new_rows
from tallyhouse.operators.merging import upsert
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inventory import detect_changed_files, fetch_contents
from tallyhouse.sources.landing import IS_REPORT
from tallyhouse.sources.literals import no_rows
from tallyhouse.storage.scratch import write_scratch
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def find_pending_files(warehouse: Warehouse, inventory_df: DataFrame) -> DataFrame:
    """Return the reports that :func:`load_pending_files` would read, with their ``change`` type."""
    empty_df = no_rows(warehouse.spark, schemas.INVENTORY)
    loaded_files_df = (
        warehouse.loaded_files.read() if _has_valid_ledger(warehouse) else empty_df
    )
    return detect_changed_files(
        inventory_df.filter(IS_REPORT)[schemas.INVENTORY.names], loaded_files_df
    )


def load_pending_files(
    warehouse: Warehouse,
    inventory_df: DataFrame,
    folder: str,
    options: ExtractOptions = DEFAULT_OPTIONS,
) -> int:
    """Load the new and modified reports in a folder, and return the number of rows inserted.

    Bronze ends up the same as after a full load of the folder. The ledger is committed last, so an
    interrupted job may reprocess files but never skips any. A rejected report is retried once it
    is modified.
    """
    pending_files = write_scratch(
        find_pending_files(warehouse, inventory_df).drop("change")
    )
    logger.info("%d reports are new or modified", pending_files.row_count)
    if not pending_files.row_count:
        return 0
    extraction = extract_files(fetch_contents(pending_files.read(), folder), options)
    _, inserted_count = run_concurrently(
        warehouse.spark,
        lambda: upsert(warehouse.report_audit, extraction.audit, ["source"]),
        lambda: append_new_rows(warehouse.bronze, extraction.rows),
    )
    ledger = warehouse.loaded_files
    if _has_valid_ledger(warehouse):
        upsert(ledger, pending_files.read(), ["path"])
    else:
        ledger.replace(
            pending_files.read(), progress={"bronze": warehouse.bronze.version}
        )
    return inserted_count


def _has_valid_ledger(warehouse: Warehouse) -> bool:
    """Return whether the ledger is valid, meaning bronze has not been reset since its creation."""
    return warehouse.bronze.has_grown_from(
        warehouse.loaded_files.progress.get("bronze")
    )
