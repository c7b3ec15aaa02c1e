"""Command-line entry points for batch jobs, run from a shell, a scheduler or ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.errors import TallyhouseError
from tallyhouse.extraction.reports import ExtractOptions, extract_files
from tallyhouse.operators.partitioning import repartition_if_small
from tallyhouse.plans import elt, incremental, intake, publishing, upkeep, withdrawal
from tallyhouse.quality.constraints import get_referenced_tables
from tallyhouse.quality.declarations import read_declarations, run_declared_checks
from tallyhouse.report_format import DEFAULT_REPORT_FORMAT, ReportFormat
from tallyhouse.session import build_session
from tallyhouse.sources.decoders import decode_page_dump, pdf_decoder
from tallyhouse.sources.inventory import fetch_contents, list_report_files
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger("tallyhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the command or a data quality check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.command(Warehouse(build_session(args.master), args.warehouse), args)
    except TallyhouseError as error:
        logger.error("%s", error)
        return 1
    return 0


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Extract the reports, load unseen rows, rebuild silver and the star, and check it."""
    elt.run_elt(
        _read_landing_files(warehouse.spark, args),
        warehouse,
        _build_extract_options(args),
        reset=args.reset,
    )


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Extract the reports and load unseen rows into bronze, and no more."""
    elt.load_extraction(
        warehouse,
        extract_files(
            _read_landing_files(warehouse.spark, args), _build_extract_options(args)
        ),
    )


def _load_incremental(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load into bronze only the reports of a folder that are new or modified."""
    if not args.folder:
        raise TallyhouseError(
            "intake reads a --folder; for a packed table use the stream"
        )
    inventory = _build_inventory(warehouse.spark, args)
    if args.dry_run:
        intake.find_pending_files(warehouse, inventory).groupBy("change").count().show()
    else:
        intake.load_pending_files(
            warehouse, inventory, args.folder, _build_extract_options(args)
        )


def _rollback_batch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Take one batch back out of every layer, and print the first facts that this changed."""
    batches = warehouse.spark.read.schema(schemas.EXTRACT_BATCHES).parquet(args.batches)
    withdrawal.withdraw(warehouse, args.extracted_at, batches).show(truncate=False)


def _rebuild(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild silver and the star from stored bronze, and check it."""
    elt.rebuild(warehouse)


def _refresh(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Update silver and the star by the rows that bronze has gained or had corrected."""
    logger.info("wrote %d rows to silver", incremental.refresh_silver(warehouse))
    logger.info("wrote %s", incremental.refresh_star(warehouse))


def _build_star_schema(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the star from stored silver."""
    elt.rebuild_star(warehouse)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the star's constraints, or those declared in a file, and print every result."""
    if args.declared:
        constraints = read_declarations(args.declared)
        tables = warehouse.named(get_referenced_tables(constraints))
        result = run_declared_checks(tables, constraints, warehouse.check_audit)
    else:
        result = elt.run_checks(warehouse)
    result.report.show(result.report.count(), truncate=False)
    result.signal()


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the first rows of a query over bronze_sellers, silver_sellers and the gold_ tables."""
    warehouse.register_views()
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the star as one readable Parquet table, in folders by report year."""
    publishing.export_by_year(warehouse.star(), args.folder)


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Merge small files, list the superseded ones in audit/superseded_files, and print totals."""
    upkeep.run_maintenance(warehouse).show(truncate=False)


def _read_landing_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.folder:
        return fetch_contents(_build_inventory(spark, args), args.folder)
    return repartition_if_small(
        spark.read.schema(schemas.REPORT_FILES).parquet(args.packed)
    )


def _build_inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.inventory:
        return spark.read.schema(schemas.INVENTORY).parquet(args.inventory)
    return list_report_files(spark, args.folder)


def _build_extract_options(args: argparse.Namespace) -> ExtractOptions:
    report_format = (
        ReportFormat(**json.loads(args.format.read_text()))
        if args.format
        else DEFAULT_REPORT_FORMAT
    )
    decoder = (
        pdf_decoder(report_format.headings)
        if args.decoder == "pdf"
        else decode_page_dump
    )
    return ExtractOptions(report_format, decoder, strict=args.strict)


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    source_group = input_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="folder of *.pdf reports")
    source_group.add_argument(
        "--packed", help="Parquet table of (path, modified_at, content)"
    )
    input_parser.add_argument(
        "--inventory", help="Parquet table of the folder's files, not to list it"
    )
    input_parser.add_argument(
        "--decoder", choices=["json", "pdf"], default="json", help="file content"
    )
    input_parser.add_argument(
        "--format", type=Path, help="JSON file of headings and platform names"
    )
    input_parser.add_argument(
        "--strict", action="store_true", help="stop if any report is rejected"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, parents in (
        ("run", _run, [input_parser]),
        ("load", _load, [input_parser]),
        ("intake", _load_incremental, [input_parser]),
        ("withdraw", _rollback_batch, []),
        ("refresh", _refresh, []),
        ("rebuild", _rebuild, []),
        ("model", _build_star_schema, []),
        ("check", _check, []),
        ("sql", _sql, []),
        ("export", _export, []),
        ("upkeep", _compact, []),
    ):
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.add_argument("warehouse", help="folder of the warehouse")
        subparser.set_defaults(command=command)
    subparsers.choices["run"].add_argument(
        "--reset", action="store_true", help="start from nothing"
    )
    subparsers.choices["intake"].add_argument(
        "--dry-run", action="store_true", help="only count"
    )
    withdraw_parser = subparsers.choices["withdraw"]
    withdraw_parser.add_argument(
        "extracted_at", type=datetime.fromisoformat, help="the batch's UTC time"
    )
    withdraw_parser.add_argument(
        "batches", help="Parquet table of the extracted batches that were loaded"
    )
    subparsers.choices["check"].add_argument(
        "--declared", type=Path, help="YAML file of checks"
    )
    subparsers.choices["sql"].add_argument("query", help="a statement in Spark SQL")
    subparsers.choices["sql"].add_argument(
        "--rows", type=int, default=100, help="how many to print"
    )
    subparsers.choices["export"].add_argument("folder", help="where the export is kept")
    return parser
