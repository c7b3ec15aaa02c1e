"""Tests that streaming output matches a batch run regardless of micro-batch boundaries and restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.analytics.series import SERIES_KEYS
from tallyhouse.operators.compaction import compact
from tallyhouse.operators.loading import append_batches
from tallyhouse.operators.merging import apply_corrections, read_current_rows
from tallyhouse.operators.star import denormalize_facts
from tallyhouse.plans import elt
from tallyhouse.queries import extraction_sql, streams_sql, warehousing_sql
from tallyhouse.queries.trial import read_mart, create_scratch_warehouse
from tallyhouse.sources.tables import INPUT_SCHEMAS, read_table, stream_table
from tallyhouse.streaming import aggregates, ingest
from tallyhouse.streaming.runner import StreamOptions
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.builders import (
    make_arrow_table,
    make_file_rows,
    make_df,
    raw_row,
    make_report,
    tuples,
    week_timestamp,
)
from tests.comparison import assert_matches_sql
from tests.stops import collect_derived_layers, stopped_at_commit

TABLES = generate_edge_case_tables(seed=3)


@pytest.fixture(scope="module")
def whole(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("whole"), TABLES)


@pytest.fixture
def deliver(spark, tmp_path, settings, monkeypatch):
    """Return a function that streams rows in three micro-batches, with compaction.

    Failures are injected before the second micro-batch's commit and after the third's.
    """
    monkeypatch.setattr("tallyhouse.streaming.runner._BATCHES_PER_COMPACTION", 2)
    settings({"spark.sql.shuffle.partitions": "2"})

    def run_stream(table_name: str, rows: list, start_stream, stop_at: str) -> None:
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir()
        options = StreamOptions(str(tmp_path / "checkpoint"))

        def process_available() -> None:
            start_stream(
                stream_table(spark, str(tmp_path), table_name), options
            ).awaitTermination()

        for batch_id in range(3):
            batch_rows = rows[
                len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3
            ]
            pq.write_table(
                make_arrow_table(batch_rows, INPUT_SCHEMAS[table_name]),
                source_dir / f"{batch_id}.parquet",
            )
            if batch_id:
                with stopped_at_commit(stop_at, after=batch_id == 2):
                    process_available()
            process_available()

    return run_stream


def latest_figures(log: Table):
    return read_current_rows(log, SERIES_KEYS)


def shuffled(rows: list) -> list:
    return Random(0).sample(rows, len(rows))


def test_duplicate_reports_are_ingested_exactly_once(warehouse, whole, deliver):
    deliver(
        "report_files",
        shuffled(TABLES["report_files"] * 2),
        lambda files_df, options: ingest.ingest_reports(files_df, warehouse, options),
        stop_at="bronze/sellers",
    )
    bronze_df = warehouse.bronze.read().drop("ingested_at")
    assert_matches_sql(bronze_df, streams_sql.STREAM_REPORT_INGEST, whole)
    assert_matches_sql(
        warehouse.report_audit.read(), extraction_sql.EXTRACTION_AUDIT, whole
    )


def test_extract_batches_split_across_micro_batches_match_batch_load(
    spark, whole, deliver, any_size
):
    warehouse = create_scratch_warehouse(spark, whole, bronze="bronze_sellers")
    deliver(
        "extract_batches",
        sorted(shuffled(TABLES["extract_batches"]), key=lambda row: row[-1]),
        lambda df, options: ingest.load_bronze(df, warehouse, options),
        stop_at="bronze/sellers",
    )
    assert_matches_sql(warehouse.bronze.read(), warehousing_sql.BRONZE_LOAD, whole)


@pytest.mark.parametrize("rewrite", ["compaction", "upsert"])
def test_partially_loaded_batch_resumes_after_bronze_rewrite(
    spark, warehouse, tmp_path, rewrite
):
    def make_batch(row: dict, week: int):
        return make_df(
            spark,
            [row | {"extracted_at": week_timestamp(week)}],
            schemas.EXTRACT_BATCHES,
        )

    def run_micro_batch(batch_df) -> None:
        batch_df.write.mode("append").parquet(str(tmp_path / "extract_batches.parquet"))
        stream_df = stream_table(spark, str(tmp_path), "extract_batches")
        ingest.load_bronze(
            stream_df, warehouse, StreamOptions(str(tmp_path / "at"))
        ).awaitTermination()

    run_micro_batch(make_batch(raw_row("Other"), 0))
    run_micro_batch(
        make_batch(raw_row(), 1).union(make_batch(raw_row("Unrelated"), 1)).coalesce(1)
    )
    original_files = set(warehouse.bronze.read().inputFiles())
    if rewrite == "compaction":
        compact(warehouse.bronze)
    else:
        apply_corrections(
            warehouse.bronze, make_batch(raw_row("Unrelated", global_text="7"), 1)
        )
    assert set(warehouse.bronze.read().inputFiles()) != original_files

    run_micro_batch(
        make_batch(raw_row(platform="Trivo"), 1).union(
            make_batch(raw_row("Other", platform="Duvo"), 1)
        )
    )
    run_micro_batch(make_batch(raw_row(platform="Orbo"), 2))
    assert tuples(warehouse.bronze.read(), "game_title", "platform") == [
        ("Moss Kart", "Trivo"),
        *((title, "Zyra") for title in ("Moss Kart", "Other", "Unrelated")),
    ]


@pytest.mark.parametrize(
    "name", ["extract_batches", "report_files", "silver_sellers", "mart_sales"]
)
def test_micro_batch_io_does_not_scale_with_table_size(
    spark, tmp_path, settings, large_tables, name
):
    settings({"spark.sql.shuffle.partitions": "2"})
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    # Disable vectored reads, which bypass Hadoop's storage statistics.
    spark._jsc.hadoopConfiguration().set("parquet.hadoop.vectored.io.enabled", "false")

    def generate_df(schema, start: int, end: int):
        exprs_by_type = {
            "string": "concat(lpad(id, 6, '0'), md5(string(id)))",
            "bigint": "id",
        }
        column_exprs = (
            f"CAST({exprs_by_type.get(dtype, repr('2020-01-01'))} AS {dtype}) AS {column}"
            for column, dtype in (
                (field.name, field.dataType.simpleString()) for field in schema
            )
        )
        return spark.range(start, end, numPartitions=2).selectExpr(*column_exprs)

    def measure_io_bytes(num_rows: int) -> int:
        run_dir = tmp_path / str(num_rows)
        warehouse = Warehouse(spark, str(run_dir / "w"))
        options = StreamOptions(str(run_dir / "at"))
        warehouse.bronze.append(generate_df(schemas.BRONZE, 0, num_rows))
        warehouse.dim_game.append(generate_df(schemas.DIM_GAME, 0, num_rows))
        warehouse.dim_platform.append(generate_df(schemas.DIM_PLATFORM, 0, 3))
        log = warehouse.table("log")
        dimensions = warehouse.named(["dim_game", "dim_platform"])
        start_stream, *stream_args = {
            "extract_batches": (ingest.load_bronze, warehouse),
            "report_files": (ingest.ingest_reports, warehouse),
            "silver_sellers": (aggregates.track_latest_figures, log),
            "mart_sales": (
                aggregates.monitor_facts,
                dimensions,
                warehouse.check_audit,
                log,
            ),
        }[name]

        def run_and_get_total_bytes(batch_df) -> int:
            batch_df.write.mode("append").parquet(str(run_dir / f"{name}.parquet"))
            start_stream(
                stream_table(spark, str(run_dir), name), *stream_args, options
            ).awaitTermination()
            return sum(
                storage_stats.get("file").getLong(f"bytes{op}")
                for op in ("Read", "Written")
            )

        if name == "report_files":
            reports = ({f"99013{n}_acme_q3.pdf": make_report("Ink")} for n in range(2))
            initial_df, incremental_df = (
                make_df(spark, make_file_rows(r), schemas.REPORT_FILES) for r in reports
            )
        else:
            initial_df = generate_df(INPUT_SCHEMAS[name], 0, num_rows)
            incremental_df = generate_df(INPUT_SCHEMAS[name], 900_000, 900_005)
        baseline_bytes = run_and_get_total_bytes(initial_df)
        return run_and_get_total_bytes(incremental_df) - baseline_bytes

    assert measure_io_bytes(40_000) < 1.5 * measure_io_bytes(4_000)


def test_stream_skips_batches_already_loaded_by_another_job(
    spark, warehouse, whole, tmp_path
):
    append_batches(warehouse.bronze, read_table(spark, whole, "extract_batches"))
    loaded_count = warehouse.bronze.read().count()
    stream_df = stream_table(spark, whole, "extract_batches")
    ingest.load_bronze(
        stream_df, warehouse, StreamOptions(str(tmp_path / "new"))
    ).awaitTermination()
    assert warehouse.bronze.read().count() == loaded_count
    assert warehouse.bronze.schema.names == schemas.BRONZE.names


def test_streamed_star_schema_matches_full_rebuild(spark, warehouse, whole, deliver):
    deliver(
        "bronze_sellers",
        sorted(TABLES["bronze_sellers"], key=repr),
        lambda df, options: ingest.start_star_stream(df, warehouse, options),
        stop_at="gold/dim_game",
    )
    rebuilt_warehouse = create_scratch_warehouse(spark, whole, bronze="bronze_sellers")
    elt.rebuild(rebuilt_warehouse, raise_on_failure=False)
    assert collect_derived_layers(warehouse) == collect_derived_layers(
        rebuilt_warehouse
    )
    assert_matches_sql(
        denormalize_facts(warehouse.star()), streams_sql.STREAM_STAR_REFRESH, whole
    )


@pytest.mark.parametrize(
    ("track", "read", "sql"),
    [
        (
            aggregates.track_quarter_totals,
            Table.read,
            streams_sql.STREAM_QUARTER_TOTALS,
        ),
        (
            aggregates.track_latest_figures,
            latest_figures,
            streams_sql.STREAM_LATEST_SNAPSHOT,
        ),
    ],
    ids=["totals", "latest"],
)
def test_streaming_aggregates_are_independent_of_arrival_order(
    warehouse, whole, deliver, any_size, track, read, sql
):
    deliver(
        "silver_sellers",
        shuffled(TABLES["silver_sellers"]),
        lambda df, options: track(df, warehouse.table("tracked"), options),
        stop_at="tracked",
    )
    assert_matches_sql(read(warehouse.table("tracked")), sql, whole)


def test_quality_monitor_failure_counts_match_batch_checks(
    spark, warehouse, whole, deliver
):
    def start_monitor(facts_df, options):
        sink_tables = warehouse.check_audit, warehouse.table("offenders")
        return aggregates.monitor_facts(
            facts_df, read_mart(spark, whole), *sink_tables, options
        )

    deliver(
        "mart_sales", shuffled(TABLES["mart_sales"]), start_monitor, stop_at="offenders"
    )
    counts_df = warehouse.check_audit.read().select(
        "column_name", "check_name", "failures"
    )
    assert_matches_sql(counts_df, streams_sql.STREAM_QUALITY_MONITOR, whole)


def test_stream_with_trigger_interval_stays_active_and_uses_rocksdb_state_store(
    spark, whole, table, tmp_path
):
    options = StreamOptions(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    stream_df = stream_table(spark, whole, "silver_sellers")
    query = aggregates.track_quarter_totals(stream_df, table, options)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert "rocksdb" in str(query.lastProgress.stateOperators[0].customMetrics)
        assert "RocksDB" not in spark.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
    finally:
        query.stop()
    assert_matches_sql(table.read(), streams_sql.STREAM_QUARTER_TOTALS, whole)
