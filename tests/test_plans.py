"""Tests for scans and shuffles in the physical plans of expensive jobs' writes and results."""

import re

from tallyhouse.queries import analytics, extraction, quality, warehousing
from tallyhouse.sources.landing import get_latest_report_name
from tallyhouse.sources.tables import read_table
from tests.comparison import get_physical_plan, written_plans


def capture_query_plans(query, spark, data_root) -> list[str]:
    with written_plans() as plans:
        result_df = query(spark, str(data_root / "sf0.001"))
    return [*plans, get_physical_plan(result_df)]


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"Exchange (?:hash|range)partitioning\((?:coalesce\()?(\w+)", plan
    )


def test_latest_report_lookup_uses_column_pruning_and_predicate_pushdown(
    spark, data_root
):
    files_df = read_table(spark, str(data_root / "sf0.001"), "report_files")
    assert "ReadSchema: struct<path:string>" in get_physical_plan(
        get_latest_report_name(files_df)
    )
    (plan,) = capture_query_plans(extraction.newest_report, spark, data_root)
    assert "EqualTo(path," in plan


def test_silver_transform_has_no_keyed_shuffle(spark, data_root):
    write_plan, _ = capture_query_plans(warehousing.silver_transform, spark, data_root)
    assert "bronze_sellers" in write_plan and not extract_shuffle_keys(write_plan)


def test_report_offsets_read_only_source_and_row_count(spark, data_root):
    _, offsets_plan, result_plan = capture_query_plans(
        extraction.extract_in_report_order, spark, data_root
    )
    assert "ReadSchema: struct<source:string,row_count:bigint>" in offsets_plan
    assert extract_shuffle_keys(result_plan) == ["_range"]


def test_only_rows_with_duplicate_keys_are_expanded(spark, data_root):
    count_plan, result_plan = capture_query_plans(
        quality.sale_key_collisions, spark, data_root
    )
    assert "Expand" not in count_plan and result_plan.index(
        "Expand"
    ) < result_plan.index("LeftSemi")


def test_valid_facts_are_published_without_a_shuffle(spark, data_root):
    plans = capture_query_plans(warehousing.publish_valid_facts, spark, data_root)
    full_scan_plans = [
        plan for plan in plans if re.search("mart_sales.*ltd_global_sales:bigint", plan)
    ]
    assert len(full_scan_plans) == 2 and not extract_shuffle_keys(
        "".join(full_scan_plans)
    )
    assert sum("partial_max(struct" in plan for plan in plans) == 1


def test_platform_shares_are_broadcast_when_facts_exceed_threshold(
    spark, data_root, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    _, result_plan = capture_query_plans(analytics.regional_split, spark, data_root)
    assert "platform_id" not in extract_shuffle_keys(result_plan)


def test_maintenance_shuffles_full_tables_only_for_clustering(spark, data_root):
    plans = capture_query_plans(warehousing.warehouse_upkeep, spark, data_root)
    sort_plans = [plan for plan in plans if "Sort [table_partition" in plan]
    assert sort_plans and not re.search(
        "silver/sellers|gold/fct_sales", "".join(sort_plans)
    )
    count_plans = [plan for plan in plans if "AS run_no" in plan]
    assert count_plans and not {"game_title", "sale_id"} & set(
        extract_shuffle_keys("".join(count_plans))
    )
