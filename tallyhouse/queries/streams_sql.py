"""The results of :mod:`tallyhouse.queries.streams` in DuckDB's SQL: those of one batch run."""

from tallyhouse.queries.extraction_sql import EXTRACT_REPORTS
from tallyhouse.queries.quality_sql import QUALITY_GATE
from tallyhouse.queries.warehousing_sql import (
    INSERTED_ROWS,
    SILVER_TRANSFORM,
    build_named_facts_sql,
)

STREAM_REPORT_INGEST = EXTRACT_REPORTS

STREAM_BRONZE_LOAD = INSERTED_ROWS

STREAM_STAR_REFRESH = build_named_facts_sql(SILVER_TRANSFORM)

STREAM_QUARTER_TOTALS = """
    SELECT platform_name, date_trunc('quarter', snapshot_date)::DATE AS quarter_start,
        count(*) AS row_count, sum(global_sales)::BIGINT AS global_sales,
        sum(japan_sales)::BIGINT AS japan_sales,
        sum(outside_japan_sales)::BIGINT AS outside_japan_sales
    FROM silver_sellers GROUP BY ALL
"""

STREAM_LATEST_SNAPSHOT = """
    SELECT game_title, platform_name, snapshot_date, source, ltd_global_sales,
        count(*) OVER series AS rows_seen
    FROM silver_sellers WHERE platform_name NOTNULL AND snapshot_date NOTNULL
    WINDOW series AS (PARTITION BY game_title, platform_name)
    QUALIFY 1 = row_number() OVER (
        series ORDER BY snapshot_date DESC, source DESC NULLS LAST, ltd_global_sales DESC)
"""

STREAM_QUALITY_MONITOR = f"""
    SELECT column_name, check_name, failures FROM ({QUALITY_GATE}) WHERE table_name = 'fct_sales'
"""
