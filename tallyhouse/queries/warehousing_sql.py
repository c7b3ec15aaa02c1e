"""The results of :mod:`tallyhouse.queries.warehousing` in DuckDB's SQL."""

from tallyhouse.queries.extraction_sql import EXTRACT_REPORTS, RAW_COLUMNS, words

LOAD_KEY = ("game_title", "source", "as_of")
_FACT_COLUMNS = """
    snapshot_date, fiscal_year, global_sales, japan_sales, outside_japan_sales, ltd_global_sales,
    source
"""
TITLES = "SELECT game_id, min(title) AS title FROM mart_games GROUP BY ALL"
PLATFORM_NAMES = (
    "SELECT platform_id, min(name) AS platform_name FROM mart_platforms GROUP BY ALL"
)


def null_safe_equals_sql(*columns: str) -> str:
    """Build a null-safe equality condition on ``columns`` between aliases ``a`` and ``b``."""
    return " AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in columns)


def clean_title_sql(title: str) -> str:
    normalized = f"replace(translate(lower({title}), chr(8217) || chr(700), ''''''), chr(8211), '')"
    tokens = words(f"replace({normalized}, '/', ' / ')")
    return f"array_to_string(list_transform({tokens}, lambda w: upper(w[1]) || w[2:]), ' ')"


def parse_units_sql(column: str) -> str:
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number_text = rf"regexp_extract(replace({column}, ',', ''), '^[\t-\r ]*({number_pattern})[\t-\r ]*$', 1)"
    ten_thousands = f"try_cast(trunc(try_cast({number_text} AS DOUBLE)) AS BIGINT)"
    return f"try_cast({ten_thousands}::HUGEINT * 10000 AS BIGINT)"


def parse_date_sql(text: str) -> str:
    is_iso = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"if({is_iso}, try_cast({text} AS DATE), NULL)"


def build_silver_sql(bronze_sql: str, *extra_columns: str) -> str:
    measures = (
        f"coalesce({parse_units_sql(f'{name}_text')}, 0) AS {name}_sales"
        for name in ("global", "japan", "outside_japan", "ltd_global")
    )
    return f"""
        SELECT {clean_title_sql("raw.game_title")} AS game_title, platform AS platform_name,
            replace(fiscal_year, 'FY3/20', 'FY') AS fiscal_year,
            {parse_date_sql("as_of")} AS snapshot_date, {", ".join([*measures, "source", *extra_columns])}
        FROM ({bronze_sql}) AS raw WHERE raw.game_title NOT IN ('', '-')
    """


def build_facts_sql(silver_sql: str, *extra_columns: str) -> str:
    return f"""
        SELECT md5(game_title || platform_name || snapshot_date::TIMESTAMP::VARCHAR) AS sale_id,
            md5(game_title) AS game_id, md5(platform_name) AS platform_id,
            {", ".join([_FACT_COLUMNS, *extra_columns])}
        FROM ({silver_sql})
    """


def build_named_facts_sql(silver_sql: str) -> str:
    return build_facts_sql(silver_sql, "game_title AS title", "platform_name")


def build_star_ctes(silver_sql: str) -> str:
    """Build CTEs for the silver table and the three star schema tables derived from it."""
    return f"""
        silver AS MATERIALIZED ({silver_sql}),
        dim_game AS (SELECT DISTINCT md5(game_title) AS game_id, game_title AS title FROM silver),
        dim_platform AS (
            SELECT DISTINCT md5(platform_name) AS platform_id, platform_name AS name FROM silver
        ),
        fct_sales AS MATERIALIZED ({build_facts_sql("FROM silver")})
    """


UNIQUE_COLUMNS = (
    ("dim_game", "game_id"),
    ("dim_game", "title"),
    ("dim_platform", "platform_id"),
    ("dim_platform", "name"),
    ("fct_sales", "sale_id"),
)
REQUIRED_COLUMNS = (
    ("dim_game", "game_id"),
    ("dim_platform", "platform_id"),
    ("fct_sales", "sale_id"),
    ("fct_sales", "game_id"),
    ("fct_sales", "platform_id"),
    ("fct_sales", "snapshot_date"),
    ("fct_sales", "global_sales"),
)
FOREIGN_KEYS = (("dim_game", "game_id"), ("dim_platform", "platform_id"))


def build_check_sql(table: str, column: str, check_name: str, parent: str = "") -> str:
    """Build the query for one constraint check. Relationships take ``parent`` as table.column."""
    violation_queries = {
        "unique": f"SELECT {column} FROM {table} GROUP BY ALL HAVING count({column}) > 1",
        "not_null": f"FROM {table} WHERE {column} IS NULL",
        "relationships": f"""
            FROM {table} ANTI JOIN {parent.partition(".")[0]} ON {table}.{column} = {parent}
            WHERE {table}.{column} IS NOT NULL
        """,
    }
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{check_name}' AS check_name,
            count(*) AS failures, count(*) = 0 AS passed
        FROM ({violation_queries[check_name]})
    """


STAR_CHECKS = " UNION ALL ".join(
    [
        *(build_check_sql(*column, "unique") for column in UNIQUE_COLUMNS),
        *(build_check_sql(*column, "not_null") for column in REQUIRED_COLUMNS),
        *(
            build_check_sql("fct_sales", key, "relationships", f"{dim}.{key}")
            for dim, key in FOREIGN_KEYS
        ),
    ]
)


def _new_rows_sql(query: str) -> str:
    return f"SELECT a.* FROM ({query}) AS a ANTI JOIN bronze_sellers AS b ON {null_safe_equals_sql(*LOAD_KEY)}"


def _earliest_batch_per_key_sql(query: str, *keys: str) -> str:
    min_extracted_at = f"min(extracted_at) OVER (PARTITION BY {', '.join(keys)})"
    return f"SELECT * FROM ({query}) QUALIFY extracted_at = {min_extracted_at}"


ELT_RUN = build_named_facts_sql(
    build_silver_sql(
        f"SELECT {RAW_COLUMNS} FROM bronze_sellers UNION ALL {_new_rows_sql(EXTRACT_REPORTS)}"
    )
)

ELT_RESUME_AFTER_STOP = build_silver_sql(EXTRACT_REPORTS)

ELT_RESET_RUN = build_facts_sql(ELT_RESUME_AFTER_STOP)


def _run_counts_sql(run_no: int, table: str, existing_count_sql: str) -> str:
    return f"""(
        WITH {build_star_ctes(build_silver_sql(f"FROM {table}"))}
        SELECT {run_no} AS run_no, count(*) AS extracted_rows,
            count(*) - ({existing_count_sql}) AS inserted_rows,
            (SELECT count(*) FROM silver) AS silver_rows,
            (SELECT count(*) FROM dim_game) AS game_rows,
            (SELECT count(*) FROM dim_platform) AS platform_rows,
            (SELECT count(*) FROM fct_sales) AS fact_rows,
            (SELECT count(*)::INT FROM ({STAR_CHECKS}) WHERE NOT passed) AS failed_checks
        FROM {table}
    )"""


ELT_RERUN_COUNTS = f"""
    WITH every_row AS MATERIALIZED ({EXTRACT_REPORTS}),
    early_row AS (
        FROM every_row SEMI JOIN report_files ON source = path AND modified_at < '2021-01-01'
    )
    {_run_counts_sql(1, "early_row", "0")}
    UNION ALL {_run_counts_sql(2, "every_row", "SELECT count(*) FROM early_row")}
    UNION ALL {_run_counts_sql(3, "every_row", "SELECT count(*) FROM every_row")}
"""

NEW_ROWS_ONLY = _new_rows_sql("FROM extract_batches")

INSERTED_ROWS = _earliest_batch_per_key_sql(NEW_ROWS_ONLY, *LOAD_KEY)

BRONZE_LOAD = f"SELECT * FROM bronze_sellers UNION ALL {INSERTED_ROWS}"

BRONZE_LOAD_CUSTOM_HEADER = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, extracted_at, offered_rows, coalesce(new, 0) AS inserted_rows,
        sum(coalesce(new, 0)) OVER (ORDER BY extracted_at)::BIGINT AS stored_rows
    FROM (SELECT extracted_at, count(*) AS offered_rows FROM extract_batches GROUP BY ALL)
    LEFT JOIN (
        SELECT extracted_at, count(*) AS new
        FROM ({_earliest_batch_per_key_sql("FROM extract_batches", first_column, "source", "as_of")})
        GROUP BY ALL
    ) USING (extracted_at)
    """
    for table, first_column in (("by_title", "game_title"), ("by_platform", "platform"))
)

BRONZE_UPSERT_CORRECTIONS = f"""
    SELECT a.* FROM bronze_sellers AS a
    ANTI JOIN extract_batches AS b ON {null_safe_equals_sql(*LOAD_KEY, "platform")}
    UNION ALL
    SELECT DISTINCT * FROM extract_batches
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY game_title, platform, source, as_of)
"""

REPLACE_RELOADED_REPORTS = """
    SELECT * FROM bronze_sellers ANTI JOIN extract_batches USING (source)
    UNION ALL
    SELECT * FROM extract_batches WHERE source IS NOT NULL
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY source)
"""

SILVER_TRANSFORM = build_silver_sql("FROM bronze_sellers")

GOLD_BUILD = build_facts_sql("FROM silver_sellers")

FCT_SALES = build_facts_sql(SILVER_TRANSFORM)

BUILD_DIM_GAME = f"WITH {build_star_ctes('FROM silver_sellers')} SELECT * FROM dim_game"

BUILD_DIM_PLATFORM = (
    f"WITH {build_star_ctes('FROM silver_sellers')} SELECT * FROM dim_platform"
)

INCREMENTAL_STAR_REFRESH = f"""
    SELECT *, game_id NOT IN (SELECT game_id FROM ({FCT_SALES}))
        AND extracted_at = min(extracted_at) OVER (PARTITION BY game_id) AS new_game
    FROM ({build_facts_sql(build_silver_sql(INSERTED_ROWS, "extracted_at"), "extracted_at")})
"""

_LATER_BATCHES = "FROM extract_batches QUALIFY extracted_at > min(extracted_at) OVER ()"
_BRONZE_WITHOUT_OLDEST_BATCH = f"""
    SELECT * FROM bronze_sellers UNION ALL {_earliest_batch_per_key_sql(_new_rows_sql(_LATER_BATCHES), *LOAD_KEY)}
"""

WITHDRAW_LOAD = f"""
    SELECT sale_id, game_id, platform_id, {_FACT_COLUMNS},
        count(*) FILTER (is_before) AS rows_before, count(*) FILTER (NOT is_before) AS rows_after
    FROM (
        {build_facts_sql(build_silver_sql(BRONZE_LOAD), "true AS is_before")}
        UNION ALL {build_facts_sql(build_silver_sql(_BRONZE_WITHOUT_OLDEST_BATCH), "false")}
    )
    GROUP BY ALL HAVING rows_before != rows_after
"""

PUBLISH_VALID_FACTS = """
    SELECT * FROM mart_sales
    SEMI JOIN mart_games USING (game_id)
    SEMI JOIN mart_platforms USING (platform_id)
    WHERE sale_id IS NOT NULL AND snapshot_date IS NOT NULL AND global_sales IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sale_id
        ORDER BY source DESC NULLS LAST, ltd_global_sales DESC NULLS LAST, global_sales DESC,
            japan_sales DESC NULLS LAST, outside_japan_sales DESC NULLS LAST,
            fiscal_year DESC NULLS LAST, snapshot_date DESC, game_id DESC, platform_id DESC)
"""

SALES_WIDE_EXPORT = f"""
    SELECT mart_sales.*, title, platform_name, year(snapshot_date)::INT AS report_year
    FROM mart_sales
    LEFT JOIN ({TITLES}) USING (game_id)
    LEFT JOIN ({PLATFORM_NAMES}) USING (platform_id)
"""


def _platform_overview_sql(stage: str, bronze_sql: str) -> str:
    return f"""
        SELECT '{stage}' AS stage, platform_name, bronze_rows, count(*) AS silver_rows,
            count(*) AS fact_rows, count(DISTINCT game_title) AS titles,
            first(game_title ORDER BY ltd_global_sales DESC, game_title) AS top_title,
            max(ltd_global_sales) AS top_units
        FROM ({build_silver_sql(bronze_sql)})
        JOIN (SELECT platform AS platform_name, count(*) AS bronze_rows FROM ({bronze_sql}) GROUP BY 1)
        USING (platform_name)
        GROUP BY platform_name, bronze_rows
    """


WAREHOUSE_SQL_ACCESS = f"""
    {_platform_overview_sql("before", "FROM bronze_sellers")}
    UNION ALL {_platform_overview_sql("after", BRONZE_LOAD)}
"""


def _table_sizes_sql(run_no: int, bronze_sql: str) -> str:
    counts_sql = " UNION ALL ".join(f"""
        SELECT {run_no} AS run_no, '{table}' AS table_name, count(*) AS row_count,
            count(DISTINCT stored) AS distinct_rows
        FROM {table} AS stored
        """ for table in ("bronze", "silver", "dim_game", "dim_platform", "fct_sales"))
    return f"(WITH bronze AS MATERIALIZED ({bronze_sql}), {build_star_ctes(build_silver_sql('FROM bronze'))} {counts_sql})"


_EARLY_ROWS = _earliest_batch_per_key_sql(
    _new_rows_sql("FROM extract_batches WHERE extracted_at < '2026-08-01'"), *LOAD_KEY
)

# Covers only the ``warehouse_upkeep`` columns that are independent of the physical file layout.
TABLE_SIZES_AFTER_UPKEEP = f"""
    {_table_sizes_sql(1, f"SELECT * FROM bronze_sellers UNION ALL {_EARLY_ROWS}")}
    UNION ALL {_table_sizes_sql(2, BRONZE_LOAD)}
"""
