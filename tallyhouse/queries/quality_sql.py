"""The results of :mod:`tallyhouse.queries.quality` in DuckDB's SQL, partly by brute force."""

from tallyhouse.queries.extraction_sql import RAW_COLUMNS, parse_report_date
from tallyhouse.queries.warehousing_sql import (
    FOREIGN_KEYS,
    INSERTED_ROWS,
    LOAD_KEY,
    REQUIRED_COLUMNS,
    SILVER_TRANSFORM,
    STAR_CHECKS,
    UNIQUE_COLUMNS,
    build_check_sql,
    clean_title_sql,
    build_facts_sql,
    parse_date_sql,
    parse_units_sql,
    null_safe_equals_sql,
    build_silver_sql,
    build_star_ctes,
)

_RAW_COLUMN_NAMES = RAW_COLUMNS.split(", ")
_MART_CTES = """
    WITH dim_game AS (SELECT *, game_id AS row_id, title AS detail FROM mart_games),
    dim_platform AS (SELECT *, platform_id AS row_id, name AS detail FROM mart_platforms),
    fct_sales AS (SELECT *, sale_id AS row_id, source AS detail FROM mart_sales)
"""

QUALITY_GATE = f"{_MART_CTES} {STAR_CHECKS}"

_DECLARED_CHECKS = (
    *(
        (*column, "unique")
        for column in (*UNIQUE_COLUMNS, ("title_reviews", "review_id"))
    ),
    *((*column, "not_null") for column in REQUIRED_COLUMNS),
    *(
        ("fct_sales", key, "relationships", f"{parent}.{key}")
        for parent, key in FOREIGN_KEYS
    ),
    ("bronze_sellers", "source", "not_null"),
    ("silver_sellers", "snapshot_date", "not_null"),
    ("dim_game", "game_id", "relationships", "fct_sales.game_id"),
    ("extract_batches", "source", "relationships", "bronze_sellers.source"),
    ("title_reviews", "title_a", "relationships", "silver_sellers.game_title"),
)


def _build_declared_check_sql(
    table: str, column: str, check_name: str, parent_column: str = ""
) -> str:
    return f"""
        SELECT table_name, column_name, check_name, nullif('{parent_column}', '') AS refers_to,
            (SELECT count(*) FROM {table}) AS checked_rows, failures, passed
        FROM ({build_check_sql(table, column, check_name, parent_column)})
    """


DECLARED_CHECKS_RUN = _MART_CTES + " UNION ALL ".join(
    _build_declared_check_sql(*check) for check in _DECLARED_CHECKS
)

REBUILD_FROM_BRONZE = f"WITH {build_star_ctes(SILVER_TRANSFORM)} {STAR_CHECKS}"

LAYER_RECONCILIATION = f"""
    SELECT source, count(*) AS bronze_rows, count(*) FILTER (is_built) AS silver_rows,
        silver_rows AS fact_rows, try_cast(sum(global_sales) AS BIGINT) AS bronze_units,
        try_cast(sum(if(is_built, global_sales, 0)) AS BIGINT) AS silver_units,
        silver_units AS fact_units, bool_and(is_built) AS is_balanced
    FROM (
        {build_silver_sql("FROM bronze_sellers", "true AS is_built")}
        UNION ALL {build_silver_sql(INSERTED_ROWS, "false")}
    )
    GROUP BY source
"""

CHECK_NOT_NULL = _MART_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, row_id, detail
    FROM {table} WHERE {column} IS NULL
    """ for table, column in REQUIRED_COLUMNS)

CHECK_UNIQUE = _MART_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS repeated_value,
        count(*) AS occurrences
    FROM {table} GROUP BY ALL HAVING count({column}) > 1
    """ for table, column in UNIQUE_COLUMNS)

CHECK_RELATIONSHIPS = _MART_CTES + " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, {key} AS missing_id, sale_id, snapshot_date, source
    FROM fct_sales ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL
    """ for parent, key in FOREIGN_KEYS)

SALE_KEY_COLLISIONS = f"""
    SELECT sale_id, count(*) AS row_count, count(DISTINCT [source]) AS sources,
        count(DISTINCT raw_title) AS raw_titles,
        count(DISTINCT [global_sales, japan_sales, outside_japan_sales, ltd_global_sales])
            AS figure_versions,
        CASE
            WHEN sources > 1 THEN 'several_reports'
            WHEN raw_titles > 1 THEN 'title_spelling'
            ELSE 'repeated_in_report'
        END AS cause
    FROM ({build_facts_sql(build_silver_sql("FROM bronze_sellers", "raw.game_title AS raw_title"), "raw_title")})
    GROUP BY sale_id HAVING count(sale_id) > 1
"""

BRONZE_PROFILE = " UNION ALL ".join(f"""(
    WITH top AS (
        SELECT {name} AS value, count(*) AS n FROM bronze_sellers WHERE {name} IS NOT NULL
        GROUP BY ALL ORDER BY n DESC, value LIMIT 1
    )
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name} = '') AS empty_count, count(*) FILTER ({name} = '-') AS dash_count,
        count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length,
        (SELECT value FROM top) AS top_value, (SELECT n FROM top) AS top_count
    FROM bronze_sellers
    )""" for name in _RAW_COLUMN_NAMES)

NORMALIZE_TITLES = f"""
    SELECT *, count(*) OVER (PARTITION BY clean_title) AS spellings
    FROM (
        SELECT game_title AS raw_title, {clean_title_sql("game_title")} AS clean_title,
            count(*) AS row_count
        FROM bronze_sellers WHERE game_title NOT IN ('', '-') GROUP BY game_title
    )
"""

PARSE_FIGURES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, raw_text, coalesce({parse_units_sql("raw_text")}, 0) AS units,
        {parse_units_sql("raw_text")} IS NOT NULL AS is_number, row_count
    FROM (SELECT {name} AS raw_text, count(*) AS row_count FROM bronze_sellers GROUP BY ALL)
    """ for name in _RAW_COLUMN_NAMES[1:5])

LATE_REPORT_LAG = f"""
    SELECT ingested_at, sum(n)::BIGINT AS row_count,
        sum(sum(n)) OVER (ORDER BY ingested_at)::BIGINT AS total_rows, count(*) AS reports,
        count(*) - count(days) AS undated_reports, count(*) FILTER (days > 30) AS late_reports,
        max(days)::INT AS max_lag_days
    FROM (
        SELECT ingested_at, ingested_at::DATE - {parse_date_sql("as_of")} AS days, count(*) AS n
        FROM bronze_sellers GROUP BY ingested_at, source, as_of
    )
    GROUP BY ingested_at
"""

SKIPPED_ROW_AUDIT = f"""
    SELECT a.*, if(EXISTS (FROM bronze_sellers AS b WHERE {null_safe_equals_sql(*LOAD_KEY, "platform")}),
        'changed', 'other_platform') AS verdict
    FROM extract_batches AS a
    WHERE EXISTS (FROM bronze_sellers AS b WHERE {null_safe_equals_sql(*LOAD_KEY)})
        AND NOT EXISTS (FROM bronze_sellers AS b WHERE {null_safe_equals_sql(*_RAW_COLUMN_NAMES)})
"""

FIGURE_CONSISTENCY_CHECK = """
    SELECT game_title, platform_name, snapshot_date, source,
        global_sales - japan_sales - outside_japan_sales AS regional_gap,
        abs(regional_gap) > 10000 AS regions_disagree,
        global_sales > ltd_global_sales AS exceeds_lifetime,
        least(global_sales, japan_sales, outside_japan_sales, ltd_global_sales) < 0 AS has_negative
    FROM silver_sellers WHERE regions_disagree OR exceeds_lifetime OR has_negative
"""

LTD_CONTINUITY_CHECK = """
    SELECT game_title, platform_name, snapshot_date, source, ltd_global_sales, previous_ltd,
        ltd_global_sales - previous_ltd - global_sales AS gap,
        if(ltd_global_sales < previous_ltd, 'decreased', 'mismatch') AS problem
    FROM (
        SELECT *, date_trunc('quarter', snapshot_date) - INTERVAL 3 MONTH AS q FROM silver_sellers
    )
    JOIN (
        SELECT game_title, platform_name, date_trunc('quarter', snapshot_date) AS q,
            max(ltd_global_sales) AS previous_ltd
        FROM silver_sellers GROUP BY ALL
    ) USING (game_title, platform_name, q)
    WHERE abs(gap) > 10000
"""

FISCAL_YEAR_CHECK = """
    SELECT source, snapshot_date, fiscal_year,
        strftime(snapshot_date + INTERVAL 6 MONTH, 'FY%y') AS expected_label,
        CASE
            WHEN fiscal_year IS NULL OR fiscal_year = '-' THEN 'missing'
            WHEN regexp_full_match(fiscal_year, 'FY[0-9]{2}') THEN 'wrong_year'
            ELSE 'malformed'
        END AS problem, count(*) AS row_count
    FROM silver_sellers
    WHERE snapshot_date IS NOT NULL AND fiscal_year IS DISTINCT FROM expected_label
    GROUP BY ALL
"""

COPIED_REPORTS = """
    SELECT source, min(source) OVER alike AS original_source, count(*) OVER alike AS group_size,
        len(content) AS distinct_rows
    FROM (
        SELECT source, list_sort(list((game_title, platform_name, fiscal_year, snapshot_date,
            global_sales, japan_sales, outside_japan_sales, ltd_global_sales))) AS content
        FROM (SELECT DISTINCT * FROM silver_sellers WHERE source IS NOT NULL) GROUP BY source
    )
    WINDOW alike AS (PARTITION BY content)
    QUALIFY group_size > 1
"""

FILL_UNKNOWN_PLATFORM = """
    SELECT a.game_title, a.snapshot_date, a.ltd_global_sales, a.source,
        b.platform_name AS proposed_platform,
        abs(a.snapshot_date - b.snapshot_date)::INT AS distance_days
    FROM (
        SELECT *, row_number() OVER () AS row_id
        FROM silver_sellers WHERE coalesce(platform_name, '-') = '-'
    ) AS a
    LEFT JOIN (
        FROM silver_sellers
        WHERE platform_name != '-' AND game_title != '' AND snapshot_date NOTNULL
    ) AS b ON a.game_title = b.game_title AND a.snapshot_date NOTNULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY row_id
        ORDER BY distance_days, abs(a.ltd_global_sales - b.ltd_global_sales), b.platform_name)
"""

# Linked titles are at edit distance 1: after their common prefix, they match once a character
# is dropped from the longer title (insertion or deletion) or from both (substitution).
_LINKED_TITLES_CTES = """
    titles AS (
        SELECT game_title AS title, count(*) AS n, length(game_title) AS size,
            regexp_replace(game_title, '[^0-9]', '', 'g') AS digits
        FROM silver_sellers GROUP BY game_title
    ),
    ends AS (
        SELECT *, unnest([title[:4] || '<', '>' || title[-4:]]) AS part FROM titles WHERE size >= 8
    ),
    links AS (
        SELECT title_a, title_b, rows_a, rows_b
        FROM (
            SELECT *, list_min(list_filter(generate_series(1, length(title_a) + 1),
                lambda i: title_a[i] != title_b[i])) AS k
            FROM (
                SELECT DISTINCT a.title AS title_a, b.title AS title_b, a.n AS rows_a, b.n AS rows_b
                FROM ends AS a JOIN ends AS b USING (digits, part)
                WHERE a.title < b.title AND abs(a.size - b.size) <= 1
            )
        )
        WHERE title_a[k + 1:] IN (title_b[k + 1:], title_b[k:]) OR title_a[k:] = title_b[k + 1:]
    )
"""

TITLE_VARIANT_PAIRS = f"WITH {_LINKED_TITLES_CTES} SELECT * FROM links"

TITLE_VARIANT_GROUPS = f"""
    WITH RECURSIVE {_LINKED_TITLES_CTES},
    steps AS MATERIALIZED (
        SELECT title_a AS title, title_b AS onward FROM links
        UNION SELECT title_b, title_a FROM links
    ),
    reached AS (
        SELECT title AS game_title, title FROM titles
        UNION
        SELECT game_title, onward FROM reached JOIN steps USING (title)
    )
    SELECT game_title, first(title ORDER BY n DESC, title) AS canonical_title,
        count(*) AS group_titles, sum(n)::BIGINT AS group_rows
    FROM reached JOIN titles USING (title) GROUP BY game_title
"""

_PUBLISHER_EXPR = (
    "nullif(regexp_extract(source, '[0-9]{6}_([^_.]+)', 1), '') AS publisher"
)

MISSING_REPORTS = f"""
    WITH loaded AS (
        SELECT {_PUBLISHER_EXPR}, date_trunc('quarter', {parse_report_date("source")}) AS q, min(source) AS source
        FROM bronze_sellers WHERE publisher NOTNULL AND q NOTNULL GROUP BY publisher, q
    ),
    due AS (
        SELECT publisher, unnest(generate_series(min(q), max(q), INTERVAL 3 MONTH)) AS due_in
        FROM loaded GROUP BY publisher
    )
    SELECT publisher, due_in::DATE AS quarter_start,
        arg_max(source, q) FILTER (q < due_in) AS previous_source,
        arg_min(source, q) FILTER (q > due_in) AS next_source
    FROM due JOIN loaded USING (publisher) GROUP BY ALL HAVING bool_and(q != due_in)
"""

# The row with the highest sales per title and platform in each deduplicated report version.
VERSIONED_ENTRIES = f"""
    WITH contents AS (
        SELECT source, {_PUBLISHER_EXPR}, {parse_report_date("source")} AS report_date,
            list_sort(list((game_title, platform_name, fiscal_year, snapshot_date, global_sales,
                japan_sales, outside_japan_sales, ltd_global_sales))) AS content
        FROM (SELECT DISTINCT * FROM silver_sellers) GROUP BY source
    ),
    originals AS (
        FROM contents WHERE publisher IS NOT NULL AND report_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY publisher, report_date, content ORDER BY length(source), source)
    ),
    issues AS (
        SELECT source, publisher, report_date, source = min(source) OVER report AS is_first,
            source = max(source) OVER report AS is_last
        FROM originals WINDOW report AS (PARTITION BY publisher, report_date)
    )
    FROM silver_sellers JOIN issues USING (source)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source, game_title, platform_name
        ORDER BY [global_sales, japan_sales, outside_japan_sales, ltd_global_sales] DESC)
"""

REPORT_REVISIONS = f"""
    WITH entries AS ({VERSIONED_ENTRIES}),
    figures AS (UNPIVOT entries ON COLUMNS('_sales$') INTO NAME measure VALUE units)
    SELECT a.publisher, a.report_date, a.game_title, a.platform_name, a.source AS original_source,
        b.source AS revised_source, a.measure, a.units AS original_units, b.units AS revised_units
    FROM figures AS a
    JOIN figures AS b
        ON {null_safe_equals_sql("publisher", "report_date", "game_title", "platform_name", "measure")}
    WHERE a.is_first AND b.is_last AND a.units != b.units
"""

NORMALIZE_FISCAL_YEAR = """
    SELECT fiscal_year AS raw_label, replace(fiscal_year, 'FY3/20', 'FY') AS clean_label,
        (clean_label GLOB 'FY[0-9][0-9]') IS TRUE AS is_regular, count(*) AS row_count
    FROM bronze_sellers GROUP BY ALL
"""

PARSE_SNAPSHOT_DATE = f"""
    SELECT as_of, {parse_date_sql("as_of")} AS snapshot_date, count(*) AS row_count
    FROM bronze_sellers GROUP BY as_of
"""
