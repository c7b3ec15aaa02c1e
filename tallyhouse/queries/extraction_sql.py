"""The results of :mod:`tallyhouse.queries.extraction` in DuckDB's SQL.

These work on one row per line, with windows, and so share no logic with the array expressions
that they are compared with.
"""

WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_FIGURE_PATTERN = r"[\p{Nd},]+|-"
_FISCAL_YEAR_PATTERN = r"FY\p{Nd}+(/\p{Nd}+)?"
_PRINTED_COLUMNS = (
    "game_title, global_text, japan_text, outside_japan_text, ltd_global_text"
)
_CELL_EXPRS = ", ".join(
    f"cells[{i}] AS {name}" for i, name in enumerate(_PRINTED_COLUMNS.split(", "), 1)
)
RAW_COLUMNS = f"{_PRINTED_COLUMNS}, platform, fiscal_year, as_of, source"


def words(text: str) -> str:
    return f"list_filter(regexp_split_to_array({text}, '{WHITE_SPACE}+'), lambda w: w != '')"


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def _repair_glyphs(text: str) -> str:
    return rf"""
        list_reduce(
            list_prepend({text}, list_distinct(regexp_extract_all({text}, '[^\n]'))),
            lambda so_far, glyph: replace(so_far, repeat(glyph, 4), glyph))
    """


def _has_heading(text: str) -> str:
    headings = "first-party titles|house titles|titles of house products"
    return f"regexp_matches(lower({text}), 'million-seller ({headings})')"


def parse_report_date(file_name: str) -> str:
    date_expr = f"try_strptime({file_name}[:6], '%y%m%d')::DATE"
    return f"CASE WHEN regexp_matches({file_name}, '^[0-9]{{6}}') THEN {date_expr} END"


def _unnest_with_ordinality(array_expr: str, item_alias: str, index_alias: str) -> str:
    return f"unnest({array_expr}) AS {item_alias}, unnest(range(1, len({array_expr}) + 1))::INT AS {index_alias}"


def _parse_lines(pages_table: str, text: str) -> str:
    lines_expr = (
        rf"regexp_split_to_array({text}, '[\n-\r\x1c-\x1e\x85\p{{Zl}}\p{{Zp}}]')"
    )
    return f"""
        SELECT *, [array_to_string(tokens[:-5], ' ')] || tokens[-4:] AS cells,
            len(tokens) >= 5 AND len(list_filter(tokens[-4:],
                lambda t: regexp_full_match(t, '{_FIGURE_PATTERN}'))) = 4 AS is_data
        FROM (
            SELECT source, page_no, {_strip_whitespace("piece")} AS line, {words("piece")} AS tokens,
                row_number() OVER (PARTITION BY source, page_no ORDER BY piece_no)::INT AS line_no
            FROM (SELECT source, page_no, {_unnest_with_ordinality(lines_expr, "piece", "piece_no")} FROM {pages_table})
            WHERE line != ''
        )
    """


def _build_extraction_ctes(pages_query: str) -> str:
    """Build the CTEs for every extraction step, from ``pages_query`` to the ``extracted`` rows."""
    return f"""
    decoded AS ({pages_query}),
    repaired AS (
        SELECT *, {_repair_glyphs("coalesce(page_text, '')")} AS text, page_tables[1] AS grid,
            coalesce(len(page_tables), 0) > 0 AS has_table
        FROM decoded
    ),
    candidates AS (
        SELECT *, {parse_report_date("source")}::VARCHAR AS as_of,
            if(len(grid) > 0 AND coalesce(len(grid[1]), 0) < 5, 'text', 'table') AS layout
        FROM repaired WHERE has_table AND {_has_heading("text")}
    ),
    chosen AS (FROM candidates QUALIFY page_no = min(page_no) OVER (PARTITION BY source)),
    text_lines AS (
        SELECT *, CASE WHEN NOT is_data THEN
            nullif(regexp_extract(line, '^(Zyra 2|Zyra|Trivo|Orbo X|Duvo|Orbo)( |$)', 1), '')
        END AS header
        FROM ({_parse_lines("repaired", "text")})
    ),
    grid_rows AS (
        SELECT *, list_transform(packed, lambda c: string_split(coalesce(c, ''), chr(10))) AS pieces
        FROM (SELECT *, {_unnest_with_ordinality("page_tables[1]", "packed", "row_no")} FROM decoded)
    ),
    grid_lines AS (
        SELECT source, page_no, row_no, line_no,
            list_transform(pieces, lambda p: {_strip_whitespace("coalesce(p[line_no], '')")}) AS cells
        FROM (
            SELECT *, unnest(generate_series(
                1, list_max(list_transform(pieces, lambda p: len(p)))))::INT AS line_no
            FROM grid_rows
        )
        WHERE array_to_string(cells, '') != ''
    ),
    flagged AS (
        SELECT *, len(list_filter(cells, lambda c: c NOT IN ('', '-'))) AS filled,
            row_number() OVER (PARTITION BY source, page_no ORDER BY row_no, line_no) AS place
        FROM grid_lines
    ),
    grouped AS (
        SELECT *, count_if(place = 1 OR NOT if(cells[1] IN ('', '-'), filled <= 2, filled = 1))
            OVER (PARTITION BY source, page_no ORDER BY place)::INT AS merged_no
        FROM flagged
    ),
    merged_cells AS (
        SELECT source, page_no, merged_no, cell_no, arg_min(cell, place) AS opening,
            string_agg(cell, ' ' ORDER BY place)
                FILTER (place > first_place AND cell NOT IN ('', '-')) AS added
        FROM (
            SELECT *, {_unnest_with_ordinality("cells[:width]", "cell", "cell_no")}
            FROM (
                SELECT *, min(len(cells)) OVER one AS width, min(place) OVER one AS first_place
                FROM grouped WINDOW one AS (PARTITION BY source, page_no, merged_no)
            )
        )
        GROUP BY ALL
    ),
    merged AS (
        SELECT source, page_no, merged_no, list(CASE
            WHEN added IS NULL THEN if(opening = '', '-', opening)
            WHEN opening IN ('', '-') THEN opening || added
            ELSE opening || ' ' || added
        END ORDER BY cell_no) AS cells
        FROM merged_cells GROUP BY ALL
    ),
    sectioned AS (
        SELECT source, page_no, merged_no, cells,
            coalesce(
                last_value(if(is_named, cells[1], NULL) IGNORE NULLS) OVER above,
                if(bool_or(is_unnamed) OVER above, 'Zyra', '-')) AS platform,
            coalesce(last_value(if((is_named OR is_unnamed) AND cells[2] != '-',
                coalesce(nullif(regexp_extract(cells[2], '^{_FISCAL_YEAR_PATTERN}'), ''), cells[2]), NULL)
                IGNORE NULLS) OVER above, '-') AS fiscal_year
        FROM (
            SELECT *, cells[1] IN ('Zyra 2', 'Zyra') AS is_named,
                cells[1] = '-' AND starts_with(cells[2], 'FY') AS is_unnamed
            FROM merged
        )
        WINDOW above AS (PARTITION BY source, page_no ORDER BY merged_no)
    ),
    listed AS (
        SELECT source, as_of, layout, merged_no AS place, cells, platform, fiscal_year
        FROM sectioned JOIN chosen USING (source, page_no)
        WHERE layout = 'table' AND merged_no > 1 AND cells[1] NOT IN ('-', 'Zyra 2', 'Zyra')
        UNION ALL
        SELECT source, as_of, layout, line_no, cells,
            coalesce(last_value(header IGNORE NULLS)
                OVER (PARTITION BY source ORDER BY line_no), 'Zyra'),
            coalesce(nullif(regexp_extract(text, '{_FISCAL_YEAR_PATTERN}'), ''), '-')
        FROM text_lines JOIN chosen USING (source, page_no)
        WHERE layout = 'text'
        QUALIFY is_data
    ),
    extracted AS (
        SELECT {_CELL_EXPRS}, platform, fiscal_year, as_of, source,
            row_number() OVER (PARTITION BY source ORDER BY place)::INT AS row_no, layout
        FROM listed WHERE as_of IS NOT NULL
        QUALIFY bool_and(len(cells) = 5) OVER (PARTITION BY source)
    )
    """


_REPORTS = """
    SELECT path AS source, octet_length(content) AS size_bytes, modified_at, content
    FROM report_files WHERE path LIKE '%.pdf' AND path NOT LIKE '%/%'
"""

SCAN_REPORTS = f"""
    SELECT source, {parse_report_date("source")} AS report_date, size_bytes, modified_at FROM ({_REPORTS})
"""

NEWEST_REPORT = (
    f"SELECT * EXCLUDE (content) FROM ({_REPORTS}) ORDER BY source DESC LIMIT 1"
)


def _has_only_json_types(path: str, *types: str) -> str:
    return f"list_has_all({list(types)}, json_type(document, '$.pages[*]{path}'))"


_DOCUMENTS = f"""
    SELECT source,
        from_json(document -> 'pages', '[{{"text":"VARCHAR", "tables":"VARCHAR[][][]"}}]') AS pages
    FROM (
        SELECT source, if(json_valid(try(decode(content))), try(decode(content)), NULL) AS document
        FROM ({_REPORTS})
    )
    WHERE json_type(document, '$.pages') = 'ARRAY'
        AND {_has_only_json_types("", "OBJECT")}
        AND {_has_only_json_types(".text", "VARCHAR", "NULL")}
        AND {" AND ".join(_has_only_json_types(".tables" + "[*]" * depth, "ARRAY", "NULL") for depth in range(3))}
        AND {_has_only_json_types(".tables[*][*][*]", "VARCHAR", "NULL")}
"""

DECODE_PAGES = f"""
    SELECT source, page_no, coalesce(page.text, '') AS page_text,
        coalesce(page.tables, []) AS page_tables
    FROM (SELECT source, {_unnest_with_ordinality("pages", "page", "page_no")} FROM ({_DOCUMENTS}))
"""

_FOLDER_CTES = f"WITH {_build_extraction_ctes(DECODE_PAGES)}"
_ARCHIVE_CTES = f"WITH {_build_extraction_ctes('FROM report_pages')}"

EXTRACT_REPORTS = f"{_FOLDER_CTES} SELECT {RAW_COLUMNS} FROM extracted"

EXTRACTION_AUDIT = f"""
    {_FOLDER_CTES}
    SELECT source, coalesce(found, 0) AS row_count, if(found > 0, 'OK', '--') AS status,
        CASE
            WHEN report_date IS NULL THEN 'bad_name'
            WHEN source NOT IN (SELECT source FROM ({_DOCUMENTS})) THEN 'undecodable'
            WHEN page_no IS NULL THEN 'no_sales_page'
            WHEN source IN (SELECT source FROM listed WHERE len(cells) != 5) THEN 'bad_width'
            WHEN found IS NULL THEN 'no_rows'
        END AS reason, page_no, layout
    FROM ({SCAN_REPORTS})
    LEFT JOIN (FROM chosen WHERE as_of IS NOT NULL) USING (source)
    LEFT JOIN (SELECT source, count(*) AS found FROM extracted GROUP BY ALL) USING (source)
"""

REPAIR_REPEATED_GLYPHS = f"""
    {_ARCHIVE_CTES}
    SELECT source, page_no, text AS repaired_text,
        (length(coalesce(page_text, '')) - length(text))::INT AS removed_chars
    FROM repaired
"""

FILTER_REPORT_PAGES = f"{_ARCHIVE_CTES} SELECT source, page_no, layout FROM candidates"

SELECT_SALES_PAGES = f"{_ARCHIVE_CTES} SELECT source, page_no, layout FROM chosen"

EXPAND_MULTILINE_CELLS = f"{_ARCHIVE_CTES} SELECT * FROM grid_lines"

MERGE_CONTINUATION_ROWS = f"{_ARCHIVE_CTES} SELECT * FROM merged"

FILL_SECTION_CONTEXT = f"{_ARCHIVE_CTES} SELECT * FROM sectioned"

PARSE_TEXT_LINES = f"""
    {_ARCHIVE_CTES}
    SELECT source, page_no, line_no,
        CASE WHEN is_data THEN 'data' WHEN header IS NULL THEN 'other' ELSE 'platform' END AS kind,
        {_CELL_EXPRS}, header AS platform
    FROM (SELECT * REPLACE (if(is_data, cells, NULL) AS cells) FROM text_lines)
"""

EXTRACT_TABLE_LAYOUT = (
    f"{_ARCHIVE_CTES} SELECT * EXCLUDE (layout) FROM extracted WHERE layout = 'table'"
)

EXTRACT_TEXT_LAYOUT = (
    f"{_ARCHIVE_CTES} SELECT * EXCLUDE (layout) FROM extracted WHERE layout = 'text'"
)

EXTRACT_IN_REPORT_ORDER = f"""
    {_ARCHIVE_CTES} SELECT row_number() OVER (ORDER BY source, row_no) AS row_position, * FROM extracted
"""

MISSED_SALES_PAGES = f"""
    {_ARCHIVE_CTES}
    SELECT source, page_no, data_lines,
        CASE
            WHEN NOT {_has_heading("text")} THEN 'no_heading'
            WHEN NOT has_table THEN 'no_table'
            ELSE 'later_page'
        END AS reason, chosen_page_no
    FROM (SELECT source, page_no, count(*) AS data_lines FROM text_lines WHERE is_data GROUP BY ALL)
    JOIN repaired USING (source, page_no)
    LEFT JOIN (SELECT source, page_no AS chosen_page_no FROM chosen) USING (source)
    WHERE data_lines >= 3 AND page_no IS DISTINCT FROM chosen_page_no
"""

GLYPH_REPAIR_DAMAGE = f"""
    WITH sound AS (FROM report_pages WHERE {_has_heading("page_text")})
    SELECT source, page_no, line_no, line AS line_before, line_after,
        tokens[-4:] != {words("line_after")}[-4:] AS figures_changed
    FROM (SELECT *, {_repair_glyphs("line")} AS line_after FROM ({_parse_lines("sound", "page_text")}))
    WHERE is_data AND line_after != line
"""

LAYOUT_CROSSCHECK = f"""
    {_ARCHIVE_CTES},
    checked AS (SELECT source, page_no FROM chosen WHERE layout = 'table' AND as_of IS NOT NULL),
    in_table AS (
        SELECT * REPLACE (array_to_string({words("game_title")}, ' ') AS game_title)
        FROM (SELECT source, {_PRINTED_COLUMNS} FROM extracted)
    ),
    in_text AS (
        SELECT source, {_CELL_EXPRS} FROM text_lines JOIN checked USING (source, page_no) WHERE is_data
    ),
    in_both AS (FROM in_table INTERSECT ALL FROM in_text)
    SELECT *, table_rows = text_rows AND text_rows = matched_rows AS agrees
    FROM (
        SELECT source,
            (SELECT count(*) FROM in_table WHERE source = checked.source) AS table_rows,
            (SELECT count(*) FROM in_text WHERE source = checked.source) AS text_rows,
            (SELECT count(*) FROM in_both WHERE source = checked.source) AS matched_rows
        FROM checked
    )
"""
