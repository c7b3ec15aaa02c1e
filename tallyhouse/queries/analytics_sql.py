"""The results of :mod:`tallyhouse.queries.analytics` in DuckDB's SQL."""

from tallyhouse.queries.extraction_sql import parse_report_date
from tallyhouse.queries.warehousing_sql import PLATFORM_NAMES, TITLES

SALES_CUBE = f"""
    SELECT ['both', 'platform', 'year', 'total'][grouping(platform_name, fiscal_year) + 1] AS grain,
        platform_name, fiscal_year, count(*) AS fact_rows, count(DISTINCT game_id) AS games,
        coalesce(sum(global_sales), 0)::BIGINT AS global_sales,
        coalesce(sum(japan_sales), 0)::BIGINT AS japan_sales,
        coalesce(sum(outside_japan_sales), 0)::BIGINT AS outside_japan_sales
    FROM mart_sales LEFT JOIN ({PLATFORM_NAMES}) USING (platform_id)
    GROUP BY CUBE (platform_name, fiscal_year)
"""

_LIFETIME_UNITS = """
    SELECT platform_id, game_id, max(ltd_global_sales) AS lifetime_units
    FROM mart_sales WHERE game_id NOTNULL AND platform_id NOTNULL AND ltd_global_sales NOTNULL
    GROUP BY ALL
"""

TOP_TITLES_PER_PLATFORM = f"""
    SELECT platform_id, game_id, platform_name, title, lifetime_units,
        rank() OVER (PARTITION BY platform_id ORDER BY lifetime_units DESC)::INT AS sales_rank
    FROM ({_LIFETIME_UNITS})
    LEFT JOIN ({TITLES}) USING (game_id)
    LEFT JOIN ({PLATFORM_NAMES}) USING (platform_id)
    QUALIFY sales_rank <= 10
"""

PLATFORM_MARKET_SHARE = f"""
    WITH shares AS (
        SELECT *, units / sum(units) OVER (PARTITION BY quarter_start) AS share
        FROM (
            SELECT platform_id, date_trunc('quarter', snapshot_date)::DATE AS quarter_start,
                sum(global_sales)::BIGINT AS units
            FROM mart_sales WHERE platform_id NOTNULL AND snapshot_date NOTNULL AND global_sales > 0
            GROUP BY ALL
        )
    )
    SELECT a.platform_id, a.quarter_start, platform_name, a.units, a.share,
        b.share AS previous_share,
        sum(a.units) OVER (PARTITION BY a.platform_id ORDER BY a.quarter_start)::BIGINT
            AS cumulative_units
    FROM shares AS a
    LEFT JOIN ({PLATFORM_NAMES}) USING (platform_id)
    LEFT JOIN shares AS b
        ON a.platform_id = b.platform_id AND a.quarter_start = b.quarter_start + INTERVAL 3 MONTH
"""

REGIONAL_SPLIT = f"""
    SELECT game_id, platform_id, title, japan_units, outside_units,
        japan_units / (japan_units + outside_units) AS japan_share,
        japan_share / nullif(
            sum(japan_units) OVER whole / sum(japan_units + outside_units) OVER whole, 0
        ) AS japan_index
    FROM (
        SELECT game_id, platform_id, sum(japan_sales)::BIGINT AS japan_units,
            sum(outside_japan_sales)::BIGINT AS outside_units
        FROM mart_sales
        WHERE game_id NOTNULL AND platform_id NOTNULL AND japan_sales >= 0
            AND outside_japan_sales >= 0 AND japan_sales + outside_japan_sales > 0
        GROUP BY ALL
    )
    LEFT JOIN ({TITLES}) USING (game_id)
    WINDOW whole AS (PARTITION BY platform_id)
"""

CROSS_PLATFORM_TITLES = """
    WITH debuts AS (
        SELECT game_id, platform_id, min(snapshot_date) AS debut,
            count(*) OVER (PARTITION BY platform_id) AS games
        FROM mart_sales WHERE game_id NOTNULL AND platform_id NOTNULL AND snapshot_date NOTNULL
        GROUP BY game_id, platform_id
    )
    SELECT a.platform_id AS platform_a, b.platform_id AS platform_b, count(*) AS shared_games,
        count(*) / (min(a.games + b.games) - count(*)) AS overlap,
        count(*) FILTER (a.debut < b.debut) AS a_first,
        count(*) FILTER (b.debut < a.debut) AS b_first,
        avg(abs(a.debut - b.debut)) AS mean_gap_days
    FROM debuts AS a JOIN debuts AS b ON a.game_id = b.game_id AND a.platform_id < b.platform_id
    GROUP BY ALL
"""

SALES_CONCENTRATION = f"""
    SELECT platform_id, count(*) AS games, total::BIGINT AS total_units,
        sum(units) FILTER (place <= 10) / total AS top_ten_share,
        min(place) FILTER (5 * so_far >= 4 * total) AS games_for_80_percent,
        sum((units / total) ** 2) AS herfindahl
    FROM (
        SELECT platform_id, lifetime_units AS units, row_number() OVER down AS place,
            sum(units) OVER down AS so_far, sum(units) OVER (PARTITION BY platform_id) AS total
        FROM ({_LIFETIME_UNITS}) WHERE lifetime_units > 0
        WINDOW down AS (PARTITION BY platform_id ORDER BY lifetime_units DESC, game_id)
    )
    GROUP BY platform_id, total
"""

_SERIES_CTES = """
    WITH dated AS (FROM silver_sellers WHERE platform_name NOTNULL AND snapshot_date NOTNULL),
    daily AS (
        SELECT game_title, platform_name, snapshot_date, max(ltd_global_sales) AS ltd
        FROM dated GROUP BY ALL
    ),
    quarterly AS (
        SELECT game_title, platform_name,
            date_trunc('quarter', snapshot_date)::DATE AS quarter_start,
            (year(snapshot_date) * 4 + quarter(snapshot_date) - 1)::INT AS q,
            max(global_sales) AS units, max(ltd_global_sales) AS ltd
        FROM dated GROUP BY ALL
    ),
    paired AS (
        SELECT a.*, b.q - a.q AS apart, b.units AS other_units, b.quarter_start AS other_start
        FROM quarterly AS a JOIN quarterly AS b USING (game_title, platform_name)
    )
"""

LATEST_SNAPSHOT = f"""
    {_SERIES_CTES}
    SELECT *, min(snapshot_date) OVER series AS first_date,
        count(DISTINCT snapshot_date) OVER series AS snapshots
    FROM dated
    WINDOW series AS (PARTITION BY game_title, platform_name)
    QUALIFY 1 = row_number() OVER (
        series ORDER BY snapshot_date DESC, source DESC NULLS LAST, ltd_global_sales DESC,
            global_sales DESC, japan_sales DESC, outside_japan_sales DESC,
            fiscal_year DESC NULLS LAST)
"""

LTD_HISTORY = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, snapshot_date AS valid_from,
        lead(snapshot_date) OVER series AS valid_to, row_number() OVER series::INT AS version_no,
        ltd AS ltd_global_sales
    FROM (
        FROM daily QUALIFY ltd IS DISTINCT FROM
            lag(ltd) OVER (PARTITION BY game_title, platform_name ORDER BY snapshot_date)
    )
    WINDOW series AS (PARTITION BY game_title, platform_name ORDER BY snapshot_date)
"""

LTD_AT_FISCAL_YEAR_END = f"""
    {_SERIES_CTES}
    SELECT platform_name, cutoff_date, count(*) AS titles, sum(ltd)::BIGINT AS ltd_units,
        count(*) FILTER (seen <= cutoff_date - INTERVAL 1 YEAR) AS stale_titles
    FROM (
        SELECT game_title, platform_name, cutoff_date, arg_max(ltd, snapshot_date) AS ltd,
            max(snapshot_date) AS seen
        FROM daily
        JOIN (SELECT DISTINCT make_date(year(snapshot_date), 3, 31) AS cutoff_date FROM dated)
            ON snapshot_date <= cutoff_date
        GROUP BY ALL
    )
    GROUP BY ALL
"""

FILL_MISSING_QUARTERS = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name,
        make_date(span.q // 4, span.q % 4 * 3 + 1, 1) AS quarter_start, a.q = b.q AS is_reported,
        a.ltd AS carried_ltd,
        a.ltd + (b.ltd - a.ltd) * (span.q - a.q) / greatest(b.q - a.q, 1) AS interpolated_ltd
    FROM (
        SELECT game_title, platform_name, unnest(generate_series(min(q), max(q))) AS q
        FROM quarterly GROUP BY game_title, platform_name
    ) AS span
    ASOF JOIN (SELECT game_title AS g, platform_name AS p, q, ltd FROM quarterly) AS a
        ON a.g = game_title AND a.p = platform_name AND span.q >= a.q
    ASOF JOIN (SELECT game_title AS g, platform_name AS p, q, ltd FROM quarterly) AS b
        ON b.g = game_title AND b.p = platform_name AND span.q <= b.q
"""

SALES_MILESTONES = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, milestone, min(snapshot_date) AS reached_on,
        arg_min(ltd, snapshot_date) AS ltd_then, min(snapshot_date - debut)::INT AS days_from_debut
    FROM (
        SELECT *, min(snapshot_date) OVER (PARTITION BY game_title, platform_name) AS debut
        FROM daily
    )
    JOIN (SELECT unnest([1, 5, 10, 20]) * 1000000::BIGINT AS milestone) ON ltd >= milestone
    GROUP BY ALL
"""

SALES_GROWTH = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, quarter_start, units,
        units / max(other_units) FILTER (apart = -1 AND other_units > 0) AS quarter_ratio,
        units / max(other_units) FILTER (apart = -4 AND other_units > 0) AS year_ratio,
        (sum(other_units) FILTER (apart BETWEEN -3 AND 0))::BIGINT AS trailing_units,
        (count(*) FILTER (apart BETWEEN -3 AND 0))::INT AS trailing_quarters
    FROM paired GROUP BY game_title, platform_name, quarter_start, units
"""

SALES_SPIKES = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, quarter_start, units, median(other_units) AS baseline,
        units / baseline AS spike_ratio
    FROM paired WHERE abs(apart) IN (1, 2) AND other_units > 0
    GROUP BY game_title, platform_name, quarter_start, units
    HAVING min(apart) < 0 AND max(apart) > 0 AND units > 4 * baseline
"""

SALES_DECAY_FIT = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, points, exp(y - slope * x) AS start_units,
        2 ** slope AS retention, start_units * (last_age + 1) ** slope AS next_units
    FROM (
        SELECT game_title, platform_name, count(*)::INT AS points, max(age) AS last_age,
            avg(ln(age)) AS x, avg(ln(units)) AS y,
            covar_pop(ln(age), ln(units)) / var_pop(ln(age)) AS slope
        FROM (
            SELECT *, q + 1 - min(q) OVER (PARTITION BY game_title, platform_name) AS age
            FROM quarterly WHERE units > 0
        )
        GROUP BY ALL HAVING points >= 4
    )
"""

LISTING_RUNS = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, min(quarter_start) AS first_quarter,
        max(quarter_start) AS last_quarter, count(*)::INT AS quarters,
        sum(units)::BIGINT AS run_units,
        min(q) - 1 - lag(max(q)) OVER (PARTITION BY game_title, platform_name ORDER BY run)
            AS pause_quarters
    FROM (
        SELECT *, q - rank() OVER (PARTITION BY game_title, platform_name ORDER BY q) AS run
        FROM quarterly
    )
    GROUP BY game_title, platform_name, run
"""

LIST_CHANGES = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, quarter_start,
        if(min(apart) = 0, 'entered', 'returned') AS movement,
        max(other_start) FILTER (apart < 0) AS last_listed
    FROM paired GROUP BY ALL HAVING NOT bool_or(apart = -1)
    UNION ALL
    SELECT game_title, platform_name, (quarter_start + INTERVAL 3 MONTH)::DATE, 'dropped',
        quarter_start
    FROM paired WHERE q < (SELECT max(q) FROM quarterly)
    GROUP BY game_title, platform_name, quarter_start HAVING NOT bool_or(apart = 1)
"""

QUARTERLY_RANK_MOVES = f"""
    {_SERIES_CTES}
    SELECT game_title, platform_name, quarter_start, units, chart_rank,
        if(lag(q) OVER series = q - 1, lag(chart_rank) OVER series, NULL) AS previous_rank,
        previous_rank - chart_rank AS places_gained, min(chart_rank) OVER series AS best_rank
    FROM (
        SELECT *, rank() OVER (PARTITION BY platform_name, q ORDER BY units DESC) AS chart_rank
        FROM quarterly
    )
    WINDOW series AS (PARTITION BY game_title, platform_name ORDER BY q)
"""

LAUNCH_COHORT_CURVES = f"""
    {_SERIES_CTES},
    debuts AS (
        SELECT *, count(*) OVER (PARTITION BY platform_name, cohort_year) AS cohort_size
        FROM (
            SELECT game_title, platform_name, min(q) AS debut,
                year(min(quarter_start))::INT AS cohort_year
            FROM quarterly GROUP BY ALL
        )
    )
    SELECT platform_name, cohort_year, q - debut AS age_quarters, count(*) AS titles,
        count(*) / min(cohort_size) AS listed_share, sum(units)::BIGINT AS total_units,
        median(units) AS median_units
    FROM quarterly JOIN debuts USING (game_title, platform_name) GROUP BY ALL
"""

_QUARTER_UNITS = ", ".join(
    f"sum(global_sales) FILTER (q = {n})::BIGINT AS q{n}_units" for n in (1, 2, 3, 4)
)

_FINAL_ENTRIES = f"""
    WITH entries AS (
        SELECT DISTINCT source, game_title, platform_name, global_sales, ltd_global_sales,
            [global_sales, japan_sales, outside_japan_sales, ltd_global_sales] AS figures
        FROM silver_sellers
    ),
    issues AS (
        SELECT source, regexp_extract(source, '^[0-9]{{6}}_([^_]+)_q', 1) AS publisher,
            date_trunc('quarter', {parse_report_date("source")}) AS report_date,
            list_sort(list((game_title, platform_name, figures))) AS content
        FROM entries GROUP BY source
    ),
    originals AS (
        FROM issues WHERE publisher != '' AND report_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY publisher, report_date, content ORDER BY length(source), source)
    )
    FROM entries
    JOIN (SELECT publisher, report_date, max(source) AS source FROM originals GROUP BY ALL)
    USING (source)
    QUALIFY figures = max(figures) OVER (PARTITION BY source, game_title, platform_name)
"""

ANNUAL_SALES_STATEMENT = f"""
    SELECT publisher, (year(report_date) + if(month(report_date) >= 7, 1, 0))::INT AS year_ending,
        game_title, platform_name,
        {_QUARTER_UNITS},
        sum(global_sales)::BIGINT AS year_units,
        first(ltd_global_sales ORDER BY q DESC) AS closing_ltd
    FROM (SELECT *, [3, 4, 1, 2][quarter(report_date)] AS q FROM ({_FINAL_ENTRIES}))
    GROUP BY ALL
"""

FRANCHISE_SALES = f"""
    WITH titles AS (
        SELECT publisher, game_title, sum(global_sales) AS units,
            count(DISTINCT report_date) > 1 AS is_stem
        FROM ({_FINAL_ENTRIES}) WHERE game_title != '' GROUP BY ALL
    ),
    members AS (
        SELECT a.publisher, a.game_title, a.units,
            coalesce(arg_min(b.game_title, length(b.game_title)), a.game_title) AS franchise
        FROM titles AS a LEFT JOIN titles AS b ON a.publisher = b.publisher AND b.is_stem
            AND (a.game_title ^@ (b.game_title || ' ') OR a.game_title ^@ (b.game_title || ':'))
        GROUP BY a.publisher, a.game_title, a.units
    )
    SELECT publisher, franchise, count(*) AS titles, sum(units)::BIGINT AS units,
        if(sum(sum(units)) OVER own > 0, sum(units) / sum(sum(units)) OVER own, NULL) AS share,
        first(game_title ORDER BY units DESC, game_title) AS top_title
    FROM members GROUP BY publisher, franchise WINDOW own AS (PARTITION BY publisher)
"""
