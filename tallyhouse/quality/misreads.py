"""Repair titles and figures that were concatenated, truncated or shifted during extraction.

Repairs rely on two invariants. Within a row, Japan and the rest of the world sum to the global
figure. Across a publisher's reports, one quarter's closing life-to-date figure equals the next
quarter's opening figure, which links a game's rows even when its title is corrupted.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import UNITS_PER_FIGURE, publisher_of, units
from tallyhouse.functions.dates import quarter_number
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.silver import clean_rows
from tallyhouse.schemas import FIGURE_COLUMNS, MEASURE_COLUMNS, PLACEHOLDER
from tallyhouse.storage.scratch import materialize

_VALID_FIGURE_PATTERN = r"\A([0-9]{1,3}(,[0-9]{3})?|-)\z"
# A figure may include a stray dash from the cell above, brackets, a footnote or the next figure.
_NOISY_FIGURE_PATTERN = (
    r"\A[\s(+-]*([0-9]{1,3}(?:,[0-9]{3}){1,2}|[0-9]{1,9}|-)[)a-z*]?(?:\s.*)?\z"
)
_FULL_WIDTH_DIGITS = "".join(chr(0xFF10 + digit) for digit in range(10))
# Columns for the parsed figures, before scaling by UNITS_PER_FIGURE, in table column order.
_FIGURE_NAMES = ("total", "japan", "abroad", "closing")
_SERIES_KEY = ["publisher", "platform_name", "game_title"]
_POINT_KEY = [*_SERIES_KEY, "quarter"]
# A word counts as a typo only if the other spelling appears in at least this many times more titles.
_MIN_MAJORITY_RATIO = 4


def repair_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the repairable raw rows that standard cleaning gets wrong, with corrected values.

    ``title_fault`` is ``cut``, ``glued`` or ``misspelt``. ``figure_fault`` is ``shifted`` when a
    number from the title moved the figures one column to the right, and ``garbled`` otherwise.
    Each is null if that part of the row is valid. Unrecoverable figures are null.
    """
    repaired_units = [F.col(name) * UNITS_PER_FIGURE for name in _FIGURE_NAMES]
    is_garbled = reduce(
        or_,
        (
            value != units(raw_col)
            for value, raw_col in zip(repaired_units, FIGURE_COLUMNS)
        ),
    )
    figure_fault = F.when(F.col("is_shifted"), "shifted").when(is_garbled, "garbled")
    is_well_formed = " AND ".join(
        f"{raw_col} RLIKE r'{_VALID_FIGURE_PATTERN}'" for raw_col in FIGURE_COLUMNS
    )

    parsed_df = materialize(_repair_within_row(bronze_df))
    points_df = materialize(_build_series_points(parsed_df))
    suspect_df = (
        lookup(
            parsed_df,
            materialize(_find_title_repairs(points_df)),
            _POINT_KEY,
            hot_in=parsed_df,
        )
        .filter(
            f"title_fault IS NOT NULL OR is_shifted OR ({is_well_formed}) IS NOT TRUE"
        )
        .withColumn("game_title", F.coalesce("true_title", "game_title"))
    )
    return (
        _impute_figures(suspect_df, points_df)
        .select(
            "source",
            "snapshot_date",
            "platform_name",
            "raw_title",
            *FIGURE_COLUMNS,
            "game_title",
            *(
                value.alias(name)
                for value, name in zip(repaired_units, MEASURE_COLUMNS)
            ),
            "title_fault",
            figure_fault.alias("figure_fault"),
        )
        .filter("title_fault IS NOT NULL OR figure_fault IS NOT NULL")
    )


def _parse_noisy_figure(figure: Column) -> Column:
    normalized = F.translate(figure, _FULL_WIDTH_DIGITS, "0123456789")
    extracted = F.get(F.regexp_extract_all(normalized, F.lit(_NOISY_FIGURE_PATTERN)), 0)
    stripped = F.replace(
        F.when(figure.rlike(_VALID_FIGURE_PATTERN), figure).otherwise(extracted),
        F.lit(","),
    )
    return F.replace(stripped, F.lit(PLACEHOLDER), F.lit("0")).cast("bigint")


def _repair_within_row(bronze_df: DataFrame) -> DataFrame:
    """Clean each row and repair its figures using only values from the same row."""
    # Regional sales cannot exceed global sales, so the global figure must be in Japan's column.
    is_shifted = "(japan > total + 1 AND japan >= abroad) IS TRUE"
    return (
        clean_rows(bronze_df, F.expr("game_title AS raw_title"), *FIGURE_COLUMNS)
        .drop(*MEASURE_COLUMNS)
        .withColumns(
            {
                "publisher": publisher_of("source"),
                "quarter": quarter_number("snapshot_date"),
                **{
                    name: _parse_noisy_figure(F.col(raw_col))
                    for name, raw_col in zip(_FIGURE_NAMES, FIGURE_COLUMNS)
                },
            }
        )
        .withColumn("is_shifted", F.expr(is_shifted))
        .withColumns(
            {
                "total": F.expr(
                    "if(is_shifted, japan, coalesce(total, japan + abroad))"
                ),
                "japan": F.expr("if(is_shifted, NULL, japan)"),
            }
        )
    )


def _build_series_points(df: DataFrame) -> DataFrame:
    """Aggregate by publisher, platform, title and quarter; ``support`` counts a series' quarters."""
    series_window = f"PARTITION BY {', '.join(_SERIES_KEY)}"
    return (
        df.dropna(subset=_POINT_KEY)
        .groupBy(*_POINT_KEY)
        .agg(
            F.expr("max(closing - total) AS opening"), F.expr("max(closing) AS closing")
        )
        .selectExpr(
            "*",
            f"count(*) OVER ({series_window}) AS support",
            f"lag(quarter) OVER ({series_window} ORDER BY quarter) <=> quarter - 1 AS has_previous",
            f"lead(quarter) OVER ({series_window} ORDER BY quarter) <=> quarter + 1 AS has_next",
        )
    )


def _find_title_repairs(points_df: DataFrame) -> DataFrame:
    """Return ``true_title`` and ``title_fault`` for points that continue a more reliable series.

    If one series ends at the exact figure at which a similarly titled one starts, they are the
    same game. Each such boundary is reduced to the title with the highest support on each side. A
    truncated or concatenated title is replaced by the one with more quarters. Typos persist across
    reports, so they are resolved by word frequency across titles rather than by quarter count.
    """
    boundary_key = ["publisher", "platform_name", "next_quarter", "figure"]
    endpoints_df = points_df.selectExpr(
        "*",
        """
        stack(2,
            true, quarter, if(has_previous, NULL, opening),
            false, quarter + 1, if(has_next, NULL, closing)
        ) AS (is_start, next_quarter, figure)
        """,
    ).filter("figure > 0")
    boundaries_df = endpoints_df.groupBy(*boundary_key).agg(
        F.expr("max(if(is_start, struct(support, game_title), NULL)) AS starting"),
        F.expr("max(if(is_start, NULL, struct(support, game_title))) AS stopping"),
    )
    fault_expr = """
        CASE
            WHEN startswith(other.game_title, game_title || ' ') THEN 'cut'
            WHEN startswith(game_title, other.game_title || ' ') THEN 'glued'
            WHEN levenshtein(other.game_title, game_title, 2) > 0 THEN 'misspelt'
        END
    """
    candidates_df = materialize(
        lookup(endpoints_df, boundaries_df, boundary_key, hot_in=endpoints_df)
        .withColumn("other", F.expr("if(is_start, stopping, starting)"))
        .withColumns(
            {"fault": F.expr(fault_expr), "other_title": F.col("other.game_title")}
        )
        .filter("fault IS NOT NULL")
    )
    pair_key = ["game_title", "other_title"]
    typos_df = _flag_typos(
        candidates_df.filter("fault = 'misspelt'")[pair_key].distinct(),
        points_df[["game_title"]],
    )
    return (
        lookup(candidates_df, typos_df, pair_key, hot_in=candidates_df)
        .filter("if(fault = 'misspelt', is_typo, other.support > support)")
        .groupBy(*_POINT_KEY)
        .agg(
            F.expr("max(other).game_title AS true_title"),
            F.expr("max_by(fault, other) AS title_fault"),
        )
    )


def _flag_typos(title_pairs_df: DataFrame, titles_df: DataFrame) -> DataFrame:
    """Add ``is_typo`` to ``(game_title, other_title)``, true if the first has much rarer words."""
    word_counts_df = (
        titles_df.distinct()
        .selectExpr("explode(array_distinct(split(game_title, ' '))) AS word")
        .groupBy("word")
        .agg(F.expr("count(*) AS titles"))
    )
    title_words = "split(game_title, ' ')"
    other_words = "split(other_title, ' ')"
    word_diff_df = title_pairs_df.selectExpr(
        "*",
        f"stack(2, true, array_except({title_words}, {other_words}), false, array_except({other_words}, {title_words}))"
        " AS (is_own, words)",
    ).withColumn("word", F.explode("words"))
    min_frequency = "min(titles) FILTER (WHERE is_own = {})"
    is_typo = f"{min_frequency.format('false')} >= {_MIN_MAJORITY_RATIO} * {min_frequency.format('true')} AS is_typo"
    joined_df = lookup(word_diff_df, word_counts_df, ["word"], hot_in=word_diff_df)
    return joined_df.groupBy(*title_pairs_df.columns).agg(F.expr(is_typo))


def _impute_figures(df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Impute unparseable figures from the title's adjacent quarters, then from the row's total."""
    expected_df = (
        points_df.selectExpr(
            *_SERIES_KEY,
            """
            stack(2, quarter + 1, closing, NULL, quarter - 1, NULL, opening)
            AS (quarter, opened_at, closed_at)
            """,
        )
        .groupBy(*_POINT_KEY)
        .agg(
            F.expr("max(opened_at) AS opened_at"), F.expr("max(closed_at) AS closed_at")
        )
    )

    def subtract_or_null(total: str, part: str) -> str:
        return f"if({total} >= {part}, {total} - {part}, NULL)"

    return (
        lookup(df, expected_df, _POINT_KEY)
        .withColumn(
            "closing",
            F.expr("coalesce(closing, opened_at + total, nullif(closed_at, 0))"),
        )
        .withColumn(
            "total",
            F.expr(f"coalesce(total, {subtract_or_null('closing', 'opened_at')})"),
        )
        .withColumns(
            {
                "japan": F.expr(
                    f"coalesce(japan, {subtract_or_null('total', 'abroad')})"
                ),
                "abroad": F.expr(
                    f"coalesce(abroad, {subtract_or_null('total', 'japan')})"
                ),
            }
        )
    )
