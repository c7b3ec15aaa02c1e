"""Find the rows and values that violate the star schema's constraints."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.silver import clean_rows
from tallyhouse.operators.star import fct_sales
from tallyhouse.quality.constraints import (
    STAR_CONSTRAINTS,
    Constraint,
    NotNull,
    Relationship,
    Tables,
    Unique,
    union_all,
)
from tallyhouse.schemas import MEASURE_COLUMNS
from tallyhouse.storage.scratch import materialize

# Each table's primary key, and a human-readable column that helps identify the row.
_ROW_LABEL_EXPRS = {
    "dim_game": ("game_id AS row_id", "title AS detail"),
    "dim_platform": ("platform_id AS row_id", "name AS detail"),
    "fct_sales": ("sale_id AS row_id", "source AS detail"),
}


def find_null_violations(tables: Tables) -> DataFrame:
    """Return one row per null value in a required column, scanning each table once."""

    def find_nulls(table: str) -> DataFrame:
        required = [
            rule.column
            for rule in _get_constraints_of_type(NotNull)
            if rule.table == table
        ]
        null_exprs = ", ".join(
            f"if({column} IS NULL, '{column}', NULL)" for column in required
        )
        return (
            tables[table]
            .filter(" OR ".join(f"{column} IS NULL" for column in required))
            .selectExpr(
                f"'{table}' AS table_name",
                f"explode(array_compact(array({null_exprs}))) AS column_name",
                *_ROW_LABEL_EXPRS[table],
            )
        )

    return union_all(map(find_nulls, _ROW_LABEL_EXPRS))


def find_duplicate_values(tables: Tables) -> DataFrame:
    """Return each value that violates a uniqueness constraint, with its row count."""
    return union_all(
        rule.violations(tables).selectExpr(
            f"'{rule.table}' AS table_name", f"'{rule.column}' AS column_name", "*"
        )
        for rule in _get_constraints_of_type(Unique)
    )


def find_orphan_facts(tables: Tables) -> DataFrame:
    """Return one row per fact and foreign key that has no match in its dimension table."""
    return union_all(
        rule.violations(tables).selectExpr(
            f"'{rule.column}' AS column_name",
            f"{rule.column} AS missing_id",
            "sale_id",
            "snapshot_date",
            "source",
        )
        for rule in _get_constraints_of_type(Relationship)
    )


def find_key_collisions(bronze_df: DataFrame) -> DataFrame:
    """Return each ``sale_id`` shared by multiple raw rows, and how those rows differ.

    Duplicate keys are rare, so a simple count finds them first and only their rows are analyzed.
    """
    facts_df = fct_sales(
        clean_rows(bronze_df, F.expr("game_title AS raw_title")), "raw_title"
    )
    valid_df = facts_df.filter("snapshot_date IS NOT NULL AND platform_id IS NOT NULL")
    duplicate_keys_df = materialize(
        valid_df.groupBy("sale_id").count().filter("count > 1")
    )
    return (
        semi_join(valid_df, duplicate_keys_df, ["sale_id"])
        .groupBy("sale_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT struct(source)) AS sources"),
            F.expr("count(DISTINCT raw_title) AS raw_titles"),
            F.count_distinct(*MEASURE_COLUMNS).alias("figure_versions"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "*",
            """
            CASE
                WHEN sources > 1 THEN 'several_reports'
                WHEN raw_titles > 1 THEN 'title_spelling'
                ELSE 'repeated_in_report'
            END AS cause
            """,
        )
    )


def _get_constraints_of_type(constraint_type: type[Constraint]) -> Iterator[Constraint]:
    return (rule for rule in STAR_CONSTRAINTS if isinstance(rule, constraint_type))
