"""Define column constraints, count their failures, and list their violations."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import QualityError
from tallyhouse.operators.joins import semi_join, missing_from, quoted
from tallyhouse.operators.partitioning import is_small_scan
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.storage.scratch import materialize

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


class ColumnRef(NamedTuple):
    """A column that a constraint reads: the checked column or the parent column it references."""

    table: str
    column: str
    is_parent: bool = False


@dataclass(frozen=True)
class Constraint(ABC):
    """A data quality rule on one column of a named table."""

    table: str
    column: str

    name: ClassVar[str]
    # SQL predicate that selects the column values to check.
    watches: ClassVar[str] = "IS NOT NULL"
    # SQL expression for one value's failure count, in terms of ``occurrences`` and ``has_parent``.
    failures: ClassVar[str]

    @property
    def check_id(self) -> int:
        """A stable ID for the rule, unaffected by adding or removing other rules."""
        return crc32(repr(self).encode())

    @property
    def probes(self) -> list[ColumnRef]:
        return [ColumnRef(self.table, self.column)]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows or values that violate the rule; empty if the check passes."""

    def _watched_rows(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(f"{quoted(self.column)} {self.watches}")


@dataclass(frozen=True)
class NotNull(Constraint):
    """Require non-null values. Each row with a null is one failure."""

    name = "not_null"
    watches = "IS NULL"
    failures = "occurrences"

    def violations(self, tables: Tables) -> DataFrame:
        return self._watched_rows(tables)


@dataclass(frozen=True)
class Unique(Constraint):
    """Require unique values. Each duplicated value is one failure; nulls are ignored."""

    name = "unique"
    failures = "if(occurrences > 1, 1, 0)"

    def violations(self, tables: Tables) -> DataFrame:
        counts_df = self._watched_rows(tables).groupBy(quoted(self.column)).count()
        return counts_df.toDF("repeated_value", "occurrences").filter("occurrences > 1")


@dataclass(frozen=True)
class Relationship(Constraint):
    """Require non-null foreign keys to exist in a parent table. Each orphan row is one failure."""

    parent_table: str
    parent_column: str

    name = "relationships"
    failures = "if(has_parent, 0, occurrences)"

    @property
    def probes(self) -> list[ColumnRef]:
        return [
            *super().probes,
            ColumnRef(self.parent_table, self.parent_column, is_parent=True),
        ]

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.parent_table]
            .select(quoted(self.parent_column))
            .toDF(self.column)
        )
        child_df = self._watched_rows(tables)
        join_keys = [self.column]
        if is_small_scan(child_df):
            return missing_from(child_df, parent_keys_df, join_keys)
        # Orphaned keys are usually few, so finding them first avoids shuffling the child table.
        orphan_keys_df = missing_from(
            child_df.select(quoted(self.column)).distinct(), parent_keys_df, join_keys
        )
        return semi_join(
            child_df, materialize(orphan_keys_df), join_keys, hot_in=child_df
        )


# The star schema's data contract: unique, non-null keys and referential integrity.
FACT_CONSTRAINTS = (
    Unique("fct_sales", "sale_id"),
    NotNull("fct_sales", "sale_id"),
    NotNull("fct_sales", "game_id"),
    Relationship("fct_sales", "game_id", "dim_game", "game_id"),
    NotNull("fct_sales", "platform_id"),
    Relationship("fct_sales", "platform_id", "dim_platform", "platform_id"),
    NotNull("fct_sales", "snapshot_date"),
    NotNull("fct_sales", "global_sales"),
)
STAR_CONSTRAINTS = (
    Unique("dim_game", "game_id"),
    NotNull("dim_game", "game_id"),
    Unique("dim_game", "title"),
    Unique("dim_platform", "platform_id"),
    NotNull("dim_platform", "platform_id"),
    Unique("dim_platform", "name"),
    *FACT_CONSTRAINTS,
)


@dataclass(frozen=True)
class CheckResult:
    """A report from :func:`build_check_report`, with a description of each failed check."""

    report: DataFrame
    failed: tuple[str, ...]

    @classmethod
    def of(cls, report: DataFrame) -> "CheckResult":
        failed = (
            f"{row.check_name} on {row.table_name}.{row.column_name} ({row.failures})"
            for row in report.filter("NOT passed").collect()
        )
        return cls(report, tuple(sorted(failed)))

    @property
    def passed(self) -> bool:
        return not self.failed

    def signal(self, raise_on_failure: bool = True) -> None:
        """Raise :class:`QualityError` for failed checks, or log them if not ``raise_on_failure``."""
        if self.passed:
            return
        message = f"{len(self.failed)} checks failed: {', '.join(self.failed)}"
        if raise_on_failure:
            raise QualityError(message)
        logger.error(message)


def build_check_report(
    tables: Tables, constraints: Sequence[Constraint] = STAR_CONSTRAINTS
) -> DataFrame:
    """Return one row per constraint with its ``failures`` and whether it ``passed``.

    Each table is scanned once and all constraints share one aggregation. No tables are joined,
    and values are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    return count_failures_by_check(tables, constraints).drop("check_id")


def count_failures_by_check(
    tables: Tables, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return the :func:`build_check_report` rows with the ``check_id`` of each constraint."""
    stats_df = union_all(
        collect_value_stats(name, tables[name], constraints)
        for name in get_referenced_tables(constraints)
    )
    return sum_failures(find_failing_values(stats_df, constraints), constraints)


def get_referenced_tables(constraints: Sequence[Constraint]) -> list[str]:
    """Return the sorted names of all tables that the constraints reference."""
    return sorted({ref.table for rule in constraints for ref in rule.probes})


def collect_value_stats(
    table_name: str, df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return ``(check_id, value, occurrences, has_parent)`` for each checked value in a table."""
    struct_exprs = [
        f"""
        if({quoted(ref.column)} {rule.watches}, struct(
            {rule.check_id}L AS check_id,
            CAST({quoted(ref.column)} AS STRING) AS value,
            {0 if ref.is_parent else 1}L AS occurrences,
            {ref.is_parent} AS has_parent
        ), NULL)
        """
        for rule in dict.fromkeys(constraints)
        for ref in rule.probes
        if ref.table == table_name
    ]
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").filter(
        "check_id IS NOT NULL"
    )


def aggregate_value_stats(stats_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`collect_value_stats` to one row per check and value."""
    return stats_df.groupBy("check_id", "value").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("any(has_parent) AS has_parent"),
    )


def find_failing_values(
    stats_df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return ``(check_id, value, failures)`` for each value that violates its constraint."""
    when_clauses = " ".join(
        f"WHEN {rule.check_id} THEN {rule.failures}" for rule in constraints
    )
    failures_expr = f"CAST(CASE check_id {when_clauses} END AS BIGINT) AS failures"
    return (
        aggregate_value_stats(stats_df)
        .selectExpr("check_id", "value", failures_expr)
        .filter("failures > 0")
    )


def sum_failures(failing_df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Sum the output of :func:`find_failing_values` per constraint, including passing ones."""
    checks_df = create_literal_df(
        failing_df.sparkSession,
        [
            {"check_id": rule.check_id, "name": rule.name, **vars(rule)}
            for rule in constraints
        ],
        "check_id BIGINT, `table` STRING, `column` STRING, name STRING",
    ).toDF("check_id", "table_name", "column_name", "check_name")
    totals_df = failing_df.groupBy("check_id").agg(F.expr("sum(failures) AS failures"))
    return checks_df.join(totals_df, "check_id", "left").selectExpr(
        *checks_df.columns,
        "coalesce(failures, 0) AS failures",
        "coalesce(failures, 0) = 0 AS passed",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
