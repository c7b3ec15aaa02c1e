"""Load and run constraints declared in a YAML file, so that a new check needs no code::

    tables:
      fct_sales:
        sale_id: [unique, not_null]
        game_id:
          - relationships: {table: dim_game, column: game_id}

A ``.json`` file with the same structure is also accepted and does not require PyYAML.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

from pyspark.sql import functions as F

from tallyhouse.errors import CheckConfigError, TallyhouseError
from tallyhouse.quality.constraints import (
    CheckResult,
    Constraint,
    NotNull,
    Relationship,
    Tables,
    Unique,
    count_failures_by_check,
    union_all,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.storage.table import Table


@dataclass(frozen=True)
class _MappingPairs:
    """A mapping as key-value pairs, preserving the duplicate keys that a dict would overwrite."""

    pairs: list[tuple[Any, Any]]

    def __repr__(self) -> str:
        return "{" + ", ".join(f"{key}: {value!r}" for key, value in self.pairs) + "}"


def read_declarations(path: Path) -> list[Constraint]:
    """Parse the distinct constraints from a config file, rejecting anything unrecognized.

    If a table or column appears more than once, the checks from all its entries are merged.
    """
    sections = _require_type(_MappingPairs, _parse_file(path)).pairs
    if unknown_sections := [name for name, _ in sections if name != "tables"]:
        raise CheckConfigError(f"{path} has an unknown section: {unknown_sections[0]}")
    constraints = [
        _build_constraint(str(table), str(column), check)
        for _, tables in sections
        for table, columns in _require_type(_MappingPairs, tables).pairs
        for column, checks in _require_type(_MappingPairs, columns).pairs
        for check in _require_type(list, checks)
    ]
    if not constraints:
        raise CheckConfigError(f"{path} declares no check")
    return list(dict.fromkeys(constraints))


def run_declared_checks(
    tables: Tables, constraints: Sequence[Constraint], audit_table: Table
) -> CheckResult:
    """Validate the table and column references, run every constraint, and store the report.

    Each row includes the failure count, the parent column (``refers_to``) and ``checked_rows``.
    """
    for table, column, _ in (ref for rule in constraints for ref in rule.probes):
        if table not in tables:
            raise CheckConfigError(f"there is no table {table}")
        if column not in tables[table].columns:
            raise CheckConfigError(f"{table} has no column {column}")

    parent_refs = [
        {
            "check_id": rule.check_id,
            "refers_to": f"{rule.parent_table}.{rule.parent_column}",
        }
        for rule in constraints
        if isinstance(rule, Relationship)
    ]
    parent_refs_df = create_literal_df(
        audit_table.spark, parent_refs, "check_id BIGINT, refers_to STRING"
    )
    row_counts_df = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"), F.count("*").alias("checked_rows")
        )
        for name in sorted({rule.table for rule in constraints})
    )
    id_columns = ("table_name", "column_name", "check_name", "refers_to")
    audit_table.replace(
        count_failures_by_check(tables, constraints)
        .join(parent_refs_df, "check_id", "left")
        .join(row_counts_df, "table_name")
        .select(*id_columns, "checked_rows", "failures", "passed")
    )
    return CheckResult.of(audit_table.read())


def _build_constraint(table: str, column: str, check: Any) -> Constraint:
    match check:
        case NotNull.name:
            return NotNull(table, column)
        case Unique.name:
            return Unique(table, column)
        case _MappingPairs([(Relationship.name, _MappingPairs([_, _] as options))]):
            match {str(name): value for name, value in options}:
                case {"table": str(parent_table), "column": str(parent_column)}:
                    return Relationship(table, column, parent_table, parent_column)
    raise CheckConfigError(f"{table}.{column} has an unknown check: {check}")


def _parse_file(path: Path) -> Any:
    try:
        text = path.read_text(encoding="utf-8")
        if path.suffix == ".json":
            return json.loads(text, object_pairs_hook=_MappingPairs)
        return _parse_yaml(text)
    except (OSError, ValueError) as error:
        raise CheckConfigError(f"cannot read {path}: {error}") from error


def _parse_yaml(text: str) -> Any:
    if not find_spec("yaml"):
        raise TallyhouseError("reading YAML needs PyYAML: install tallyhouse[yaml]")
    yaml = import_module("yaml")

    class Loader(yaml.SafeLoader):
        def construct_entries(self, node: Any) -> _MappingPairs:
            self.flatten_mapping(node)
            return _MappingPairs(self.construct_pairs(node, deep=True))

    Loader.add_constructor(Loader.DEFAULT_MAPPING_TAG, Loader.construct_entries)
    try:
        return yaml.load(text, Loader)
    except yaml.YAMLError as error:
        raise ValueError(error) from error


def _require_type[T](expected_type: type[T], value: Any) -> T:
    if not isinstance(value, expected_type):
        raise CheckConfigError(
            f"expected a {'list' if expected_type is list else 'mapping'}, not {value!r}"
        )
    return value
