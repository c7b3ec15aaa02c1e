"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from collections.abc import Iterator
from contextlib import contextmanager
from importlib import import_module
from inspect import getmembers, isfunction
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.sources.tables import INPUT_SCHEMAS, table_path

_MODULES_WITH_SQL = ("extraction", "warehousing", "quality", "analytics", "streams")
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def queries_with_sql() -> dict[str, tuple]:
    """Return ``(query, sql)`` pairs, keyed by name, for every query that has reference SQL."""
    queries = {}
    for name in _MODULES_WITH_SQL:
        module = import_module(f"tallyhouse.queries.{name}")
        statements = vars(import_module(f"{module.__name__}_sql"))
        for query_name, query in getmembers(module, isfunction):
            if query.__module__ == module.__name__ and query_name.upper() in statements:
                queries[query_name] = query, statements[query_name.upper()]
    return queries


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the reference SQL's result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert result_df.dtypes == list(
        zip(expected.columns, map(_spark_type, map(str, expected.types)))
    )
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_agree, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(check=lambda plan: None) -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in this context and run ``check`` on it."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(plan := get_physical_plan(writer._df))
        check(plan)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def _spark_type(name: str) -> str:
    if name.endswith("[]"):
        return f"array<{_spark_type(name[:-2])}>"
    return _SPARK_TYPES.get(name, name.lower())


def _sort_key(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _agree(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
