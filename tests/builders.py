"""Builders for small test inputs. All titles, reports and sales figures are synthetic."""

import json
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import schemas

HEADING = "Million-Seller House Titles"
HEADER_ROW = ["Zyra", "FY24", None, None, "Life-to-date"]
NARROW_TABLE = [["FY24", "Life-to-date"]]


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as deterministically sorted tuples, optionally selecting ``columns``."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=repr)


def evaluate_column_function(
    spark: SparkSession, column_fn, values, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = make_df(spark, enumerate(values), f"position INT, value {data_type}")
    result: Column = column_fn(F.col("value"))
    return [row[1] for row in sorted(input_df.select("position", result).collect())]


def raw_row(title="Moss Kart", **changes) -> dict:
    return {
        "game_title": title,
        "global_text": "1,250",
        "japan_text": "500",
        "outside_japan_text": "750",
        "ltd_global_text": "5,000",
        "platform": "Zyra",
        "fiscal_year": "FY24",
        "as_of": "2024-03-31",
        "source": "240331_acme_q4.pdf",
    } | changes


def week_timestamp(week_index: int) -> datetime:
    return datetime(2026, 7, 7 * week_index + 1, 2)


def silver_row(title="Moss Kart", day=date(2024, 3, 31), **changes) -> dict:
    return {
        "game_title": title,
        "platform_name": "Zyra",
        "fiscal_year": "FY24",
        "snapshot_date": day,
        "global_sales": 30_000,
        "japan_sales": 10_000,
        "outside_japan_sales": 20_000,
        "ltd_global_sales": 1_000_000,
        "source": "240331_acme_q4.pdf",
    } | changes


def make_document(*pages: tuple) -> bytes:
    """Serialize ``(text, tables)`` pages as a JSON document."""
    page_records = [{"text": text, "tables": tables} for text, tables in pages]
    return json.dumps({"pages": page_records}).encode()


def make_report(*titles: str) -> bytes:
    """Build a report whose sales table lists the given titles."""
    sales_table = [HEADER_ROW, *([title, "30", "10", "20", "100"] for title in titles)]
    return make_document(("Cover", []), (HEADING, [sales_table]))


def make_file_rows(contents: dict[str, bytes]) -> list[tuple]:
    return [(path, datetime(2024, 5, 1), content) for path, content in contents.items()]


def landing(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    return make_df(spark, make_file_rows(contents), schemas.REPORT_FILES)
