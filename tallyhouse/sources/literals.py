"""Small DataFrames built from literals. Unlike ``createDataFrame``, they need no Python worker."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from JSON-serializable rows and DDL like ``"name STRING, size INT"``."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false").toDF(*schema.names)
