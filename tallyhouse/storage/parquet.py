"""Write a DataFrame to Parquet and collect metrics in the same pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Written:
    """The result of a completed Parquet write, including the metrics observed during it."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: dict[str, Any]

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def write_folder(
    df: DataFrame, path: str, *metrics: Column, partition_by: Sequence[str] = ()
) -> Written:
    """Write ``df`` to a new Parquet folder. ``metrics`` are aliased aggregates to observe."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr("count(*) AS row_count"), *metrics)
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return Written(df.sparkSession, path, df.schema, observation.get)
