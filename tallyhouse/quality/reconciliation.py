"""Reconcile each report's row counts and unit totals across warehouse layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import units
from tallyhouse.operators.silver import filter_titled_rows
from tallyhouse.quality.constraints import union_all
from tallyhouse.storage.warehouse import Warehouse

_LAYERS = ("bronze", "silver", "fact")


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Compare each report's titled rows and global units across bronze, silver and the fact table.

    ``is_balanced`` is false when a layer is stale or has missing or duplicate rows, which the
    star schema's own constraints cannot detect.
    """

    def tag_layer(layer: str, df: DataFrame, units_col: Column) -> DataFrame:
        # A misparsed figure can be near the 64-bit limit; use decimal so the sum cannot overflow.
        decimal_units = units_col.cast("decimal(28)")
        return df.select(
            "source", F.lit(layer).alias("layer"), decimal_units.alias("sold")
        )

    def all_equal(measure: str) -> str:
        return " AND ".join(
            f"{_LAYERS[0]}_{measure} = {layer}_{measure}" for layer in _LAYERS[1:]
        )

    combined_df = union_all(
        [
            tag_layer(
                "bronze",
                filter_titled_rows(warehouse.bronze.read()),
                units("global_text"),
            ),
            tag_layer("silver", warehouse.silver.read(), F.col("global_sales")),
            tag_layer("fact", warehouse.fct_sales.read(), F.col("global_sales")),
        ]
    )
    totals_df = combined_df.groupBy("source").agg(
        *(F.expr(f"count_if(layer = '{layer}') AS {layer}_rows") for layer in _LAYERS),
        *(
            F.expr(f"sum(if(layer = '{layer}', sold, 0)) AS {layer}_units")
            for layer in _LAYERS
        ),
    )
    return totals_df.selectExpr(
        "source",
        *(f"{layer}_rows" for layer in _LAYERS),
        *(f"try_cast({layer}_units AS BIGINT) AS {layer}_units" for layer in _LAYERS),
        f"{all_equal('rows')} AND {all_equal('units')} AS is_balanced",
    )
