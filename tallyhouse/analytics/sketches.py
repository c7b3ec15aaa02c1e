"""Single-pass approximate aggregations that shuffle only fixed-size, mergeable sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.literals import create_literal_df

PERCENTILES = (10, 25, 50, 75, 90, 99)


def estimate_distinct_titles(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct titles with HyperLogLog, rolled up by platform and fiscal year.

    The standard error is about ``2 ** (-precision / 2)``: 0.8% by default. Subtotals and the grand
    total merge the finest-grained sketches instead of rescanning the input.
    """
    group_cols = ["platform_name", "fiscal_year"]
    rollup_df = (
        silver.groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg(F.xxhash64("game_title"), precision).alias("sketch"),
        )
        .rollup(*group_cols)
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'both', 'platform', 'total') AS grain"
            ),
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_titles"),
        )
    )
    # Emit the grand total row even when the input is empty.
    total_placeholder = create_literal_df(
        silver.sparkSession, [{"grain": "total"}], "grain STRING"
    )
    return (
        rollup_df.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("grain", *group_cols)
        .agg(
            *(
                F.expr(f"coalesce(max({name}), 0) AS {name}")
                for name in ("row_count", "approx_titles")
            )
        )
    )


def estimate_unit_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quarterly unit percentiles per platform, within a relative ``rank_error``."""
    estimates = F.percentile_approx(
        "global_sales", [pct / 100 for pct in percentiles], ceil(1 / rank_error)
    )
    return (
        silver.groupBy("platform_name")
        .agg(F.expr("count(*) AS row_count"), estimates.alias("approx_units"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr(
            "platform_name", "row_count", "inline(arrays_zip(pct, approx_units))"
        )
        .select("platform_name", "pct", "row_count", "approx_units")
    )


def find_frequent_titles(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all titles with at least ``min_share`` of rows, and none below half that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the rows.
    It is sized to keep the error under ``min_share / 4``, with the cutoff midway between the bounds.
    """
    max_titles = ceil(2 / min_share)
    num_counters = ceil(16 / min_share)
    return (
        bronze.filter("game_title IS NOT NULL")
        .selectExpr(
            f"approx_top_k(game_title, {max_titles}, {num_counters}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (game_title, approx_rows)", "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * (0.75 * min_share))
    )
