"""Generalised suffix array and longest common prefixes (LCP), using only DataFrame operations.

To avoid skew, no step groups suffixes with a common prefix into one task: ranks come from
range-sorting the distinct keys, and every window is bounded by one sequence or one range of the
sorted array.
"""

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.staging import (
    broadcast_if_small,
    join_lookup,
    materialize_with_metrics,
    materialize,
)
from tallyhouse.storage.parquet import Written

# Ranking needs a shuffle but doubling does not, so only re-rank once a prefix holds eight ranks.
_DOUBLINGS_PER_SORT = 3
_RANKS_PER_PREFIX = 2**_DOUBLINGS_PER_SORT


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes of the sequences given as ``(sequence, offset, symbol)`` rows.

    Adds ``index``, the suffix's position in the array; ``lcp``, the length of its common prefix
    with the previous suffix; and ``block``, the id of its range partition. The input may include a
    few extra numeric columns, which are passed through.
    """
    symbols_table = materialize_with_metrics(symbols)
    ranked = _rank_by_doubling(
        symbols_table.read().select("sequence", "offset", "symbol")
    )
    return materialize(_with_lcp(_with_global_index(ranked), symbols_table))


def with_intervals(suffixes: DataFrame, is_start: Column) -> DataFrame:
    """Add ``interval``: the index of the last suffix, up to each row, where ``is_start`` is true."""
    start = F.when(is_start, F.col("index"))
    last_starts = dict(suffixes.groupBy("block").agg(F.max(start)).collect())
    blocks = range(max(last_starts, default=0))
    carried_starts = accumulate(
        (last_starts.get(block) or 0 for block in blocks), max, initial=0
    )
    start_in_block = F.max(start).over(Window.partitionBy("block").orderBy("index"))
    return suffixes.withColumn(
        "interval", F.coalesce(start_in_block, _lookup_by_block(list(carried_starts)))
    )


def _rank_by_doubling(symbols: DataFrame) -> DataFrame:
    """Return ``(sequence, offset, ranks)``, where ``ranks`` is the sort key of each suffix.

    Uses prefix doubling: each prefix is concatenated with the one that starts where it ends.
    ``ranks`` lists a suffix's first eight symbols, then the ranks of its first eight runs of 8
    symbols, then of 64, and so on. A sequence is finished once each of its suffixes is unique or
    fully covered.
    """
    sequence_window = Window.partitionBy("sequence")
    offset_window = sequence_window.orderBy("offset")
    ranked = symbols.selectExpr(
        "sequence", "offset", "symbol AS rank", "array() AS ranks", "true AS tied"
    ).withColumn("goes_on", F.lit(True))
    finished, width = [], 1
    while True:
        doubled = ranked.withColumn("prefix", F.array("rank"))
        for _ in range(_DOUBLINGS_PER_SORT):
            next_prefix = F.coalesce(
                F.lead("prefix", width).over(offset_window), F.array()
            )
            doubled = doubled.withColumn("prefix", F.concat("prefix", next_prefix))
            width *= 2
        checkpoint = materialize_with_metrics(
            doubled.withColumn(
                "ranks", F.expr("if(goes_on, concat(ranks, prefix), ranks)")
            )
            .withColumn(
                "goes_on", F.lead("offset", width).over(offset_window).isNotNull()
            )
            .withColumn("open", F.max(F.expr("tied AND goes_on")).over(sequence_window))
            .drop("rank", "tied"),
            F.count_if("open").alias("open"),
        )
        finished.append(
            checkpoint.read().filter("NOT open").select("sequence", "offset", "ranks")
        )
        if not checkpoint.metrics["open"]:
            return reduce(DataFrame.union, finished)

        pending = checkpoint.read().filter("open")
        prefix_ranks = materialize_with_metrics(
            pending.groupBy("prefix")
            .agg((F.count("*") > 1).alias("tied"))
            .orderBy("prefix")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        ranked = join_lookup(pending, prefix_ranks, ["prefix"], hot_in=pending)


def _with_global_index(ranked: DataFrame) -> DataFrame:
    """Add ``block`` and a consecutive ``index``, collecting only two numbers per block."""
    ordered = materialize(
        ranked.orderBy("ranks", "sequence", "offset").withColumns(
            {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    block_stats = sorted(
        ordered.groupBy("block").agg(F.min("serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in block_stats), initial=0)
    shifts = {
        block: start - min_serial
        for (block, min_serial, _), start in zip(block_stats, starts)
    }
    shift = _lookup_by_block(
        [shifts.get(block, 0) for block in range(max(shifts, default=0) + 1)]
    )
    return ordered.withColumn("index", F.col("serial") + shift).drop("serial")


def _with_lcp(suffixes: DataFrame, symbols_table: Written) -> DataFrame:
    """Add ``lcp`` by comparing each suffix with its predecessor, up to a bound from their ranks.

    Pairs that align the same two sequences at the same shift lie on one diagonal and share their
    comparisons, so the cost of a long repeat is linear in its length rather than quadratic.
    """
    predecessors = suffixes.selectExpr(
        "index + 1 AS index",
        "sequence AS other",
        "offset AS other_offset",
        "ranks AS other_ranks",
    )
    mismatch_flags = (
        "array_append(zip_with(ranks, other_ranks, (a, b) -> NOT a <=> b), true)"
    )
    n_common_ranks = f"coalesce(array_position({mismatch_flags}, true) - 1, 0)"
    level = f"int({n_common_ranks} DIV {_RANKS_PER_PREFIX})"
    n_runs = f"int({n_common_ranks} % {_RANKS_PER_PREFIX})"
    pairs = suffixes.join(predecessors.hint("merge"), "index", "left").selectExpr(
        "index",
        "block",
        "sequence",
        "other",
        "offset AS start",
        "other_offset - offset AS shift",
        f"offset + shiftleft({n_runs} + 1, {_DOUBLINGS_PER_SORT} * {level}) + 1 AS bound",
    )
    diagonal_window = Window.partitionBy("sequence", "other", "shift")
    compare_end = F.least(
        "bound", F.lead("start").over(diagonal_window.orderBy("start"))
    )
    positions = (
        pairs.withColumn("reach", compare_end)
        .withColumn("offset", F.explode(F.expr("sequence(start, reach - 1)")))
        .withColumn("other_offset", F.expr("offset + shift"))
    )
    join_keys = ["sequence", "offset"]
    other_symbols = (
        broadcast_if_small(symbols_table)
        .select(*join_keys, "symbol")
        .toDF("other", "other_offset", "facing")
    )
    aligned = positions.join(other_symbols, ["other", "other_offset"], "left")
    first_mismatch = F.min(F.expr("if(symbol = facing, NULL, offset)"))
    return (
        join_lookup(aligned, symbols_table, join_keys)
        .withColumn(
            "end", first_mismatch.over(diagonal_window.orderBy(F.desc("offset")))
        )
        .filter("offset = start")
        .selectExpr(*symbols_table.schema.names, "index", "block", "end - start AS lcp")
    )


def _lookup_by_block(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[block]")
