"""Exact comparison of bucket members in bounded-size blocks, without materializing pairs.

Near-duplicates collide in many buckets. To avoid comparing them repeatedly, each member is assigned
one *home*, the minimum leader of its buckets, and large homes are split into *cells* of bounded
size. Two cells whose homes share a bucket form a *tile*. Every candidate pair belongs to exactly
one tile, where a matrix product computes exact intersection sizes. A tile outputs only each
member's link count and a spanning forest of the links.

Member columns:

* ``id``, and ``copies``, the number of exact duplicates that it represents;
* ``size``, its distinct shingle count, and ``shingles``, the shingles that may match;
* ``settled``, a count of trailing shingles. Links due to those alone are counted elsewhere;
* ``buckets``, an array of ``(leader, bucket)`` structs;
* ``core``, nullable. Members of the same core are known to be linked and are not compared.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby, pairwise, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.staging import (
    broadcast_if_small,
    join_lookup,
    materialize_with_metrics,
    materialize,
)

# Cells start small for parallelism, and grow once a home has many, to limit text replication.
_SMALL_CELL_TEXTS = 128
_MAX_SMALL_CELLS = 32
_LARGE_CELL_TEXTS = 1024
_CELL_SHINGLES = 2**18
_MATRIX_COLUMNS = 8192
_MAX_OUTPUT_BATCH_ROWS = 10_000


class _Tile(NamedTuple):
    """The members of one or two cells. ``sides`` is -1 or 1 with two cells, and 0 with one."""

    sides: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    settled: np.ndarray
    shingles: Sequence[np.ndarray]


def find_verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id, links, root)`` for each materialized member and tile in which it has a link.

    ``links`` includes exact duplicates of the linked members, and ``root`` is the minimum id in
    the member's connected component within the tile.
    """
    assignments = _join_shingles(_build_tile_assignments(members), members)
    return _apply_per_tile(
        _tiles(assignments), partial(_compute_tile_links, threshold), "links", "root"
    )


def find_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(id, core)`` for members close enough to a consensus set to be pairwise linked.

    A core needs no internal comparisons, so a dense cluster of any size takes linear work.
    """
    cells = _assign_cells(members).selectExpr(
        "id", "array(home, cell) AS tile", "0 AS side"
    )
    return _apply_per_tile(
        _join_shingles(cells, members), partial(_compute_cell_core, threshold), "core"
    )


def _join_shingles(seats: DataFrame, members: DataFrame) -> DataFrame:
    shingle_sets = members.select("id", "copies", "size", "settled", "shingles")
    return shingle_sets.join(broadcast_if_small(materialize_with_metrics(seats)), "id")


def _assign_cells(members: DataFrame) -> DataFrame:
    """Add ``home``, ``cell`` and the home's cell count, ``cells``, to each member with a bucket."""
    with_home = members.filter("size(buckets) > 0").selectExpr(
        "id",
        "size",
        "buckets",
        "core",
        "coalesce(core, array_min(buckets.leader)) AS home",
    )
    member_count = F.count("*")
    num_cells = F.greatest(
        F.least(member_count / _SMALL_CELL_TEXTS, F.lit(_MAX_SMALL_CELLS)),
        member_count / _LARGE_CELL_TEXTS,
        F.sum("size") / _CELL_SHINGLES,
    )
    cell_counts = materialize_with_metrics(
        with_home.groupBy("home").agg(F.ceil(num_cells).alias("cells"))
    )
    cell = F.pmod(F.xxhash64("id"), "cells")
    return join_lookup(with_home, cell_counts, ["home"], hot_in=with_home).withColumn(
        "cell", cell
    )


def _build_tile_assignments(members: DataFrame) -> DataFrame:
    """Pair each member with every ``partner`` home sharing a bucket, and that home's ``cells``."""
    entries = materialize(
        _assign_cells(members)
        .withColumn("bucket", F.explode("buckets.bucket"))
        .drop("buckets")
    )
    partners = F.collect_set(F.struct(F.col("home").alias("partner"), "cells")).alias(
        "present"
    )
    bucket_homes = materialize_with_metrics(
        entries.groupBy("bucket").agg(partners), F.sum(F.size("present")).alias("items")
    )
    return (
        join_lookup(entries, bucket_homes, ["bucket"], hot_in=entries)
        .select("id", "home", "cell", "core", F.inline("present"))
        .filter("partner IS DISTINCT FROM core")
        .distinct()
    )


def _tiles(seats: DataFrame) -> DataFrame:
    """Explode each assignment into one row per partner cell, adding ``tile`` and ``side``."""
    own_key = F.array("home", "cell")
    partner_key = F.array("partner", "other_cell")
    return seats.withColumn(
        "other_cell", F.explode(F.expr("sequence(0L, cells - 1)"))
    ).withColumns(
        {
            "tile": F.concat(
                F.least(own_key, partner_key), F.greatest(own_key, partner_key)
            ),
            "side": F.when(own_key < partner_key, -1)
            .when(own_key > partner_key, 1)
            .otherwise(0),
        }
    )


def _apply_per_tile(
    seats: DataFrame, func: Callable[[_Tile], Iterable], *result_columns: str
) -> DataFrame:
    """Apply ``func`` to each tile and return its output as ``(id, *result_columns)`` rows."""
    output_columns = ["id", *result_columns]

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        *other_columns, shingle_lists = batch.columns
        values = shingle_lists.values.to_numpy()
        shingles = (
            values[start:end]
            for start, end in pairwise(shingle_lists.offsets.to_pylist())
        )
        return zip(*(column.to_pylist() for column in other_columns), shingles)

    def process_tile(rows: Iterator[tuple]) -> Iterable[tuple]:
        _, *numeric_columns, shingles = zip(*rows)
        return func(_Tile(*map(np.array, numeric_columns), shingles))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(iter_rows, batches))
        results = chain.from_iterable(
            process_tile(tile) for _, tile in groupby(rows, itemgetter(0))
        )
        for chunk in batched(results, _MAX_OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), output_columns)

    return (
        seats.select("tile", "side", "id", "copies", "size", "settled", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            process_partition, ", ".join(f"{name} BIGINT" for name in output_columns)
        )
    )


def _compute_tile_links(threshold: float, tile: _Tile) -> Iterable[tuple]:
    """Return ``(id, links, root)`` for each member that has a link within the tile."""

    def meets_threshold(shingles: Sequence[np.ndarray]) -> np.ndarray:
        intersections = _count_intersections(shingles)
        return (
            intersections / (tile.sizes[:, None] + tile.sizes - intersections)
            >= threshold
        )

    is_similar = meets_threshold(tile.shingles)
    np.fill_diagonal(is_similar, True)
    # Pairs within a cell are counted in that cell's own tile, where both members have side 0.
    link_mask = is_similar & (tile.sides[:, None] == -tile.sides)
    np.fill_diagonal(link_mask, False)
    if not link_mask.any():
        return ()
    if tile.settled.any():
        suffixes = [
            shingles[len(shingles) - length :]
            for shingles, length in zip(tile.shingles, tile.settled)
        ]
        link_mask &= ~meets_threshold(suffixes)
    link_counts = link_mask @ tile.copies

    roots = tile.ids
    while (
        (new_roots := np.where(is_similar, roots, roots.max()).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return zip(*(column[link_counts > 0] for column in (tile.ids, link_counts, roots)))


def _compute_cell_core(threshold: float, cell: _Tile) -> Iterable[tuple]:
    """Return ``(id, core)`` for members close to the cell's consensus (its majority shingles).

    Two members are least similar when their missing and extra shingles are disjoint. Members that
    meet the threshold against an equally distant member in that worst case are therefore all
    pairwise linked. ``core`` is a hash of the consensus, so the cells of a dense cluster compute
    the same value.
    """
    member_indexes, shingles = _flatten_sets(cell.shingles)
    values, counts = np.unique(shingles, return_counts=True)
    consensus = values[2 * counts > len(cell.ids)]
    overlap = np.bincount(member_indexes, np.isin(shingles, consensus))
    missing = len(consensus) - overlap
    extra = cell.sizes - overlap
    is_close = (len(consensus) - 2 * missing) / (
        len(consensus) + 2 * extra
    ) >= threshold
    return zip(cell.ids[is_close], repeat(xxh3_64_intdigest(consensus.tobytes()) >> 1))


def _flatten_sets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets)


def _count_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    set_indexes, values = _flatten_sets(sets)
    order = np.argsort(values)
    set_indexes = set_indexes[order]
    values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    is_run_start = is_boundary[:-1]
    is_shared = ~(is_run_start & is_boundary[1:])
    rows = set_indexes[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    num_columns = np.count_nonzero(is_run_start[is_shared])
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, (start, start + _MATRIX_COLUMNS)))
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
