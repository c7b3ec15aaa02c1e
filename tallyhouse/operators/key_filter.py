"""A table-backed Bloom filter that detects definitely new load keys without reading the raw layer.

The filter is split into blocks of eight 64-bit words, one block per row (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). A key sets one bit in each word
of one block. Building is a grouped ``bit_or`` and probing is an equi-join, so the filter does not
have to fit on one machine. At two bytes per key, the false positive rate is about 0.1%.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, quoted
from tallyhouse.storage.table import Table

_KEYS_PER_BLOCK = 32
# Six bits of the key's second hash select the bit to set in each word.
_BIT_MASK_EXPRS = {
    f"word_{i}": f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
    for i in range(8)
}


def build_key_filter(
    stored_df: DataFrame, keys: Sequence[str], key_filter: Table
) -> None:
    """Overwrite ``key_filter`` with a Bloom filter of the stored keys."""
    num_blocks = stored_df.count() // _KEYS_PER_BLOCK + 1
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASK_EXPRS.items()
    )
    filter_df = (
        _add_hash_columns(stored_df, keys, num_blocks)
        .groupBy("block_no")
        .agg(*word_aggs)
    )
    key_filter.replace(filter_df.selectExpr("*", f"{num_blocks}L AS blocks"))


def probe_key_filter(
    df: DataFrame, keys: Sequence[str], key_filter: Table
) -> DataFrame:
    """Add ``maybe_stored``, which is false only for keys absent when the filter was built."""
    filter_df = key_filter.read()
    first_row = filter_df.select("blocks").first()
    hashed_df = _add_hash_columns(df, keys, first_row.blocks if first_row else 1)
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
    )
    return lookup(hashed_df, filter_df, ["block_no"]).selectExpr(
        *map(quoted, df.columns), f"coalesce({all_bits_set}, false) AS maybe_stored"
    )


def _add_hash_columns(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    # xxhash64 skips nulls, so include a null indicator for each key column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, keys))
    return df.selectExpr("*", f"xxhash64({hash_args}) AS _hash").selectExpr(
        "*", f"pmod(_hash, {num_blocks}L) AS block_no", "xxhash64(_hash) AS _bits"
    )
