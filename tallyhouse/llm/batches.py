"""Helpers for running Python functions over Arrow batches in size-bounded chunks."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small enough for the arrays derived from a chunk to stay in the CPU cache.
_CHUNK_BYTES = 2**19


class WorkerSingleton:
    """An object built lazily from broadcast values and cached once per Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *values: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"values": values})

    def get(self) -> Any:
        # Workers reuse a broadcast value across tasks, so anything added to it is cached too.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["values"])
        return cache["built"]


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices, each with up to 512 KiB of text plus its last row."""
    return iter_slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy())


def iter_slices_by_size(
    sizes: np.ndarray, max_size: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices, each smaller than ``max_size`` excluding its last row."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_texts(
    func: Callable[..., pa.Array], result_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(texts, *extra_cols)`` to chunks of rows as an Arrow UDF.

    Each argument is a Python list. Texts are UTF-8 bytes, with nulls replaced by empty bytes.
    """

    def process_batch(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        inputs = (texts.fill_null(b""), *columns)
        return pa.concat_arrays(
            [
                func(*(column[chunk].to_pylist() for column in inputs))
                for chunk in iter_text_chunks(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    return udf(text.cast("binary"), *extra_cols)


def decoded(text: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes with U+FFFD because Spark does not validate them."""
    return text.decode(errors="replace")


def build_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
