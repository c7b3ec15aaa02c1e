"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.parquet import Written, write_folder

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It is removed when the application ends, or earlier by an enclosing :func:`scratch_scope`.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise TallyhouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return FileSystem(spark, root).make_temporary_folder(root, _current_scope.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. For long-running applications."""
    with ExitStack() as cleanup:
        cleanup.callback(_current_scope.reset, _current_scope.set(cleanup))
        yield


def write_scratch(df: DataFrame, *metrics: Column) -> Written:
    """Write a DataFrame to scratch space, collecting ``metrics`` in the same pass."""
    return write_folder(df, f"{create_scratch_folder(df.sparkSession)}/rows", *metrics)


def materialize(df: DataFrame) -> DataFrame:
    """Write and re-read a DataFrame to truncate lineage and give joins accurate size statistics."""
    return write_scratch(df).read()
