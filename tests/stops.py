"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.warehouse import BRONZE, LAYER_TABLES, Warehouse
from tests.builders import tuples


@contextmanager
def stopped_at_commit(table: str, *, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a commit to `table` and assert that the job raises."""
    original_publish_text = FileSystem.publish_text

    def failing_publish_text(fs: FileSystem, path: str, text: str) -> bool:
        if f"/{table}/" not in path:
            return original_publish_text(fs, path, text)
        if after:
            original_publish_text(fs, path, text)
        raise RuntimeError("stopped on purpose")

    with patch.object(FileSystem, "publish_text", failing_publish_text):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def collect_derived_layers(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the rows of the silver and star schema tables, keyed by table name."""
    return {
        name: tuples(warehouse.table(name).read())
        for name in LAYER_TABLES
        if name != BRONZE
    }
