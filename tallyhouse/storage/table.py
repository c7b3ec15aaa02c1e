"""A versioned Parquet table with atomic commits.

Spark's own append and overwrite modes expose partial writes. Here each write goes to a new
folder and becomes visible only once a small manifest references it::

    <table>/rows-<random>/part-*.parquet
    <table>/rows-<random>/table_partition=<label>/part-*.parquet
    <table>/_versions/0000000007.json

A failed job leaves at most an unreferenced folder. Data files are never modified or deleted, and
a table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentWriteError, MissingTableError
from tallyhouse.sources.literals import no_rows
from tallyhouse.storage.files import FileSystem
from tallyhouse.storage.parquet import Written, write_folder

# Metadata column holding the table version that added each row. Null for adopted (external) data.
LOAD_NO = "_load_no"
# Optional partition column, written as one folder per value. Values must be plain and non-null.
PARTITION = "table_partition"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version.

    Attributes:
        schema: The table schema as JSON, or ``None`` if the table does not exist.
        folders: Data folders, as table-relative paths or, for an adopted folder, a full URI.
        progress: The last committed position of each stream or upstream table.
        begun: The version at which the table was last overwritten or dropped.
    """

    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    begun: int = 0


class Table:
    """A snapshot of a table at open time, plus any commits made through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[["Table"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._on_commit = on_commit
        self._files = FileSystem(spark, path)
        self.version = self._files.count_files(f"{self.path}/_versions", "*.json")
        self._manifest = _Manifest()
        if self.version:
            self._manifest = _Manifest(
                **json.loads(self._files.read_text(self._at(self.version)))
            )

    @property
    def exists(self) -> bool:
        return self._manifest.schema is not None

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise MissingTableError(f"no table at {self.path}")
        return StructType.fromJson(self._manifest.schema)

    @property
    def progress(self) -> Mapping[str, int]:
        """Progress markers committed atomically with the data, so a restarted job can resume."""
        return self._manifest.progress

    @property
    def folders(self) -> Sequence[str]:
        return self._manifest.folders

    @property
    def adopted(self) -> str | None:
        """The external folder, if any, that the table reads but did not write."""
        return next((folder for folder in self.folders if ":/" in folder), None)

    def has_grown_from(self, version: int | None) -> bool:
        """Return whether the table has been neither overwritten nor dropped since ``version``."""
        return version is not None and self._manifest.begun <= version <= self.version

    def read(self) -> DataFrame:
        return self._read(self.folders, self.schema)

    def numbered(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the given folders (all by default), including the :data:`LOAD_NO` column."""
        selected_folders = self.folders if folders is None else folders
        return self._read(selected_folders, self.schema.add(LOAD_NO, "long"))

    def folder_of(self, file_path: Column | str) -> Column:
        """Map the path of a data file to its folder entry in the manifest."""
        relative_folder = F.regexp_extract(
            file_path, f"/(rows-[0-9a-f]{{32}}(/{PARTITION}=[^/]+)?)/[^/]+$", 1
        )
        external_folder = F.lit(self.adopted).cast("string")
        return F.when(
            external_folder.endswith(relative_folder), external_folder
        ).otherwise(relative_folder)

    def stage(self, df: DataFrame, *metrics: Column) -> Written:
        """Write rows without committing. :data:`LOAD_NO` defaults to the next table version."""
        schema = df.drop(LOAD_NO, PARTITION).schema
        if LOAD_NO not in df.columns:
            df = df.withColumn(LOAD_NO, F.expr(f"{self.version + 1}L"))
        partition_cols = [PARTITION] if PARTITION in df.columns else []
        partition_metrics = (F.collect_set(name).alias(name) for name in partition_cols)
        folder = f"{self.path}/rows-{uuid4().hex}"
        written = write_folder(
            df, folder, *metrics, *partition_metrics, partition_by=partition_cols
        )
        # Use the table's session: a micro-batch has its own, in which AQE may be disabled.
        return replace(written, spark=self.spark, schema=schema)

    def append(
        self,
        *parts: DataFrame | Written,
        progress: Mapping[str, int] | None = None,
        instead_of: Collection[str] = (),
    ) -> int:
        """Append rows, replacing any folders in ``instead_of``, and return the count written.

        The table is created if it does not exist.
        """
        schema = self.schema if self.exists else None
        staged = self._staged(parts, schema)
        new_folders = self._folders_of(staged)
        if new_folders or progress or instead_of or not self.exists:
            retained_folders = [
                folder for folder in self.folders if folder not in instead_of
            ]
            new_progress = {**self.progress, **(progress or {})}
            schema_json = (schema or staged[0].schema).jsonValue()
            self._commit(
                _Manifest(
                    schema_json,
                    retained_folders + new_folders,
                    new_progress,
                    self._manifest.begun,
                )
            )
        return sum(part.row_count for part in staged)

    def replace(
        self, *parts: DataFrame | Written, progress: Mapping[str, int] | None = None
    ) -> int:
        """Overwrite the table, using the first part's schema, and return the row count."""
        staged = self._staged(parts, None)
        schema_json = staged[0].schema.jsonValue()
        new_progress = dict(progress or {})
        self._commit(
            _Manifest(
                schema_json, self._folders_of(staged), new_progress, self.version + 1
            )
        )
        return sum(part.row_count for part in staged)

    def adopt(self, location: str, schema: StructType) -> None:
        """Initialize the table from external Parquet data, which is never copied or modified."""
        folder = FileSystem(self.spark, location).qualified(location)
        self._commit(_Manifest(schema.jsonValue(), [folder], begun=self.version + 1))

    def drop(self) -> None:
        """Mark the table as dropped, leaving its data files in place."""
        if self.exists:
            self._commit(_Manifest(begun=self.version + 1))

    def _read(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [name if ":/" in name else f"{self.path}/{name}" for name in folders]
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _staged(
        self, parts: Sequence[DataFrame | Written], schema: StructType | None
    ) -> list[Written]:
        for part in parts:
            if unexpected_columns := _get_column_types(part.schema) - _get_column_types(
                schema or parts[0].schema
            ):
                raise ValueError(
                    f"{self.path} has no columns {sorted(unexpected_columns)}"
                )
        return [
            part if isinstance(part, Written) else self.stage(part) for part in parts
        ]

    def _folders_of(self, staged: Iterable[Written]) -> list[str]:
        folders = []
        for part in staged:
            parent, _, name = part.path.rpartition("/")
            if parent != self.path:
                raise ValueError(f"{part.path} was not staged for {self.path}")
            if PARTITION in part.metrics:
                folders += (
                    f"{name}/{PARTITION}={value}" for value in part.metrics[PARTITION]
                )
            elif part.row_count:
                folders.append(name)
        return folders

    def _at(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _commit(self, manifest: _Manifest) -> None:
        if not self._files.publish_text(
            self._at(self.version + 1), json.dumps(asdict(manifest))
        ):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {self.version}"
            )
        self.version += 1
        self._manifest = manifest
        if self._on_commit:
            self._on_commit(self)


def _get_column_types(schema: StructType) -> set[str]:
    return {
        column.simpleString()
        for column in schema
        if column.name not in (LOAD_NO, PARTITION)
    }
