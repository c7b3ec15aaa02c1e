"""Folder and small text file operations on any file system configured in the Spark session."""

from contextlib import ExitStack
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def count_files(self, folder: str, pattern: str) -> int:
        """Count the entries matching a glob such as ``*.json``, or 0 if the folder is missing."""
        if not self.exists(folder):
            return 0
        return len(self._hadoop.listStatus(self._path(folder), self._glob(pattern)))

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def for_tasks(self, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return a PyArrow file system and path for tasks (shared mounts, HDFS, S3, GCS, Azure)."""
        scheme, _, rest = self.qualified(path).partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), rest
        return pyarrow.fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{rest}"
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a folder. Raises ``OSError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a file atomically via a temp file and rename. Returns False if it exists."""
        if self.exists(path):
            return False
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._hadoop.rename(temp_path, self._path(path))

    def make_temporary_folder(
        self, parent: str, exit_stack: ExitStack | None = None
    ) -> str:
        """Create a unique folder, deleted when ``exit_stack`` closes or, without one, on exit."""
        folder = f"{parent.rstrip('/')}/tallyhouse-{uuid4().hex}"
        hadoop_path = self._path(folder)
        self._hadoop.mkdirs(hadoop_path)
        if exit_stack is None:
            self._hadoop.deleteOnExit(hadoop_path)
        else:
            exit_stack.callback(self._hadoop.delete, hadoop_path, True)
        return folder
