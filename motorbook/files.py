"""List and move files, and read and write small text files, on any file system that Spark can access.

PySpark has no public API for this, so it uses the session's Hadoop FileSystem classes. This module
only handles paths and marker files; table data is always read and written by Spark.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """File operations by path or URI."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def _matches(self, folder: str, pattern: str):
        fs, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return fs.globStatus(hadoop_path) or []

    def count(self, folder: str, pattern: str = "*") -> int:
        """Count the folder's entries that match a glob. Return 0 if the folder doesn't exist."""
        return len(self._matches(folder, pattern))

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's entries that match a glob."""
        return sorted(
            entry.getPath().getName() for entry in self._matches(folder, pattern)
        )

    def sequence_length(self, path_for_index: Callable[[int], str]) -> int:
        """Count the paths numbered consecutively from 0, using exponential search to avoid a listing."""
        low, high = 0, 1
        while self.exists(path_for_index(high - 1)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.exists(path_for_index(mid - 1)) else (low, mid)
            )
        return low

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: str | bytes = "") -> bool:
        """Create a file atomically. Return False if the path already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        created = self.move(temp_path, path)
        if not created:
            fs.delete(hadoop_path, False)
        return created

    def move(self, source: str, target: str) -> bool:
        """Move a file or folder. If the target already exists, leave both unchanged and return False."""
        fs, source_path = self._locate(source)
        target_path = self._path(target)
        if fs.exists(target_path):
            return False
        fs.mkdirs(target_path.getParent())
        if fs.rename(source_path, target_path):
            return True
        if fs.exists(target_path):
            return False
        raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _temporary_folders.add(path)
        return path

    def remove_temporary(self, path: str) -> None:
        """Delete one of this application's temporary folders, or a path inside one, now. Reject any other path."""
        parts = path.split("/")
        if ".." in parts or _temporary_folders.isdisjoint(
            "/".join(parts[: end + 1]) for end in range(len(parts))
        ):
            raise ValueError(
                f"{path} is not in a temporary folder that this application made"
            )
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _temporary_folders.discard(path)
