"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on local disk, HDFS or an object store. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the scheme, so that it resolves identically in any session."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def is_same(self, other: Location) -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        return self.absolute_path() == other.absolute_path()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_to_first(self, pattern: str) -> Iterator[Location]:
        """Lazily yield children matching a glob pattern in descending name order. Taking the first few is cheap."""
        for status in reversed(
            self._file_system.globStatus((self / pattern)._hadoop_path)
        ):
            yield self / status.getPath().getName()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def new_temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Like :meth:`new_temporary_child`, but delete the directory on block exit."""
        temp_dir = self.new_temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(temp_dir._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)
