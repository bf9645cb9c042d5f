"""Hadoop FileSystem wrappers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def largest_file(self) -> int:
        """Return the size in bytes of this file, or of the largest file directly in this folder."""
        return max(
            (status.getLen() for status in self._files.listStatus(self._path)),
            default=0,
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this folder's entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)``, if any, without fetching the other names."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def move_to(self, destination: Location) -> None:
        """Rename this file or folder within its file system. An existing destination is never overwritten."""
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"cannot move {self.uri} to {destination.uri}")

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on release or when the application exits."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.uri}/tallyloom-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def release(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
