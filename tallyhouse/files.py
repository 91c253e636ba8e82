"""Access to small control files on Spark-supported file systems (local, HDFS, object stores)."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's relative path, size in bytes and modification time (epoch milliseconds)."""

    path: str
    size: int
    modified: int


class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of entries in this directory that match a glob."""
        statuses = self._system.globStatus((self / pattern)._path)
        return [status.getPath().getName() for status in statuses or ()]

    def matches(self, pattern: str) -> list[str]:
        """List the full paths under this directory that match a glob."""
        statuses = self._system.globStatus((self / pattern)._path)
        return [status.getPath().toString() for status in statuses or ()]

    def files(
        self, predicate: Callable[[str, int], bool], prefix: str = ""
    ) -> Iterator[FileInfo]:
        """Recursively yield files whose relative path and size satisfy ``predicate``."""
        for status in self._system.listStatus((self / prefix)._path):
            path = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.files(predicate, f"{path}/")
            elif predicate(path, size := status.getLen()):
                yield FileInfo(path, size, status.getModificationTime())

    def absolute_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI that Spark resolves this path to."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def last_match(self, pattern: str) -> "Location | None":
        """Return the glob match in this directory that sorts last by name, if any."""
        statuses = self._system.globStatus((self / pattern)._path)
        return (
            self / statuses[len(statuses) - 1].getPath().getName() if statuses else None
        )

    def read_text(self) -> str:
        """Return the whole file as text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> bool:
        """Write atomically by renaming a temporary file. Return False if the target exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        return not self.exists() and self._system.rename(temp_file._path, self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create a directory that is deleted on application exit. It must not already exist.

        Returns:
            A cleanup function that deletes the directory early.
        """
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

        def cleanup() -> None:
            if self._system.delete(self._path, True):
                self._system.cancelDeleteOnExit(self._path)

        return cleanup
