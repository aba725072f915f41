"""File and directory utilities for any Hadoop-compatible file system. Handles metadata only, never table data."""

from __future__ import annotations

import copy
import uuid
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def staging(self) -> Folder:
        """Return a unique staging subdirectory path that Spark ignores when reading this directory."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._as_path(self.path))

    def create_if_absent(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._as_path(self.path))

    def create_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._as_path(self.path))
        self._fs.deleteOnExit(self._as_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._as_path(self.path))
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as a single string to avoid several Py4J round trips per entry.
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        entries = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        return self._fs.getFileStatus(self._entry(name)).getLen()

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if it already exists."""
        if not self._fs.createNewFile(self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        try:
            output_stream = self._fs.create(self._entry(name), False)
        except Py4JJavaError as error:
            if (self / name).exists():
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        with closing(output_stream) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._entry(name))) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, destination: Folder) -> None:
        """Move this directory or file to ``destination``. Fails if the destination already exists."""
        if destination.exists():
            raise FileExistsError(destination.path)
        target = self._as_path(destination.path)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._as_path(self.path), target):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def remove(self) -> None:
        """Delete this directory recursively. Callers must only delete uniquely named directories they created."""
        self._fs.delete(self._as_path(self.path), True)

    def set_modified(self, name: str, unix_ms: int) -> None:
        self._fs.setTimes(self._entry(name), unix_ms, -1)

    def _entry(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def _java_class(self, name: str):
        return getattr(self._jvm, name)
