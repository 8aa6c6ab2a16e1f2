"""File and directory operations on any file system that Spark can write to."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system; ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system().exists(self._hadoop_path())

    def create(self) -> None:
        """Create this directory and its parents if they don't exist."""
        self._system().mkdirs(self._hadoop_path())

    def uri(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        return self._system().makeQualified(self._hadoop_path()).toString()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path. Raises if it already exists."""
        stream = self._system().create(self._hadoop_path(), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a small JSON file at this path. Raises if it already exists."""
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> Any:
        """Read and parse the JSON file at this path."""
        stream = self._system().open(self._hadoop_path())
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system().getContentSummary(self._hadoop_path()).getLength()

    def move_to(self, target: "Folder") -> None:
        """Move this file or directory with a single rename; ``target`` must not exist."""
        fs = self._system()
        destination = target._hadoop_path()
        fs.mkdirs(destination.getParent())
        if target.exists() or not fs.rename(self._hadoop_path(), destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def matches(self) -> list["Folder"]:
        """Return the existing paths that match this path, which may be a glob pattern."""
        statuses = self._system().globStatus(self._hadoop_path()) or []
        return [Folder(self.spark, status.getPath().toString()) for status in statuses]

    def children(self, pattern: str = "*") -> list[str]:
        """Return sorted child names matching a glob, excluding those Spark treats as hidden."""
        names = (entry.name for entry in (self / pattern).matches())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def unique_child(self, prefix: str) -> "Folder":
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def child_until_exit(self, prefix: str) -> "Folder":
        """Create a unique subdirectory that is deleted when the application exits."""
        child = self.unique_child(prefix)
        child.create()
        self._system().deleteOnExit(child._hadoop_path())
        return child

    @contextmanager
    def temporary_child(
        self, prefix: str, keep_on_error: bool = False
    ) -> Iterator["Folder"]:
        """Yield a unique child path and delete it recursively when the context exits."""
        child = self.unique_child(prefix)
        skip_cleanup = keep_on_error
        try:
            yield child
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._system().delete(child._hadoop_path(), True)

    def publish(self, write_fn: Callable[[str], None]) -> bool:
        """Publish this directory atomically and return whether this call created it.

        ``write_fn`` writes to a hidden sibling staging directory, which is then renamed. Exactly
        one concurrent writer succeeds, and published data is never overwritten. Requires a file
        system with atomic directory renames, such as HDFS or a POSIX mount.
        """
        parent = Folder(self.spark, self._hadoop_path().getParent().toString() or ".")
        with parent.temporary_child("_draft") as staging:
            write_fn(staging.path)
            if self.exists():
                return False
            renamed = self._system().rename(staging._hadoop_path(), self._hadoop_path())
            if not self.exists():
                raise OSError(f"could not publish {self.path}")
            # If another writer published first, the rename moves the staging directory inside the
            # existing target, where it stays hidden.
            return renamed and not (self / staging.name).exists()

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
