"""Folder operations that the DataFrame API lacks, using the Hadoop file system configured for Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed with Spark's Hadoop configuration and credentials. It need not exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, excluding those that start with a dot."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since one Py4J call per name would take seconds for thousands of names.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(name for name in names if name and not name.startswith("."))

    def count(self) -> int:
        """Return the number of entries listed by `names`."""
        return len(self.names())

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. `name` must not already exist."""
        temp_path = self._path.suffix(f"/.{uuid.uuid4().hex}.partial")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._path.suffix(f"/{name}")):
            raise OSError(f"could not create {self.uri()}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_temporary(self) -> Callable[[], None]:
        """Create the folder, which must not exist, and return a callback to delete it. It is also deleted on exit."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            self._files.cancelDeleteOnExit(self._path)
            self._files.delete(self._path, True)

        return cleanup
