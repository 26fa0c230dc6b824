"""Folder listing and marker file utilities for any file system that Spark supports."""

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = (
            self._files.globStatus(self._to_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def entries(self) -> list[str]:
        """Return the full paths of the folder's direct children, fetched from the JVM in a single batch."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._root)
        )
        joined_paths = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return joined_paths.split("\0") if joined_paths else []

    def empty_files(self, paths: Iterable[str]) -> list[tuple[str, int]]:
        """Return the name and modification time (epoch milliseconds) of each zero-byte file in `paths`."""
        zero_byte_files = []
        for path in paths:
            try:
                status = self._files.getFileStatus(self._to_path(path))
            except Py4JJavaError:
                # A temporary download file may have been removed since it was listed.
                if self._files.exists(self._to_path(path)):
                    raise
                continue
            if not status.getLen() and status.isFile():
                zero_byte_files.append(
                    (path.rpartition("/")[2], status.getModificationTime())
                )
        return zero_byte_files

    def size(self, relative_path: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(
            self._to_path(self._root, relative_path)
        ).getLength()

    def touch(self, relative_path: str) -> None:
        """Create an empty file; fail if it exists."""
        self._files.create(self._to_path(self._root, relative_path), False).close()
