"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def canonical(self) -> str:
        """Return the fully qualified path, including its scheme, with local symlinks resolved."""
        qualified = self._system.makeQualified(self._path).toString()
        scheme, _, local_path = qualified.partition(":")
        return f"file:{os.path.realpath(local_path)}" if scheme == "file" else qualified

    def names(self) -> list[str]:
        """List the directory's entry names, fetched as one string to avoid a JVM call per entry."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def has_data(self) -> bool:
        """Return whether the directory contains anything besides the hidden files that Spark ignores."""
        return any(not name.startswith(("_", ".")) for name in self.names())

    def touch(self) -> None:
        self._system.create(self._path).close()

    def move_into(self, target: HadoopPath) -> None:
        """Move a file or directory tree to `target`, merging directories without overwriting files."""
        if not target.exists():
            self._system.mkdirs(target._path.getParent())
            if not self._system.rename(self._path, target._path):
                raise OSError(f"Could not move {self} to {target}.")
        elif not self.is_file():
            for name in self.names():
                (self / name).move_into(target / name)


class TempDirectory(HadoopPath):
    """A newly created, uniquely named directory. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def remove(self, first: str | None = None) -> None:
        """Delete the directory. Object store deletes are not atomic, so `first` can name a marker to delete first."""
        if first:
            self._system.delete((self / first)._path, False)
        self._system.delete(self._path, True)
