"""Helpers for listings, moves and marker files on any Spark-supported file system. They don't process table data."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import SparkSession

# Called with the paths that a job has made obsolete. The library never deletes another run's output, so
# the data owner decides whether to delete them, archive them or leave them to a retention policy.
DiscardCallback = Callable[[Sequence[str]], None]

PARALLEL_MOVES_SETTING = "spark.dnsferry.parallelMoves"


def sibling_path(path: str, name: str) -> str:
    """Return the path of `name` in the parent directory of `path`."""
    parent, separator, _ = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{name}"


class Folder:
    """A directory that may not exist yet. Methods accept and return names relative to its root."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(location)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.spark = spark
        self.root: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the fully qualified path of `name` for use with Spark readers and writers."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._located(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.root)
        statuses = self._fs.globStatus(self._path_class(f"{escaped_root}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in directory `name`, or an empty list if it doesn't exist."""
        return [child.rpartition("/")[2] for child in self.glob(f"{name}/*")]

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._located(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._located(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        temp_path = sibling_path(name, f".draft-{uuid4().hex}")
        stream = self._fs.create(self._located(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_path, name)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, creating parent directories as needed."""
        destination = self._located(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._located(source), destination):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Move each source to its target concurrently, since moves are I/O-bound."""
        with ThreadPoolExecutor(
            int(self.spark.conf.get(PARALLEL_MOVES_SETTING, "8"))
        ) as pool:
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def _located(self, name: str):
        return self._path_class(self.path(name))


class OwnedFolder(Folder):
    """A directory created and owned by the current run. This is the only folder type that supports deletion."""

    def discard(self, paths: Sequence[str]) -> None:
        """Delete the given files or directories, raising ValueError for any path outside this directory."""
        for path in paths:
            hadoop_path = self._path_class(path)
            if not hadoop_path.toString().startswith(f"{self.root}/"):
                raise ValueError(f"{path} lies outside {self.root}")
            self._fs.delete(hadoop_path, True)

    def remove(self) -> None:
        """Delete the directory recursively."""
        hadoop_path = self._path_class(self.root)
        self._fs.delete(hadoop_path, True)
        self._fs.cancelDeleteOnExit(hadoop_path)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        hadoop_path = self._path_class(self.root)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)
