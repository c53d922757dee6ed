"""Directory operations and versioned output on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """Thin wrapper around the Hadoop FileSystem API for a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._as_path(self.path).getFileSystem(hadoop_conf)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._as_path(self.path)).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._as_path(self.path))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        dir_path = self._as_path(self / subdir)
        if not self._files.exists(dir_path):
            return []
        # Join in the JVM: a long-running stream leaves too many files for one Py4J call per name.
        statuses = self._files.listStatus(dir_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return sorted(
            path.rpartition("/")[2] for path in path_seq.mkString("\n").splitlines()
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._files.create(self._as_path(self / name), False).close()

    def modified_at(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(
            self._as_path(self / name)
        ).getModificationTime()

    def move(self, name: str, new_name: str, modified_at: int) -> None:
        """Set the modification time of a fully written file, then rename it."""
        source = self._as_path(self / name)
        self._files.setTimes(source, modified_at, -1)
        if not self._files.rename(source, self._as_path(self / new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")


@dataclass(frozen=True)
class Version:
    """A single write that either replaces all earlier versions or appends to them."""

    number: int
    replaces: bool
    label: str = ""

    @property
    def name(self) -> str:
        """The version's directory name, such as ``00000007-add-batch-3``."""
        stem = f"{self.number:08d}-{'full' if self.replaces else 'add'}"
        return f"{stem}-{self.label}" if self.label else stem


class VersionedFolder:
    """An output directory that stores each write in its own versioned subdirectory.

    A version is committed by a marker in ``_published``, created after its data is written. An
    interrupted run therefore leaves earlier versions readable, a job can read the table it is
    overwriting, and nothing is ever deleted. Only one job may write to a directory at a time, but
    that job may append versions with different labels concurrently.
    """

    _MARKERS = "_published"
    _NAME = re.compile(r"(\d{8})-(full|add)(?:-(.+))?")

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def published(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self._found_in(self._MARKERS)

    def current(self) -> list[str]:
        """Return the paths of the current output: the latest overwrite and all later appends."""
        versions = self.published()
        start = max(
            (i for i, version in enumerate(versions) if version.replaces), default=0
        )
        return [self.folder / version.name for version in versions[start:]]

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, which a retention policy may delete."""
        paths = [self.folder / version.name for version in self.published()]
        return paths[: len(paths) - len(self.current())]

    @contextmanager
    def publish(self, replaces: bool = True, label: str = "") -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        existing_versions = self._found_in(".") + self.published()
        version = Version(
            max((v.number for v in existing_versions), default=0) + 1, replaces, label
        )
        yield self.folder / version.name
        self.folder.mark(f"{self._MARKERS}/{version.name}")

    def _found_in(self, subdir: str) -> list[Version]:
        matches = map(self._NAME.fullmatch, self.folder.names(subdir))
        return [Version(int(m[1]), m[2] == "full", m[3] or "") for m in matches if m]
