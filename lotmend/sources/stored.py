"""Parquet tables with restart-safe overwrite, append and upsert operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotmend.sources.folders import Folder, Version, VersionedFolder


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reads need no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class AtomicTable:
    """A table with atomic writes, so readers never see partial output."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions.published())

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [version.label for version in self.versions.published() if version.label]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        paths = self.versions.current()
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*paths)
        if self.schema is None:
            raise FileNotFoundError(
                f"no table has been written to {self.versions.folder.path}"
            )
        return create_small_df(self.spark, [], self.schema)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self._write(rows, True, label)
        return self.read()

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows``. A write with an already committed label is skipped as a replay."""
        if not label or label not in self.labels():
            self._write(rows, False, label)

    def _write(self, rows: DataFrame, replaces: bool, label: str) -> None:
        with self.versions.publish(replaces, label) as path:
            rows.write.parquet(path)
        self.schema = self.schema or rows.schema


class MergeOnReadTable:
    """A keyed table whose upsert cost scales with the size of the changes, not of the table.

    Changes are appended, and ``combine`` reduces them to one row per key when the table is read
    or compacted. It must be associative and preserve the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        self.parts = AtomicTable(spark, path, schema)
        self.combine = combine
        self.max_parts = max_parts

    def merge(self, changes_df: DataFrame, label: str) -> None:
        """Upsert ``changes_df`` (one row per key), unless ``label`` has already been committed."""
        self.parts.append(changes_df, label)
        if self._part_count() > self.max_parts:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table with one row per key so that reads need no shuffle."""
        if self._part_count() > 1:
            self.parts.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        rows = self.parts.read()
        return self.combine(rows) if self._part_count() > 1 else rows

    def _part_count(self) -> int:
        return len(self.parts.versions.current())


class PartitionedTable:
    """A table partitioned by a key such as the week, where each write affects only some partitions.

    An overwrite supersedes earlier versions only in the partitions that it has a directory for.
    """

    MARKER = "_divided"
    _PREFIX = "division="

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.schema = schema
        self._listed: dict[Version, list[str]] = {}

    def divisions_of(self, version: Version) -> list[str]:
        """Return the partition values written by ``version``."""
        if version not in self._listed:
            names = self.versions.folder.names(version.name)
            self._listed[version] = [
                name.partition("=")[2] for name in names if "=" in name
            ]
        return self._listed[version]

    def parts(self) -> dict[str, list[str]]:
        """Return the current data directories of each partition."""
        partition_paths: dict[str, list[str]] = {}
        for version in self.versions.published():
            for partition in self.divisions_of(version):
                path = (
                    self.versions.folder / f"{version.name}/{self._PREFIX}{partition}"
                )
                partition_paths[partition] = (
                    [path]
                    if version.replaces
                    else [*partition_paths.get(partition, []), path]
                )
        return partition_paths

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        partition_paths = self.parts()
        selected = (
            partition_paths
            if partitions is None
            else {str(partition) for partition in partitions}
        )
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        paths = [
            path
            for partition in sorted(selected)
            for path in partition_paths.get(partition, [])
        ]
        return (
            reader.parquet(*paths)
            if self.schema
            else reader.parquet(self._marker(), *paths)
        )

    def write(
        self,
        rows: DataFrame,
        partition_col: Column,
        label: str = "",
        replacing: Iterable[object] = (),
    ) -> None:
        """Append ``rows``, or use them to overwrite the partitions listed in ``replacing``."""
        replaced_partitions = list(replacing)
        if not self.versions.published():
            rows.limit(0).write.mode("append").parquet(self._marker())
        with self.versions.publish(bool(replaced_partitions), label) as path:
            partitioned_df = rows.withColumn("division", partition_col).hint(
                "rebalance", "division"
            )
            partitioned_df.write.partitionBy("division").parquet(path)
            version_dir = Folder(self.spark, path)
            for name in {f"{self._PREFIX}{name}" for name in replaced_partitions} - set(
                version_dir.names()
            ):
                version_dir.mark(f"{name}/_empty")

    def _marker(self) -> str:
        """Return the path of an empty table that supplies the schema even if there is no data."""
        return self.versions.folder / f"{self.MARKER}/schema"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return AtomicTable(rows.sparkSession, path).replace(rows)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a job's output table."""
    is_partitioned = PartitionedTable.MARKER in Folder(spark, path).names()
    return (PartitionedTable if is_partitioned else AtomicTable)(spark, path).read()
