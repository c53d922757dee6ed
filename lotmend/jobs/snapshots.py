"""Snapshots of the source database, so that every job in a run reads the same rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from lotmend.schemas import DATABASE_TABLES
from lotmend.session import run_concurrently
from lotmend.sources.folders import VersionedFolder
from lotmend.sources.tables import FolderTables, Tables


def take_snapshot(
    source: Tables, snapshot_dir: str, table_names: Sequence[str] = DATABASE_TABLES
) -> DataFrame:
    """Snapshot the tables and return the row count and null count of each copied column.

    All tables are published atomically, so an interrupted run leaves the previous snapshot current.

    Raises:
        SchemaMismatch: If a column is missing or has the wrong type. Raised before any write.
    """
    spark = source.spark
    source_dfs = run_concurrently(
        spark, *(partial(source.checked, name) for name in table_names)
    )
    with VersionedFolder(spark, snapshot_dir).publish() as path:
        snapshot = FolderTables(spark, path)
        write_tasks = (
            partial(df.write.parquet, snapshot.path(name))
            for name, df in zip(table_names, source_dfs)
        )
        run_concurrently(spark, *write_tasks)
    return reduce(
        DataFrame.unionByName,
        (_count_nulls(snapshot[name], name) for name in table_names),
    )


def load_latest_snapshot(spark: SparkSession, snapshot_dir: str) -> FolderTables:
    """Return the tables of the latest complete snapshot."""
    paths = VersionedFolder(spark, snapshot_dir).current()
    if not paths:
        raise FileNotFoundError(f"there is no snapshot in {snapshot_dir}")
    return FolderTables(spark, paths[0])


def _count_nulls(df: DataFrame, table_name: str) -> DataFrame:
    null_counts = [
        count_if(col(column).isNull()).alias(column) for column in df.columns
    ]
    return (
        df.agg(count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", df.columns, "column_name", "null_count")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
        )
    )
