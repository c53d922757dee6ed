"""Queries that maintain source table snapshots, the log archive and the latest-results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotmend.jobs.increments import LatestResults, MonthlyArchive
from lotmend.jobs.snapshots import take_snapshot
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def snapshot_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the six database tables and return their row and null counts."""
    return take_snapshot(FolderTables(spark, data_dir), new_work_dir(spark, "snapshot"))


def archive_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log incrementally and return a summary of each month."""
    archive = MonthlyArchive(spark, new_work_dir(spark, "archive"))
    archive.catch_up(FolderTables(spark, data_dir)["lot_history"])
    return archive.months()


def upsert_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert each lot's latest result from the log and return the compacted table."""
    latest_results = LatestResults(spark, new_work_dir(spark, "latest-results"))
    latest_results.catch_up(FolderTables(spark, data_dir)["lot_history"])
    latest_results.table.compact()
    return latest_results.read()
