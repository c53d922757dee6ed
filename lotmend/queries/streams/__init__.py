"""Queries that run the streaming jobs until all available log files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables
from lotmend.streaming.alerts import RejectionAlerts, RetryBursts, UnansweredResults
from lotmend.streaming.base import read_stream
from lotmend.streaming.monitors import DistinctMessages, HourlyTraffic, LastMessages


def _read_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, FolderTables(spark, data_dir).path("lot_history"))


def stream_last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's latest message, message count and already-sent flag."""
    job = LastMessages(spark, new_work_dir(spark, "last-messages"))
    return job.run(_read_history_stream(spark, data_dir))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages and count how many times each was logged."""
    job = DistinctMessages(spark, new_work_dir(spark, "distinct-messages"))
    return job.run(_read_history_stream(spark, data_dir)).drop("digest")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and rejected states per hour and method."""
    job = HourlyTraffic(spark, new_work_dir(spark, "hourly-traffic"))
    return job.run(_read_history_stream(spark, data_dir))


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per rejection and contract, flagging whether the advance is the cause."""
    tables = FolderTables(spark, data_dir)
    work_dir = new_work_dir(spark, "rejection-alerts")
    job = RejectionAlerts(spark, work_dir, tables["contracts"], tables["lots"])
    return job.run(_read_history_stream(spark, data_dir))


def stream_unanswered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent results that received no reply within a day."""
    job = UnansweredResults(spark, new_work_dir(spark, "unanswered-results"))
    return job.run(_read_history_stream(spark, data_dir))


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of closely spaced messages, which indicate a lot stuck in a retry loop."""
    job = RetryBursts(spark, new_work_dir(spark, "retry-bursts"))
    return job.run(_read_history_stream(spark, data_dir))
