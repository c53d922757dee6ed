"""Per-lot and aggregate queries over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotmend.jobs import risk
from lotmend.plans import latest, themes, timelines, traffic
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTables(spark, data_dir)["lot_history"]


def last_message_per_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's latest message and whether its result counts as already sent."""
    tables = FolderTables(spark, data_dir)
    return latest.last_message_per_lot(tables["lots"], tables["lot_history"])


def messages_matching_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with the same method as their lot's latest message, for status repair."""
    return latest.messages_matching_latest(_read_history(spark, data_dir))


def status_history_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate stored lot statuses against the latest messages."""
    tables = FolderTables(spark, data_dir)
    return latest.status_history_matrix(tables["lots"], tables["lot_history"])


def majority_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method that accounts for more than half of each lot's messages."""
    return traffic.majority_method(_read_history(spark, data_dir))


def lot_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method changes in each lot's message history."""
    return timelines.compute_state_changes(_read_history(spark, data_dir))


def merge_lot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contract signings and messages into one numbered timeline per lot."""
    tables = FolderTables(spark, data_dir)
    return timelines.build_lot_timeline(
        tables["contracts"], tables["lots"], tables["lot_history"]
    )


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sent result to its reply and compute the latency."""
    return timelines.reply_latency(_read_history(spark, data_dir))


def resend_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of first, second and later attempts to send a result."""
    return timelines.summarize_attempt_outcomes(_read_history(spark, data_dir))


def method_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and elapsed time of transitions between consecutive methods."""
    return timelines.method_transitions(_read_history(spark, data_dir))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by reason text, with numbers masked."""
    return traffic.rejection_reasons(_read_history(spark, data_dir))


def daily_rejected_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of rejected lots with no message sent or received since rejection."""
    return traffic.daily_rejected_backlog(_read_history(spark, data_dir))


def approx_active_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of active lots per method by day, by month and overall."""
    return traffic.active_lots(_read_history(spark, data_dir))


def approx_noisy_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots that account for at least 5% of a day's messages, with approximate counts."""
    return traffic.find_heavy_hitter_lots(_read_history(spark, data_dir))


def predict_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rejection risk of recent first attempts with a model trained on earlier outcomes."""
    scored_df = risk.train_and_score(
        _read_history(spark, data_dir), new_work_dir(spark, "risk")
    ).rows
    return scored_df.select("lot_id", "history_id", "rejected", "risk")


def cluster_error_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rejection reasons by theme and flag those already covered by a search term."""
    return themes.cluster_rejection_reasons(
        themes.summarize_rejection_reasons(_read_history(spark, data_dir))
    )
