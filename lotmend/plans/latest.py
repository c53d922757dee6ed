"""Current state of each lot, derived from its latest message and latest result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.types import StructType

from lotmend.functions import log
from lotmend.functions.columns import ColumnOrName, sort_key
from lotmend.functions.json import allow_duplicate_json_keys
from lotmend.functions.messages import parse_payload_fields
from lotmend.operators.aggregates import latest_per_key
from lotmend.operators.joins import join_lookup
from lotmend.operators.sequences import rows_matching_latest


def filter_messages_with_lot(history: DataFrame) -> DataFrame:
    """Keep messages with a non-null ``lot_id``."""
    return history.filter(col("lot_id").isNotNull())


def get_result_messages(history: DataFrame) -> DataFrame:
    """Return result messages, allowing duplicate JSON keys for plans that parse ``request``."""
    return allow_duplicate_json_keys(history).filter(log.is_result())


def get_distinct_lot_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``lot_id`` values."""
    return filter_messages_with_lot(df).select("lot_id").distinct()


def get_latest_messages(history: DataFrame) -> DataFrame:
    """Return the latest message for each lot in ``history``."""
    return latest_per_key(
        filter_messages_with_lot(history), ["lot_id"], log.log_order()
    )


def newest(*columns: ColumnOrName) -> Column:
    """Aggregate to a struct of the given columns from each group's latest message."""
    return max_by(struct(*columns), sort_key(log.log_order()))


def get_latest_payloads(history: DataFrame, payload_schema: StructType) -> DataFrame:
    """Return ``lot_id`` and the given PAYLOAD fields of each lot's latest result, if it parses.

    The fields are parsed before the shuffle, so the raw request bodies are never shuffled.
    """
    results = get_result_messages(history).select(
        "lot_id",
        "history_id",
        "created_at",
        parse_payload_fields("request", payload_schema).alias("payload"),
    )
    valid_results = get_latest_messages(results).filter(col("payload").isNotNull())
    return valid_results.select("lot_id", "payload.*")


def last_message_per_lot(lots: DataFrame, history: DataFrame) -> DataFrame:
    """Return every known lot with its latest message, if any, and an ``already_sent`` flag."""
    lot_ids = get_distinct_lot_ids(lots)
    return lot_ids.join(get_latest_messages(history), "lot_id", "left").select(
        "lot_id",
        "history_id",
        "method",
        "response",
        log.already_sent().alias("already_sent"),
    )


def messages_matching_latest(history: DataFrame) -> DataFrame:
    """Return messages with the same method as their lot's latest, with their response states."""
    message_states = filter_messages_with_lot(history).select(
        "history_id",
        "lot_id",
        "created_at",
        "method",
        log.response_state().alias("state"),
    )
    return rows_matching_latest(
        message_states, ["lot_id"], log.log_order(), "method"
    ).select(
        "history_id", "lot_id", "method", "state", col("is_latest").alias("is_newest")
    )


def status_history_matrix(lots: DataFrame, history: DataFrame) -> DataFrame:
    """Count ``lots`` rows by stored status and the latest message's method and state."""
    latest_messages = get_latest_messages(history).select(
        "lot_id",
        "history_id",
        col("method").alias("last_method"),
        log.response_state().alias("last_state"),
    )
    has_history = col("history_id").isNotNull().alias("has_history")
    return (
        join_lookup(lots, latest_messages, ["lot_id"])
        .groupBy("rmq_status", has_history, "last_method", "last_state")
        .agg(count("*").alias("lot_rows"))
    )
