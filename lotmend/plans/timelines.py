"""Per-lot message timelines: state changes, replies, attempts and transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from lotmend import exchange
from lotmend.functions import log
from lotmend.functions.columns import nulls_last
from lotmend.functions.json import parse_object
from lotmend.functions.times import micros_between
from lotmend.operators.joins import join_many_to_many
from lotmend.operators.ordered import Lead, OrderedGroups, Lag, RunningSum
from lotmend.operators.rows import evaluate_once
from lotmend.operators.sequences import collapse_consecutive_duplicates, merge_ordered
from lotmend.plans.latest import filter_messages_with_lot
from lotmend.plans.links import get_lot_id_mapping, with_new_lot_id
from lotmend.schemas import TEXT, struct_of
from lotmend.session import checkpoint

# PAYLOAD fields tracked for changes between consecutive submissions.
REVISED_FIELDS = ("SUMMA", "SUMNDS", "AVANS", "PROC_ID", "REESTR_ID")


def group_messages_by_lot(messages: DataFrame) -> OrderedGroups:
    """Group messages by lot, ordered by timestamp with ``history_id`` as the tiebreaker."""
    return OrderedGroups(messages, ["lot_id"], ["created_at", "history_id"])


def get_results_and_replies(history: DataFrame) -> DataFrame:
    """Return the results and replies that have both a lot and a timestamp."""
    return history.filter(log.has_lot_and_time() & (log.is_result() | log.is_reply()))


def compute_state_changes(history: DataFrame) -> DataFrame:
    """Run-length encode each lot's log by method, including the start time of the next run."""
    messages = filter_messages_with_lot(history).select(
        "lot_id", "history_id", "created_at", "method"
    )
    return collapse_consecutive_duplicates(
        messages, ["lot_id"], log.log_order(), "method"
    ).select(
        "lot_id",
        "run_no",
        "history_id",
        "created_at",
        "method",
        "run_length",
        col("next_run.created_at").alias("next_change_at"),
    )


def build_lot_timeline(
    contracts: DataFrame, lots: DataFrame, history: DataFrame
) -> DataFrame:
    """Merge contracts and messages into a numbered sequence per lot, contracts first on ties."""
    dated_contracts = with_new_lot_id(contracts).filter(
        col("contract_date").isNotNull()
    )
    contract_events = join_many_to_many(
        dated_contracts, get_lot_id_mapping(lots), "new_lot_id"
    ).select(
        "lot_id",
        col("contract_date").alias("event_time"),
        lit("contract").alias("feed"),
        col("contract_number").alias("label"),
        monotonically_increasing_id().alias("copy"),
    )
    message_events = history.filter(log.has_lot_and_time()).select(
        "lot_id",
        col("created_at").alias("event_time"),
        lit("message").alias("feed"),
        col("method").alias("label"),
        "history_id",
    )
    # Contracts have no key. A checkpointed surrogate id lets exact duplicates split across slices.
    tiebreakers = ["history_id", *nulls_last("label"), "copy"]
    merged = merge_ordered(
        checkpoint(contract_events),
        message_events,
        ["lot_id"],
        ["event_time"],
        tiebreakers,
    )
    return merged.select("lot_id", "seq", "event_time", "feed", "label")


def reply_latency(history: DataFrame) -> DataFrame:
    """Pair each result with the reply that directly follows it, if any, and compute the latency."""
    messages = get_results_and_replies(history)
    reply = struct(
        "history_id", "created_at", "method", log.response_state().alias("state")
    )
    events = messages.select(
        "lot_id",
        "history_id",
        "created_at",
        when(log.is_reply(), reply).alias("as_reply"),
    )
    paired = group_messages_by_lot(messages).scan(events, reply=Lead("as_reply"))
    return paired.filter(col("as_reply").isNull()).select(
        "history_id",
        "lot_id",
        col("created_at").alias("sent_at"),
        col("reply.history_id").alias("reply_history_id"),
        col("reply.method").alias("reply_method"),
        col("reply.state").alias("reply_state"),
        micros_between("created_at", "reply.created_at").alias("wait_micros"),
    )


def summarize_attempt_outcomes(history: DataFrame) -> DataFrame:
    """Count accepted, rejected and open (no verdict) submissions by attempt number.

    Considering only results and verdicts, the last row before the next result holds an attempt's
    outcome, so no per-attempt aggregation is needed.
    """
    messages = get_results_and_replies(history)
    state = col("state")
    events = (
        evaluate_once(messages, "state", log.reply_state())
        .filter(
            log.is_result()
            | state.isin(exchange.STATE_ACCEPTED, exchange.STATE_REJECTED)
        )
        .select("lot_id", "history_id", "created_at", "state")
    )
    numbered_events = group_messages_by_lot(messages).scan(
        events,
        attempt_no=RunningSum(state.isNull().cast("int")),
        next_state=Lead(state),
    )
    return (
        numbered_events.filter((col("attempt_no") > 0) & col("next_state").isNull())
        .groupBy("attempt_no")
        .agg(
            count("*").alias("attempt_count"),
            count_if(state == exchange.STATE_ACCEPTED).alias("accepted_count"),
            count_if(state == exchange.STATE_REJECTED).alias("rejected_count"),
            count_if(state.isNull()).alias("open_count"),
        )
    )


def method_transitions(history: DataFrame) -> DataFrame:
    """Count direct transitions between each pair of methods, with the mean elapsed time."""
    messages = history.filter(log.has_lot_and_time()).drop("request", "response")
    previous_message = Lag(struct("method", "created_at"))
    transitions = group_messages_by_lot(messages).scan(
        messages, before=previous_message
    )
    elapsed_seconds = micros_between("before.created_at", "created_at") / 1e6
    return (
        transitions.filter(col("before").isNotNull())
        .groupBy(
            col("before.method").alias("from_method"), col("method").alias("to_method")
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("lot_id").alias("lot_count"),
            avg(elapsed_seconds).alias("mean_seconds"),
        )
    )


def result_revisions(history: DataFrame) -> DataFrame:
    """Return the header fields that changed between a lot's consecutive parseable results."""
    results = history.filter(log.has_lot_and_time() & log.is_result())
    header_schema = struct_of(PAYLOAD=struct_of(**dict.fromkeys(REVISED_FIELDS, TEXT)))
    parsed = evaluate_once(
        results, "values", parse_object("request", header_schema)["PAYLOAD"]
    )
    valid_results = parsed.filter(col("values").isNotNull())
    pairs = group_messages_by_lot(results).scan(
        valid_results.select("lot_id", "history_id", "created_at", "values"),
        before=Lag(struct("history_id", "values")),
    )
    field_comparisons = [
        struct(
            lit(name).alias("member_name"),
            col(f"before.values.{name}").alias("old_value"),
            col(f"values.{name}").alias("new_value"),
        )
        for name in REVISED_FIELDS
    ]
    return (
        pairs.filter(col("before").isNotNull())
        .select(
            "lot_id",
            "history_id",
            col("before.history_id").alias("previous_history_id"),
            inline(array(*field_comparisons)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
