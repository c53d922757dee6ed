"""Reconcile marketplace contracts with the totals reported to the budget office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from lotmend import exchange
from lotmend.functions import log
from lotmend.functions.columns import is_true, sort_key
from lotmend.functions.json import allow_duplicate_json_keys
from lotmend.functions.messages import parse_payload_fields
from lotmend.operators.joins import skew_safe_left_join, flag_existing
from lotmend.operators.ordered import Lead, OrderedGroups
from lotmend.plans.latest import filter_messages_with_lot
from lotmend.plans.links import get_lot_id_mapping, with_new_lot_id
from lotmend.schemas import LONG, TEXT, struct_of

MATCHED = "MATCHED"
DIFFERENT = "DIFFERENT"
UNREPORTED = "UNREPORTED"
UNBOOKED = "UNBOOKED"

_CONTRACT_LOT_KEY = ["contract_number", "lot_id"]


def compute_booked_totals(contracts: DataFrame, lots: DataFrame) -> DataFrame:
    """Return totals in hundredths by contract number and lot; the lot is null if none matches."""
    contract_totals = (
        with_new_lot_id(contracts)
        .filter(col("contract_number").isNotNull())
        .groupBy("contract_number", "new_lot_id")
        .agg((F.max("contract_sum") * 100).cast("long").alias("booked_total"))
    )
    joined = skew_safe_left_join(
        contract_totals, get_lot_id_mapping(lots), ["new_lot_id"]
    )
    flagged = flag_existing(
        joined, filter_messages_with_lot(joined), ["contract_number"], "has_lot"
    )
    return flagged.filter("lot_id IS NOT NULL OR NOT has_lot").select(
        *_CONTRACT_LOT_KEY, "booked_total"
    )


def get_reported_totals(history: DataFrame) -> DataFrame:
    """Return each result that has a contract number, with its total and whether it was accepted.

    Considering only a lot's results and acceptances, a result is accepted if the next message is
    an acceptance.
    """
    messages = filter_messages_with_lot(allow_duplicate_json_keys(history)).filter(
        col("method").isin(exchange.RESULT, exchange.CONTRACT_INFO)
    )
    payload = parse_payload_fields("request", struct_of(CONTRACTNUM=TEXT, SUMMA=LONG))
    events = messages.filter(
        log.is_result() | (log.reply_state() == exchange.STATE_ACCEPTED)
    ).select(
        "lot_id",
        "history_id",
        "created_at",
        (~log.is_result()).alias("accepts"),
        when(log.is_result(), payload).alias("told"),
    )
    timelines = OrderedGroups(messages, ["lot_id"], log.log_order())
    return (
        timelines.scan(events, accepted=Lead("accepts"))
        .filter(col("told.CONTRACTNUM").isNotNull())
        .select(
            col("told.CONTRACTNUM").alias("contract_number"),
            "lot_id",
            "history_id",
            "created_at",
            col("told.SUMMA").alias("reported_total"),
            "accepted",
        )
    )


def reconcile_totals(
    contracts: DataFrame, lots: DataFrame, history: DataFrame
) -> DataFrame:
    """Assign each booked or reported (contract, lot) pair a ``finding`` from its latest report."""
    booked = compute_booked_totals(contracts, lots).withColumn("booked", lit(True))
    report_sort_key = when(col("booked").isNull(), sort_key(log.log_order()))
    latest_report = max_by(
        struct("reported_total", "history_id", "accepted"), report_sort_key
    )
    finding = (
        when(col("last").isNull(), UNREPORTED)
        .when(col("booked").isNull(), UNBOOKED)
        .when(col("booked_total") == col("last.reported_total"), MATCHED)
        .otherwise(DIFFERENT)
    )
    return (
        booked.unionByName(get_reported_totals(history), allowMissingColumns=True)
        .groupBy(*_CONTRACT_LOT_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("booked", "booked_total")),
            latest_report.alias("last"),
        )
        .select(
            *_CONTRACT_LOT_KEY,
            finding.alias("finding"),
            "booked_total",
            "last.reported_total",
            "last.history_id",
            is_true(col("last.accepted")).alias("accepted"),
        )
    )
