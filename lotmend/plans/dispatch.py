"""Dispatch plans for lots whose deal is signed but whose result has never been sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from lotmend import exchange
from lotmend.operators.joins import join_lookup, flag_existing, lookup_first
from lotmend.plans.links import with_new_lot_id

READY = "READY"
NO_LOT = "NO_LOT"
OUTCOMES = (READY, NO_LOT)


def get_dispatchable_contracts(
    contracts: DataFrame, lots: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return contract rows ready for dispatch, each with its smallest pending ``lot_id``."""
    signed_deals = deals.filter(col("status_id") == exchange.DEAL_SIGNED)
    pending_lots = (
        lots.filter(
            (col("rmq_status") == exchange.REQUEST_ETP) & col("lot_id").isNotNull()
        )
        .groupBy("new_lot_id")
        .agg(F.min("lot_id").alias("lot_id"))
    )
    valid_contracts = with_new_lot_id(contracts).filter(
        col("contract_number").isNotNull()
    )
    return join_lookup(valid_contracts, pending_lots, ["new_lot_id"], "inner").join(
        signed_deals.select(col("id").alias("deal_id")), "deal_id", "left_semi"
    )


def match_requests_to_lots(requests: DataFrame, dispatchable: DataFrame) -> DataFrame:
    """Match each request to its contract's smallest pending lot, marking it READY or NO_LOT."""
    lots = dispatchable.select("contract_number", "lot_id")
    outcome = when(col("lot_id").isNotNull(), READY).otherwise(NO_LOT)
    return lookup_first(requests, lots, ["contract_number"], ["lot_id"]).withColumn(
        "outcome", outcome
    )


def backlog(dispatchable: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarize dispatchable contracts per customer, including how many have no request."""
    per_contract = (
        dispatchable.distinct()
        .groupBy("customer_company_id", "contract_number")
        .agg(
            F.sum("contract_sum").alias("total"),
            F.min("contract_date").alias("signed_at"),
        )
    )
    return (
        flag_existing(per_contract, requests, ["contract_number"], "requested")
        .groupBy("customer_company_id")
        .agg(
            count("*").alias("contract_count"),
            count_if(~col("requested")).alias("unrequested_count"),
            F.sum("total").cast("decimal(28,2)").alias("total_sum"),
            F.min("signed_at").alias("oldest_date"),
        )
    )
