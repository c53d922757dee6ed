"""Contract reports: amounts, provider rankings and clustering by shared lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    percentile_approx,
    to_date,
    trunc,
    when,
)

from lotmend.exchange import DEFAULT_TARIFF, TariffRates
from lotmend.functions import log, money
from lotmend.functions.columns import coalesce_zero
from lotmend.operators.graph import connected_components
from lotmend.operators.joins import join_lookup
from lotmend.operators.ranks import rank_descending
from lotmend.plans.links import get_lot_id_mapping, get_linked_lots, with_new_lot_id
from lotmend.session import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_advance_and_vat(
    contracts: DataFrame, tariff: TariffRates = DEFAULT_TARIFF
) -> DataFrame:
    """Compute the advance rate, advance payment and included VAT for each contract row."""
    return contracts.select(
        "contract_number",
        "lot_id",
        "contract_sum",
        money.advance_rate("contract_sum", tariff).alias("rate"),
        money.advance("contract_sum", tariff).alias("advance"),
        money.included_vat("contract_sum", tariff).alias("vat"),
    )


def estimate_amount_quantiles(
    contracts: DataFrame, tariff: TariffRates = DEFAULT_TARIFF, accuracy: int = 2_000
) -> DataFrame:
    """Estimate amount quantiles per month and advance rate, with rank error at most 1/accuracy.

    The sketch uses doubles, which cannot represent every 18-digit amount, so a second pass maps
    each estimate back to an exact amount from the data.
    """
    group_keys = ["month_start", "rate"]
    amount = col("contract_sum")
    amounts = contracts.filter(
        amount.isNotNull() & col("contract_date").isNotNull()
    ).select(
        trunc(to_date("contract_date"), "month").alias("month_start"),
        money.advance_rate(amount, tariff).alias("rate"),
        amount,
    )
    sketch = percentile_approx(
        amount.cast("double"), list(QUANTILES.values()), accuracy
    )
    estimates = amounts.groupBy(*group_keys).agg(sketch.alias("estimates"))
    quantile_columns = [
        F.min(when(amount.cast("double") == col("estimates")[i], amount)).alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    # The broadcast side has at most two rows per calendar month.
    return (
        amounts.join(broadcast(estimates), group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("contract_count"), *quantile_columns)
    )


def rank_providers_by_rejections(
    contracts: DataFrame, lots: DataFrame, history: DataFrame
) -> DataFrame:
    """Count each provider's sent and ever-rejected lots, and rank by the rejected count."""
    sent_lots = (
        history.filter(log.is_result() | log.is_reply())
        .groupBy("lot_id")
        .agg(
            bool_or(log.is_result()).alias("sent"),
            bool_or(log.is_rejection()).alias("rejected"),
        )
        .filter("sent")
    )
    provider_stats = (
        join_lookup(
            get_linked_lots(contracts, lots, "provider_company_id"),
            sent_lots,
            ["lot_id"],
            "inner",
        )
        .groupBy("provider_company_id")
        .agg(count("*").alias("sent_lots"), count_if("rejected").alias("rejected_lots"))
        .withColumn("rejected_share", col("rejected_lots") / col("sent_lots"))
    )
    return rank_descending(checkpoint(provider_stats), "rejected_lots", "provider_rank")


def cluster_contracts_by_lot(contracts: DataFrame, lots: DataFrame) -> DataFrame:
    """Cluster contract numbers into connected components linked by shared lots.

    Each contract is linked to the smallest contract number on its lot rather than to every other
    one, so the graph has no more edges than the tables have rows.
    """
    valid_contracts = with_new_lot_id(contracts).filter(
        col("contract_number").isNotNull()
    )
    contract_lots = valid_contracts.select(
        col("contract_number").alias("source"), "new_lot_id"
    )
    new_lot_roots = contract_lots.groupBy("new_lot_id").agg(
        F.min("source").alias("target")
    )
    mapped_roots = join_lookup(
        get_lot_id_mapping(lots), new_lot_roots, ["new_lot_id"], "inner"
    ).select(col("target").alias("source"), "lot_id")
    lot_roots = mapped_roots.groupBy("lot_id").agg(F.min("source").alias("target"))
    edges = join_lookup(
        contract_lots, new_lot_roots, ["new_lot_id"], "inner"
    ).unionByName(
        join_lookup(mapped_roots, lot_roots, ["lot_id"], "inner"),
        allowMissingColumns=True,
    )

    members = connected_components(edges).toDF("contract_number", "cluster_id")
    member_counts = members.groupBy("cluster_id").agg(count("*").alias("others"))
    assignments = (
        valid_contracts.select("contract_number")
        .distinct()
        .join(members, "contract_number", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "contract_number"))
    )
    return join_lookup(assignments, member_counts, ["cluster_id"]).select(
        "contract_number",
        "cluster_id",
        (coalesce_zero("others") + 1).alias("cluster_size"),
    )
