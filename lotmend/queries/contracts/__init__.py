"""Queries on contracts, their documents, and the keys that join them to lots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotmend.jobs import documents as document_jobs
from lotmend.plans import contracts, integrity, links, reported
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def contract_advance_vat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's advance and included VAT, in hundredths."""
    return contracts.compute_advance_and_vat(FolderTables(spark, data_dir)["contracts"])


def create_missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create documents for contracts without a valid one and return the inserted rows."""
    tables = FolderTables(spark, data_dir)
    output_dir = new_work_dir(spark, "documents")
    return document_jobs.create_missing_documents(
        tables["contracts"], tables["contract_documents"], output_dir
    ).rows


def contract_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's full message history."""
    tables = FolderTables(spark, data_dir)
    return links.join_contract_messages(
        tables["lot_history"], tables["lots"], tables["contracts"]
    )


def reconcile_reported_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unreported contracts, reports without a contract, and mismatched totals."""
    tables = FolderTables(spark, data_dir)
    return reported.reconcile_totals(
        tables["contracts"], tables["lots"], tables["lot_history"]
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, which the repair jobs silently drop."""
    return integrity.find_orphan_keys(FolderTables(spark, data_dir))


def ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys with multiple matches, where the repair jobs have to pick one."""
    tables = FolderTables(spark, data_dir)
    return integrity.ambiguous_keys(
        tables["lots"], tables["contracts"], tables["contract_documents"]
    )


def unknown_request_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely contract number for each request that matches no contract."""
    tables = FolderTables(spark, data_dir)
    return integrity.suggest_contract_matches(
        tables["contract_requests"], tables["contracts"]
    )


def contract_lot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contracts that share lots; resending one affects the rest of its cluster."""
    tables = FolderTables(spark, data_dir)
    return contracts.cluster_contracts_by_lot(tables["contracts"], tables["lots"])


def provider_rejection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by how many of their lots were ever rejected."""
    tables = FolderTables(spark, data_dir)
    return contracts.rank_providers_by_rejections(
        tables["contracts"], tables["lots"], tables["lot_history"]
    )


def approx_contract_sum_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of contract amounts, split at the advance threshold."""
    return contracts.estimate_amount_quantiles(
        FolderTables(spark, data_dir)["contracts"]
    )
