"""Queries over the payloads of logged result messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotmend.jobs.payloads import write_normalized_results, write_typed_results
from lotmend.plans import payloads, timelines
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def parse_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each result as a typed or quarantined record and return its status and main fields."""
    history_df = FolderTables(spark, data_dir)["lot_history"]
    output = write_typed_results(history_df, new_work_dir(spark, "typed-results"))
    return payloads.extract_result_headers(output.rows)


def normalize_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize parseable results to the full message schema without repairing any values."""
    history_df = FolderTables(spark, data_dir)["lot_history"]
    return write_normalized_results(history_df, new_work_dir(spark, "normalized")).rows


def payload_member_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types, including fields not in the schema."""
    return payloads.profile_payload_fields(FolderTables(spark, data_dir)["lot_history"])


def advance_vat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose last sent advance or VAT is inconsistent with their contract sum."""
    tables = FolderTables(spark, data_dir)
    return payloads.advance_vat_audit(
        tables["lot_history"], tables["lots"], tables["contracts"]
    )


def payload_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the goods, schedule and funding of each latest result add up to its totals."""
    return payloads.check_totals(FolderTables(spark, data_dir)["lot_history"])


def stale_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots whose last sent link matches none of their contract's documents."""
    tables = FolderTables(spark, data_dir)
    return payloads.find_stale_links(
        tables["lot_history"], tables["contract_documents"]
    )


def result_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive results sent for each lot."""
    return timelines.result_revisions(FolderTables(spark, data_dir)["lot_history"])
