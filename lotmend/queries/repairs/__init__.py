"""Queries for resending results, dispatching pending lots and repairing stale statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from lotmend.plans import dispatch
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def dispatch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dispatchable contracts per customer, including how many have not been requested."""
    tables = FolderTables(spark, data_dir)
    dispatchable_df = dispatch.get_dispatchable_contracts(
        tables["contracts"], tables["lots"], tables["deals"]
    )
    return dispatch.backlog(dispatchable_df, tables["contract_requests"])
