"""Backfill document rows for contracts that cannot be resent because they have none."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotmend.jobs.result import JobResult, finish_job
from lotmend.plans.documents import missing_documents
from lotmend.sources.database import DatabaseTables
from lotmend.sources.stored import write_table


def create_missing_documents(
    contracts_df: DataFrame,
    documents_df: DataFrame,
    output_dir: str,
    database: DatabaseTables | None = None,
) -> JobResult:
    """Write the documents table with the missing rows appended, and return the inserted rows.

    ``documents_df`` may be the table that a previous run wrote to the same folder. If ``database``
    is provided, the rows are also inserted there.
    """
    missing_df = missing_documents(contracts_df, documents_df).select(
        *documents_df.columns
    )
    inserted_df = write_table(missing_df, f"{output_dir}/inserted_documents")
    write_table(
        documents_df.unionByName(inserted_df), f"{output_dir}/contract_documents"
    )
    if database is not None:
        database.insert_missing("contract_documents", inserted_df, "doc_id")
    return finish_job("create documents", inserted_df, inserted=inserted_df.count())
