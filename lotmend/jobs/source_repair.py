"""Repair source tables, preserving their schemas so they can be loaded back directly."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from lotmend.exchange import DEFAULT_SETTINGS, RepairSettings
from lotmend.jobs.result import JobResult, count_outcomes, finish_job
from lotmend.operators.joins import anti_join
from lotmend.operators.updates import update_by_key
from lotmend.plans.documents import missing_documents
from lotmend.plans.status import status_repairs
from lotmend.session import run_concurrently
from lotmend.sources.folders import VersionedFolder
from lotmend.sources.stored import write_table
from lotmend.sources.tables import FolderTables, Tables

LOTS, DOCUMENTS = "lots", "contract_documents"
REQUIRED_TABLES = (LOTS, "lot_history", "contracts", "error_info", DOCUMENTS)

_DOCUMENT_AUDIT_COLUMNS = (
    "customer_id",
    "provider_id",
    "lot_id",
    "is_qrcode_generated",
)


def repair_source(
    source: Tables, output_dir: str, settings: RepairSettings = DEFAULT_SETTINGS
) -> JobResult:
    """Update stale statuses, insert missing documents, and return a cell-level change log.

    Both tables are published atomically as a snapshot in ``repaired``, keeping all source columns
    with their original names and types. The change log is computed from that snapshot and has
    ``table_name``, ``row_key``, ``column_name``, ``old_value`` and ``new_value``.

    Raises:
        SchemaMismatch: If a column is missing or an id is not an integer. Raised before any write.
    """
    spark = source.spark
    schema_checks = (partial(source.checked, name) for name in REQUIRED_TABLES)
    lots, history, contracts, errors, documents = run_concurrently(
        spark, *schema_checks
    )

    def repair_lots() -> DataFrame:
        repairs_df = status_repairs(history, lots, contracts, errors, settings)
        statuses_df = repairs_df.select("lot_id", col("new_status").alias("rmq_status"))
        updates_df = source.as_stored(LOTS, statuses_df)
        return update_by_key(
            source.stored(LOTS),
            updates_df,
            updates_df.columns[:1],
            updates_df.columns[1:],
        )

    def repair_documents() -> DataFrame:
        inserts_df = source.as_stored(
            DOCUMENTS, missing_documents(contracts, documents)
        )
        return source.stored(DOCUMENTS).unionByName(
            inserts_df, allowMissingColumns=True
        )

    with VersionedFolder(spark, f"{output_dir}/repaired").publish() as path:
        snapshot = FolderTables(spark, path, columns=source.columns)
        run_concurrently(
            spark,
            lambda: repair_lots().write.parquet(snapshot.path(LOTS)),
            lambda: repair_documents().write.parquet(snapshot.path(DOCUMENTS)),
        )
    diff_df = _diff_statuses(lots, snapshot).unionByName(
        _diff_inserted_documents(documents, snapshot)
    )
    changes_df = write_table(diff_df, f"{output_dir}/changes")
    counts = count_outcomes(changes_df, "table_name", (LOTS, DOCUMENTS))
    return finish_job("repair source", changes_df, **counts)


def _diff_statuses(lots: DataFrame, snapshot: Tables) -> DataFrame:
    before_df = lots.select("id", col("rmq_status").alias("old_value"))
    after_df = snapshot[LOTS].select("id", col("rmq_status").alias("new_value"))
    return (
        before_df.join(after_df, "id")
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            lit(LOTS).alias("table_name"),
            col("id").cast("string").alias("row_key"),
            lit(snapshot.stored_name(LOTS, "rmq_status")).alias("column_name"),
            "old_value",
            "new_value",
        )
    )


def _diff_inserted_documents(documents: DataFrame, snapshot: Tables) -> DataFrame:
    change_structs = (
        struct(
            lit(snapshot.stored_name(DOCUMENTS, column)).alias("column_name"),
            lit(None).cast("string").alias("old_value"),
            col(column).cast("string").alias("new_value"),
        )
        for column in _DOCUMENT_AUDIT_COLUMNS
    )
    with_id_df = snapshot[DOCUMENTS].filter(col("doc_id").isNotNull())
    return anti_join(with_id_df, documents, ["doc_id"]).select(
        lit(DOCUMENTS).alias("table_name"),
        col("contract_number").alias("row_key"),
        inline(array(*change_structs)),
    )
