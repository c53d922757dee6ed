"""Joins from contracts to lots and messages across the two lot id spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotmend.operators.joins import join_many_to_many


def with_new_lot_id(contracts: DataFrame) -> DataFrame:
    """Rename ``lot_id`` to ``new_lot_id`` to match the join key in the lots table."""
    return contracts.withColumnRenamed("lot_id", "new_lot_id")


def get_lot_id_mapping(lots: DataFrame) -> DataFrame:
    """Return distinct pairs of marketplace ``new_lot_id`` and budget office ``lot_id``."""
    return lots.select("new_lot_id", "lot_id").dropna().distinct()


def get_linked_lots(contracts: DataFrame, lots: DataFrame, column: str) -> DataFrame:
    """Return distinct pairs of a contract's non-null ``column`` value and its linked ``lot_id``."""
    contract_lots = (
        with_new_lot_id(contracts).select(column, "new_lot_id").dropna().distinct()
    )
    return (
        join_many_to_many(contract_lots, get_lot_id_mapping(lots), "new_lot_id")
        .select(column, "lot_id")
        .distinct()
    )


def join_contract_messages(
    history: DataFrame, lots: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Join messages to lots and contracts, returning one row per matching combination."""
    contract_amounts = with_new_lot_id(contracts).select(
        "contract_number", "contract_sum", "new_lot_id"
    )
    contract_lots = join_many_to_many(
        contract_amounts, lots.withColumnRenamed("id", "lot_row_id"), "new_lot_id"
    )
    return join_many_to_many(
        history.drop("request", "response"), contract_lots, "lot_id"
    ).select(
        "contract_number",
        "contract_sum",
        "lot_row_id",
        "lot_id",
        "history_id",
        "created_at",
        "method",
    )
