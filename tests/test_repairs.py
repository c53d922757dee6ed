"""Tests for the repair jobs: behavior on hand-built cases, outputs and idempotency."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from lotmend.jobs.documents import create_missing_documents
from lotmend.jobs.snapshots import load_latest_snapshot
from lotmend.jobs.source_repair import REQUIRED_TABLES, repair_source
from lotmend.queries import contracts
from lotmend.session import work_table
from lotmend.sources.stored import read_stored_table
from lotmend.sources.tables import FolderTables, DataFrameTables, SchemaMismatch
from tests.awkward import make_document_id, make_result_message, write_tables
from tests.support import (
    collect_multiset,
    read_rows,
    run_sql,
    table,
)

REJECTED = ("CONTRACT_INFO", '{"PAYLOAD": {"STATE": 3, "MSG": "Неверный АВАНС"}}')
ACCEPTED = ("CONTRACT_INFO", '{"PAYLOAD": {"STATE": 2}}')


def sent(**overrides):
    message = make_result_message(lot=1)
    message["PAYLOAD"].update(overrides)
    return "RESULTAT", json.dumps(message)


# Maps each lot to its contract numbers and ordered messages. The malformed messages are synthetic.
CASES = {
    1: (["N-ready", "N-same-lot"], [("RESULTAT", "{old"), sent(), REJECTED]),
    2: (["N-half-bad"], [sent(), REJECTED]),
    3: (["N-half-bad"], [("RESULTAT", None), ACCEPTED]),
    4: (["N-sent-no-doc"], [sent(), REJECTED, ACCEPTED]),
    5: (["K-no-doc"], [sent(), REJECTED]),
    6: (["K-cut-off"], [("RESULTAT", '{"PAYLOAD": {'), REJECTED]),
    7: (["K-no-links"], [sent(LINKS=[]), REJECTED]),
    8: (["K-short-link"], [sent(LINKS=[{"LINK": "#"}]), REJECTED]),
    9: (["K-null-payment"], [sent(GRAFICS=[None, {}]), REJECTED]),
    10: (["K-no-goods"], [sent(SPECIFICATIONS=None), REJECTED]),
    11: (["K-quoted-number"], [sent(SROK="30"), REJECTED]),
    12: (["N-never-sent"], [REJECTED, ("SUCCESS_INFO", "<html>")]),
}


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory):
    contract_lots = [
        (number, lot) for lot, (numbers, _) in CASES.items() for number in numbers
    ]
    requested_numbers = [*dict(contract_lots), "N-ready", "n-ready"]
    signed_at = datetime(2025, 5, 1)
    rows = {
        "lot_history": [
            (lot * 10 + i, 100 + lot, datetime(2025, 5, 1, i), method)
            + ((text, None) if method == "RESULTAT" else (None, text))
            for lot, (_, messages) in CASES.items()
            for i, (method, text) in enumerate(messages)
        ],
        "lots": [(900 + lot, 100 + lot, lot, "RESULTAT") for lot in CASES],
        "contracts": [
            (n, 1, 2, Decimal("113.08"), lot, 1, signed_at) for n, lot in contract_lots
        ],
        "contract_documents": [
            (n, 1, 2, lot, True, "junk" if "no-doc" in n else make_document_id(lot))
            for n, lot in contract_lots
        ],
        "error_info": [(100 + lot,) for lot in CASES if lot != 2],
        "contract_requests": list(enumerate(requested_numbers)),
    }
    return FolderTables(spark, write_tables(tmp_path_factory.mktemp("cases"), rows))


@pytest.fixture
def tables(spark, sample_dir):
    return FolderTables(spark, sample_dir)


def test_creates_missing_documents(spark, data_dir):
    has_valid_doc_id = (
        "regexp_full_match(doc_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')"
    )
    documented_numbers = run_sql(
        f"SELECT contract_number FROM contract_documents WHERE {has_valid_doc_id}",
        data_dir,
    )[1]
    required_columns = (
        "contract_number",
        "lot_id",
        "customer_company_id",
        "provider_company_id",
    )
    contract_rows = [
        tuple(map(row.get, required_columns))
        for row in read_rows(data_dir, "contracts")
    ]
    undocumented_rows = [
        row
        for row in contract_rows
        if None not in row and row[:1] not in documented_numbers
    ]
    expected_by_number = {
        row[0]: (*row, False) for row in sorted(undocumented_rows, reverse=True)
    }

    inserted = contracts.create_missing_documents(spark, data_dir)
    columns = (
        "contract_number",
        "lot_id",
        "customer_id",
        "provider_id",
        "is_qrcode_generated",
    )
    assert collect_multiset(inserted, *columns) == Counter(expected_by_number.values())
    assert len(collect_multiset(inserted, "doc_id")) == len(expected_by_number) > 0


def test_document_creation_is_idempotent(spark, tables, tmp_path):
    documents = tables["contract_documents"]
    inserted = create_missing_documents(
        tables["contracts"], documents, str(tmp_path)
    ).rows
    stored = read_stored_table(spark, tmp_path / "contract_documents")
    assert collect_multiset(stored) == collect_multiset(documents) + collect_multiset(
        inserted
    )
    rerun = create_missing_documents(tables["contracts"], stored, str(tmp_path))
    assert rerun.counts == {"inserted": 0}
    assert collect_multiset(
        read_stored_table(spark, tmp_path / "contract_documents")
    ) == collect_multiset(stored)


def test_reassigned_document_id_is_not_reused(spark, cases, tmp_path):
    contract_df = cases["contracts"].filter("contract_number = 'N-ready'")
    documents = table(spark, "contract_documents")
    for _ in range(3):
        inserted = create_missing_documents(contract_df, documents, str(tmp_path)).rows
        documents = documents.union(
            inserted.withColumn("contract_number", lit("refiled"))
        )
    assert list(collect_multiset(documents, "doc_id").values()) == [1, 1, 1]


def test_repair_preserves_source_column_names_and_types(spark, cases, tmp_path):
    column_mapping = {
        "lots": {"rmq_status": "State"},
        "contract_documents": {"customer_id": "buyer"},
    }
    source_dfs = {
        name: cases[name]
        .withColumnsRenamed(column_mapping.get(name, {}))
        .withColumns(
            {"lot_id": col("lot_id").cast("decimal(25,2)"), "note": lit("kept")}
        )
        for name in REQUIRED_TABLES
    }
    changes = repair_source(
        DataFrameTables(spark, source_dfs, column_mapping), str(tmp_path)
    )
    assert changes.counts == {"lots": 2, "contract_documents": 8}
    assert ("lots", "901", "State", "RESULTAT", "ERROR_INFO") in collect_multiset(
        changes.rows
    )
    assert ("contract_documents", "K-no-doc", "lot_id", None, "5") in collect_multiset(
        changes.rows
    )
    snapshot = load_latest_snapshot(spark, f"{tmp_path}/repaired")
    repaired_dfs = {name: snapshot.stored(name) for name in column_mapping}
    assert all(
        repaired_dfs[name].dtypes == source_dfs[name].dtypes for name in column_mapping
    )
    assert collect_multiset(source_dfs["contract_documents"]) < collect_multiset(
        repaired_dfs["contract_documents"]
    )
    assert repair_source(
        DataFrameTables(spark, source_dfs | repaired_dfs, column_mapping), str(tmp_path)
    ).rows.isEmpty()

    with pytest.raises(SchemaMismatch, match="rmq_status is missing"):
        repair_source(DataFrameTables(spark, source_dfs), f"{tmp_path}/refused")
    for invalid_id in ("0.5", "9223372036854775808"):
        errors = source_dfs["error_info"].withColumn("lot_id", lit(Decimal(invalid_id)))
        with pytest.raises(SchemaMismatch, match=f"lot_id holds {invalid_id}"):
            source = DataFrameTables(
                spark, source_dfs | {"error_info": errors}, column_mapping
            )
            repair_source(source, f"{tmp_path}/refused")
    assert not (tmp_path / "refused").exists()
