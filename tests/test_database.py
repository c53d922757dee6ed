"""Tests for JDBC reads and write-back.

Derby runs embedded and in memory, so no server or port is needed.
"""

import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from lotmend.jobs.documents import create_missing_documents
from lotmend.jobs.snapshots import load_latest_snapshot, take_snapshot
from lotmend.sources.database import DatabaseTables
from lotmend.sources.tables import SchemaMismatch
from tests.support import collect_multiset, table

SIGNED_AT = datetime(2025, 4, 7, 16, 32, 7, 269237)
LOT_IDS = [1, 1, 40, 99, None]
SETUP_STATEMENTS = [
    "CREATE TABLE deals (id INT, status_id INT)",
    "CREATE TABLE error_info (lot_id VARCHAR(20))",
    "CREATE TABLE sales.signed (contract_number VARCHAR(20), customer_company_id INT,"
    " provider_company_id BIGINT, contract_sum DECIMAL(12, 2), lot_id INT, deal_id BIGINT,"
    " contract_date TIMESTAMP)",
    *(
        f"INSERT INTO sales.signed VALUES ('Н1', 5, 6, 13.08, {lot or 'NULL'}, NULL, '{SIGNED_AT}')"
        for lot in LOT_IDS
    ),
    "CREATE TABLE contract_documents (contract_number VARCHAR(20), buyer INT,"
    " provider_id INT, lot_id DECIMAL(20), is_qrcode_generated BOOLEAN, doc_id VARCHAR(36))",
    "CREATE TABLE features (id INT, name VARCHAR(99), standard_feature_id INT,"
    " position_number INT)",
    """INSERT INTO features VALUES (1, '{"uz": "a"}', 7, 1), (2, '{"uz": "b"}', 7, NULL),"""
    """ (3, '{"uz": "c"}', 7, 9)""",
]


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    statement = spark._jvm.java.sql.DriverManager.getConnection(url).createStatement()
    for sql in SETUP_STATEMENTS:
        statement.execute(sql)
    name_mappings = {"contracts": "sales.signed"}, {
        "contract_documents": {"customer_id": "buyer"}
    }
    yield DatabaseTables(spark, url, {}, *name_mappings, partitions=4)
    staging_tables = statement.executeQuery(
        "SELECT 1 FROM sys.systables WHERE tablename LIKE 'LOTM%'"
    )
    assert not staging_tables.next()


def test_snapshot_uses_partitioned_reads(spark, database, tmp_path):
    assert database["contracts"].rdd.getNumPartitions() == 4
    take_snapshot(database, f"{tmp_path}/out", ["contracts", "deals"])
    snapshot = load_latest_snapshot(spark, f"{tmp_path}/out")
    expected = Counter(
        ("Н1", 5, 6, Decimal("13.08"), lot, None, SIGNED_AT) for lot in LOT_IDS
    )
    assert (
        collect_multiset(snapshot["contracts"]) == expected
        and snapshot["deals"].isEmpty()
    )
    with pytest.raises(SchemaMismatch):
        database["error_info"]


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, database):
    duplicates_df = table(spark, "features", {"id": 3}, {"id": 3}, {"id": 4}, {"id": 4})
    assert database.update("features", duplicates_df, "id", ["position_number"]) == 1
    assert database.insert_missing("features", duplicates_df.select("id"), "id") == 1
    null_position_df = database["features"].filter("position_number IS NULL")
    assert collect_multiset(null_position_df, "id") == Counter([(2,), (3,), (4,)])


def test_document_insert_is_idempotent_with_stale_snapshot(spark, database, tmp_path):
    empty_documents_df = table(spark, "contract_documents")
    for _ in range(2):
        result = create_missing_documents(
            database["contracts"], empty_documents_df, str(tmp_path), database
        )
    assert collect_multiset(database["contract_documents"]) == collect_multiset(
        result.rows
    )
    assert result.counts == {"inserted": 1}
