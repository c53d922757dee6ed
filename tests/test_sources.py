"""Tests for text files, stored tables, snapshots and incremental loads."""

import gzip
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from lotmend.jobs.increments import LatestResults, MonthlyArchive
from lotmend.jobs.snapshots import load_latest_snapshot, take_snapshot
from lotmend.queries import upkeep
from lotmend.schemas import DATABASE_TABLES, TABLE_SCHEMAS
from lotmend.sources.stored import MergeOnReadTable, AtomicTable
from lotmend.sources.tables import FolderTables, SchemaMismatch, conform_to_schema
from tests.awkward import BOM
from tests.support import (
    Stopped,
    assert_matches_sql,
    collect_multiset,
    stopping_before,
    table,
)

TEXT_FRAGMENTS = ["007", "Я🙂", " ", ",", ",", "\n", "\r\n", "\r"]
LONG_TEXT = "".join(random.Random(5).choices(TEXT_FRAGMENTS, k=900))
FILES = {
    "empty.txt": "",
    "an empty 100% + more.txt": "",
    "mark only.txt": BOM,
    "name with 100% + more.txt": "a,,b,",
    "marked.txt": f"{BOM}a,b,\n",
    "marked and closed.txt": f"{BOM}a\r\nb,",
    "unclosed.txt": 'a\n\n"b,c"',
    "separator.txt": ",",
    "long.txt": LONG_TEXT,
    "long and closed.txt": f"{BOM}{LONG_TEXT},",
}


def test_atomic_table_exposes_only_committed_writes(spark, tmp_path):
    atomic_table = AtomicTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        atomic_table.read()
    initial_df = atomic_table.replace(spark.range(2))
    with stopping_before("-add"), pytest.raises(Stopped):
        atomic_table.append(spark.range(7, 9), "batch-0")
    assert collect_multiset(atomic_table.read()) == collect_multiset(initial_df)
    atomic_table.append(spark.range(2, 3), "batch-0")
    atomic_table.append(spark.range(2, 3), "batch-0")
    atomic_table.replace(atomic_table.read().select((col("id") * 10).alias("id")))
    atomic_table.append(spark.range(2, 3), "batch-0")
    assert sorted(collect_multiset(atomic_table.read()).elements()) == [
        (0,),
        (10,),
        (20,),
    ]
    assert initial_df.count() == len(atomic_table.versions.superseded()) == 2


def test_merge_on_read_table_compacts_automatically(spark, tmp_path):
    batch_df = spark.range(3).withColumn("n", lit(1).cast("long"))
    totals = MergeOnReadTable(
        spark,
        str(tmp_path),
        batch_df.schema,
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
        2,
    )
    for batch_id in (0, 1, 2, 2, 3):
        totals.merge(batch_df, f"batch-{batch_id}")
        assert len(totals.parts.versions.current()) <= 2
    assert collect_multiset(totals.read(), "n") == {(4,): 3}


def test_snapshot_matches_source_and_is_published_atomically(
    spark, awkward_dir, sample_dir, tmp_path
):
    source = FolderTables(spark, awkward_dir)
    take_snapshot(source, str(tmp_path))
    with stopping_before("-full"), pytest.raises(Stopped):
        take_snapshot(FolderTables(spark, sample_dir), str(tmp_path))
    snapshot = load_latest_snapshot(spark, str(tmp_path))
    for name in DATABASE_TABLES:
        assert collect_multiset(snapshot[name]) == collect_multiset(source[name])


def test_rejects_incompatible_source_schema(spark, tmp_path):
    spark.sql("SELECT '1' AS id").write.parquet(f"{tmp_path}/deals.parquet")
    with pytest.raises(
        SchemaMismatch, match="id is string, not bigint; status_id is missing"
    ):
        take_snapshot(FolderTables(spark, tmp_path), f"{tmp_path}/out", ["deals"])
    assert not (tmp_path / "out").exists()
    narrow_types_df = spark.sql("SELECT 1 AS ID, 2S AS status_id, 'x' AS extra")
    upcast_df = conform_to_schema(narrow_types_df, TABLE_SCHEMAS["deals"], "deals")
    assert upcast_df.dtypes == [("id", "bigint"), ("status_id", "int")]
    with pytest.raises(SchemaMismatch):
        FolderTables(spark, tmp_path, verify=True)["deals"]
    with pytest.raises(SchemaMismatch):
        conform_to_schema(
            spark.sql("SELECT 1L AS id, 2L AS status_id"),
            TABLE_SCHEMAS["deals"],
            "deals",
        )


def test_archive_loads_rows_exactly_once_across_failures_and_reruns(
    spark, awkward_dir, tmp_path
):
    history = FolderTables(spark, awkward_dir)["lot_history"]
    with stopping_before("_loads", after=2), pytest.raises(Stopped):
        MonthlyArchive(spark, str(tmp_path)).catch_up(history, increments=4)
    archive = MonthlyArchive(spark, str(tmp_path))
    loaded = history.filter(col("history_id") <= archive.loaded_through())
    assert 0 < loaded.count() < history.count()
    archive.load(loaded)
    assert collect_multiset(archive.read().drop("log_month")) == collect_multiset(
        loaded
    )

    archive.catch_up(history)
    archive.catch_up(history)
    assert collect_multiset(archive.read().drop("log_month")) == collect_multiset(
        history
    )
    partitions = {path.name for path in tmp_path.glob("log_month=*")}
    assert partitions == {
        f"log_month={row.log_month}" for row in archive.months().collect()
    }
    assert "log_month=unknown" in partitions


def test_latest_results_are_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    history = FolderTables(spark, awkward_dir)["lot_history"]
    with stopping_before("-add", after=3), pytest.raises(Stopped):
        LatestResults(spark, str(tmp_path)).catch_up(history, increments=7)
    latest = LatestResults(spark, str(tmp_path))
    for upper_bound in (-5, 3000, 3000, None, None):
        latest.load(history, upper_bound)
    assert_matches_sql(latest.read(), upkeep.upsert_latest_results, awkward_dir)


def test_late_arriving_row_is_loaded_exactly_once(spark, tmp_path):
    archive = MonthlyArchive(spark, f"{tmp_path}/archive")
    latest = LatestResults(spark, f"{tmp_path}/latest")
    for ids in ([1, 3], [1, 2, 3, 4], [1, 2, 3, 4]):
        rows = ({"history_id": i, "lot_id": i % 2, "method": "RESULTAT"} for i in ids)
        history = table(spark, "lot_history", *rows)
        archive.load(history)
        latest.load(history)
    assert collect_multiset(archive.read(), "history_id") == Counter(zip([1, 2, 3, 4]))
    assert collect_multiset(latest.read(), "history_id", "result_count") == Counter(
        [(3, 2), (4, 2)]
    )
