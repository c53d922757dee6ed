"""Physical plan tests for scan counts, shuffles and skew handling."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id, uuid, when

from lotmend import session
from lotmend.operators import joins, ordered
from lotmend.queries import get_all_queries
from tests.support import collect_multiset, configured, get_executed_plan

QUERIES = get_all_queries()

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_plan_operators(df):
    """Yield the name and output columns of each operator in the initial physical plan."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        yield node.nodeName(), re.findall(r"(\w+)#", node.output().mkString(","))
        stack += [node.children().apply(i) for i in range(node.children().size())]


def get_shuffle_columns(df):
    return [columns for name, columns in get_plan_operators(df) if name == "Exchange"]


@pytest.mark.parametrize(
    "name", ["contract_advance_vat", "list_profile", "union_lists"]
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, name):
    assert get_shuffle_columns(QUERIES[name](spark, sample_dir)) == []


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("payload_totals_check", 1),
        ("delivery_split_check", 1),
        ("payload_member_census", 1),
        ("result_revisions", 1),
        ("reply_latency", 1),
        ("lot_state_changes", 1),
        ("resend_effectiveness", 2),
        ("rejection_reasons", 2),
        ("approx_noisy_lots", 1),
        ("funding_by_account", 3),
    ],
)
def test_history_is_scanned_once_and_raw_json_is_not_shuffled(
    spark, sample_dir, name, most_shuffles
):
    df = QUERIES[name](spark, sample_dir)
    operator_names = [name for name, _ in get_plan_operators(df)]
    assert sum(name.startswith("Scan parquet") for name in operator_names) == 1
    assert not [
        name
        for name in operator_names
        if re.search("Python|Cartesian|NestedLoop", name)
    ]
    assert len(get_shuffle_columns(df)) <= most_shuffles
    assert not {"request", "response"} & {
        column for columns in get_shuffle_columns(df) for column in columns
    }


@pytest.mark.parametrize(
    "name",
    [
        "lot_state_changes",
        "result_revisions",
        "reply_latency",
        "resend_effectiveness",
        "method_transitions",
        "reconcile_reported_contracts",
    ],
)
def test_history_is_scanned_once_when_a_lot_is_split_into_slices(
    spark, awkward_dir, monkeypatch, name
):
    materialized_dfs = []

    def work_table_spy(df, label):
        materialized_dfs.append(df)
        return session.work_table(df, label)

    monkeypatch.setattr(ordered, "work_table", work_table_spy)
    with configured(spark, {ordered.ROWS_PER_SLICE_CONF: "10"}):
        result = QUERIES[name](spark, awkward_dir)
    history_readers = [
        df
        for df in [*materialized_dfs, result]
        if "lot_history" in str(df.inputFiles())
    ]
    assert history_readers == materialized_dfs[:1]
    assert (
        sum(
            name.startswith("Scan parquet")
            for name, _ in get_plan_operators(materialized_dfs[0])
        )
        == 1
    )
    assert not {"request", "response"} & set(materialized_dfs[0].columns)


@pytest.mark.parametrize("name", ["reconcile_lists", "list_near_misses"])
def test_symmetric_difference_uses_single_scan(spark, sample_dir, name):
    df = QUERIES[name](spark, sample_dir)
    assert (
        sum(name.startswith("Scan parquet") for name, _ in get_plan_operators(df)) == 1
    )


def test_latest_result_uses_partial_window_group_limit(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["payload_totals_check"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "EqualTo(method,RESULTAT)" in plan and "response" not in plan


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir):
    assert (
        get_executed_plan(QUERIES["result_revisions"](spark, sample_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_to_aggregated_lookup_splits_skewed_partition(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), uuid().alias("filler")
    )
    lookup = (
        spark.range(100)
        .groupBy(col("id").cast("int").cast("long").alias("key"))
        .count()
    )
    with configured(spark, LOW_SKEW_THRESHOLDS):
        assert "skew=true" in get_executed_plan(
            joins.join_lookup(facts, lookup, ["key"], how)
        )
        assert "skew=true" not in get_executed_plan(facts.join(lookup, "key", how))


def test_left_join_handles_right_side_skew(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    right = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), uuid().alias("name")
    )
    with configured(spark, LOW_SKEW_THRESHOLDS):
        joined = joins.skew_safe_left_join(
            spark.range(-1, 2).toDF("key"), right, ["key"]
        )
        assert "skew=true" in get_executed_plan(joined)
        assert collect_multiset(joined, "key") == {(-1,): 1, (0,): 20_000, (1,): 1}


def test_left_join_scans_and_shuffles_left_side_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (0, None)]
    left = spark.createDataFrame(rows, "key int, own string")
    right = spark.createDataFrame(
        [(1, "x"), (1, "x"), (None, "y")], "key int, other string"
    )
    with configured(spark, NO_BROADCAST):
        joined = joins.skew_safe_left_join(left, right, ["key"])
        assert (
            len(
                re.findall(r"Scan ExistingRDD\[key#\d+,own#", get_executed_plan(joined))
            )
            == 1
        )
        assert collect_multiset(joined) == collect_multiset(
            left.join(right, "key", "left")
        )
        assert collect_multiset(
            joins.skew_safe_left_join(left, right.limit(0), ["key"]), "key", "own"
        ) == collect_multiset(left)


def test_many_to_many_join_spreads_hot_key_across_partitions(spark):
    key = when(col("id") < 400, 0).when(col("id") < 490, col("id")).alias("key")
    left, right = (spark.range(500).select(key, col("id").alias(name)) for name in "ab")
    joined = joins.join_many_to_many(left, right, "key", pairs_per_share=2_000)
    assert collect_multiset(joined) == collect_multiset(left.join(right, "key"))
    assert max(collect_multiset(joined, spark_partition_id()).values()) < 400 * 400 / 3


def test_intermediate_data_is_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert session.new_work_dir(spark, "job").startswith(f"{shared_dir}/job-")
    session.checkpoint(spark.range(1))
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_shared_dir(monkeypatch):
    monkeypatch.setenv(session.LOCAL_WORK_DIR_ENV_VAR, "/on/one/machine")
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="shared by all executors"):
        session.get_shared_dir(mock_spark)
    mock_spark.sparkContext.master = "local[2]"
    assert session.get_shared_dir(mock_spark) == "/on/one/machine"
