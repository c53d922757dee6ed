"""Tests for sketch accuracy, risk model holdout performance and rejection reason clustering."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    to_date,
    when,
    xxhash64,
)

from lotmend.jobs import risk
from lotmend.plans import contracts, themes, traffic
from lotmend.queries import history as history_queries
from lotmend.sources.tables import FolderTables
from tests.support import collect_multiset, read_rows


def high_volume_history(spark):
    """Build three days of history with far more distinct lots than a sketch can track.

    Some lots have a message share close to the heavy-hitter threshold.
    """
    bucket = pmod(xxhash64("id"), 1000)
    hot_lot_id = when(bucket < 300, -1).when(bucket < 353, -2).when(bucket < 390, -3)
    return spark.range(300_000, numPartitions=7).select(
        hot_lot_id.otherwise(pmod(F.hash("id"), 90_000)).cast("long").alias("lot_id"),
        expr(
            "make_timestamp_ntz(2025, 1 + int(id % 3 / 2), 1 + id % 3, 0, 0, 0) AS created_at"
        ),
        lit("RESULTAT").alias("method"),
    )


@pytest.fixture(params=["medium_dir", "awkward_dir", "busy"])
def log(spark, request):
    if request.param == "busy":
        return high_volume_history(spark)
    return FolderTables(spark, request.getfixturevalue(request.param))["lot_history"]


def exact_counts(history_df):
    valid_df = history_df.dropna(subset=["lot_id", "created_at"])
    return valid_df.groupBy(to_date("created_at"), "method", "lot_id").count().collect()


def test_active_lot_estimates_are_within_tolerance(log):
    lots, message_counts = defaultdict(set), Counter()
    for day, method, lot, count in exact_counts(log.dropna(subset="method")):
        for period in (str(day), f"{day:%Y-%m}", "all"):
            lots[period, method].add(lot)
            message_counts[period, method] += count
    actual = traffic.active_lots(log).collect()
    assert {
        (row.period, row.method): row.message_count for row in actual
    } == message_counts
    for row in actual:
        exact_count = len(lots[row.period, row.method])
        assert abs(row.active_lots - exact_count) <= max(0.05 * exact_count, 2)


def test_heavy_hitter_estimates_are_within_tolerance(log):
    counts, totals = Counter(), Counter()
    for day, _, lot, count in exact_counts(log):
        counts[day, lot] += count
        totals[day] += count
    actual = traffic.find_heavy_hitter_lots(log).collect()
    heavy_hitters = {
        key for key, count in counts.items() if count * 20 >= totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for day, lot, estimate, total in actual:
        assert total == totals[day] and counts[day, lot] * 25 >= total
        assert abs(estimate - counts[day, lot]) * 100 <= total


@pytest.mark.parametrize("copies", [1, 200])
def test_amount_quantiles_are_within_rank_tolerance(spark, awkward_dir, copies):
    contracts_df = FolderTables(spark, awkward_dir)["contracts"]
    offset = explode(sequence(lit(0), lit(copies - 1)))
    adjusted_amount = (col("contract_sum") - col("less")).cast("decimal(18,2)")
    contracts_df = contracts_df.withColumn("less", offset).withColumn(
        "contract_sum", adjusted_amount
    )
    groups = defaultdict(list)
    for amount, date in sorted(
        contracts_df.select("contract_sum", "contract_date").dropna().collect()
    ):
        groups[date.date().replace(day=1), 15 if amount >= 10**9 else 30].append(amount)
    actual = contracts.estimate_amount_quantiles(contracts_df).collect()
    assert {row[:2]: row.contract_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        amounts = groups[row[:2]]
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in contracts.QUANTILES.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.01 * len(amounts) + 1
            )


def verdict(message):
    if message["method"] == "ERROR_INFO":
        return True
    try:
        state = json.loads(message["response"])["PAYLOAD"]["STATE"]
    except (TypeError, ValueError, KeyError):
        return None
    return (
        {"2": False, "3": True}.get(str(state))
        if message["method"] == "CONTRACT_INFO"
        else None
    )


def test_first_result_per_lot_is_labeled_with_next_verdict(spark, data_dir):
    messages_by_lot = defaultdict(list)
    expected = Counter()
    for message in read_rows(data_dir, "lot_history"):
        if None not in (message["lot_id"], message["created_at"]):
            messages_by_lot[message["lot_id"]].append(message)
    for lot, messages in messages_by_lot.items():
        messages.sort(
            key=lambda message: (message["created_at"], message["history_id"])
        )
        first_idx = next(
            (i for i, m in enumerate(messages) if m["method"] == "RESULTAT"), None
        )
        if first_idx is not None and messages[first_idx]["created_at"] >= datetime(
            2025, 5, 1
        ):
            verdicts = (v for v in map(verdict, messages[first_idx:]) if v is not None)
            expected[lot, messages[first_idx]["history_id"], next(verdicts, None)] = 1
    scored_df = history_queries.predict_rejection(spark, data_dir)
    assert collect_multiset(scored_df.drop("risk")) == expected
    assert all(0 < row.risk < 1 for row in scored_df.collect())


def test_model_meets_holdout_auc_and_can_be_reloaded(spark, medium_dir, tmp_path):
    history_df = FolderTables(spark, medium_dir)["lot_history"]
    result = risk.train_and_score(history_df, f"{tmp_path}/all")
    rows = result.rows.collect()
    rejected, accepted = (
        [r.risk for r in rows if r.rejected is v] for v in (True, False)
    )
    concordant_pairs = sum((a < r) + (a == r) / 2 for r in rejected for a in accepted)
    assert result.counts["verdicts"] == len(rejected) + len(accepted) > 200
    assert result.counts["roc_area"] == pytest.approx(
        concordant_pairs / len(rejected) / len(accepted)
    )
    assert result.counts["roc_area"] > 0.75

    # Check for data leakage: a model trained without the later months must give the same scores.
    risk.train_and_score(
        history_df.filter("created_at < '2025-05-01'"), f"{tmp_path}/early"
    )
    requests_df = history_df.join(result.rows, "history_id", "left_semi").select(
        "history_id", "request"
    )
    rescored = risk.score_requests(requests_df, f"{tmp_path}/early").collect()
    expected = {row.history_id: row.risk for row in rows}
    assert {row.history_id: row.risk for row in rescored} == pytest.approx(expected)


def test_clusters_reasons_across_scripts_and_languages(spark):
    # These rejection reasons are synthetic.
    reasons = [
        ("неверный аванс", 90, []),
        ("ошибка аванса #", 20, []),
        ("avans xato", 10, []),
        ("номер пуст", 8, ["no_register_id"]),
        ("reestr raqami yo'q", 5, ["no_register_id"]),
        ("сервер занят", 7, []),
        ("", 3, []),
    ]
    schema = "reason string, message_count long, typical_faults array<string>"
    actual_df = themes.cluster_rejection_reasons(spark.createDataFrame(reasons, schema))
    assert collect_multiset(
        actual_df, "reason", "theme", "theme_message_count", "covered"
    ) == Counter(
        [
            ("неверный аванс", "неверный аванс", 120, True),
            ("ошибка аванса #", "неверный аванс", 120, True),
            ("avans xato", "неверный аванс", 120, False),
            ("номер пуст", "номер пуст", 13, False),
            ("reestr raqami yo'q", "номер пуст", 13, False),
            ("сервер занят", "сервер занят", 7, False),
            ("", "", 3, False),
        ]
    )


def test_every_rejection_has_one_theme(spark, data_dir):
    clustered_df = history_queries.cluster_error_texts(spark, data_dir)
    reasons_df = history_queries.rejection_reasons(spark, data_dir)
    assert collect_multiset(
        clustered_df, "reason", "message_count"
    ) == collect_multiset(reasons_df, "reason", "message_count")
    assert set(collect_multiset(clustered_df, "theme")) < set(
        collect_multiset(clustered_df, "reason")
    )
