"""Tests for the join, aggregate, update and sequence operators on small DataFrames."""

import random
from collections import Counter
from datetime import datetime
from itertools import accumulate, groupby
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotmend.operators import aggregates, joins, ranks, rows, sequences, updates
from lotmend.operators.ordered import (
    ROWS_PER_SLICE_CONF,
    Lead,
    OrderedGroups,
    Lag,
    RowNumber,
    RunningSum,
)
from tests.support import collect_multiset, configured


def make_sequences_df(spark, value_type="int", **values_by_key):
    """Build a DataFrame with one (``key``, ``pos``, ``value``) row per list element."""
    records = [
        (key, i, v)
        for key, items in values_by_key.items()
        for i, v in enumerate(items, start=1)
    ]
    return spark.createDataFrame(records, f"key string, pos int, value {value_type}")


@pytest.fixture(params=["1000000", "16"], ids=["whole", "sliced"])
def slicing(spark, request):
    with configured(spark, {ROWS_PER_SLICE_CONF: request.param}):
        yield request.param == "16"


@pytest.fixture(scope="module")
def skewed():
    """Return value lists by key, skewed toward two hot keys, one of which is null."""
    rng = random.Random(1)
    sizes = {"hot": 700, None: 400, "single": 1, **{f"k{i}": 5 for i in range(30)}}
    return {
        key: rng.choices([1, 1, 1, 2, 9, None], k=size) for key, size in sizes.items()
    }


def make_shuffled_df(spark, values_by_key):
    records = [
        (key, i, v)
        for key, items in values_by_key.items()
        for i, v in enumerate(items, start=1)
    ]
    random.Random(2).shuffle(records)
    return spark.createDataFrame(records, "key string, pos int, value int")


def test_scan_matches_reference(spark, skewed, slicing):
    df = make_shuffled_df(spark, skewed)
    groups = OrderedGroups(df, ["key"], ["pos"])
    assert (groups.cut_count > 10) == slicing
    scanned_df = groups.scan(
        df, n=RowNumber(), total=RunningSum("value"), a=Lag("value"), b=Lead("value")
    )
    expected = Counter()
    for key, values in skewed.items():
        totals = accumulate(value or 0 for value in values)
        for i, row in enumerate(
            zip(totals, [None, *values], [*values[1:], None]), start=1
        ):
            expected[(key, i, i, *row)] += 1
    assert collect_multiset(scanned_df.drop("value")) == expected


def test_skewed_group_is_split_when_all_timestamps_tie(spark):
    df = spark.range(20_000).select(
        when(col("id") < 10_000, -1).otherwise(col("id")).alias("key"),
        lit(None).cast("timestamp_ntz").alias("time"),
        "id",
    )
    with configured(spark, {ROWS_PER_SLICE_CONF: "500"}):
        groups = OrderedGroups(df, ["key"], ["time", "id"])
    max_slice_size = (
        groups.sliced(df)
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 1_500
    assert groups.scan(df, n=RowNumber()).filter("key = -1 AND n <> id + 1").isEmpty()


def test_slice_boundary_count_does_not_grow_with_input_size(spark):
    with configured(spark, {ROWS_PER_SLICE_CONF: "8"}):
        counts = [
            OrderedGroups(spark.range(n), [], ["id"]).cut_count for n in (5_000, 50_000)
        ]
    assert counts[0] == counts[1] > 0


def test_collapse_consecutive_duplicates_matches_reference(spark, skewed, slicing):
    runs_df = sequences.collapse_consecutive_duplicates(
        make_shuffled_df(spark, skewed), ["key"], ["pos"], "value"
    )
    expected = Counter()
    for key, values in skewed.items():
        start = 1
        for run_no, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            next_start = end if end <= len(values) else None
            expected[key, run_no, start, value, end - start, next_start] = 1
            start = end
    assert (
        collect_multiset(
            runs_df, "key", "run_no", "pos", "value", "run_length", "next_run.pos"
        )
        == expected
    )


def test_lower_median_and_rank(spark, slicing):
    rng = random.Random(3)
    values_by_key = {
        "a": [rng.randrange(300) for _ in range(900)],
        None: [4, 1, 3, 2],
        "c": [7],
    }
    df = make_shuffled_df(spark, values_by_key)
    medians_df = ranks.lower_median(df, ["key"], "value")
    assert collect_multiset(medians_df) == Counter(
        (key, len(v), median_low(v)) for key, v in values_by_key.items()
    )
    scores = [value for values in values_by_key.values() for value in values]
    ranked_df = ranks.rank_descending(df, "value")
    expected = Counter(
        (score, 1 + sum(other > score for other in scores)) for score in scores
    )
    assert collect_multiset(ranked_df, "value", "rank") == expected


def test_find_first_available_number(spark, slicing):
    df = make_sequences_df(
        spark,
        a=[1, 2, 3, 2, 5],
        b=[3, 4, 5, 1, 12, 14, 13],
        c=[-2, None, -1, -1, -3],
        d=[0],
        e=list(range(1, 301)),
    )
    actual_df = sequences.find_first_available_number(df, ["key"], ["pos"], "value")
    expected = [("a", 3, 6, 6), ("b", 3, 12, 15), ("c", 2, -3, 0), ("d", 1, 0, 1)]
    assert collect_multiset(actual_df) == Counter([*expected, ("e", 300, 45150, 45150)])


def test_merge_keeps_duplicates_and_orders_left_first_on_ties(spark):
    left_df = make_sequences_df(spark, k=[1, 2, 4]).withColumn("side", lit("L"))
    right_df = make_sequences_df(spark, k=[1, 3, 4]).withColumn("side", lit("R"))
    merged = (
        sequences.merge_ordered(left_df, right_df, ["key"], ["value"])
        .orderBy("seq")
        .collect()
    )
    assert [f"{row.value}{row.side}" for row in merged] == [
        "1L",
        "1R",
        "2L",
        "3R",
        "4L",
        "4R",
    ]


def test_rows_matching_latest(spark):
    df = make_sequences_df(spark, a=[1, 2, 1], b=[None, 3, None])
    actual_df = sequences.rows_matching_latest(df, ["key"], ["pos"], "value")
    assert collect_multiset(actual_df) == Counter(
        [("a", 1, 1, False), ("a", 3, 1, True)]
    )


def test_majority_value_requires_strict_majority(spark):
    df = make_sequences_df(spark, a=[2, 2, 1], b=[1, 2], c=[None, None, 1], d=[1, None])
    actual_df = aggregates.majority_value(df, ["key"], "value")
    no_majority_rows = [
        ("b", 2, None, None),
        ("c", 3, None, None),
        ("d", 2, None, None),
    ]
    assert collect_multiset(actual_df) == Counter([("a", 3, 2, 2), *no_majority_rows])


def test_text_aggregates(spark):
    df = make_sequences_df(
        spark, "string", a=["flower", "flow", "flight", "flow"], b=["b", "a"], c=[None]
    )
    prefixes_df = aggregates.common_prefix(df, ["key"], "value")
    assert collect_multiset(prefixes_df) == Counter(
        [("a", 4, "fl"), ("b", 2, ""), ("c", 0, "")]
    )
    concatenated_df = aggregates.concat_group_values(df, ["key"], "value", ["pos"], "|")
    assert collect_multiset(concatenated_df) == Counter(
        [("a", "flower|flow|flight|flow"), ("b", "b|a"), ("c", "")]
    )
    counts_df = aggregates.count_values(df, ["key"])
    assert collect_multiset(counts_df) == Counter(
        [("a", 4, 3), ("b", 2, 2), ("c", 0, 0)]
    )


def test_null_safe_key_matching_is_opt_in(spark):
    df = make_sequences_df(spark, k=[None, 1])
    assert collect_multiset(joins.semi_join(df, df, ["value"]), "pos") == Counter(
        [(2,)]
    )
    assert joins.anti_join(df, df, ["value"], match_nulls=True).isEmpty()


def test_lookups_preserve_row_count(spark):
    keys_df = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "key string")
    lookup_df = make_sequences_df(spark, a=[9, 8])
    actual_df = joins.lookup_first(keys_df, lookup_df, ["key"], ["value"])
    assert collect_multiset(actual_df, "key", "value") == Counter(
        [("a", 8), ("a", 8), ("z", None), (None, None)]
    )
    with pytest.raises(joins.DuplicateKey, match="key='a' occurs 2 times"):
        joins.lookup_unique(keys_df, lookup_df, ["key"])


def test_latest_update_is_applied_even_if_null(spark):
    target_df = make_sequences_df(spark, a=[1], b=[2], c=[3])
    changes_df = aggregates.latest_per_key(
        make_sequences_df(spark, a=[10, 11], b=[5, None]), ["key"], ["pos"]
    )
    updated_df = updates.update_by_key(target_df, changes_df, ["key"], ["value"])
    assert collect_multiset(updated_df) == Counter(
        [("a", 1, 11), ("b", 1, None), ("c", 1, 3)]
    )


def test_only_first_match_is_updated(spark):
    df = make_sequences_df(spark, a=[56, 55, 55], b=[56])
    updated_df = updates.update_first_match(
        df, ["key"], col("value") == 55, ["pos"], {"value": lit(1)}
    )
    unchanged = [("a", 1, 56, False), ("a", 3, 55, False), ("b", 1, 56, False)]
    assert collect_multiset(updated_df) == Counter([("a", 2, 1, True), *unchanged])


def test_missing_field_error_propagates_to_whole_group(spark):
    df = make_sequences_df(spark, a=[1, None], b=[2]).withColumn(
        "lacks", rows.first_null_column(["pos", "value"])
    )
    flagged_df = rows.propagate_group_error(df, ["key"], "lacks")
    assert collect_multiset(flagged_df, "key", "lacks") == Counter(
        [("a", "value"), ("a", "value"), ("b", None)]
    )


def test_text_filters(spark):
    df = make_sequences_df(
        spark, "string", k=["n1", "I2", "Н3", "\t АВАНС  x\N{EM SPACE}", " ", None]
    )
    assert collect_multiset(
        rows.filter_by_prefixes(df, "value", ["N", "i"]), "pos"
    ) == Counter([(1,), (2,)])
    assert collect_multiset(
        rows.filter_containing(df, "value", "аванс"), "pos"
    ) == Counter([(4,)])
    cleaned_df = rows.clean_lines(df, drop_blank=True)
    assert sorted(row.value for row in cleaned_df.collect()) == [
        "I2",
        "n1",
        "АВАНС  x",
        "Н3",
    ]


def test_cutoff_is_inclusive(spark):
    cutoff = datetime(2025, 4, 7, 0, 0, 0, 5)
    records = [
        ("A", cutoff),
        ("B", cutoff),
        ("A", cutoff.replace(microsecond=4)),
        ("A", None),
    ]
    df = spark.createDataFrame(records, "status string, at timestamp_ntz")
    assert collect_multiset(
        rows.filter_status_since(df, {"status": ["A"]}, "at", cutoff)
    ) == Counter(records[:1])


def test_prefilter_broadcasts_only_small_key_sets(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert joins.prefilter_by_keys(df, keys_df, "id", max_keys=3).count() == 3
    large_df = spark.range(10_000)
    large_keys_df = spark.range(0, 10_000, 10)
    retained = collect_multiset(
        joins.prefilter_by_keys(large_df, large_keys_df, "id", max_keys=200)
    )
    assert collect_multiset(large_keys_df) <= retained and retained.total() < 1_500
    assert (
        joins.prefilter_by_keys(large_df, large_keys_df, "id", max_keys=2) is large_df
    )


def test_inverted_bloom_filter_returns_exact_complement(spark):
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 50)
    retained, excluded = (
        collect_multiset(joins.bloom_filter(df, keys_df, "id", 32, invert))
        for invert in (False, True)
    )
    assert retained + excluded == collect_multiset(df)
    assert collect_multiset(keys_df) <= retained and len(retained) < 100
