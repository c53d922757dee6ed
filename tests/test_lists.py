"""Tests for the text output and reported counts of the key list jobs."""

import pytest

from lotmend.jobs import lists
from lotmend.plans.lists import profile_lists
from lotmend.sources.tables import FolderTables
from tests.support import collect_multiset, table, read_output_lines


def test_list_with_over_a_million_values_is_written_as_one_record(spark, tmp_path):
    values_df = spark.range(1_000_050).selectExpr(
        "1L AS pair_id", "id + 1 AS pos", "string(id) value"
    )
    pairs = lists.ListPairs(
        spark.range(1, 3).toDF("pair_id"), values_df.filter("pos = 1"), values_df
    )
    lists.only_in_second(pairs, str(tmp_path))
    expected = ",".join(map(str, range(1, 1_000_050)))
    assert read_output_lines(spark, tmp_path / "only_in_second/text") == [expected, ""]


def test_difference_counts_match_list_profile(spark, awkward_dir, tmp_path):
    pairs_df = FolderTables(spark, awkward_dir)["list_pairs"]
    difference = lists.only_in_first(
        lists.ListPairs.from_table(pairs_df), str(tmp_path)
    )
    expected_df = profile_lists(pairs_df).selectExpr(
        "pair_id",
        "first_distinct",
        "second_distinct",
        "first_distinct - shared_distinct",
    )
    assert collect_multiset(difference.counts) == collect_multiset(expected_df)
    expected_lines = [row.line for row in sorted(difference.rows.collect())]
    assert read_output_lines(spark, tmp_path / "only_in_first/text") == expected_lines
