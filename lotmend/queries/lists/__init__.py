"""Queries over pairs of key lists: set differences, unions, formatting and contract lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotmend.jobs import lists as list_jobs
from lotmend.jobs.lists import ListPairs
from lotmend.plans import lists
from lotmend.session import new_work_dir
from lotmend.sources.tables import FolderTables


def _read_list_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTables(spark, data_dir)["list_pairs"]


def list_only_in_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values found only in the second list of each pair, with duplicates and positions."""
    pairs = ListPairs.from_table(_read_list_pairs(spark, data_dir))
    return list_jobs.only_in_second(pairs, new_work_dir(spark, "lists")).rows


def list_only_in_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct values found only in the first list of each pair, as quoted lines."""
    pairs = ListPairs.from_table(_read_list_pairs(spark, data_dir))
    return list_jobs.only_in_first(pairs, new_work_dir(spark, "lists")).rows


def reconcile_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences in both directions for each list pair."""
    return lists.reconcile(_read_list_pairs(spark, data_dir))


def list_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between two lists caused only by letter case or dropped leading zeros."""
    return lists.find_near_matches(_read_list_pairs(spark, data_dir))


def format_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each list as comma-separated records, ready to paste into a query."""
    return list_jobs.format_pairs(
        _read_list_pairs(spark, data_dir), new_work_dir(spark, "lists")
    )


def list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, distinct and shared values of the two lists in each pair."""
    return lists.profile_lists(_read_list_pairs(spark, data_dir))


def union_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of each list pair, in first-seen order."""
    return lists.union(_read_list_pairs(spark, data_dir))


def list_common_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest common prefix of the codes in each list."""
    return lists.find_common_prefixes(_read_list_pairs(spark, data_dir))


def list_contract_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the values in the first list of each pair as contract numbers."""
    tables = FolderTables(spark, data_dir)
    values_df = lists.explode_list_values(tables["list_pairs"], lists.FIRST)
    return lists.lookup_contracts(values_df, tables["contracts"])
