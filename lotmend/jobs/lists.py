"""Jobs that compare and format key lists, read from a table of pairs or from text files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotmend.functions.text import LAYOUT_COMMAS, LAYOUT_LINES, quote_value
from lotmend.operators.aggregates import count_values
from lotmend.operators.rows import clean_lines
from lotmend.plans import lists
from lotmend.plans.lists import FORMATS
from lotmend.session import checkpoint, run_concurrently, work_table
from lotmend.sources.stored import write_table
from lotmend.sources.text import (
    Paths,
    list_files,
    read_delimited,
    read_lines,
    record_lines,
    write_delimited,
    write_lines,
)


def read_key_files(spark: SparkSession, paths: Paths, layout: str) -> DataFrame:
    """Read key files, or directories of them, as ``(file, pos, value)`` with trimmed values."""
    readers = {LAYOUT_LINES: read_lines, LAYOUT_COMMAS: read_delimited}
    if layout not in readers:
        raise ValueError(
            f"the layout must be {LAYOUT_LINES} or {LAYOUT_COMMAS}, not {layout!r}"
        )
    return clean_lines(readers[layout](spark, paths))


@dataclass(frozen=True)
class ListPairs:
    """The ``pair_id`` of every pair, and the exploded values of the first and second lists."""

    ids: DataFrame
    first: DataFrame
    second: DataFrame

    @classmethod
    def from_table(cls, pairs_df: DataFrame) -> ListPairs:
        """Load all pairs from a ``list_pairs`` table."""
        side_dfs = (
            lists.explode_list_values(pairs_df, side)
            for side in (lists.FIRST, lists.SECOND)
        )
        return cls(pairs_df.select("pair_id"), *side_dfs)

    @classmethod
    def from_files(
        cls, spark: SparkSession, first_path: str, second_path: str, layout: str
    ) -> ListPairs:
        """Load a single pair from two text files of any size."""
        pair_id = lit(1).cast("long").alias("pair_id")
        side_dfs = (
            read_key_files(spark, path, layout).select(pair_id, "pos", "value")
            for path in (first_path, second_path)
        )
        return cls(spark.range(1).select(pair_id), *side_dfs)


@dataclass(frozen=True)
class DifferenceResult:
    """The persisted values of a list difference, and the persisted counts with one row per pair."""

    rows: DataFrame
    counts: DataFrame


def only_in_second(pairs: ListPairs, output_dir: str) -> DifferenceResult:
    """Write the values found only in the second list as one comma-separated record per pair.

    Records are ordered by pair, and the ``lines`` table gives the position of each record.
    """
    job_dir = f"{output_dir}/only_in_second"
    diff_df = write_table(
        lists.only_in_second(pairs.first, pairs.second), f"{job_dir}/values"
    )
    # Include every pair id so pairs with no difference still get an empty record and a count of 0.
    all_pairs_df = diff_df.unionByName(pairs.ids, allowMissingColumns=True)
    counts_df = count_values(all_pairs_df, ["pair_id"]).select("pair_id", "value_count")
    stored_counts_df, *_ = run_concurrently(
        diff_df.sparkSession,
        partial(write_table, counts_df, f"{job_dir}/counts"),
        partial(write_delimited, all_pairs_df, f"{job_dir}/text", ["pair_id"]),
        lambda: write_table(
            record_lines(all_pairs_df, ["pair_id"]), f"{job_dir}/lines"
        ),
    )
    return DifferenceResult(diff_df, stored_counts_df)


def only_in_first(pairs: ListPairs, output_dir: str) -> DifferenceResult:
    """Write the distinct values found only in the first list of each pair, one per line."""
    compared_df = checkpoint(lists.compare_lists(pairs.first, pairs.second))
    diff_df = write_table(
        lists.only_in_first(compared_df), f"{output_dir}/only_in_first/values"
    )
    counts_df = lists.count_distinct_values(
        compared_df.unionByName(pairs.ids, allowMissingColumns=True)
    )
    stored_counts_df, _ = run_concurrently(
        diff_df.sparkSession,
        partial(write_table, counts_df, f"{output_dir}/only_in_first/counts"),
        partial(
            write_lines,
            diff_df,
            f"{output_dir}/only_in_first/text",
            "line",
            ["pair_id", "pos"],
        ),
    )
    return DifferenceResult(diff_df, stored_counts_df)


def format_pairs(pairs_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one record per list of a ``list_pairs`` table in each format, and return the records.

    The ``lines`` table gives the position of each list's record in the text output.
    """
    job_dir = f"{output_dir}/formatted"
    sort_columns = ["pair_id", "side"]
    records_df = write_table(
        lists.format_lists(lists.unpivot_lists(pairs_df)), f"{job_dir}/records"
    )
    run_concurrently(
        records_df.sparkSession,
        *(
            partial(write_lines, records_df, f"{job_dir}/{fmt}", fmt, sort_columns)
            for fmt in FORMATS
        ),
        lambda: write_table(
            record_lines(records_df, sort_columns, "in_list"), f"{job_dir}/lines"
        ),
    )
    return records_df


def format_files(
    spark: SparkSession, paths: Paths, layout: str, output_dir: str
) -> DataFrame:
    """Write one record per key file in each format. Files may be empty or arbitrarily large.

    Returns the persisted ``lines`` table: the position of each file's record in the text output.
    """
    job_dir = f"{output_dir}/formatted"
    keys_df = read_key_files(spark, paths, layout)
    values_df = work_table(
        keys_df.unionByName(list_files(spark, paths), True), "list-values"
    )

    def write_format(fmt: str) -> str:
        quoted_value = quote_value("value", *FORMATS[fmt])
        return write_delimited(
            values_df, f"{job_dir}/{fmt}", ["file"], column=quoted_value
        )

    run_concurrently(spark, *(partial(write_format, fmt) for fmt in FORMATS))
    return write_table(record_lines(values_df, ["file"]), f"{job_dir}/lines")
