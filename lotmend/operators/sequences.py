"""Operators on rows that are ordered within each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    shiftright,
    stack,
    struct,
    when,
)

from lotmend.functions.columns import ColumnOrName, is_true, sort_key
from lotmend.operators.aggregates import latest_per_key
from lotmend.operators.joins import join_lookup
from lotmend.operators.ordered import Lead, OrderedGroups, Lag, RowNumber, RunningSum


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str = "position",
) -> DataFrame:
    """Add a consecutive, 1-based row number within each key."""
    return OrderedGroups(df, keys, order_by).scan(df, **{name: RowNumber()})


def rows_matching_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], column: str
) -> DataFrame:
    """Return rows whose ``column`` equals that of the latest row per key; nulls never match.

    Adds ``is_latest``, which flags the latest row itself.
    """
    order_key = sort_key(order_by)
    latest = latest_per_key(df, keys, order_by).select(
        *keys, column, order_key.alias("_latest")
    )
    matching = join_lookup(df, latest, [*keys, column], "inner")
    return matching.withColumn("is_latest", order_key == col("_latest")).drop("_latest")


def collapse_consecutive_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_column: str,
) -> DataFrame:
    """Keep the first row of each run of consecutive equal values, using null-safe equality.

    Adds ``run_no``, ``run_length`` and ``next_run``, the first row of the next run as a struct.
    """
    groups = OrderedGroups(df, keys, order_by)
    numbered = groups.scan(
        groups.sliced(df),
        _place=RowNumber(),
        _before=Lag(value_column),
        _followed=Lead(lit(True)),
    )
    is_start = (col("_place") == 1) | ~col(value_column).eqNullSafe(col("_before"))
    # Keep each key's last row until run lengths are computed, since it ends the final run.
    boundaries = numbered.withColumn("_starts", is_start).filter(
        is_start | col("_followed").isNull()
    )
    runs = groups.scan(
        boundaries,
        run_no=RunningSum(col("_starts").cast("int")),
        _next=Lead(struct("_place", "_starts", struct(*df.columns).alias("row"))),
    )
    has_next_run = is_true(col("_next._starts"))
    run_end = when(has_next_run, col("_next._place")).otherwise(
        coalesce("_next._place", "_place") + 1
    )
    return runs.filter("_starts").select(
        *df.columns,
        "run_no",
        (run_end - col("_place")).alias("run_length"),
        when(has_next_run, col("_next.row")).alias("next_run"),
    )


def merge_ordered(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    tie_break: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Merge two feeds into one sequence per key, numbered by ``seq``. Duplicates are kept.

    Ties in ``order_by`` are resolved left feed first, then by ``tie_break`` within a feed.
    """
    combined = left.withColumn("_feed", lit(0)).unionByName(
        right.withColumn("_feed", lit(1)), allowMissingColumns=True
    )
    return add_row_number(combined, keys, [*order_by, "_feed", *tie_break], "seq").drop(
        "_feed"
    )


def find_first_available_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_column: str,
) -> DataFrame:
    """Per key, sum the leading run of consecutive integers and find the next unused number.

    Returns ``run_length``, ``run_sum`` and ``first_free``, the smallest integer at or above the
    sum that does not occur in the key's rows. Null values are ignored.
    """
    number = col(value_column)
    non_null = df.filter(number.isNotNull()).withColumn(
        value_column, number.cast("long")
    )
    lagged = OrderedGroups(non_null, keys, order_by).scan(
        non_null, _place=RowNumber(), _before=Lag(value_column)
    )
    first_break = F.min(when(number != col("_before") + 1, col("_place")))
    length = col("run_length")
    runs = (
        lagged.groupBy(*keys)
        .agg(
            coalesce(first_break - 1, count("*")).alias("run_length"),
            min_by(value_column, "_place").alias("_first"),
        )
        .withColumn(
            "run_sum", length * col("_first") + shiftright(length * (length - 1), 1)
        )
    )

    # The first unused number is either the sum itself or an existing value plus one.
    candidates = stack(
        lit(3), number, lit(True), number + 1, lit(False), col("run_sum"), lit(False)
    )
    run_columns = [*keys, "run_length", "run_sum"]
    return (
        join_lookup(
            non_null.select(*keys, value_column), runs, keys, "inner", match_nulls=True
        )
        .select(*run_columns, candidates.alias("_number", "_taken"))
        .filter(col("_number") >= col("run_sum"))
        .groupBy(*run_columns, "_number")
        .agg(bool_or("_taken").alias("_taken"))
        .filter(~col("_taken"))
        .groupBy(*run_columns)
        .agg(F.min("_number").alias("first_free"))
    )
