"""Per-key aggregations. Map-side combining reduces a hot key to one shuffled row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    count_distinct,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from lotmend.functions.columns import ColumnOrName, as_column, sort_key
from lotmend.functions.text import longest_common_prefix


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key, giving last-write-wins semantics on a log of updates."""
    return _first_row_per_key(df, keys, [as_column(col).desc() for col in order_by])


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the earliest row for each key."""
    return _first_row_per_key(df, keys, [as_column(col).asc() for col in order_by])


def _first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Spark plans this filter as a window group limit both before and after the shuffle.
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def concat_group_values(
    df: DataFrame,
    group_by: Sequence[str],
    value: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    separator: str = ",",
    name: str = "joined",
) -> DataFrame:
    """Concatenate each group's non-null values in order, giving an empty string if it has none."""
    entry = struct(
        sort_key(order_by).alias("place"), as_column(value).cast("string").alias("text")
    )
    sorted_values = sort_array(collect_list(entry))["text"]
    return df.groupBy(*group_by).agg(array_join(sorted_values, separator).alias(name))


def count_values(
    df: DataFrame, group_by: Sequence[str], value: str = "value"
) -> DataFrame:
    """Return each group's exact ``value_count`` and ``distinct_count``, ignoring nulls."""
    return df.groupBy(*group_by).agg(
        count(value).alias("value_count"), count_distinct(value).alias("distinct_count")
    )


def majority_value(df: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """Find the non-null value that occurs in more than half of each group's rows.

    Returns ``row_count``, ``majority_value`` and ``majority_count``; the last two are null for a
    group without a strict majority.
    """
    value_counts = df.groupBy(*group_by, value).agg(count("*").alias("_votes"))
    non_null_count = when(F.col(value).isNotNull(), F.col("_votes"))
    modes = value_counts.groupBy(*group_by).agg(
        F.sum("_votes").alias("row_count"),
        max_by(value, non_null_count).alias("_leader"),
        F.max(non_null_count).alias("_lead"),
    )
    has_majority = F.col("_lead") * 2 > F.col("row_count")
    return modes.select(
        *group_by,
        "row_count",
        when(has_majority, F.col("_leader")).alias("majority_value"),
        when(has_majority, F.col("_lead")).alias("majority_count"),
    )


def common_prefix(
    df: DataFrame, group_by: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Return each group's ``value_count`` and the longest common ``prefix`` of its non-null values.

    Only the minimum and maximum are compared, since every value between them shares their prefix.
    """
    min_max = df.groupBy(*group_by).agg(
        count(value).alias("value_count"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )
    prefix = longest_common_prefix(F.col("_low"), F.col("_high"))
    return min_max.select(*group_by, "value_count", prefix.alias("prefix"))
