"""Exact ranks and medians, computed from value counts instead of by sorting all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lotmend.operators.joins import join_lookup
from lotmend.operators.ordered import OrderedGroups, RunningSum


def rank_descending(df: DataFrame, score: str, name: str = "rank") -> DataFrame:
    """Rank each row as 1 plus the number of rows with a higher score, so ties share a rank.

    ``df`` is read more than once; checkpoint it if it is expensive to compute.
    """
    score_counts = (
        df.filter(col(score).isNotNull()).groupBy(score).agg(count("*").alias("_rows"))
    )
    cumulative = OrderedGroups(score_counts, [], [-col(score)]).scan(
        score_counts, _so_far=RunningSum("_rows")
    )
    ranks = cumulative.select(score, (col("_so_far") - col("_rows") + 1).alias(name))
    return join_lookup(df, ranks, [score])


def lower_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each key's ``value_count`` n and ``median``, the value at sorted position ceil(n / 2).

    ``df`` is read more than once; checkpoint it if it is expensive to compute.
    """
    non_null_df = df.filter(col(value).isNotNull())
    value_counts = non_null_df.groupBy(*keys, value).agg(count("*").alias("_rows"))
    totals = non_null_df.groupBy(*keys).agg(count("*").alias("value_count"))
    cumulative = OrderedGroups(non_null_df, keys, [value]).scan(
        value_counts, _so_far=RunningSum("_rows")
    )
    reaches_midpoint = col("_so_far") * 2 >= col("value_count")
    starts_before_midpoint = (col("_so_far") - col("_rows")) * 2 < col("value_count")
    return (
        join_lookup(cumulative, totals, keys, "inner", match_nulls=True)
        .filter(reaches_midpoint & starts_before_midpoint)
        .select(*keys, "value_count", col(value).alias("median"))
    )
