"""Filters and projections shared by the plans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, left, lit, lower, when

from lotmend.functions.columns import any_of
from lotmend.functions.text import contains_ignore_case, strip
from lotmend.functions.times import moment
from lotmend.operators.joins import join_lookup


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into each filter, but the optimizer
    cannot push a filter below the generator whose output the filter reads.
    """
    return df.withColumn(name, explode(array(value)))


def clean_lines(
    df: DataFrame, column: str = "value", drop_blank: bool = False
) -> DataFrame:
    """Trim leading and trailing whitespace, optionally dropping blank lines."""
    cleaned = df.withColumn(column, strip(column))
    return cleaned.filter(col(column) != "") if drop_blank else cleaned


def filter_status_since(
    df: DataFrame,
    allowed: Mapping[str, Sequence[object]],
    time_column: str,
    since: datetime,
) -> DataFrame:
    """Keep rows at or after ``since`` where each given column has one of its allowed values."""
    for column, values in allowed.items():
        df = df.filter(col(column).isin(*values))
    return df.filter(col(time_column) >= moment(since))


def filter_by_prefixes(
    df: DataFrame, column: str, prefixes: Sequence[str]
) -> DataFrame:
    """Keep rows where ``column`` starts with any of the prefixes (case-insensitive)."""
    return df.filter(
        any_of(lower(left(column, lit(len(p)))) == lower(lit(p)) for p in prefixes)
    )


def filter_containing(df: DataFrame, column: str, term: str) -> DataFrame:
    """Keep rows where ``column`` contains ``term`` (case-insensitive)."""
    return df.filter(contains_ignore_case(column, term))


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column, or null if all are populated."""
    return coalesce(*(when(col(name).isNull(), name) for name in columns))


def propagate_group_error(
    df: DataFrame, group_by: Sequence[str], error_column: str
) -> DataFrame:
    """Set ``error_column`` on every row to the minimum non-null error in its group.

    ``df`` is read twice; checkpoint it if it is expensive to compute.
    """
    error_rows = df.filter(col(error_column).isNotNull())
    group_errors = error_rows.groupBy(*group_by).agg(
        F.min(error_column).alias(error_column)
    )
    return join_lookup(df.drop(error_column), group_errors, group_by, match_nulls=True)
