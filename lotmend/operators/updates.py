"""Updates expressed as transformations: each returns the full table with the changes applied."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lotmend.functions.columns import ColumnOrName, is_true, sort_key
from lotmend.operators.joins import join_lookup


def update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` on rows whose key is in ``updates``, which must have one row per key.

    An update may set a column to null. All other rows and columns are unchanged.
    """
    joined = join_lookup(
        target, updates.select(*keys, struct(*columns).alias("_new")), keys
    )
    new_values = col("_new")
    changes = {
        name: when(new_values.isNotNull(), new_values[name]).otherwise(col(name))
        for name in columns
    }
    return joined.withColumns(changes).drop("_new")


def update_first_match(
    df: DataFrame,
    keys: Sequence[str],
    predicate: Column,
    order_by: Sequence[ColumnOrName],
    assignments: Mapping[str, Column],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update only the first row per key that matches the predicate, and flag it ``changed``.

    ``order_by`` must be unique within each key. Assignments may reference ``aggregates`` by name;
    these are computed over all rows of the key. Rows with a null key are never updated.
    """
    aggregates = aggregates or {}
    order_key = sort_key(order_by)
    first_matches = df.groupBy(*keys).agg(
        F.min(when(predicate, order_key)).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    flagged = join_lookup(
        df, first_matches.filter(col("_first").isNotNull()), keys
    ).withColumn("changed", is_true(order_key == col("_first")))
    changes = {
        name: when(col("changed"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return flagged.withColumns(changes).drop("_first", *aggregates)
