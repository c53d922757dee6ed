"""Compare, combine and format lists of keys.

Lists come in two shapes. A *pairs* table stores two delimited strings per row; row-level operations
on it use hash-based array functions and avoid a shuffle. A *values* table has one row per value,
``(pair_id, pos, value)``, and scales to lists of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    size,
    stack,
    transform,
    when,
)

from lotmend.functions.text import quote_value, split_list, strip
from lotmend.operators.aggregates import common_prefix
from lotmend.operators.joins import join_lookup, anti_join
from lotmend.operators.sets import first_positions

FIRST = "first"
SECOND = "second"
ONLY_FIRST = "ONLY_FIRST"
ONLY_SECOND = "ONLY_SECOND"

# The (quote, suffix) applied to each value, per output format. `in_list` suits a SQL IN clause.
# The two legacy formats append a comma to each value in addition to the comma separator.
FORMATS = {"quoted_text": ("'", ","), "plain_text": ("", ","), "in_list": ("'", "")}

_VALUE_KEY = ["pair_id", "value"]


def _split_values(text_column: str) -> Column:
    trimmed = transform(split_list(text_column, "layout"), lambda value: strip(value))
    return coalesce(trimmed, array())


def _parse_list_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "pair_id",
        _split_values("first_text").alias(FIRST),
        _split_values("second_text").alias(SECOND),
    )


def _explode_with_position(
    df: DataFrame, values: Column, keep_columns: Sequence[str]
) -> DataFrame:
    # posexplode_outer stops the optimizer from inferring a non-empty filter that repeats the split.
    return (
        df.select(*keep_columns, posexplode_outer(values).alias("index", "value"))
        .filter(col("index").isNotNull())
        .select(*keep_columns, (col("index").cast("long") + 1).alias("pos"), "value")
    )


def explode_list_values(pairs: DataFrame, side: str) -> DataFrame:
    """Explode the first or second list of each pair into a values table."""
    return _explode_with_position(pairs, _split_values(f"{side}_text"), ["pair_id"])


def unpivot_lists(pairs: DataFrame) -> DataFrame:
    """Unpivot pairs into ``pair_id``, ``side`` and a ``values`` array, skipping null lists."""
    sides = stack(lit(2), lit(FIRST), "first_text", lit(SECOND), "second_text")
    return (
        pairs.select("pair_id", "layout", sides.alias("side", "text"))
        .filter(col("text").isNotNull())
        .select("pair_id", "side", _split_values("text").alias("values"))
    )


def only_in_second(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return values in the second list that are missing from the first, keeping duplicates."""
    return anti_join(second, first, _VALUE_KEY)


def compare_lists(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return each pair's distinct values with their first position in each list, null if absent."""
    return first_positions(first, second, _VALUE_KEY).toDF(
        *_VALUE_KEY, "in_first", "in_second"
    )


def only_in_first(comparison: DataFrame) -> DataFrame:
    """Return values found only in the first list, each formatted as a quoted ``line``."""
    line = quote_value("value", suffix=",")
    return comparison.filter(col("in_second").isNull()).select(
        "pair_id", col("in_first").alias("pos"), "value", line.alias("line")
    )


def count_distinct_values(comparison: DataFrame) -> DataFrame:
    """Per pair, count the distinct values in each list and the rows of :func:`only_in_first`."""
    return comparison.groupBy("pair_id").agg(
        count("in_first").alias("first_distinct"),
        count("in_second").alias("second_distinct"),
        count(when(col("in_second").isNull(), col("in_first"))).alias("line_count"),
    )


def _collect_value_positions(pairs: DataFrame) -> DataFrame:
    """Per pair and value, collect the first position ``in_first`` and all positions ``in_second``.

    Each string is read once and shuffled before it is split, while it is still compact. The
    collected positions are bounded in size because they come from a single input row.
    """
    values = _explode_with_position(
        unpivot_lists(pairs.repartition("pair_id")), col("values"), ["pair_id", "side"]
    )
    first_pos, second_pos = (
        when(col("side") == side, col("pos")) for side in (FIRST, SECOND)
    )
    return values.groupBy(*_VALUE_KEY).agg(
        F.min(first_pos).alias("in_first"), collect_list(second_pos).alias("in_second")
    )


def _extract_differences(positions: DataFrame, *keep_columns: str) -> DataFrame:
    missing_from_first = col("in_first").isNull()
    return positions.filter(missing_from_first | (size("in_second") == 0)).select(
        "pair_id",
        when(missing_from_first, ONLY_SECOND).otherwise(ONLY_FIRST).alias("side"),
        explode(
            when(missing_from_first, col("in_second")).otherwise(array("in_first"))
        ).alias("pos"),
        "value",
        *keep_columns,
    )


def reconcile(pairs: DataFrame) -> DataFrame:
    """Return the rows of :func:`only_in_first` and :func:`only_in_second`, labeled by ``side``."""
    return _extract_differences(_collect_value_positions(pairs))


def find_near_matches(pairs: DataFrame) -> DataFrame:
    """Return differences that match the other list when case and leading zeros are ignored.

    Spreadsheets cause these mismatches. ``other_value`` is the smallest matching variant.
    """
    normalized = regexp_replace(lower("value"), r"\A0+(?=[0-9])", "")
    variant_window = Window.partitionBy("pair_id", normalized)
    in_first = col("in_first").isNotNull()
    first_variant, second_variant = (
        F.min(when(is_present, col("value"))).over(variant_window)
        for is_present in (in_first, size("in_second") > 0)
    )
    other_value = when(in_first, second_variant).otherwise(first_variant)
    matched = (
        _collect_value_positions(pairs)
        .withColumn("other_value", other_value)
        .dropna(subset="other_value")
    )
    return _extract_differences(matched, "other_value")


def format_lists(lists: DataFrame) -> DataFrame:
    """Replace the ``values`` array with its count and one string column per ``FORMATS`` entry."""

    def join_values(quote: str, suffix: str) -> Column:
        return array_join(
            transform("values", lambda value: quote_value(value, quote, suffix)), ","
        )

    formatted_columns = {name: join_values(*style) for name, style in FORMATS.items()}
    return lists.withColumns(
        {"value_count": size("values").cast("long"), **formatted_columns}
    ).drop("values")


def profile_lists(pairs: DataFrame) -> DataFrame:
    """Count total and distinct values in each list, and the distinct values they share."""
    arrays_by_metric = {
        "first_count": col(FIRST),
        "first_distinct": array_distinct(FIRST),
        "second_count": col(SECOND),
        "second_distinct": array_distinct(SECOND),
        "shared_distinct": array_intersect(FIRST, SECOND),
    }
    return _parse_list_pairs(pairs).select(
        "pair_id",
        *(
            size(values).cast("long").alias(name)
            for name, values in arrays_by_metric.items()
        ),
    )


def union(pairs: DataFrame) -> DataFrame:
    """Return the distinct values of both lists in first-seen order, with their source ``side``."""
    combined = _parse_list_pairs(pairs).select(
        "pair_id",
        size(array_distinct(FIRST)).alias("from_first"),
        array_union(FIRST, SECOND).alias("values"),
    )
    side = when(col("pos") <= col("from_first"), FIRST).otherwise(SECOND)
    return _explode_with_position(
        combined, col("values"), ["pair_id", "from_first"]
    ).select("pair_id", "pos", "value", side.alias("side"))


def find_common_prefixes(pairs: DataFrame) -> DataFrame:
    """Return the longest common prefix of the non-empty values in each list."""
    values = unpivot_lists(pairs).withColumn(
        "value", explode_outer(array_remove("values", ""))
    )
    return common_prefix(values, ["pair_id", "side"], "value")


def lookup_contracts(values: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each distinct non-empty value with the count and total of matching contract rows."""
    lookup_keys = (
        values.filter(col("value") != "")
        .groupBy(*_VALUE_KEY)
        .agg(F.min("pos").alias("pos"))
    )
    contract_totals = (
        contracts.distinct()
        .groupBy(col("contract_number").alias("value"))
        .agg(
            count("*").alias("contract_rows"), F.sum("contract_sum").alias("total_sum")
        )
    )
    joined = join_lookup(
        lookup_keys.select("pair_id", "pos", "value"), contract_totals, ["value"]
    )
    return joined.fillna({"contract_rows": 0})
