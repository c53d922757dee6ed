"""Helpers for arrays of value codes. Null arrays count as empty and null elements are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    coalesce,
    concat,
    lit,
)

from lotmend.functions.columns import ColumnOrName, is_true, coalesce_zero

_WIDE_DECIMAL_TYPE = "decimal(38,6)"


def distinct_values(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements in order of first occurrence."""
    return values_not_in(values, array())


def values_not_in(values: ColumnOrName, allowed: ColumnOrName) -> Column:
    """Return the distinct non-null elements of ``values`` that are not in ``allowed``."""
    excluded = concat(coalesce(allowed, array()), array(lit(None)))
    return array_except(coalesce(values, array()), excluded)


def array_not_contains(values: ColumnOrName, value: Column) -> Column:
    """Return true if no element equals ``value``. Never null."""
    return ~is_true(array_contains(values, value))


def array_sum(numbers: Column, data_type: str) -> Column:
    """Return the exact sum of the elements: 0 if empty, null if it overflows ``data_type``."""
    zero = lit(0).cast(_WIDE_DECIMAL_TYPE)
    total = aggregate(
        numbers, zero, lambda acc, x: (acc + coalesce_zero(x)).cast(_WIDE_DECIMAL_TYPE)
    )
    return coalesce(total, zero).try_cast(data_type)
