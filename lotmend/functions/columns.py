"""Small helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def coalesce_zero(column: ColumnOrName) -> Column:
    """Coalesce a null number to 0."""
    return coalesce(column, lit(0))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if it is reused."""
    return transform(array(value), lambda x: func(x))[0]


def sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    """Build a composite sort key from the columns: ascending, nulls first."""
    return struct(
        *(as_column(column).alias(f"_{i}") for i, column in enumerate(order_by))
    )


def nulls_last(*columns: ColumnOrName) -> list[Column]:
    """Return sort expressions that order the columns ascending with nulls last."""
    return [
        expr for column in map(as_column, columns) for expr in (column.isNull(), column)
    ]
