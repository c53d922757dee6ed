"""Skew-resistant window functions for groups of any size.

A window sorts each group in a single task, which creates a straggler when, for example, one lot
accounts for a third of the log. :class:`OrderedGroups` splits such groups into slices of
consecutive rows, evaluates the window on each slice in parallel, and passes state between slices
through a small side table. Smaller groups are not split, and if no group is large the plan is a
plain window. Otherwise the rows are materialized first, so that the window and the side table
share a single read of the input.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lotmend.functions.columns import ColumnOrName, as_column, coalesce_zero, sort_key
from lotmend.session import work_table

ROWS_PER_SLICE_CONF = "spark.lotmend.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000

# Maximum number of split points, regardless of input size. This bounds both the literal embedded
# in the plan and the broadcast side table, which has one row per slice of each split group.
MAX_SPLIT_POINTS = 20_000
_SPLIT_POINTS_PER_SHUFFLE_PARTITION = 8
_SAMPLES_PER_SPLIT_POINT = 8

_SLICE_COLUMN = "_slice"
_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class Scan(ABC):
    """A window function that can be computed slice by slice."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return a row's partial result, computed from its own slice only."""

    @abstractmethod
    def summary(self, order_key: Column) -> Column:
        """Return the per-slice aggregate that other slices depend on."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice from the summaries of its group's other slices."""

    @abstractmethod
    def finish(self, partial: Column, carry: Column) -> Column:
        """Return a row's final result. ``carry`` is null in a group that was not split."""


class RunningSum(Scan):
    """Cumulative sum of a value within the group, including the current row."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, order_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, partial: Column, carry: Column) -> Column:
        return coalesce_zero(partial) + coalesce_zero(carry)


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a long."""

    def __init__(self) -> None:
        super().__init__(lit(1))


class _AdjacentValue(Scan):
    """An adjacent row's value, wrapped in a struct to distinguish a null from a missing row."""

    def __init__(self, value: ColumnOrName):
        super().__init__(struct(as_column(value).alias("value")))

    def finish(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)["value"]


class Lag(_AdjacentValue):
    """The value from the previous row in the group, or null for the first row."""

    def within(self, row_window: WindowSpec) -> Column:
        return lag(self.value).over(row_window)

    def summary(self, order_key: Column) -> Column:
        return max_by(self.value, order_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)


class Lead(_AdjacentValue):
    """The value from the next row in the group, or null for the last row."""

    def within(self, row_window: WindowSpec) -> Column:
        return lead(self.value).over(row_window)

    def summary(self, order_key: Column) -> Column:
        return min_by(self.value, order_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)


class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order_by``, with large groups split into slices.

    The constructor counts ``df`` and samples only its key and ordering columns. Split points
    affect how work is distributed but never the result, so ``df`` may be a cheaper proxy for the
    table that is scanned later, such as the same log before JSON parsing. Rows that tie on
    ``order_by`` should be interchangeable.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ):
        self.keys = list(keys)
        self.order_by = list(order_by)
        self._group = sort_key(self.keys or [lit(0)])
        self._place = sort_key(self.order_by)
        self._position = struct(self._group.alias("group"), self._place.alias("place"))
        self._choose_cuts(df)

    def _choose_cuts(self, df: DataFrame) -> None:
        """Use every nth sampled row of a group as a split point, so only large groups are split."""
        conf = df.sparkSession.conf
        rows_per_slice = int(conf.get(ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE)))
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        max_splits = min(
            num_partitions * _SPLIT_POINTS_PER_SHUFFLE_PARTITION, MAX_SPLIT_POINTS
        )
        self.cut_count = 0
        row_count = df.count()
        if row_count <= rows_per_slice:
            return
        # The fraction shrinks as the input grows, bounding the sample that one task has to sort.
        fraction = _SAMPLES_PER_SPLIT_POINT * min(
            1 / rows_per_slice, 2 * max_splits / row_count
        )
        sample = (
            df.select(self._group.alias("group"), self._place.alias("place"))
            .sample(fraction=min(fraction, 1.0), seed=1)
            .orderBy(xxhash64("group", "place"))
            .limit(max_splits * _SAMPLES_PER_SPLIT_POINT)
        )
        rank = row_number().over(Window.partitionBy("group").orderBy("place"))
        position = struct("group", "place")
        split_info = (
            sample.withColumn("rank", rank)
            .filter(col("rank") % _SAMPLES_PER_SPLIT_POINT == 0)
            .agg(
                count("*").alias("cut_count"),
                collect_set(xxhash64("group")).alias("groups"),
                to_json(collect_list(position), _FULL_PRECISION_OPTIONS).alias("cuts"),
            )
            .first()
        )
        self.cut_count = split_info["cut_count"]
        self._is_cut = xxhash64(self._group).isin(split_info["groups"])
        # Pass the split points as one JSON literal, which Spark constant-folds into an array.
        split_points = from_json(
            lit(split_info["cuts"]), ArrayType(sample.schema), _FULL_PRECISION_OPTIONS
        )
        self._cuts = sort_array(split_points)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number column, which is 0 for groups that are not split."""
        if not self.cut_count or _SLICE_COLUMN in df.columns:
            return df

        def binary_search_step(index: Column, step: Column) -> Column:
            can_advance = get(self._cuts, index + step - 1) <= self._position
            return when(can_advance, index + step).otherwise(index)

        step_sizes = [2**bit for bit in reversed(range(self.cut_count.bit_length()))]
        slice_index = aggregate(lit(step_sizes), lit(0), binary_search_step)
        return df.withColumn(
            _SLICE_COLUMN, when(self._is_cut, slice_index + 1).otherwise(0)
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan, as if each group were a single window partition.

        ``df`` may be materialized in full, so drop any unneeded columns first.
        """
        sliced_df = work_table(self.sliced(df), "slices") if self.cut_count else df
        partition_cols = [*self.keys, _SLICE_COLUMN] if self.cut_count else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order_by)
        partials = {
            f"_within_{name}": scan.within(window) for name, scan in scans.items()
        }
        scanned = sliced_df.withColumns(partials)
        carries = dict.fromkeys(scans, lit(None))
        if self.cut_count:
            same_slice = (self._group == col("_of_group")) & (
                col(_SLICE_COLUMN) == col("_of_slice")
            )
            scanned = scanned.join(
                broadcast(self._carries(sliced_df, scans)), same_slice, "left"
            )
            carries = {name: col(f"_carry_{name}") for name in scans}
        results = [
            scan.finish(col(f"_within_{name}"), carries[name]).alias(name)
            for name, scan in scans.items()
        ]
        return scanned.select(*df.columns, *results)

    def _carries(self, sliced_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        summaries = (
            sliced_df.filter(col(_SLICE_COLUMN) > 0)
            .groupBy(
                self._group.alias("_of_group"), col(_SLICE_COLUMN).alias("_of_slice")
            )
            .agg(
                *(scan.summary(self._place).alias(name) for name, scan in scans.items())
            )
        )
        slice_window = Window.partitionBy("_of_group").orderBy("_of_slice")
        carries = [
            scan.carry(col(name), slice_window).alias(f"_carry_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select("_of_group", "_of_slice", *carries)
