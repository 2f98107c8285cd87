"""Skew-resistant running totals and previous-value lookups within ordered groups.

A window partitioned only by the group key sends each group to a single task. Here the rows are first
range-partitioned into slices of similar size, so a large group spans many slices. Windows run within
each slice, and each group's carry-over from earlier slices is joined back. At most one group crosses
each boundary, so the carry-over table is bounded by the number of slices and can be broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from firmframe.operators.sizing import (
    estimate_partition_count,
    is_small,
    get_shuffle_partitions,
)
from firmframe.sources.workspace import materialize

_SLICE_COLUMN = "_slice"

# Part file numbers are padded to five digits, so file names would sort out of order beyond this limit.
_MAX_ORDERED_PARTITIONS = 100_000


def sort_globally(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort rows across partitions so that output files, read in name order, are globally sorted."""
    num_partitions = min(estimate_partition_count(df), _MAX_ORDERED_PARTITIONS)
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def with_global_running_totals(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a running total of each amount over all rows, including the current row."""
    global_order = GroupOrder("_everything", order_by)
    sliced = global_order.slice(df.withColumn(global_order.group, lit(0)))
    return global_order.with_running_totals(sliced, **amounts).drop(
        global_order.group, _SLICE_COLUMN
    )


@dataclass(frozen=True)
class GroupOrder:
    """A group key and its sort columns. The sort columns must be non-null and break all ties."""

    group: str
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition large inputs for the other methods. Sampling the boundaries adds a scan."""
        if is_small(df):
            return df
        # Set the partition count, or Spark would coalesce a hot group's highly compressible slices.
        partitioned = df.repartitionByRange(
            estimate_partition_count(df), self.group, *self.order
        )
        # Materialize to pin the boundaries so that every downstream read sees the same slices.
        return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    def with_running_totals(self, sliced: DataFrame, **amounts: Column) -> DataFrame:
        """Add a running total of each amount per group, including the current row."""
        sums = {name: F.sum(amount) for name, amount in amounts.items()}
        windowed = self._within_slices(sliced, sums, last_row=0)
        if _SLICE_COLUMN not in sliced.columns:
            return windowed
        totals = {
            name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in sums
        }
        joined = windowed.join(
            self._carried(sliced, sums, F.sum), [_SLICE_COLUMN, self.group], "left"
        )
        return joined.withColumns(totals).drop("_carried")

    def with_previous(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows in the group."""

        def last_non_null(column: Column) -> Column:
            return last(column, ignorenulls=True)

        windowed = self._within_slices(
            sliced, {name: last_non_null(value)}, last_row=-1
        )
        if _SLICE_COLUMN not in sliced.columns:
            return windowed
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*self.order)))
        carry_over = self._carried(sliced, {name: last_in_slice}, last_non_null)
        joined = windowed.join(carry_over, [_SLICE_COLUMN, self.group], "left")
        return joined.withColumn(name, coalesce(name, f"_carried.{name}")).drop(
            "_carried"
        )

    def _within_slices(
        self, sliced: DataFrame, aggregates: Mapping[str, Column], last_row: int
    ) -> DataFrame:
        """Add window aggregates per group and slice, with the frame ending at offset ``last_row``."""
        partition_keys = [self.group]
        if _SLICE_COLUMN in sliced.columns:
            # Use one task per slice; hash partitioning could colocate several slices of a large group.
            sliced = sliced.repartitionById(
                get_shuffle_partitions(sliced), col(_SLICE_COLUMN)
            )
            partition_keys.append(_SLICE_COLUMN)
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        frame = window.rowsBetween(Window.unboundedPreceding, last_row)
        return sliced.withColumns(
            {name: agg.over(frame) for name, agg in aggregates.items()}
        )

    def _carried(
        self,
        sliced: DataFrame,
        slice_aggs: Mapping[str, Column],
        merge_fn: Callable[[Column], Column],
    ) -> DataFrame:
        """Compute the per-slice carry-over from preceding slices for each group that ends a slice."""
        boundary_groups = sliced.groupBy(_SLICE_COLUMN).agg(
            F.max(self.group).alias(self.group)
        )
        summaries = (
            sliced.join(
                broadcast(boundary_groups.drop(_SLICE_COLUMN)), self.group, "left_semi"
            )
            .groupBy(_SLICE_COLUMN, self.group)
            .agg(*(agg.alias(name) for name, agg in slice_aggs.items()))
        )
        preceding_slices = (
            Window.partitionBy(self.group)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            merge_fn(col(name)).over(preceding_slices).alias(name)
            for name in slice_aggs
        )
        return broadcast(
            summaries.select(
                _SLICE_COLUMN, self.group, struct(*carry_over).alias("_carried")
            )
        )
