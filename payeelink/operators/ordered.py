"""Running aggregates over ordered groups, including skewed groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from payeelink.cluster import HOT_GROUP_ROWS, checkpoint, task_count

_GROUP, _SLICE = "_group", "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    last_row: int = Window.currentRow

    def over(self, window: WindowSpec) -> Column:
        """Return the running value over an ordered window."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.aggregate(self.value).over(frame)


def running_count(condition: Column | bool = True) -> RunningAggregate:
    """Count the rows matching ``condition``, up to and including the current row."""
    indicator = when(lit(condition), 1).otherwise(0)
    return RunningAggregate(
        F.sum, lambda count, offset: count + coalesce(offset, lit(0)), indicator
    )


def running_min(value: Column) -> RunningAggregate:
    """Compute the minimum value up to and including the current row."""
    return RunningAggregate(F.min, least, value)


def least_before(value: Column) -> RunningAggregate:
    """Compute the minimum value over the preceding rows, excluding the current row."""
    return RunningAggregate(F.min, least, value, last_row=-1)


def greatest_before(value: Column) -> RunningAggregate:
    """Compute the maximum value over the preceding rows, excluding the current row."""
    return RunningAggregate(F.max, greatest, value, last_row=-1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique per group.

    With ``split``, rows are range-partitioned into even slices regardless of group boundaries.
    Each slice is aggregated independently, then combined with its group's earlier slices.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    split: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Measure the groups in ``df`` and enable ``split`` only if one is too large for a task."""
        spark = df.sparkSession
        group_sizes = df.groupBy(*keys).count()
        max_size, total_rows = group_sizes.agg(
            F.max("count"), F.sum("count")
        ).collect()[0]
        rows_per_task = (total_rows or 0) / max(task_count(spark), 8)
        return cls(
            keys, order, (max_size or 0) > max(rows_per_task, HOT_GROUP_ROWS.of(spark))
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, sharing a shuffle with the running aggregates where possible."""
        return (df if self.split else df.repartition(*self.keys)).distinct()

    def with_running(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        if not self.split:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggs.items()}
            )

        grouped = df.withColumn(_GROUP, struct(*self.keys) if self.keys else lit(0))
        partitioned = grouped.repartitionByRange(*self.keys, *self.order)
        # Range boundaries are sampled; checkpoint so both uses below see the same partitions.
        sliced = checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))
        window = Window.partitionBy(_SLICE, _GROUP).orderBy(*self.order)
        running_cols = [
            agg.combine(agg.over(window), col(f"_earlier_{name}")).alias(name)
            for name, agg in aggs.items()
        ]
        with_offsets = sliced.join(
            broadcast(_compute_slice_offsets(sliced, aggs)), [_SLICE, _GROUP], "left"
        )
        return with_offsets.select(*df.columns, *running_cols)


def _compute_slice_offsets(
    sliced: DataFrame, aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate earlier slices for each slice's first and last group (up to two rows per slice)."""
    partials = sliced.groupBy(_SLICE, _GROUP).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    partial = struct(_GROUP, *aggs)
    boundaries = partials.groupBy(_SLICE).agg(
        array(F.min(partial), F.max(partial)).alias("ends")
    )
    window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return boundaries.select(_SLICE, inline(array_distinct("ends"))).select(
        _SLICE,
        _GROUP,
        *(
            agg.aggregate(name).over(window).alias(f"_earlier_{name}")
            for name, agg in aggs.items()
        ),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows with ``rank``; the limit also applies pre-shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
