"""Running totals over a global ordering or a large group, without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.relational import first_per_group
from cardwarden.runtime import materialize

NamedColumns = Mapping[str, Column]


def with_running_totals(
    rows: DataFrame, order: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column for each integer expression in ``weights``. ``order`` must be unique.

    Rows are range-partitioned, summed within each partition, and offset by the totals of the preceding partitions.
    """
    partitioned = _partition_by_range(rows, order)
    sum_exprs = [F.sum(weight).alias(name) for name, weight in weights.items()]
    partition_totals = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*sum_exprs).collect()
    }
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def partition_offset(name: str) -> Column:
        subtotals = (
            partition_totals[n][name] if n in partition_totals else 0
            for n in range(max(partition_totals, default=0))
        )
        return F.lit(list(accumulate(subtotals, initial=0)))[F.col("_range")]

    running_totals = {
        name: partition_offset(name) + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    return partitioned.withColumns(running_totals).drop("_range")


def running_in_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: NamedColumns,
    maxima: NamedColumns | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` within each group. Each group is processed by a single task."""
    running_window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            name: agg_expr.over(running_window)
            for name, agg_expr in _build_aggregates(sums, maxima or {}).items()
        }
    )


def running_across_tasks(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: NamedColumns,
    maxima: NamedColumns | None = None,
) -> DataFrame:
    """Compute ``running_in_groups`` for groups of any size by carrying totals over between range partitions."""
    maxima = maxima or {}
    partitioned = _partition_by_range(rows, [*group, *order]).withColumn(
        "_group", F.struct(*group)
    )
    agg_exprs = (
        agg_expr.alias(name)
        for name, agg_expr in _build_aggregates(sums, maxima).items()
    )
    # Only a partition's last group can continue into the next partition, so one row per partition is carried over.
    last_groups = first_per_group(
        partitioned.groupBy("_range", "_group").agg(*agg_exprs),
        ["_range"],
        [F.desc("_group")],
    )
    subtotals = ({name: F.col(name) for name in names} for names in (sums, maxima))
    cumulative_totals = running_in_groups(
        last_groups, ["_group"], ["_range"], *subtotals
    )
    carryover = cumulative_totals.select(
        (F.col("_range") + 1).alias("_range"),
        "_group",
        F.struct(*sums, *maxima).alias("_start"),
    )
    return (
        running_in_groups(partitioned, ["_range", *group], order, sums, maxima)
        .join(F.broadcast(carryover), ["_range", "_group"], "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(F.col("_start")[name]) for name in sums}
        )
        .withColumns({name: F.greatest(name, F.col("_start")[name]) for name in maxima})
        .drop("_range", "_group", "_start")
    )


def _build_aggregates(sums: NamedColumns, maxima: NamedColumns) -> NamedColumns:
    return {name: F.sum(value) for name, value in sums.items()} | {
        name: F.max(value) for name, value in maxima.items()
    }


def _partition_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add ``_range``, materializing it since sampled bounds can differ between reads."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
