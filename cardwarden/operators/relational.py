"""Joins, unions, projections and top-k per group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join on a string key that may be heavily skewed.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A lookup grouped by the key violates the first condition.
    A downstream aggregation or window on the key violates the second and inherits the entire skewed partition.
    Casting the key to binary matches the same rows but gives the join its own partitioning, so both
    conditions always hold. Spark still broadcasts a side that turns out to be small.
    """
    keys_match = F.col(key).cast("binary") == F.col("_lookup_key").cast("binary")
    on = keys_match if condition is None else keys_match & condition
    return rows.join(lookup.withColumnRenamed(key, "_lookup_key"), on, how).drop(
        "_lookup_key"
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating null join keys as equal."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    on = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames like ``union_all``, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def top_k_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def first_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_k_per_group(rows, group_by, order_by, 1, "_place").drop("_place")


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns without letting predicate pushdown duplicate their expressions.

    The optimizer pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot do that with the output of a generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def collect_batch_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct batch dates in ascending order. The result grows with the date range, not the row count."""
    return sorted(
        row.batch_date for row in rows.select("batch_date").distinct().collect()
    )
