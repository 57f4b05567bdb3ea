"""Checks for the unique-key, not-null, length and foreign-key constraints that Parquet tables cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.tables import get_max_text_length


def find_constraint_violations(staged_df: DataFrame, key: str) -> DataFrame:
    """Return one row per batch, key value and violation. Keys only need to be unique within a batch."""
    too_long_flags = [
        F.length(name) > get_max_text_length(name)
        for name, dtype in staged_df.dtypes
        if dtype == "string"
    ]
    row_struct = F.struct(*staged_df.columns)
    key_stats_df = staged_df.groupBy("batch_date", F.col(key).alias("key_value")).agg(
        F.count("*").alias("size"),
        (F.min(row_struct) != F.max(row_struct)).alias("differ"),
        F.count_if(F.array_contains(F.array(*too_long_flags), True)).alias("too_long"),
    )
    key_violation = (
        F.when(F.col("key_value").isNull(), "null_key")
        .when(F.col("differ"), "conflicting_key")
        .when(F.col("size") > 1, "repeated_key")
    )
    violations = F.stack(
        F.lit(2), key_violation, "size", F.lit("too_long"), "too_long"
    ).alias("violation", "row_count")
    return key_stats_df.select("batch_date", "key_value", violations).filter(
        "violation IS NOT NULL AND row_count > 0"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key``. ``distinct_rows`` above 1 indicates conflicting rows."""
    row_counts_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        row_counts_df.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the ``foreign_key`` values, including null, that match no parent ``key``, with their row counts."""
    key_counts_df = child_df.groupBy(F.col(foreign_key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return key_counts_df.join(
        parent_df.select(F.col(key).alias("key_value")).distinct(),
        "key_value",
        "left_anti",
    )
