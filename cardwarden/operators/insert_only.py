"""Incremental loading of staged batches into an insert-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.relational import skew_join


def classify_staged_keys(
    staged: DataFrame, key: str, loaded_keys: DataFrame, single_batch: bool = False
) -> DataFrame:
    """Classify the keys of all staged batches at once, as if they were loaded sequentially by ``batch_date``.

    A key missing from ``loaded_keys`` is inserted by the first batch in which all its rows are identical. The result
    has that row with ``loads`` true, plus a row with ``loads`` false for each earlier batch where the key conflicted.
    Rows are deduplicated before the shuffle, leaving at most one row per key and batch. Only loaded keys within
    the staged key range are read, so the scan skips older files when keys increase over time.
    Set ``single_batch`` if ``staged`` is known to hold one batch, so that its rows are shuffled only once.
    """
    min_key, max_key = staged.agg(F.min(key), F.max(key)).first()
    existing_keys = loaded_keys.toDF(key).filter(
        F.col(key).between(F.lit(min_key), F.lit(max_key))
    )
    values = F.struct(
        *(column for column in staged.columns if column not in (key, "batch_date"))
    )
    agg_exprs = F.min(values).alias("values"), (F.min(values) == F.max(values)).alias(
        "loads"
    )
    keyed_rows = staged.filter(F.col(key).isNotNull())
    if single_batch:
        candidates = keyed_rows.groupBy(key).agg(
            F.min("batch_date").alias("batch_date"), *agg_exprs
        )
        candidates = candidates.join(existing_keys, key, "left_anti")
    else:
        first_valid_batch = F.min(F.when(F.col("loads"), F.col("batch_date"))).over(
            Window.partitionBy(key)
        )
        candidates = (
            keyed_rows.groupBy(key, "batch_date")
            .agg(*agg_exprs)
            .join(existing_keys, key, "left_anti")
            .withColumn("loading_batch", first_valid_batch)
            .filter(
                F.col("loading_batch").isNull()
                | (F.col("batch_date") <= F.col("loading_batch"))
            )
        )
    return candidates.select(key, "values.*", "batch_date", "loads")


def get_rows_to_insert(classified_keys: DataFrame) -> DataFrame:
    return classified_keys.filter("loads").drop("loads")


def get_rows_to_quarantine(
    staged: DataFrame, key: str, classified_keys: DataFrame
) -> DataFrame:
    """Return the staged rows with a null or conflicting key, including duplicates, with a ``reason`` column."""
    conflicts = classified_keys.filter("NOT loads").select(
        key, F.col("batch_date").alias("conflict_date")
    )
    is_same_batch = F.col("batch_date") == F.col("conflict_date")
    conflicting_rows = skew_join(staged, conflicts, key, "left_semi", is_same_batch)
    return get_null_key_rows(staged, key).unionByName(
        conflicting_rows.withColumn("reason", F.lit("conflicting_key"))
    )


def get_null_key_rows(staged: DataFrame, key: str) -> DataFrame:
    return staged.filter(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
