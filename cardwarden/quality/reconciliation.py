"""Reconcile the warehouse with the source data: unloaded rows, ignored corrections and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import HOUR, start_of_day, to_period_index
from cardwarden.functions.measures import sum_money
from cardwarden.operators.insert_only import get_rows_to_insert
from cardwarden.operators.relational import skew_join
from cardwarden.plans.loading import TRANSACTION_LOADER
from cardwarden.rules.owners import card_passports
from cardwarden.rules.subjects import listed_passports

COMPARED_COLUMNS = (
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
)


def _select_loaded_values(facts_df: DataFrame) -> DataFrame:
    return facts_df.select(
        "trans_id",
        F.struct(*COMPARED_COLUMNS).alias("loaded"),
        F.col("batch_date").alias("loaded_batch_date"),
    )


def reconcile_batches(staged_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the row count, distinct ids and total amount per batch and load outcome. Each staged row counts once."""
    outcome = (
        F.when(F.col("trans_id").isNull(), "no_id")
        .when(F.col("loaded").isNull(), "not_loaded")
        .when(F.col("loaded") == F.struct(*COMPARED_COLUMNS), "loaded_equal")
        .otherwise("loaded_different")
    )
    return (
        skew_join(
            TRANSACTION_LOADER.as_facts(staged_df),
            _select_loaded_values(facts_df),
            "trans_id",
            "left",
        )
        .groupBy("batch_date", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trans_id").alias("distinct_ids"),
            sum_money("amt").alias("amount_sum"),
        )
    )


def find_unapplied_corrections(staged_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return the distinct staged rows that differ from an existing fact or from one an earlier batch will insert."""
    inserts_df = TRANSACTION_LOADER.as_facts(
        get_rows_to_insert(TRANSACTION_LOADER.judge(staged_df, facts_df))
    )
    baseline_df = _select_loaded_values(facts_df).withColumn("stored", F.lit(True))
    baseline_df = baseline_df.unionByName(
        _select_loaded_values(inserts_df).withColumn("stored", F.lit(False))
    )
    is_after_load = F.col("stored") | (F.col("batch_date") > F.col("loaded_batch_date"))
    is_correction = is_after_load & (F.col("loaded") != F.struct(*COMPARED_COLUMNS))
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col("loaded")[name]), name)
        for name in COMPARED_COLUMNS
    ]
    return (
        skew_join(
            TRANSACTION_LOADER.as_facts(staged_df),
            baseline_df,
            "trans_id",
            condition=is_correction,
        )
        .distinct()
        .select(
            "trans_id",
            "batch_date",
            "loaded_batch_date",
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
            F.col("loaded.amt").alias("loaded_amt"),
            F.col("amt").alias("staged_amt"),
        )
    )


def find_backdated_entries(
    blacklist_df: DataFrame,
    staged_blacklist_df: DataFrame,
    facts_df: DataFrame,
    owners_df: DataFrame,
) -> DataFrame:
    """Return passports staged with an earlier entry date than the stored one, counting the transactions in between."""
    backdated_df = blacklist_df.selectExpr("passport_num AS passport", "entry_dt").join(
        listed_passports(staged_blacklist_df), "passport"
    )
    backdated_df = backdated_df.filter(F.col("listed_since") < F.col("entry_dt"))
    in_backdated_range = (F.col("trans_date") >= start_of_day("listed_since")) & (
        F.col("trans_date") < start_of_day("entry_dt")
    )
    affected_df = skew_join(
        facts_df,
        skew_join(card_passports(owners_df), backdated_df, "passport"),
        "card_num",
        condition=in_backdated_range,
    )
    return backdated_df.join(
        affected_df.groupBy("passport").count(), "passport", "left"
    ).selectExpr(
        "passport AS passport_num",
        "entry_dt",
        "listed_since AS earliest_dt",
        "datediff(entry_dt, listed_since) AS days_moved",
        "coalesce(count, 0) AS exposed_transactions",
    )


def profile_late_arrivals(facts_df: DataFrame) -> DataFrame:
    """Return the transaction count, distinct (card, hour) pairs and share of the batch, per batch and days late."""
    days_late = F.datediff("batch_date", F.to_date("trans_date")).alias("days_late")
    counts_df = facts_df.groupBy("batch_date", days_late).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("card_num", to_period_index("trans_date", HOUR)).alias(
            "card_hours"
        ),
    )
    batch_size = F.sum("transactions").over(Window.partitionBy("batch_date"))
    return counts_df.withColumn("batch_share", F.col("transactions") / batch_size)
