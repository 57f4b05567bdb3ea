"""Exact activity metrics per card, passport and city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import HOUR, MICROSECOND, to_period_index
from cardwarden.functions.measures import (
    MONEY_TOTAL_TYPE,
    has_card_and_time,
    is_reject,
    is_success,
    sum_money,
    latest_fact_struct,
    success_amount,
)
from cardwarden.operators.crowding import HotKeys
from cardwarden.operators.relational import skew_join, union_all
from cardwarden.operators.time_blocks import (
    TrailingSum,
    split_into_blocks,
    with_distributed_trailing_sums,
    range_frame_up_to,
)
from cardwarden.rules.guessing import CHAIN_WINDOW
from cardwarden.rules.owners import card_passports
from cardwarden.terminals.timeline import with_terminal_version

_VELOCITY_BUCKET_SIZE = 3 * HOUR
_VELOCITY_WINDOWS = {
    "count_20m": TrailingSum("weight", -CHAIN_WINDOW),
    "rejects_20m": TrailingSum("rejected", -CHAIN_WINDOW),
    "count_60m": TrailingSum("weight", -HOUR),
    "success_amount_60m": TrailingSum("paid", -HOUR),
}


def velocity(facts: DataFrame) -> DataFrame:
    """Return each transaction with its card's trailing 20- and 60-minute metrics and previous transaction time."""
    transactions = facts.filter(has_card_and_time()).select(
        "trans_id",
        "card_num",
        "trans_date",
        F.lit(1).alias("weight"),
        is_reject().cast("int").alias("rejected"),
        F.when(is_success(), F.col("amt")).alias("paid"),
    )
    features = HotKeys.among(facts, "card_num", "trans_date").route(
        transactions,
        _compute_velocity_features,
        lambda df: with_distributed_trailing_sums(
            df, "card_num", "trans_date", "trans_id", _VELOCITY_WINDOWS
        ),
    )
    return features.withColumn(
        "success_amount_60m", F.col("success_amount_60m").cast(MONEY_TOTAL_TYPE)
    ).select(
        "trans_id",
        "card_num",
        "trans_date",
        *_VELOCITY_WINDOWS,
        F.col("previous").alias("previous_date"),
    )


def _compute_velocity_features(uses: DataFrame) -> DataFrame:
    # The previous transaction can be in any earlier block, so carry its timestamp forward in a row that sorts first.
    block_max_times = uses.groupBy(
        "card_num", to_period_index("trans_date", _VELOCITY_BUCKET_SIZE).alias("block")
    ).agg(F.max("trans_date").alias("last_use"))
    prev_max_time = F.lag("last_use").over(
        Window.partitionBy("card_num").orderBy("block")
    )
    carry_rows = block_max_times.select(
        "card_num", "block", prev_max_time.alias("trans_date"), F.lit(-1).alias("tick")
    )

    block_window = Window.partitionBy("card_num", "block").orderBy("tick")
    return (
        union_all(
            [
                split_into_blocks(
                    uses, "trans_date", _VELOCITY_BUCKET_SIZE, look_back=HOUR
                ),
                carry_rows,
            ]
        )
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            *(
                trailing_sum.over(block_window).alias(name)
                for name, trailing_sum in _VELOCITY_WINDOWS.items()
            ),
            F.max("trans_date")
            .over(range_frame_up_to(block_window, -MICROSECOND))
            .alias("previous"),
            "is_home",
        )
        .filter("is_home")
        .drop("is_home")
    )


def get_latest_per_passport(facts: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each passport's latest transaction and transaction count, pre-aggregating by card before the join."""
    latest_per_card = (
        facts.filter(has_card_and_time())
        .groupBy("card_num")
        .agg(
            latest_fact_struct("card_num", "amt", "oper_result").alias("newest"),
            F.count("*").alias("uses"),
        )
    )
    return (
        skew_join(card_passports(owners), latest_per_card, "card_num")
        .groupBy("passport")
        .agg(F.max("newest").alias("newest"), F.sum("uses").alias("transactions"))
        .select("passport", "newest.*", "transactions")
        .select(
            "passport",
            "trans_id",
            "trans_date",
            "card_num",
            "amt",
            "oper_result",
            "transactions",
        )
    )


def rollup_city_turnover(facts: DataFrame, terminal_history: DataFrame) -> DataFrame:
    """Roll up turnover by day, terminal city as of the transaction, and operation type.

    ``level`` is the number of grouping columns. The input is pre-aggregated because a rollup copies it once per level.
    """
    group_cols = ("trans_day", "terminal_city", "oper_type")
    pre_aggregated = (
        with_terminal_version(facts, terminal_history)
        .withColumn("trans_day", F.to_date("trans_date"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("uses"),
            F.count_if(is_reject()).alias("rejected"),
            success_amount().alias("paid"),
        )
    )
    totals = pre_aggregated.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("uses").alias("transactions"),
        F.sum("rejected").alias("rejects"),
        sum_money("paid").alias("success_amount"),
    )
    return totals.select(
        "level", *group_cols, "transactions", "rejects", "success_amount"
    )
