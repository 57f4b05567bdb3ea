"""Prediction of transaction rejections, using only features available before the outcome is known."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import MICROSECOND, moment
from cardwarden.functions.measures import is_reject, is_success
from cardwarden.models.classifier import apply_classifier, log_amount, train_classifier
from cardwarden.operators.crowding import HotKeys
from cardwarden.operators.relational import skew_join, union_all
from cardwarden.operators.time_blocks import (
    TrailingSum,
    split_into_blocks,
    with_distributed_trailing_sums,
)
from cardwarden.rules.guessing import CHAIN_WINDOW
from cardwarden.runtime import materialize

NUMERIC_FEATURES = (
    "log_amount",
    "card_reject_odds",
    "card_amount_excess",
    "terminal_reject_odds",
    "terminal_amount_excess",
)
CATEGORICAL_FEATURES = (
    "oper_type",
    "hour",
    "amount_band",
    "recent_rejects",
    "recent_successes",
)

# Historical rejection rates are smoothed with a prior of one rejection in this many transactions.
_PRIOR_COUNT = 15
# Counts of recent outcomes are bucketed as 0, 1, 2 or 3+.
_RECENT_COUNT_CAP = 3
_RECENT_WINDOWS = {
    f"recent_{name}": TrailingSum(name, -CHAIN_WINDOW, -MICROSECOND)
    for name in ("rejects", "successes")
}


def _with_historical_features(
    rows: DataFrame, labeled: DataFrame, key: str, prefix: str
) -> DataFrame:
    """Add the card's or terminal's rejection odds over prior days, and the log amount's deviation from their mean."""
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("record_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_stats = labeled.groupBy(key, F.to_date("trans_date").alias("record_day")).agg(
        F.count("*").alias("uses"),
        F.count_if("rejected").alias("rejects"),
        F.count("log_amount").alias("amounts"),
        F.sum("log_amount").alias("amount_sum"),
    )
    transaction_count, reject_count, amount_count, amount_sum = (
        F.sum(name).over(prior_days_window) for name in daily_stats.columns[2:]
    )
    historical_stats = daily_stats.select(
        key,
        "record_day",
        F.log((reject_count + 1) / (transaction_count / _PRIOR_COUNT + 1)).alias(
            f"{prefix}_reject_odds"
        ),
        F.try_divide(amount_sum, amount_count).alias("usual"),
    )
    joined = skew_join(
        rows,
        historical_stats,
        key,
        "left",
        F.col("record_day") == F.to_date("trans_date"),
    )
    return joined.withColumn(
        f"{prefix}_amount_excess", F.expr("log_amount - usual")
    ).drop("record_day", "usual")


def _with_recent_results(rows: DataFrame) -> DataFrame:
    """Add the card's rejection and success counts in the trailing window before each transaction."""
    block_window = Window.partitionBy("card_num", "block").orderBy("tick")
    recent_counts = {
        name: trailing_sum.over(block_window)
        for name, trailing_sum in _RECENT_WINDOWS.items()
    }
    return (
        split_into_blocks(rows, "trans_date", 3 * CHAIN_WINDOW, look_back=CHAIN_WINDOW)
        .withColumns(recent_counts)
        .filter("is_home")
    )


def reject_features(transactions: DataFrame) -> DataFrame:
    """Return the ``rejected`` label and the features of each successful or rejected transaction with a timestamp."""
    labeled = transactions.filter(
        F.col("trans_date").isNotNull() & (is_success() | is_reject())
    ).withColumns({"rejected": is_reject(), "log_amount": log_amount()})
    outcome_flags = {
        "rejects": F.col("rejected").cast("int"),
        "successes": (~F.col("rejected")).cast("int"),
    }
    card_transactions = labeled.filter(F.col("card_num").isNotNull()).withColumns(
        outcome_flags
    )
    card_transactions = HotKeys.among(transactions, "card_num", "trans_date").route(
        card_transactions,
        _with_recent_results,
        lambda rows: with_distributed_trailing_sums(
            rows, "card_num", "trans_date", "trans_id", _RECENT_WINDOWS
        ),
    )
    card_transactions = card_transactions.withColumns(
        {name: F.least(name, F.lit(_RECENT_COUNT_CAP)) for name in _RECENT_WINDOWS}
    )
    features = union_all(
        [card_transactions, labeled.filter(F.col("card_num").isNull())]
    )
    features = features.withColumns(
        {"hour": F.hour("trans_date"), "amount_band": F.floor(2 * F.col("log_amount"))}
    )
    features = _with_historical_features(
        _with_historical_features(features, labeled, "card_num", "card"),
        labeled,
        "terminal",
        "terminal",
    )
    categorical_cols = (F.col(name).cast("string") for name in CATEGORICAL_FEATURES)
    return features.select(
        "trans_id", "trans_date", "rejected", *NUMERIC_FEATURES, *categorical_cols
    )


def predict_reject_probabilities(
    transactions: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Train on transactions before ``train_before``, save the model, and use it to score the remaining ones."""
    examples = materialize(reject_features(transactions), "reject_features")
    is_training = F.col("trans_date") < moment(train_before)
    train_classifier(
        examples.filter(is_training),
        "rejected",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        model_path,
        penalty=0.003,
    )
    scored = apply_classifier(
        examples.filter(~is_training),
        NUMERIC_FEATURES,
        model_path,
        "reject_probability",
    )
    return scored.select("trans_id", "rejected", "reject_probability")
