"""Anomaly scoring of transactions against their card's behavioural profile.

A card profile consists of a normal distribution of log amounts and the frequencies of operation type, time of day
and city. Each is smoothed with a population prior, so cards with little history fall back to the population.
Scoring is leave-one-out: a transaction is compared with the card's *other* transactions so it cannot mask itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.models.classifier import log_amount
from cardwarden.operators.relational import null_safe_join
from cardwarden.runtime import materialize
from cardwarden.terminals.timeline import with_terminal_version

CATEGORICAL_FEATURES = ("oper_type", "day_part", "city")

# Weight of the population prior in a card profile, as a pseudo-count of transactions.
_PRIOR_COUNT = 3.0
_MIN_VARIANCE = 0.01


def extract_transaction_features(
    transactions: DataFrame, terminal_history: DataFrame
) -> DataFrame:
    """Add the categorical features and ``log_amount`` to each transaction."""
    return with_terminal_version(transactions, terminal_history).withColumns(
        {
            "city": F.col("terminal_city"),
            "day_part": F.floor(F.hour("trans_date") / 6),
            "log_amount": log_amount(),
        }
    )


def build_card_profiles(features: DataFrame) -> DataFrame:
    """Return the scoring statistics for each card and observed combination of categorical features.

    Rows are aggregated before any window function runs, which reduces a hot card to a few combinations.
    """
    amount = F.col("log_amount")
    moments = {
        "uses": F.count("*"),
        "amounts": F.count(amount),
        "sum": F.sum(amount),
        "squares": F.sum(amount**2),
    }
    group_stats = features.groupBy("card_num", *CATEGORICAL_FEATURES).agg(
        *(agg_expr.alias(name) for name, agg_expr in moments.items())
    )
    group_stats = materialize(group_stats.fillna(0, list(moments)), "trait_counts")
    global_stats = group_stats.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in moments)
    ).first()

    profiles = group_stats.select(
        "card_num",
        *CATEGORICAL_FEATURES,
        *(
            F.sum(name).over(Window.partitionBy("card_num")).alias(f"card_{name}")
            for name in moments
        ),
        *(
            F.sum("uses")
            .over(Window.partitionBy("card_num", feature))
            .alias(f"{feature}_uses")
            for feature in CATEGORICAL_FEATURES
        ),
        F.lit(global_stats["sum"] / max(global_stats["amounts"], 1)).alias(
            "usual_amount"
        ),
        F.lit(global_stats["squares"] / max(global_stats["amounts"], 1)).alias(
            "usual_square"
        ),
    )
    for feature in CATEGORICAL_FEATURES:
        shares = group_stats.groupBy(feature).agg(
            (F.sum("uses") / max(global_stats["uses"], 1)).alias(f"{feature}_share")
        )
        profiles = null_safe_join(profiles, shares, [feature], "inner")
    return materialize(profiles, "card_habits")


def score_transactions(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score the same transactions that ``profiles`` was built from.

    ``anomaly_score`` is the total surprisal, in nats, of the amount and each categorical feature; ``main_reason``
    names the largest contributor. ``amount_z`` is the z-score of the log amount against the card's profile.
    """
    amount = F.col("log_amount")

    def leave_one_out_mean(
        sum_col: str, current_value: Column | int, count_col: str, prior_col: str
    ) -> Column:
        smoothed_mean = (
            F.col(sum_col) - current_value + _PRIOR_COUNT * F.col(prior_col)
        ) / (F.col(count_col) - 1 + _PRIOR_COUNT)
        return F.when(F.col("card_num").isNull(), F.col(prior_col)).otherwise(
            smoothed_mean
        )

    mean = leave_one_out_mean("card_sum", amount, "card_amounts", "usual_amount")
    variance = (
        leave_one_out_mean("card_squares", amount**2, "card_amounts", "usual_square")
        - mean**2
    )
    surprisals = {
        "amount": F.coalesce(F.col("amount_z") ** 2 / 2, F.lit(0.0)),
        **{
            feature: -F.log(
                leave_one_out_mean(
                    f"{feature}_uses", 1, "card_uses", f"{feature}_share"
                )
            )
            for feature in CATEGORICAL_FEATURES
        },
    }
    contributions = (
        F.struct(nats.alias("nats"), F.lit(name).alias("name"))
        for name, nats in surprisals.items()
    )
    return (
        null_safe_join(features, profiles, ["card_num", *CATEGORICAL_FEATURES], "inner")
        .withColumn(
            "amount_z",
            (amount - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE))),
        )
        .withColumns(
            {
                "anomaly_score": sum(surprisals.values()),
                "main_reason": F.greatest(*contributions)["name"],
            }
        )
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            "amt",
            "city",
            "amount_z",
            "anomaly_score",
            "main_reason",
        )
    )
