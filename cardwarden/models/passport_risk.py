"""Risk scoring of passports by their similarity to those reported for multi-city use or amount guessing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.measures import is_reject
from cardwarden.models.classifier import (
    apply_classifier,
    is_night,
    log_amount,
    train_classifier,
)
from cardwarden.operators.relational import skew_join, union_all
from cardwarden.rules.cities import city_hops, flagged_hours
from cardwarden.rules.guessing import guessing_hits
from cardwarden.rules.owners import card_passports
from cardwarden.rules.subjects import AMOUNT_GUESSING, MULTI_CITY
from cardwarden.runtime import materialize, run_concurrently

_EVENT_COLUMNS = ("flagged_hours", "city_hops", "guesses")
_MEAN_COLUMNS = ("rejects", "night_uses", "log_amounts", "flagged_hours", "city_hops")
FEATURES = (
    "log_transactions",
    *(f"log_{name}" for name in _EVENT_COLUMNS),
    *(f"any_{name}" for name in _EVENT_COLUMNS),
    *(f"mean_{name}" for name in _MEAN_COLUMNS),
)


def passport_features(
    cardholders: DataFrame,
    transactions: DataFrame,
    owners: DataFrame,
    terminal_history: DataFrame,
) -> DataFrame:
    """Return each known ``passport`` with its ``transactions`` count and features, pre-aggregating by card."""
    metric_dfs = [
        transactions.select(
            "card_num",
            F.lit(1).alias("transactions"),
            is_reject().cast("int").alias("rejects"),
            is_night().cast("int").alias("night_uses"),
            log_amount().alias("log_amounts"),
        )
    ]
    for name, events in zip(
        _EVENT_COLUMNS,
        (
            flagged_hours(transactions, terminal_history),
            city_hops(transactions, terminal_history),
            guessing_hits(transactions),
        ),
    ):
        metric_dfs.append(events.select("card_num", F.lit(1).alias(name)))
    metrics = union_all(metric_dfs)
    sum_exprs = [F.sum(name).alias(name) for name in metrics.columns[1:]]
    card_totals = skew_join(
        card_passports(owners), metrics.groupBy("card_num").agg(*sum_exprs), "card_num"
    )

    passports = cardholders.selectExpr("passport_num AS passport")
    passport_totals = (
        union_all([passports, card_totals])
        .dropna(subset="passport")
        .groupBy("passport")
        .agg(*sum_exprs)
        .fillna(0)
    )
    return passport_totals.select(
        "passport",
        "transactions",
        *(
            F.log1p(name).alias(f"log_{name}")
            for name in ("transactions", *_EVENT_COLUMNS)
        ),
        *(F.signum(name).alias(f"any_{name}") for name in _EVENT_COLUMNS),
        *(
            F.try_divide(name, "transactions").alias(f"mean_{name}")
            for name in _MEAN_COLUMNS
        ),
    )


def score_passport_risk(
    features: DataFrame, report: DataFrame, model_dir: str, folds: int = 5
) -> DataFrame:
    """Return out-of-fold risk scores. Each fold's model is trained on the other folds and saved in ``model_dir``."""
    reported_passports = (
        report.filter(F.col("event_type").isin(MULTI_CITY, AMOUNT_GUESSING))
        .select("passport")
        .distinct()
    )
    examples = materialize(
        features.join(
            reported_passports.withColumn("reported", F.lit(True)), "passport", "left"
        )
        .fillna(False, "reported")
        .withColumn("fold", F.pmod(F.xxhash64("passport"), F.lit(folds))),
        "passport_features",
    )

    def score_fold(fold: int) -> DataFrame:
        path = f"{model_dir}/fold_{fold}"
        is_held_out = F.col("fold") == fold
        train_classifier(
            examples.filter(~is_held_out), "reported", FEATURES, (), path, penalty=0.02
        )
        return apply_classifier(
            examples.filter(is_held_out), FEATURES, path, "risk_score"
        )

    scored_folds = run_concurrently(
        features.sparkSession, *(partial(score_fold, fold) for fold in range(folds))
    )
    return union_all(scored_folds).select(
        "passport", "transactions", "reported", "risk_score"
    )
