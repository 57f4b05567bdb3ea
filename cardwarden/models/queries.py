"""Entry points for training and scoring models on a directory of the bank's tables.

Models are saved to ``model_path``, which must not already exist and defaults to a new work directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.models import anomalies, segments
from cardwarden.models.passport_risk import passport_features, score_passport_risk
from cardwarden.models.reject_risk import predict_reject_probabilities
from cardwarden.rules.owners import read_owners
from cardwarden.runtime import materialize, new_work_folder_path
from cardwarden.tables import CARDHOLDERS, FRAUD_REPORT, TERMINAL_HISTORY, TRANSACTIONS

# Default cutoff between the training and scoring periods.
DEFAULT_TRAIN_BEFORE = datetime(2024, 2, 15)


def reject_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the rejection probability of each recent transaction, so that unlikely approvals can be reviewed."""
    transactions = TRANSACTIONS.read(spark, data_dir)
    return predict_reject_probabilities(
        transactions,
        train_before,
        model_path or new_work_folder_path(spark, "reject_model"),
    )


def reported_passport_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each passport by its similarity to those reported for multi-city use or amount guessing."""
    features = passport_features(
        CARDHOLDERS.read(spark, data_dir),
        TRANSACTIONS.read(spark, data_dir),
        read_owners(spark, data_dir),
        TERMINAL_HISTORY.read(spark, data_dir),
    )
    report = FRAUD_REPORT.read(spark, data_dir)
    return score_passport_risk(
        features, report, model_path or new_work_folder_path(spark, "passport_models")
    )


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster cards into five segments by typical amount and by share of cash and night-time transactions."""
    features = materialize(
        segments.card_habits(TRANSACTIONS.read(spark, data_dir)), "card_measures"
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    model_path = model_path or new_work_folder_path(spark, "segments")
    segments.train_segment_model(features, model_path)
    return segments.assign_segments(features, model_path)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, type, time of day and city are for its card."""
    features = anomalies.extract_transaction_features(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )
    return anomalies.score_transactions(
        features, anomalies.build_card_profiles(features)
    )
