"""Behavioural segmentation of cards using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.measures import has_card_and_time
from cardwarden.models.classifier import is_night
from cardwarden.runtime import cached, run_concurrently

SEGMENT_FEATURES = ("log_amount", "cash_share", "night_share")

# A standard deviation this small is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def card_habits(transactions: DataFrame, min_transactions: int = 5) -> DataFrame:
    """Compute the segmentation features for each card with enough timestamped, positive-amount transactions."""
    is_cash = F.col("oper_type").isin("WITHDRAW", "DEPOSIT")
    return (
        transactions.filter(has_card_and_time() & (F.col("amt") > 0))
        .groupBy("card_num")
        .agg(
            F.count("*").alias("uses"),
            F.avg(F.log("amt")).alias("log_amount"),
            (F.count_if(is_cash) / F.count("*")).alias("cash_share"),
            (F.count_if(is_night()) / F.count("*")).alias("night_share"),
        )
        .filter(F.col("uses") >= min_transactions)
        .drop("uses")
    )


def train_segment_model(
    features: DataFrame, path: str, num_segments: int = 5, num_runs: int = 4
) -> None:
    """Save the scaling stages and the best of ``num_runs`` k-means models to ``path``, which must not already exist."""
    stddevs = features.agg(*map(F.stddev_pop, SEGMENT_FEATURES)).first()
    scaling_stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="measures"),
        ElementwiseProduct(
            scalingVec=[
                1 / stddev if stddev > _MIN_SPREAD else 0.0 for stddev in stddevs
            ],
            inputCol="measures",
            outputCol="features",
        ),
    ]
    with cached(
        PipelineModel(scaling_stages).transform(features).select("features")
    ) as scaled_features:
        estimators = (
            KMeans(
                k=num_segments, seed=n, maxIter=100, tol=1e-3, predictionCol="segment"
            )
            for n in range(num_runs)
        )
        models = run_concurrently(
            features.sparkSession,
            *(partial(estimator.fit, scaled_features) for estimator in estimators),
        )
    PipelineModel(
        [*scaling_stages, min(models, key=lambda model: model.summary.trainingCost)]
    ).save(path)


def assign_segments(features: DataFrame, path: str) -> DataFrame:
    """Assign each card to the saved model's nearest ``segment``, including cards not seen in training."""
    return (
        PipelineModel.load(path)
        .transform(features)
        .select(*features.columns, "segment")
    )
