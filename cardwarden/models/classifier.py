"""Helpers to train, save and apply this package's logistic regression models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.relational import union_all


def log_amount() -> Column:
    """Return the signed ``log1p`` of the amount, which is also defined for zero and negative amounts."""
    return F.signum("amt") * F.log1p(F.abs("amt"))


def is_night() -> Column:
    return F.hour("trans_date") < 6


def train_classifier(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    path: str,
    penalty: float,
) -> None:
    """Train a classifier for the boolean ``label_col`` and save it to ``path``, which must not already exist.

    One dummy example per class is added so that single-class or empty input still produces a model.
    Categorical features are hashed, which needs no vocabulary and handles unseen values at scoring time.
    """
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias(label_col)
    )
    train_df = union_all(
        [examples.select(label_col, *numeric_cols, *categorical_cols), dummy_examples]
    ).fillna(0, list(numeric_cols))
    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                inputCols=list(categorical_cols),
                outputCol="categories",
                numFeatures=1024,
            )
        )
        input_cols.append("categories")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    stages.append(LogisticRegression(regParam=penalty, maxIter=50, tol=1e-4))
    Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.col(label_col).cast("double"))
    ).save(path)


def apply_classifier(
    df: DataFrame, numeric_cols: Sequence[str], path: str, score_col: str
) -> DataFrame:
    """Load the model from ``path`` and add its positive-class probability as ``score_col``."""
    scored = PipelineModel.load(path).transform(df.fillna(0, list(numeric_cols)))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(score_col)
    )
