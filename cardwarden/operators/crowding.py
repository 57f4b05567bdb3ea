"""Detection and routing of hot keys, for which even a single time block is too large for one task.

Jobs either pre-aggregate a hot key to a few rows per timestamp or carry its running totals across tasks. Both need
extra shuffles, so they are applied only to hot keys. Results are identical whichever path a key takes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.clock import HOUR, to_period_index
from cardwarden.operators.relational import skew_join, union_all
from cardwarden.runtime import materialize

HOT_KEY_THRESHOLD_CONF = "spark.cardwarden.crowdedRowsPerHour"
ROWS_PER_TASK_CONF = "spark.cardwarden.rowsPerTask"

_DEFAULT_ROWS_PER_HOUR = 100_000
_DEFAULT_ROWS_PER_TASK = 250_000
_ROWS_TO_PROBE = 100

DataFrameTransform = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(_DEFAULT_ROWS_PER_HOUR)))


def repartition_by_row_count(
    df: DataFrame, total_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``total_rows`` to limit task size.

    Adaptive query execution only coalesces partitions, based on compressed size, which poorly predicts sort memory.
    """
    spark = df.sparkSession
    num_tasks = -(
        -total_rows
        // int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return (
        df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)
        if num_tasks > 1
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """The hot ``values`` of column ``key`` (None if there are none) and the input's estimated ``total_rows``."""

    key: str
    values: DataFrame | None = None
    total_rows: int = 0

    @classmethod
    def among(cls, df: DataFrame, key: str, time_col: str) -> HotKeys:
        """Sample the key and time columns to estimate which keys exceed the configured threshold in any hour."""
        threshold = get_hot_key_threshold(df.sparkSession)
        sample_threshold = min(_ROWS_TO_PROBE, threshold)
        sample_df = (
            df.select(key, time_col)
            .dropna()
            .sample(sample_threshold / threshold, seed=0)
        )
        hourly_counts = sample_df.groupBy(key, to_period_index(time_col, HOUR)).count()
        is_hot = F.col("count") >= sample_threshold
        hot_count, sample_size = hourly_counts.agg(
            F.count_if(is_hot), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        values = (
            materialize(
                hourly_counts.filter(is_hot).select(key).distinct(), "crowded_keys"
            )
            if hot_count
            else None
        )
        return cls(key, values, sample_size * threshold // sample_threshold)

    def route(
        self,
        df: DataFrame,
        default_transform: DataFrameTransform,
        hot_key_transform: DataFrameTransform,
    ) -> DataFrame:
        """Apply ``hot_key_transform`` to rows with hot keys and the equivalent ``default_transform`` to the rest."""
        if self.values is None:
            return default_transform(df)
        transforms = {"left_anti": default_transform, "left_semi": hot_key_transform}
        return union_all(
            transform(skew_join(df, self.values, self.key, how))
            for how, transform in transforms.items()
        )

    def hand_back(
        self, df: DataFrame, results: DataFrame, join_cols: Sequence[str]
    ) -> DataFrame:
        """Join ``results`` back to ``df`` on the key and ``join_cols``, dropping unmatched rows.

        The output has the columns of ``results``. Columns present in both inputs take their values from ``df``.
        """
        new_cols = [name for name in results.columns if name not in df.columns]
        lookup = results.select(
            self.key, F.struct(*join_cols).alias("_alike"), *new_cols
        )
        joined = skew_join(
            df, lookup, self.key, condition=F.struct(*join_cols) == F.col("_alike")
        )
        return joined.select(*results.columns)
