"""Time windows over skewed keys that have too many rows for a single task.

Each key's timeline is split into blocks, and each block also receives copies of the neighbouring rows that its
windows need. Windows are then partitioned by key and block, so a hot key spreads over as many tasks as it has blocks.
Every window frame here starts at the beginning of the block: Spark evaluates such frames in one pass over a buffer
that can spill to disk, whereas a sliding frame is held in memory and re-aggregated for every row.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.functions.clock import HOUR, MICROSECOND, to_micros
from cardwarden.operators.crowding import HotKeys
from cardwarden.operators.ordering import running_across_tasks, with_running_totals
from cardwarden.operators.relational import union_all

ZERO_DURATION = timedelta(0)

_ROWS_PER_BLOCK = 1000


class TrailingSum(NamedTuple):
    """A rolling sum of ``column`` from ``start`` to ``end``, both inclusive and relative to each row's timestamp."""

    column: str
    start: timedelta
    end: timedelta = ZERO_DURATION

    def over(self, window: WindowSpec) -> Column:
        return aggregate_between(F.sum(self.column), window, self.start, self.end)


def split_into_blocks(
    df: DataFrame,
    time_col: str,
    block_size: timedelta,
    look_back: timedelta = ZERO_DURATION,
    look_ahead: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Add ``tick`` (time in microseconds), ``block`` and ``is_home`` (false for rows copied from another block)."""
    block_ids = F.sequence(
        shifted_period_index(block_size, -look_ahead),
        shifted_period_index(block_size, look_back),
    )
    return (
        df.withColumn("tick", to_micros(time_col))
        .withColumn("block", F.explode(block_ids))
        .withColumn("is_home", F.col("block") == shifted_period_index(block_size))
    )


def split_for_lag(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    max_lag: int,
    look_back: timedelta,
) -> DataFrame:
    """Add ``block`` and ``is_home`` so that each row's block holds its ``max_lag`` preceding rows within ``look_back``.

    The order of rows with equal timestamps matters, so hot keys are split by row number rather than pre-aggregated.
    """

    def split_by_time(subset_df: DataFrame) -> DataFrame:
        return split_into_blocks(
            subset_df, time_col, max(3 * look_back, HOUR), look_back=look_back
        ).drop("tick")

    def split_by_row_number(subset_df: DataFrame) -> DataFrame:
        home_block, last_block = (
            f"(row_no + {offset}) div {_ROWS_PER_BLOCK}" for offset in (0, max_lag)
        )
        return (
            with_running_totals(
                subset_df, [key, time_col, tiebreak_col], {"row_no": F.lit(1)}
            )
            .withColumn(
                "block", F.expr(f"explode(sequence({home_block}, {last_block}))")
            )
            .withColumn("is_home", F.expr(f"block = {home_block}"))
            .drop("row_no")
        )

    return HotKeys.among(df, key, time_col).route(
        df, split_by_time, split_by_row_number
    )


def with_distributed_trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    sums: Mapping[str, TrailingSum],
) -> DataFrame:
    """Add the ``sums``, and the key's latest earlier timestamp as ``previous``, for keys too skewed for time blocks.

    Each timestamp emits deltas where its rows enter and leave the window. A row's sum is the running total of deltas.
    """
    sum_cols = sorted({spec.column for spec in sums.values()})
    totals_df = df.groupBy(key, time_col).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = {
        name: (-spec.end // MICROSECOND, -spec.start // MICROSECOND + 1)
        for name, spec in sums.items()
    }
    delays = sorted({1}.union(*offsets.values()))
    timeline_df = union_all(
        [df, totals_df.withColumn("delay", F.explode(F.lit(delays)))]
    ).withColumns(
        {
            "tick": to_micros(time_col) + F.zeroifnull("delay"),
            "is_row": F.col("delay").isNull(),
        }
    )

    def build_delta(name: str) -> Column:
        (enter_delay, exit_delay), value = offsets[name], F.zeroifnull(
            sums[name].column
        )
        return (
            F.when(F.col("delay") == enter_delay, value)
            .when(F.col("delay") == exit_delay, -value)
            .otherwise(0)
        )

    previous_time = {"previous": F.when(F.col("delay") == 1, F.col(time_col))}
    deltas = {name: build_delta(name) for name in sums}
    cumulative_df = running_across_tasks(
        timeline_df, [key], ["tick", "is_row", tiebreak_col], deltas, previous_time
    )
    return cumulative_df.filter("is_row").drop("delay", "tick", "is_row")


def shifted_period_index(length: timedelta, shift: timedelta = ZERO_DURATION) -> Column:
    """Return the index of the period of the given ``length`` that contains ``tick`` plus ``shift``."""
    return F.expr(f"(tick + {shift // MICROSECOND}) div {length // MICROSECOND}")


def range_frame_up_to(
    window: WindowSpec, offset: timedelta = ZERO_DURATION
) -> WindowSpec:
    """Return a range frame up to the current row's timestamp plus ``offset``. ``window`` must be ordered by ``tick``."""
    return window.rangeBetween(Window.unboundedPreceding, offset // MICROSECOND)


def aggregate_between(
    aggregate: Column,
    window: WindowSpec,
    start: timedelta,
    end: timedelta = ZERO_DURATION,
) -> Column:
    """Evaluate a count or sum from ``start`` to ``end``, both inclusive and relative to the current row's ``tick``."""
    total_through_end = F.coalesce(
        aggregate.over(range_frame_up_to(window, end)), F.lit(0)
    )
    return total_through_end - F.coalesce(
        aggregate.over(range_frame_up_to(window, start - MICROSECOND)), F.lit(0)
    )
