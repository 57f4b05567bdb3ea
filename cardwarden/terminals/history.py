"""Merge snapshots into the terminal history, a type 2 slowly changing dimension (SCD2).

Any number of snapshots is applied in a single pass. The result is the same as applying them one by one in date
order, each at its run time. A closed version's ``effective_to`` is one second before the closing snapshot's run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.clock import (
    OPEN_END_TIMESTAMP,
    SECOND,
    format_timestamp,
    moment,
    run_time_of,
)
from cardwarden.operators.relational import skew_join
from cardwarden.terminals.snapshots import (
    attributes,
    snapshot_window,
    clean_snapshots,
    with_adjacent_attributes,
)


def is_open() -> Column:
    return F.col("effective_to") == moment(OPEN_END_TIMESTAMP)


def is_deleted() -> Column:
    return F.col("deleted_flg").eqNullSafe(1)


def format_effective_to(history: DataFrame) -> DataFrame:
    """Format ``effective_to`` as a string, for consumers whose timestamp type cannot represent the year 2999."""
    return history.withColumn("effective_to", format_timestamp("effective_to"))


def _get_snapshot_time(times: Sequence[datetime], snapshot_no: Column) -> Column:
    return F.get(F.array(*map(moment, sorted(times))), snapshot_no - 1)


def get_effective_to(times: Sequence[datetime], snapshot_no: Column) -> Column:
    """Return ``effective_to`` for a version closed by the given snapshot; open-ended if it does not exist yet."""
    return F.coalesce(
        _get_snapshot_time(times, snapshot_no) - SECOND, moment(OPEN_END_TIMESTAMP)
    )


def get_deleted_flag(is_removed: Column) -> Column:
    """Return ``deleted_flg`` for an existing version: 1 if the terminal was removed, otherwise unchanged."""
    return F.when(is_removed, F.lit(1).cast("smallint")).otherwise(F.col("deleted_flg"))


def build_new_versions(
    df: DataFrame, times: Sequence[datetime], closing_snapshot_no: Column
) -> DataFrame:
    """Convert snapshot rows with a ``vanished`` column into versions effective from their snapshot's run time."""
    return df.select(
        "terminal_id",
        "attributes.*",
        _get_snapshot_time(times, F.col("snapshot_no")).alias("effective_from"),
        get_effective_to(times, closing_snapshot_no).alias("effective_to"),
        F.col("vanished").cast("smallint").alias("deleted_flg"),
    )


def _get_unchanged_runs(staged: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return each maximal run of snapshots in which a terminal is unchanged, with its first and closing snapshot."""
    current = F.col("attributes")
    run_boundaries = (
        with_adjacent_attributes(clean_snapshots(staged, dates))
        .withColumns(
            {
                "starts": ~F.col("before").eqNullSafe(current),
                "ends": ~F.col("after").eqNullSafe(current),
            }
        )
        .filter("starts OR ends")
    )
    is_removed = F.col("after").isNull() & (F.col("snapshot_no") < len(dates))
    run_end = F.struct(
        (F.col("snapshot_no") + 1).alias("ending_no"), is_removed.alias("vanished")
    )
    return (
        run_boundaries.withColumn(
            "end",
            F.when(F.col("ends"), run_end).otherwise(
                F.lead(run_end).over(snapshot_window())
            ),
        )
        .filter("starts")
        .select("terminal_id", "snapshot_no", "attributes", "end.*")
    )


def apply_snapshots(
    history: DataFrame,
    staged: DataFrame,
    dates: Sequence[date],
    times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Apply the snapshots for ``dates`` and return the updated history.

    A changed terminal has its open version closed and a new one inserted. An absent terminal has its open version
    closed and flagged as deleted. A new or returning terminal gets a new version. Closed versions never change.
    A date without staged rows is an empty snapshot. ``times`` are the run times, by default the end of each date.
    """
    if not dates:
        return history
    times = times or [run_time_of(day) for day in dates]
    runs = _get_unchanged_runs(staged, dates)
    continues_version = (F.col("snapshot_no") == 1) & (
        F.col("attributes") == attributes()
    )

    closing_snapshot_no = F.when(continues_version, F.col("ending_no")).otherwise(1)
    is_removed = F.col("attributes").isNull() | (continues_version & F.col("vanished"))
    updated_history = skew_join(
        history, runs.filter("snapshot_no = 1"), "terminal_id", "left"
    ).withColumns(
        {
            "effective_to": F.when(
                is_open(), get_effective_to(times, closing_snapshot_no)
            ).otherwise(F.col("effective_to")),
            "deleted_flg": get_deleted_flag(is_open() & is_removed),
        }
    )
    inserts = skew_join(
        runs, history.filter(is_open()), "terminal_id", "left_anti", continues_version
    )
    return updated_history.select(*history.columns).unionByName(
        build_new_versions(inserts, times, F.col("ending_no"))
    )


def find_missing_terminals_strict(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Find the open terminals missing from each snapshot, using SQL ``NOT IN`` semantics.

    A null id could be any terminal, so a snapshot containing one reports nothing as missing. Spark's null-aware
    anti-join would broadcast the snapshot regardless of size; this collects only the dates without null ids.
    """
    null_id_counts = staged.groupBy("batch_date").agg(
        F.count_if(F.col("terminal_id").isNull()).alias("rows")
    )
    valid_dates = F.lit(
        [row.batch_date for row in null_id_counts.filter("rows = 0").collect()]
    ).cast("array<date>")
    dates_by_terminal = staged.groupBy("terminal_id").agg(
        F.collect_set("batch_date").alias("seen_on")
    )
    missing_dates = F.coalesce(F.array_except(valid_dates, "seen_on"), valid_dates)
    return (
        history.filter(is_open())
        .groupBy("terminal_id")
        .agg(F.max("effective_from").alias("open_since"))
        .join(dates_by_terminal, "terminal_id", "left")
        .select(
            F.explode(missing_dates).alias("batch_date"), "terminal_id", "open_since"
        )
    )
