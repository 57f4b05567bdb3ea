"""Daily full snapshots of the terminals in service. A terminal absent from a snapshot has been removed.

``clean_snapshots`` deduplicates the feed to at most one row per terminal and day. Per-terminal window partitions are
therefore bounded by the number of days, as is a terminal's version count, which grows by at most one per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.operators.relational import first_per_group

TRACKED_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")


def attributes() -> Column:
    """Return the tracked columns as a struct. Struct comparison is field by field and null-safe."""
    return F.struct(*TRACKED_ATTRIBUTES)


def snapshot_window() -> WindowSpec:
    return Window.partitionBy("terminal_id").orderBy("snapshot_no")


def snapshot_date(dates: Sequence[date], snapshot_no: Column) -> Column:
    """Return the date for a 1-based snapshot number, or null if it is out of range."""
    return F.get(_sorted_date_array(dates), snapshot_no - 1)


def _sorted_date_array(dates: Sequence[date]) -> Column:
    return F.lit(sorted(dates)).cast("array<date>")


def clean_snapshots(staged: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Deduplicate to one row per terminal and date in ``dates``: ``terminal_id``, ``snapshot_no`` and ``attributes``.

    Rows with a null id are dropped. Among conflicting rows the first in sort order is kept, so reruns are deterministic.
    """
    valid_rows = staged.filter(
        F.col("terminal_id").isNotNull() & F.col("batch_date").isin(list(dates))
    )
    deduplicated = first_per_group(
        valid_rows,
        ["terminal_id", "batch_date"],
        [F.asc_nulls_last(name) for name in TRACKED_ATTRIBUTES],
    )
    snapshot_no = F.array_position(_sorted_date_array(dates), F.col("batch_date")).cast(
        "int"
    )
    return deduplicated.select(
        "terminal_id",
        snapshot_no.alias("snapshot_no"),
        attributes().alias("attributes"),
    )


def with_adjacent_attributes(snapshots: DataFrame) -> DataFrame:
    """Add the terminal's attributes in the previous (``before``) and next (``after``) snapshot; null if absent."""

    def get_attributes_at(offset: int) -> Column:
        is_adjacent = (
            F.lead("snapshot_no", offset).over(snapshot_window())
            == F.col("snapshot_no") + offset
        )
        return F.when(is_adjacent, F.lead("attributes", offset).over(snapshot_window()))

    return snapshots.withColumns(
        {"before": get_attributes_at(-1), "after": get_attributes_at(1)}
    )


def get_snapshot_changes(staged: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the terminals added, changed and removed in each snapshot relative to the previous one."""
    current_no = F.col("snapshot_no")
    current = F.col("attributes")
    previous = F.col("before")

    def build_change(snapshot_no: Column, old: Column, new: Column) -> Column:
        return F.struct(
            snapshot_date(dates, snapshot_no).alias("batch_date"),
            old.alias("old"),
            new.alias("new"),
        )

    changes = F.array(
        F.when(
            (current_no > 1) & ~previous.eqNullSafe(current),
            build_change(current_no, previous, current),
        ),
        F.when(
            (current_no < len(dates)) & F.col("after").isNull(),
            build_change(current_no + 1, current, F.col("after")),
        ),
    )
    change_rows = with_adjacent_attributes(clean_snapshots(staged, dates)).select(
        "terminal_id", F.inline(F.array_compact(changes))
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return change_rows.select(
        "batch_date",
        "terminal_id",
        change_type.alias("change"),
        *(
            F.col(side)[name].alias(name.replace("terminal", side))
            for side in ("old", "new")
            for name in TRACKED_ATTRIBUTES
        ),
    )
