"""Inspect, audit and repair a stored terminal history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.functions.clock import SECOND
from cardwarden.operators.ordering import with_running_totals
from cardwarden.operators.relational import skew_join
from cardwarden.terminals.history import is_deleted, is_open
from cardwarden.terminals.snapshots import TRACKED_ATTRIBUTES, attributes

VERSION_KEY = ("terminal_id", "effective_from")


def _version_window() -> WindowSpec:
    return Window.partitionBy("terminal_id").orderBy("effective_from")


def _next_version_value(column: Column | str) -> Column:
    return F.lead(column).over(_version_window())


def get_changed_terminal_versions(history: DataFrame) -> DataFrame:
    """Return all versions of terminals that have more than one, sorted and numbered by terminal and start time."""
    changed_terminals = (
        history.groupBy("terminal_id").count().filter(F.col("count") > 1)
    )
    versions = skew_join(history, changed_terminals, "terminal_id", "left_semi")
    numbered = with_running_totals(versions, VERSION_KEY, {"row_no": F.lit(1)})
    return numbered.select("row_no", *history.columns).orderBy("row_no")


def find_history_faults(history: DataFrame) -> DataFrame:
    """Return one row per version and failed integrity check. The result is empty for a valid history."""
    next_from = F.col("next_from")
    fault_conditions = {
        "inverted": F.col("effective_to") < F.col("effective_from"),
        "overlap": F.col("effective_to") >= next_from,
        "gap": ~is_deleted() & (next_from > F.col("effective_to") + SECOND),
        "unchanged": ~is_deleted() & (F.col("next_attributes") == attributes()),
        "dangling": next_from.isNull() & ~is_open() & ~is_deleted(),
        "open_deleted": is_open() & is_deleted(),
    }
    detected_faults = F.array(
        *(F.when(condition, fault) for fault, condition in fault_conditions.items())
    )
    return (
        history.withColumns(
            {
                "next_from": _next_version_value("effective_from"),
                "next_attributes": _next_version_value(attributes()),
            }
        )
        .select(*VERSION_KEY, F.explode(detected_faults).alias("fault"))
        .filter(F.col("fault").isNotNull())
    )


def repaired_history(history: DataFrame) -> DataFrame:
    """Truncate overlapping versions, then merge contiguous versions with equal attributes. Gaps are preserved."""
    max_effective_to = _next_version_value("effective_from") - SECOND
    merges_with_next = (
        (F.col("effective_to") >= max_effective_to)
        & ~is_deleted()
        & (_next_version_value(attributes()) == attributes())
    )
    preceding_window = _version_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        history.withColumns(
            {
                "cut_end": F.least("effective_to", max_effective_to),
                "ends_run": ~merges_with_next.eqNullSafe(True),
            }
        )
        .withColumn("run_no", F.count_if("ends_run").over(preceding_window))
        .groupBy("terminal_id", "run_no", *TRACKED_ATTRIBUTES)
        .agg(
            F.min("effective_from").alias("effective_from"),
            F.max_by("cut_end", "effective_from").alias("effective_to"),
            F.max_by("deleted_flg", "effective_from").alias("deleted_flg"),
            F.count("*").alias("versions_merged"),
        )
        .drop("run_no")
    )
