"""Terminal history queries over a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.relational import collect_batch_dates
from cardwarden.runtime import materialize
from cardwarden.tables import STAGED_TERMINALS, TERMINAL_HISTORY, TRANSACTIONS
from cardwarden.terminals import timeline, upkeep
from cardwarden.terminals.history import (
    find_missing_terminals_strict,
    is_deleted,
    is_open,
    format_effective_to,
)
from cardwarden.terminals.snapshots import TRACKED_ATTRIBUTES, get_snapshot_changes


def current_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal versions that are still open."""
    return TERMINAL_HISTORY.read(spark, data_dir).filter(is_open()).drop("effective_to")


def deleted_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal versions that are flagged as deleted."""
    return format_effective_to(
        TERMINAL_HISTORY.read(spark, data_dir).filter(is_deleted())
    )


def changed_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of terminals that have more than one, sorted and numbered."""
    return format_effective_to(
        upkeep.get_changed_terminal_versions(TERMINAL_HISTORY.read(spark, data_dir))
    )


def terminal_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, changes and removals between consecutive staged snapshots."""
    staged = STAGED_TERMINALS.read(spark, data_dir)
    return get_snapshot_changes(staged, collect_batch_dates(staged))


def missing_terminals_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open terminals missing from each staged snapshot, skipping snapshots that contain a null id."""
    return find_missing_terminals_strict(
        TERMINAL_HISTORY.read(spark, data_dir), STAGED_TERMINALS.read(spark, data_dir)
    )


def terminal_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlaps, gaps, redundant versions and other integrity faults in the stored history."""
    return upkeep.find_history_faults(TERMINAL_HISTORY.read(spark, data_dir))


def terminal_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history without overlaps or redundant versions to the work directory, and return it."""
    repaired = upkeep.repaired_history(TERMINAL_HISTORY.read(spark, data_dir))
    return format_effective_to(materialize(repaired, "repaired_history"))


def transactions_at_terminal_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its terminal's type, city and address as of the transaction time."""
    facts = timeline.with_terminal_version(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )
    match_status = (
        F.when(F.col("state") == timeline.IN_SERVICE, "matched")
        .when(F.col("state").isNull(), "unknown_terminal")
        .otherwise("no_version")
    )
    return facts.select(
        "trans_id",
        "trans_date",
        "terminal",
        match_status.alias("match_status"),
        *TRACKED_ATTRIBUTES,
        "effective_from",
    )


def inactive_terminal_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terminals that handled transactions before they opened, after they ended or while deleted."""
    return timeline.use_out_of_service(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )
