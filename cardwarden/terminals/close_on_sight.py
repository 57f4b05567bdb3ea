"""The *close-on-sight* merge strategy for terminal history, for reconciling with a warehouse that uses it.

It differs from ``history.apply_snapshots``, which new installations should use. For each snapshot:

1. if a terminal is present and has an open version, *all* its versions are closed, changed or not;
2. a present terminal gets a new version if it has none, or differs from *any* earlier one, ignoring nulls;
3. the open versions of absent terminals are closed and flagged as deleted.

As a result, unchanged terminals lose their open version, and versions can overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.clock import run_time_of
from cardwarden.operators.relational import skew_join
from cardwarden.terminals.history import (
    build_new_versions,
    get_deleted_flag,
    get_effective_to,
    is_open,
)
from cardwarden.terminals.snapshots import TRACKED_ATTRIBUTES, clean_snapshots


def _attributes_differ(left: Column, right: Column) -> Column:
    return reduce(or_, (left[name] != right[name] for name in TRACKED_ATTRIBUTES))


def _summarize_version_events(
    history: DataFrame, staged: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Per staged terminal, find the snapshots that contain it, those that open a version, and the last to close all.

    Arrays hold at most one entry per snapshot. A value differs from some stored version if and only if it differs
    from the minimum or maximum stored value, so only those two need to be compared.
    """
    min_max_attributes = (
        F.struct(*(agg_func(name).alias(name) for name in TRACKED_ATTRIBUTES))
        for agg_func in (F.min, F.max)
    )
    history_summary = history.groupBy("terminal_id").agg(
        F.array(*min_max_attributes).alias("known"),
        F.bool_or(is_open()).alias("was_open"),
    )
    snapshots_by_terminal = (
        clean_snapshots(staged, dates)
        .groupBy("terminal_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("snapshot_no", "attributes"))).alias(
                "listings"
            )
        )
    )

    def append_if_changed(acc: Column, snapshot: Column) -> Column:
        prior_versions = F.coalesce(
            F.concat("known", acc["attributes"]), acc["attributes"]
        )
        opens_version = (F.size(prior_versions) == 0) | F.exists(
            prior_versions,
            lambda version: _attributes_differ(version, snapshot["attributes"]),
        )
        return F.when(opens_version, F.array_append(acc, snapshot)).otherwise(acc)

    # Every snapshot closes all open versions, so a new version stays open only until the next snapshot.
    def has_open_version(snapshot_no: Column) -> Column:
        return F.when(snapshot_no == 1, F.col("was_open")).otherwise(
            F.array_contains("opened.snapshot_no", snapshot_no - 1)
        )

    return (
        snapshots_by_terminal.join(history_summary, "terminal_id", "left")
        .withColumn(
            "opened",
            F.aggregate("listings", F.slice("listings", 1, 0), append_if_changed),
        )
        .select(
            "terminal_id",
            "opened",
            F.col("listings.snapshot_no").alias("listed_in"),
            F.array_max(F.filter("listings.snapshot_no", has_open_version)).alias(
                "last_sweep"
            ),
        )
    )


def apply_snapshots_closing_on_sight(
    history: DataFrame,
    staged: DataFrame,
    dates: Sequence[date],
    times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Apply the snapshots for ``dates`` in a single pass and return the updated history."""
    if not dates:
        return history
    times = times or [run_time_of(day) for day in dates]
    version_events = _summarize_version_events(history, staged, dates)

    closing_snapshot_no = F.coalesce("last_sweep", F.when(is_open(), 1))
    updated_history = skew_join(
        history, version_events, "terminal_id", "left"
    ).withColumns(
        {
            "effective_to": F.when(
                closing_snapshot_no.isNotNull(),
                get_effective_to(times, closing_snapshot_no),
            ).otherwise(F.col("effective_to")),
            "deleted_flg": get_deleted_flag(
                is_open() & ~F.array_contains("listed_in", 1).eqNullSafe(True)
            ),
        }
    )
    next_snapshot_no = F.col("snapshot_no") + 1
    is_removed = (next_snapshot_no <= len(dates)) & ~F.array_contains(
        "listed_in", next_snapshot_no
    )
    inserts = version_events.select("*", F.inline("opened")).withColumn(
        "vanished", is_removed
    )
    new_versions = build_new_versions(
        inserts, times, F.greatest("last_sweep", next_snapshot_no)
    )
    return updated_history.select(*history.columns).unionByName(new_versions)
