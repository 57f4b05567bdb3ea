"""Point-in-time lookups against the terminal history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import (
    MIN_TIMESTAMP,
    DAY,
    MICROSECOND,
    moment,
    to_period_index,
)
from cardwarden.functions.measures import success_amount
from cardwarden.operators.dyadic import cells_covering, cells_containing
from cardwarden.operators.relational import skew_join
from cardwarden.runtime import materialize
from cardwarden.terminals.history import is_deleted
from cardwarden.terminals.snapshots import TRACKED_ATTRIBUTES

IN_SERVICE = "in_service"
UNDATED = "undated"

_LONG_HISTORY_THRESHOLD = 32


def terminal_timeline(history: DataFrame) -> DataFrame:
    """Split the full time range, per terminal, into disjoint periods with one ``state`` and at most one active version.

    Stored versions may overlap, leave gaps or end before they start; where they overlap, the latest to start takes
    precedence. Resolving this here means a transaction matches exactly one period and needs no deduplication.
    """
    version = F.struct("effective_from", *TRACKED_ATTRIBUTES)
    version_record = F.struct(
        version.alias("version"), "effective_to", is_deleted().alias("deleted")
    )
    latest_first_window = Window.partitionBy("terminal_id").orderBy(
        F.desc("effective_from")
    )
    period_window = Window.partitionBy("terminal_id").orderBy("period_from")
    boundaries = (
        history.withColumn(
            "outlasts",
            F.col("effective_to") > F.min("effective_to").over(latest_first_window),
        )
        .withColumn(
            "period_from",
            F.explode(
                F.array(moment(MIN_TIMESTAMP), "effective_from", _exclusive_end())
            ),
        )
        .withColumn("place", F.dense_rank().over(period_window))
    )
    periods = boundaries.select(
        "terminal_id",
        "place",
        "period_from",
        F.coalesce(
            F.lead("period_from").over(period_window) - MICROSECOND,
            moment(datetime.max),
        ).alias("period_to"),
        F.max(F.when(F.col("period_from") == F.col("effective_from"), version_record))
        .over(period_window)
        .alias("latest"),
    ).filter("period_from <= period_to")

    # Once the latest version has ended, only a version that ends after a later-starting one can be active.
    # A valid history has no such versions.
    is_latest_active = F.col("latest.effective_to") >= F.col("period_from")
    cells = F.when(
        ~is_latest_active, cells_containing(F.col("place"), F.col("place") + 1)
    )
    resolved = (
        periods.withColumn("cell", F.explode_outer(cells))
        .join(
            _get_latest_version_per_cell(boundaries.filter("outlasts"), version),
            ["terminal_id", "cell"],
            "left",
        )
        .groupBy(*periods.columns)
        .agg(F.max("older").alias("older"))
        .withColumn(
            "version",
            F.when(is_latest_active, F.col("latest.version")).otherwise(F.col("older")),
        )
    )
    state = (
        F.when(F.col("version").isNotNull(), IN_SERVICE)
        .when(F.col("latest").isNull(), "not_yet_opened")
        .when(F.col("latest.deleted"), "deleted")
        .otherwise("ended")
    )
    return resolved.select(
        F.col("terminal_id").alias("terminal"),
        "period_from",
        "period_to",
        state.alias("state"),
        "version.*",
    )


def _exclusive_end() -> Column:
    """Return the first timestamp after a version ends."""
    return F.col("effective_to") + MICROSECOND


def _get_latest_version_per_cell(boundaries: DataFrame, version: Column) -> DataFrame:
    """Per terminal and dyadic ``cell`` of its periods, return the latest version spanning the cell, as ``older``.

    A period then joins to at most one row per cell size, regardless of how many versions overlap it.
    """
    start = F.max(
        F.when(F.col("period_from") == F.col("effective_from"), F.col("place"))
    ).alias("start")
    stop = F.max(
        F.when(F.col("period_from") == _exclusive_end(), F.col("place"))
    ).alias("stop")
    spans = (
        boundaries.groupBy("terminal_id", version.alias("older"))
        .agg(start, stop)
        .filter("start < stop")
    )
    cells = spans.withColumn(
        "cell", F.explode(cells_covering(F.col("start"), F.col("stop")))
    )
    return cells.groupBy("terminal_id", "cell").agg(F.max("older").alias("older"))


def with_terminal_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the terminal's ``state``, attributes and ``effective_from`` as of each fact's timestamp.

    ``state`` is null for a terminal without history; otherwise a fact with a null timestamp is ``UNDATED`` and has no
    version. The timeline is materialized first so that Spark knows its size and avoids shuffling the facts when the
    timeline is small enough to broadcast.
    """
    timeline = materialize(terminal_timeline(history), "terminal_timeline")
    event_time = F.coalesce("trans_date", moment(MIN_TIMESTAMP))
    join_condition = event_time.between(F.col("period_from"), F.col("period_to"))
    keyed_facts = facts
    if not (long_histories := _find_long_histories(history)).isEmpty():
        long_histories = materialize(long_histories, "long_histories")
        day_buckets = F.sequence(
            _day_bucket(F.col("period_from")), _day_bucket(F.col("period_to"))
        )
        timeline = (
            skew_join(timeline, long_histories, "terminal", "left")
            .withColumn("day", F.explode(day_buckets))
            .drop("days")
        )
        keyed_facts = skew_join(facts, long_histories, "terminal", "left")
        join_condition &= _day_bucket(event_time) == F.col("day")
    has_timestamp = F.col("trans_date").isNotNull()
    return skew_join(keyed_facts, timeline, "terminal", "left", join_condition).select(
        *facts.columns,
        F.when(has_timestamp | F.col("state").isNull(), F.col("state"))
        .otherwise(UNDATED)
        .alias("state"),
        *(
            F.when(has_timestamp, F.col(name)).alias(name)
            for name in ("effective_from", *TRACKED_ATTRIBUTES)
        ),
    )


def _find_long_histories(history: DataFrame) -> DataFrame:
    """Find terminals with many versions, along with the start ``days`` of their first and last version."""
    first_day, last_day = (
        to_period_index(agg_func("effective_from"), DAY) for agg_func in (F.min, F.max)
    )
    return (
        history.groupBy(F.col("terminal_id").alias("terminal"))
        .agg(
            F.count("*").alias("versions"),
            F.struct(first_day.alias("first"), last_day.alias("last")).alias("days"),
        )
        .filter(F.col("versions") > _LONG_HISTORY_THRESHOLD)
        .drop("versions")
    )


def _day_bucket(timestamp: Column) -> Column:
    """Return a secondary join key that limits a fact to one day's periods for terminals in ``_find_long_histories``.

    For all other terminals the key is constant, so their periods are not replicated and still match correctly.
    """
    clamped_day = F.least(
        F.greatest(to_period_index(timestamp, DAY), "days.first"), "days.last"
    )
    return F.when(F.col("days").isNotNull(), clamped_day).otherwise(0)


def latest_cities(history: DataFrame) -> DataFrame:
    """Return each ``terminal`` with the ``terminal_city`` of its latest version, whether open or closed."""
    latest_city = F.max_by("terminal_city", "effective_from").alias("terminal_city")
    return history.groupBy(F.col("terminal_id").alias("terminal")).agg(latest_city)


def use_out_of_service(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate the transactions handled while no version was active, by known terminal and state."""
    return (
        with_terminal_version(facts.filter(F.col("trans_date").isNotNull()), history)
        .filter(F.col("state") != IN_SERVICE)
        .groupBy("terminal", "state")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("card_num").alias("card_count"),
            success_amount().alias("success_amount"),
            F.min("trans_date").alias("first_seen"),
            F.max("trans_date").alias("last_seen"),
        )
    )
