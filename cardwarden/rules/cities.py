"""Detect cards used in multiple cities within a short time.

The reported rule groups by clock hour and counts every city in a terminal's history, regardless of each version's
validity period. ``city_hops`` is the stricter variant: it uses a sliding one-hour window and each terminal's city
as of the transaction time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import HOUR, hour_start
from cardwarden.functions.measures import has_card_and_time, latest_fact_struct
from cardwarden.operators.crowding import HotKeys
from cardwarden.operators.ordering import running_across_tasks
from cardwarden.operators.relational import skew_join, union_all
from cardwarden.operators.time_blocks import split_into_blocks, range_frame_up_to
from cardwarden.terminals.timeline import with_terminal_version


def assign_card_hours(facts: DataFrame) -> DataFrame:
    return facts.filter(has_card_and_time()).withColumn(
        "hour_start", hour_start("trans_date")
    )


def get_terminal_cities(history: DataFrame) -> DataFrame:
    """Return ``terminal``, ``city`` and ``effective_from`` for terminal versions with a non-null city."""
    versions_with_city = history.filter(F.col("terminal_city").isNotNull())
    return versions_with_city.selectExpr(
        "terminal_id AS terminal", "terminal_city AS city", "effective_from"
    )


def flagged_hours(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Return card hours with more than one city, with their sorted ``cities``, counts and latest transaction time.

    City sets are partially aggregated before the shuffle, so their size is bounded by the number of distinct cities
    rather than by transaction volume.
    """
    terminal_cities = (
        get_terminal_cities(history)
        .groupBy("terminal")
        .agg(F.collect_set("city").alias("cities"))
    )
    visits = skew_join(
        assign_card_hours(facts), terminal_cities, "terminal", "left"
    ).select(
        "card_num",
        "hour_start",
        "trans_date",
        F.posexplode_outer("cities").alias("city_no", "city"),
    )
    card_hours = visits.groupBy("card_num", "hour_start").agg(
        F.sort_array(F.collect_set("city")).alias("cities"),
        F.count_if(F.coalesce("city_no", F.lit(0)) == 0).alias("transactions"),
        F.max("trans_date").alias("last_seen"),
    )
    return card_hours.withColumn("city_count", F.size("cities").cast("long")).filter(
        F.col("city_count") > 1
    )


def get_facts_in_flagged_hours(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Return all transactions in flagged card hours, with ``hour_start`` and ``city_count``."""
    flagged = flagged_hours(facts, history).selectExpr(
        "card_num", "hour_start AS flagged_hour", "city_count"
    )
    is_same_hour = F.col("hour_start") == F.col("flagged_hour")
    return skew_join(
        assign_card_hours(facts), flagged, "card_num", condition=is_same_hour
    ).drop("flagged_hour")


def get_latest_per_card_hour(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Return each card hour's latest transaction and ``flagged`` status, using one aggregation and no join back.

    An hour has multiple cities if and only if its minimum and maximum city differ, so no set is needed.
    """
    city_bounds = (
        get_terminal_cities(history)
        .groupBy("terminal")
        .agg(F.min("city").alias("low"), F.max("city").alias("high"))
    )
    card_hours = (
        skew_join(assign_card_hours(facts), city_bounds, "terminal", "left")
        .groupBy("card_num", "hour_start")
        .agg(
            (F.min("low") != F.max("high")).alias("flagged"),
            latest_fact_struct().alias("newest"),
        )
    )
    return card_hours.select("card_num", "newest.*", "flagged")


def newest_in_flagged_hours(facts: DataFrame, history: DataFrame) -> DataFrame:
    return get_latest_per_card_hour(facts, history).filter("flagged").drop("flagged")


def find_false_positives(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Return flagged card hours where point-in-time terminal versions put every transaction in the same city."""
    card_hours = (
        with_terminal_version(get_facts_in_flagged_hours(facts, history), history)
        .groupBy("card_num", "hour_start", "city_count")
        .agg(
            F.min("terminal_city").alias("city"),
            F.count("*").alias("transactions"),
            F.expr(
                "min(terminal_city) = max(terminal_city) AND count(terminal_city) = count(*)"
            ).alias("stayed"),
        )
    )
    return card_hours.filter("stayed").drop("stayed")


def city_hops(
    facts: DataFrame, history: DataFrame, span: timedelta = HOUR
) -> DataFrame:
    """Return transactions at most ``span`` after a use of the same card in another city, with the latest such use."""
    located = (
        with_terminal_version(facts.filter(has_card_and_time()), history)
        .filter(F.col("terminal_city").isNotNull())
        .selectExpr("trans_id", "card_num", "trans_date", "terminal_city AS city")
    )
    # The other transaction is the card's latest so far or, if that is in the same city, the one just before the
    # card last changed city. Both are running maxima, which avoids a self-join.
    return (
        HotKeys.among(facts, "card_num", "trans_date")
        .route(
            located,
            lambda df: _add_latest_visits(df, span),
            _add_latest_visits_distributed,
        )
        .withColumn("other", F.expr("IF(newest.city != city, newest, before_change)"))
        .filter(F.col("other.trans_date") >= F.col("trans_date") - span)
        .selectExpr(
            *located.columns,
            "other.trans_id AS other_trans_id",
            "other.trans_date AS other_date",
            "other.city AS other_city",
        )
    )


def _visit_struct() -> Column:
    return F.struct("trans_date", "trans_id", "city")


def _visit_before_city_change() -> Column:
    return F.when(F.col("previous.city") != F.col("city"), F.col("previous"))


def _add_latest_visits(located: DataFrame, span: timedelta) -> DataFrame:
    block_window = Window.partitionBy("card_num", "block")
    running_window = range_frame_up_to(block_window.orderBy("tick"))
    return (
        split_into_blocks(located, "trans_date", 3 * span, look_back=span)
        .withColumn(
            "previous",
            F.lag(_visit_struct()).over(block_window.orderBy("tick", "trans_id")),
        )
        .withColumns(
            {
                "newest": F.max(_visit_struct()).over(running_window),
                "before_change": F.max(_visit_before_city_change()).over(
                    running_window
                ),
            }
        )
        .filter("is_home")
    )


def _add_latest_visits_distributed(located: DataFrame) -> DataFrame:
    """Add the latest visits for hot cards, using running maxima distributed across tasks.

    Probe rows (``asks`` is true) do not contribute to a maximum, so they receive the maximum of the preceding rows.
    """

    def lookup_running_maxima(
        df: DataFrame, order_cols: list[str], **maxima: Column
    ) -> DataFrame:
        masked_maxima = {
            name: F.when(~F.col("asks"), value) for name, value in maxima.items()
        }
        return running_across_tasks(
            df, ["card_num"], order_cols, {}, masked_maxima
        ).filter("asks")

    visits = located.groupBy("card_num", "trans_date", "city").agg(
        F.max("trans_id").alias("trans_id")
    )
    visits_and_probes = visits.withColumn(
        "asks", F.explode(F.lit([True, False]))
    ).withColumn("tells", ~F.col("asks"))
    visits_with_previous = lookup_running_maxima(
        visits_and_probes, ["trans_date", "trans_id", "tells"], previous=_visit_struct()
    )
    timeline = union_all(
        [
            visits_with_previous.withColumn("asks", F.lit(False)),
            located.withColumn("asks", F.lit(True)),
        ]
    )
    return lookup_running_maxima(
        timeline,
        ["trans_date", "asks", "trans_id"],
        newest=_visit_struct(),
        before_change=_visit_before_city_change(),
    )
