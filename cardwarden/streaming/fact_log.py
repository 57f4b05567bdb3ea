"""An append-only log of a stream's transactions, used to evaluate late rows together with their logged neighbours.

The log is a Parquet table rather than executor state, since nothing can ever be evicted from it. It is sorted by
``shelf``, a clustering key that combines the day and the card's hash bucket. A micro-batch reads only the affected
``shelf`` values, then filters to each card's affected time ranges. Days are represented as integers throughout to
avoid out-of-range dates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    hour_start,
    to_period_index,
)
from cardwarden.functions.measures import has_card_and_time
from cardwarden.operators.relational import skew_join
from cardwarden.operators.time_blocks import ZERO_DURATION
from cardwarden.runtime import measured
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import Table

NUM_CARD_BUCKETS = 256


def card_bucket() -> Column:
    return F.pmod(F.xxhash64("card_num"), F.lit(NUM_CARD_BUCKETS))


def get_fact_log_table(output_table: Table) -> Table:
    """Return the fact log of the job that writes ``output_table``. Logs are per job, as micro-batches are."""
    return Table(
        f"{output_table.name}_facts",
        "trans_id string, trans_date timestamp_ntz, card_num string, amt decimal(18,2), oper_result string, "
        "terminal string, day_no bigint, shelf bigint",
        sorted_by=("shelf",),
    )


def append_to_fact_log(
    warehouse: Warehouse, log_table: Table, facts: DataFrame, load_id: str
) -> DataFrame:
    """Append the transactions that have a card number and a timestamp to the log, and return the appended rows."""
    day_no = to_period_index("trans_date", DAY)
    keyed_facts = facts.withColumns(
        {"day_no": day_no, "shelf": day_no * NUM_CARD_BUCKETS + card_bucket()}
    )
    warehouse.publish(log_table, load_id, keyed_facts.filter(has_card_and_time()))
    return warehouse.read_load(log_table, load_id)


def filter_near_logged_days(
    new_facts: DataFrame, logged_facts: DataFrame, margin: timedelta = ZERO_DURATION
) -> DataFrame:
    """Return the ``new_facts`` within ``margin`` (at most half a day) of a day present in ``logged_facts``.

    No other row can have a neighbour in the log. The lists collected to the driver hold at most one item per day.
    """

    def collect_days(df: DataFrame) -> list[int]:
        return [row.day_no for row in df.select("day_no").distinct().collect()]

    candidate_days = sorted(
        {day + offset for day in collect_days(new_facts) for offset in (-1, 0, 1)}
    )
    logged_days = collect_days(
        logged_facts.filter(F.col("day_no").isin(candidate_days))
    )
    first_day, last_day = (
        to_period_index(F.col("trans_date") + shift, DAY) for shift in (-margin, margin)
    )
    return new_facts.filter(first_day.isin(logged_days) | last_day.isin(logged_days))


@dataclass(frozen=True)
class AffectedRanges:
    """The time ranges a micro-batch affects: per card and day, the clock hours from its first to its last new row."""

    stretches: DataFrame

    @classmethod
    @contextmanager
    def by(cls, new_facts: DataFrame) -> Iterator[AffectedRanges]:
        since = hour_start(F.min("trans_date")).alias("since")
        until = (hour_start(F.max("trans_date")) + (HOUR - MICROSECOND)).alias("until")
        with measured(
            new_facts.groupBy("card_num", "day_no").agg(since, until)
        ) as ranges:
            yield cls(ranges)

    def near(self, df: DataFrame, margin: timedelta = ZERO_DURATION) -> DataFrame:
        """Return the rows of ``df`` within ``margin`` of an affected range for their card."""
        in_range = (to_period_index("trans_date", DAY) == F.col("day")) & F.expr(
            "trans_date BETWEEN since AND until"
        )
        return skew_join(df, self._widened(margin), "card_num", "left_semi", in_range)

    def neighbours(
        self, logged_facts: DataFrame, margin: timedelta = ZERO_DURATION
    ) -> DataFrame:
        """Apply ``near`` to a fact log, pruning the scan to the required days and ``shelf`` values.

        The number of values collected to the driver is bounded by the date range, not by the row count.
        """
        days, clustering_keys = ["NULL"], ["NULL"]
        for day, buckets in (
            self._widened(margin)
            .groupBy("day")
            .agg(F.collect_set(card_bucket()))
            .collect()
        ):
            if len(buckets) > NUM_CARD_BUCKETS // 2:
                days.append(str(day))
            else:
                clustering_keys += [
                    str(day * NUM_CARD_BUCKETS + bucket) for bucket in buckets
                ]
        return self.near(
            logged_facts.filter(
                f"day_no IN ({', '.join(days)}) OR shelf IN ({', '.join(clustering_keys)})"
            ),
            margin,
        )

    def _widened(self, margin: timedelta) -> DataFrame:
        since = F.col("since") - margin
        until = F.col("until") + margin
        day = F.explode(
            F.sequence(to_period_index(since, DAY), to_period_index(until, DAY))
        )
        return self.stretches.select(
            "card_num", since.alias("since"), until.alias("until"), day.alias("day")
        )
