"""Streaming aggregations of card sessions and bursts of rejected transactions per terminal."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.functions.clock import DAY, HOUR, to_period_index
from cardwarden.functions.measures import has_card_and_time, is_reject, success_amount
from cardwarden.operators.relational import skew_join, union_all
from cardwarden.runtime import measured
from cardwarden.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from cardwarden.streaming.fact_log import card_bucket
from cardwarden.streaming.micro_batches import build_foreach_batch_writer
from cardwarden.tables import WriteMode, Table

# card_bucket and last_day are part of the key so that filters on them are pushed down to the file scan.
CARD_SESSIONS = Table(
    "card_sessions",
    "card_num string, session_start timestamp_ntz, session_end timestamp_ntz, transactions bigint, rejects bigint, "
    "success_amount decimal(28,2), card_bucket bigint, last_day bigint",
    WriteMode.UPSERT,
    ("card_num", "session_start", "card_bucket", "last_day"),
    sorted_by=("card_bucket", "last_day"),
)
REJECT_BURSTS = Table(
    "reject_bursts",
    "terminal string, period_start timestamp_ntz, transactions bigint, rejects bigint, reject_share double",
    WriteMode.UPSERT,
    ("terminal", "period_start"),
)

_TOTAL_COLUMNS = ("transactions", "rejects", "success_amount")
_SLIDE_DURATION = timedelta(minutes=20)
_PERIODS_PER_ENTRY = 12


def card_sessions(
    facts: DataFrame, warehouse: Warehouse, gap: timedelta = timedelta(minutes=20)
) -> DataStreamWriter:
    """Maintain ``CARD_SESSIONS`` by sessionizing each card's transactions, splitting on inactivity longer than ``gap``.

    Spark's session windows need a watermark to emit changes. Here any late row can still update a stored session.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        transactions = batch.filter(has_card_and_time())
        # Transactions in the same gap-sized period always share a session, so pre-aggregate them.
        partial_sessions = transactions.groupBy(
            "card_num", to_period_index("trans_date", gap).alias("period")
        ).agg(
            F.min("trans_date").alias("session_start"),
            F.max("trans_date").alias("session_end"),
            F.count("*").alias("transactions"),
            F.count_if(is_reject()).alias("rejects"),
            success_amount().alias("success_amount"),
        )
        with measured(partial_sessions):
            stored = warehouse.read(
                CARD_SESSIONS,
                load_id,
                lambda df: _filter_candidate_sessions(df, partial_sessions, gap),
            )
            warehouse.publish(
                CARD_SESSIONS,
                load_id,
                _compute_session_changes(stored, partial_sessions, gap),
            )

    return build_foreach_batch_writer(
        facts, warehouse, CARD_SESSIONS.name, process_batch, compact=[CARD_SESSIONS]
    )


def _filter_candidate_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions that may merge with their card's partial sessions, filtering on key columns only."""
    since_day = to_period_index(F.min("session_start") - gap, DAY).alias("since_day")
    first_day, buckets = partial_sessions.agg(
        since_day, F.collect_set(card_bucket())
    ).first()
    recent = sessions.filter(
        F.col("card_bucket").isin(buckets) & (F.col("last_day") >= F.lit(first_day))
    )
    ranges = partial_sessions.groupBy("card_num").agg(
        since_day, (F.max("session_end") + gap).alias("until")
    )
    return skew_join(
        recent,
        ranges,
        "card_num",
        "left_semi",
        F.expr("last_day >= since_day AND session_start <= until"),
    )


def _compute_session_changes(
    stored: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new or updated sessions, plus tombstones for the stored sessions they supersede.

    A card has at most one stored session and one partial session per period, so the size of its window partition
    is bounded by the time range.
    """
    start_window = Window.partitionBy("card_num").orderBy("session_start", "is_stored")
    max_previous_end = F.max("session_end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("card_num", "session_no")
    merged = F.struct(
        F.min("session_start").over(session_window).alias("session_start"),
        F.max("session_end").over(session_window).alias("session_end"),
        *(F.sum(name).over(session_window).alias(name) for name in _TOTAL_COLUMNS),
    )
    segments = (
        union_all(
            [
                stored.withColumn("is_stored", F.lit(True)),
                partial_sessions.withColumn("is_stored", F.lit(False)),
            ]
        )
        .withColumn(
            "opens",
            ~(F.col("session_start") <= max_previous_end + gap).eqNullSafe(True),
        )
        .withColumn("session_no", F.count_if("opens").over(start_window))
        .withColumns(
            {
                "merged": merged,
                "untouched": F.bool_and("is_stored").over(session_window),
            }
        )
        .filter("NOT untouched")
    )
    last_day_changed = F.col("last_day") != to_period_index("merged.session_end", DAY)
    is_superseded = F.col("is_stored") & (
        (F.col("session_start") != F.col("merged.session_start")) | last_day_changed
    )
    changes = F.array(
        F.when(
            F.col("opens"), F.col("merged").withField(TOMBSTONE_COLUMN, F.lit(False))
        ),
        F.when(
            is_superseded,
            F.struct(
                "session_start",
                "session_end",
                *_TOTAL_COLUMNS,
                F.lit(True).alias(TOMBSTONE_COLUMN),
            ),
        ),
    )
    change_rows = segments.select("card_num", F.inline(F.array_compact(changes)))
    return change_rows.withColumns(
        {"card_bucket": card_bucket(), "last_day": to_period_index("session_end", DAY)}
    )


def reject_bursts(
    facts: DataFrame, warehouse: Warehouse, min_rejects: int = 3
) -> DataStreamWriter:
    """Maintain ``REJECT_BURSTS``: one-hour sliding windows in which a terminal has at least ``min_rejects`` rejects.

    Windows slide every 20 minutes. The counts live in Spark's aggregation state, which grows with terminals and time
    but not with transaction volume. State store I/O depends far more on the number of entries than on their size, so
    each entry holds the counts for twelve consecutive windows.
    """

    def build_period_counts(index: int) -> Column:
        in_period = F.col("slot").between(index, index + HOUR // _SLIDE_DURATION - 1)
        return F.struct(
            F.col("window.start") + index * _SLIDE_DURATION,
            F.count_if(in_period),
            F.count_if(in_period & is_reject()),
        )

    stride = _PERIODS_PER_ENTRY * _SLIDE_DURATION
    state_window = F.window(
        "trans_date",
        f"{(stride - _SLIDE_DURATION + HOUR).seconds} seconds",
        f"{stride.seconds} seconds",
    )
    bursts = (
        facts.dropna(subset=["terminal", "trans_date"])
        .withColumn("window", state_window)
        .withColumn(
            "slot",
            to_period_index("trans_date", _SLIDE_DURATION)
            - to_period_index("window.start", _SLIDE_DURATION),
        )
        .groupBy("terminal", "window")
        .agg(
            F.array(*map(build_period_counts, range(_PERIODS_PER_ENTRY))).alias(
                "periods"
            )
        )
        .select(
            "terminal",
            F.inline("periods").alias("period_start", "transactions", "rejects"),
        )
        .filter(F.col("rejects") >= min_rejects)
        .withColumn("reject_share", F.col("rejects") / F.col("transactions"))
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        if warehouse.has(REJECT_BURSTS, load_id):
            # A retried micro-batch must still be evaluated, or its state would not be committed.
            batch.write.format("noop").mode("append").save()
        warehouse.publish(REJECT_BURSTS, load_id, batch)

    return build_foreach_batch_writer(
        bursts, warehouse, REJECT_BURSTS.name, process_batch, compact=[REJECT_BURSTS]
    ).outputMode("update")
