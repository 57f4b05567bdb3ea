"""Streaming alerts for multi-city card use and amount guessing, and the live report covering all five rules.

Each micro-batch re-evaluates the batch rule over only the affected time ranges of each card.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.operators.relational import (
    first_per_group,
    null_safe_join,
    skew_join,
    union_all,
)
from cardwarden.operators.time_blocks import ZERO_DURATION
from cardwarden.rules.cities import flagged_hours
from cardwarden.rules.findings import (
    FINDING_KEY,
    Rulebook,
    latest_first_order,
    get_latest_per_card,
    get_latest_use_and_city_hop,
)
from cardwarden.rules.guessing import CHAIN_WINDOW, guessing_hits
from cardwarden.rules.subjects import GUESS, tag_evidence, match_subjects
from cardwarden.runtime import cached, measured
from cardwarden.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from cardwarden.streaming.fact_log import (
    AffectedRanges,
    get_fact_log_table,
    filter_near_logged_days,
    append_to_fact_log,
)
from cardwarden.streaming.micro_batches import build_foreach_batch_writer
from cardwarden.tables import WriteMode, Table

CITY_ALERTS = Table(
    "multi_city_alerts",
    "card_num string, hour_start timestamp_ntz, city_count bigint, transactions bigint, last_seen timestamp_ntz",
    WriteMode.UPSERT,
    ("card_num", "hour_start"),
)
GUESSING_ALERTS = Table(
    "guessing_alerts",
    "trans_id string, card_num string, trans_date timestamp_ntz, amt decimal(18,2), chains bigint, "
    "first_start timestamp_ntz",
    WriteMode.UPSERT,
    ("card_num", "trans_date", "trans_id"),
)
REPORT_GUESSES = replace(GUESSING_ALERTS, name="live_report_guesses")
SUBJECTS = Table(
    "rule_subjects",
    "card_num string, passport string, fio string, phone string, event_type string, evidence string, "
    "hit_from timestamp_ntz",
)
LIVE_REPORT = Table(
    "live_report",
    "trans_date timestamp_ntz, trans_id string, passport string, fio string, phone string, event_type string",
    WriteMode.UPSERT,
    FINDING_KEY,
)
REPORT_CHANGES = Table(
    "live_report_news",
    f"{LIVE_REPORT.ddl}, {TOMBSTONE_COLUMN} boolean",
    WriteMode.REPLACE,
)


def multi_city_alerts(
    facts: DataFrame, warehouse: Warehouse, history: DataFrame
) -> DataStreamWriter:
    """Maintain ``CITY_ALERTS``: the clock hours in which a card was used in more than one city."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with _log_and_read_neighbors(
            warehouse, CITY_ALERTS, batch, load_id, ZERO_DURATION
        ) as (_, nearby_facts):
            warehouse.publish(
                CITY_ALERTS, load_id, flagged_hours(nearby_facts, history)
            )

    return build_foreach_batch_writer(
        facts,
        warehouse,
        CITY_ALERTS.name,
        process_batch,
        compact=[CITY_ALERTS, get_fact_log_table(CITY_ALERTS)],
    )


def guessing_alerts(facts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain ``GUESSING_ALERTS``. A late transaction can complete a chain, or break one and retract its alerts."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with _log_and_read_neighbors(warehouse, GUESSING_ALERTS, batch, load_id) as (
            affected_ranges,
            nearby_facts,
        ):
            _upsert_alerts(
                warehouse, GUESSING_ALERTS, load_id, affected_ranges, nearby_facts
            )

    tables_to_compact = [GUESSING_ALERTS, get_fact_log_table(GUESSING_ALERTS)]
    return build_foreach_batch_writer(
        facts, warehouse, GUESSING_ALERTS.name, process_batch, compact=tables_to_compact
    )


@contextmanager
def _log_and_read_neighbors(
    warehouse: Warehouse,
    results: Table,
    batch: DataFrame,
    load_id: str,
    margin: timedelta = 2 * CHAIN_WINDOW,
) -> Iterator[tuple[AffectedRanges, DataFrame]]:
    """Append the batch to the fact log, then yield the affected ranges and the transactions to evaluate.

    These are the new transactions, flagged ``arrived``, plus previously logged ones within ``margin`` of them.

    A hit depends on the transactions within one ``CHAIN_WINDOW`` of it. A new transaction can therefore change hits
    up to one window away, and re-evaluating those requires transactions up to two windows away. New transactions are
    always evaluated, so only previously logged ones are looked up and cached, and only around new transactions that
    can have neighbours in the log.
    """
    log_table = get_fact_log_table(results)
    new_facts = append_to_fact_log(warehouse, log_table, batch, load_id)
    prior_facts = warehouse.read(log_table, before=load_id)
    with AffectedRanges.by(
        filter_near_logged_days(new_facts, prior_facts, margin)
    ) as affected_ranges:
        with cached(
            affected_ranges.neighbours(prior_facts, margin).withColumn(
                "arrived", F.lit(False)
            )
        ) as neighbours:
            yield affected_ranges, new_facts.withColumn(
                "arrived", F.lit(True)
            ).unionByName(neighbours)


def _upsert_alerts(
    warehouse: Warehouse,
    alerts_table: Table,
    load_id: str,
    affected_ranges: AffectedRanges,
    nearby_facts: DataFrame,
) -> None:
    def filter_affected(df: DataFrame) -> DataFrame:
        return affected_ranges.near(df, CHAIN_WINDOW)

    tombstones = warehouse.read(
        alerts_table, before=load_id, narrow=filter_affected
    ).withColumn(TOMBSTONE_COLUMN, F.lit(True))
    with measured(guessing_hits(nearby_facts, carry=["arrived"])) as hits:
        current_hits = (
            hits.filter("arrived")
            .unionByName(filter_affected(hits.filter("NOT arrived")))
            .drop("arrived")
        )
        versions = current_hits.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
            tombstones
        )
        warehouse.publish(
            alerts_table,
            load_id,
            first_per_group(versions, ["trans_id"], [F.asc(TOMBSTONE_COLUMN)]),
        )


def live_report(
    facts: DataFrame, warehouse: Warehouse, rulebook: Rulebook
) -> DataStreamWriter:
    """Maintain ``LIVE_REPORT``: the latest valid hit for each passport and rule."""
    subjects = warehouse.keep(SUBJECTS, rulebook.subjects())
    guessing_subjects = subjects.filter(F.col("evidence") == GUESS)
    other_subjects = subjects.filter(F.col("evidence") != GUESS)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with _log_and_read_neighbors(warehouse, LIVE_REPORT, batch, load_id) as (
            affected_ranges,
            nearby_facts,
        ):
            _upsert_alerts(
                warehouse, REPORT_GUESSES, load_id, affected_ranges, nearby_facts
            )
            # When a guessing alert changes, retract the passport's stored row and recompute it from its active alerts.
            # Hits of the other four rules are never retracted, so new ones are only compared with the stored row.
            changed_subjects = skew_join(
                guessing_subjects,
                warehouse.read_load(REPORT_GUESSES, load_id),
                "card_num",
                "left_semi",
            )
            with (
                measured(
                    null_safe_join(
                        guessing_subjects,
                        changed_subjects.select(*FINDING_KEY),
                        FINDING_KEY,
                        "left_semi",
                    )
                ) as stale_subjects,
                measured(
                    get_latest_use_and_city_hop(nearby_facts, rulebook.history)
                ) as other_evidence,
            ):
                filter_stale_cards = partial(
                    skew_join, lookup=stale_subjects, key="card_num", how="left_semi"
                )
                alerts = warehouse.read(REPORT_GUESSES, narrow=filter_stale_cards)
                guessing_findings = match_subjects(
                    tag_evidence(get_latest_per_card(alerts), GUESS), stale_subjects
                )
                tombstones = stale_subjects.select(
                    *FINDING_KEY, F.lit(True).alias(TOMBSTONE_COLUMN)
                )
                _upsert_report(
                    warehouse,
                    load_id,
                    union_all(
                        [
                            match_subjects(other_evidence, other_subjects),
                            guessing_findings,
                            tombstones,
                        ]
                    ),
                )

    tables_to_compact = [LIVE_REPORT, REPORT_GUESSES, get_fact_log_table(LIVE_REPORT)]
    return build_foreach_batch_writer(
        facts, warehouse, LIVE_REPORT.name, process_batch, compact=tables_to_compact
    )


def _upsert_report(warehouse: Warehouse, load_id: str, updates: DataFrame) -> None:
    """Merge ``updates`` into the report, keeping the latest hit per key. Tombstone rows carry only the key."""
    # Write to a table rather than cache: Spark misses the cached plan in the self-joins below and recomputes the batch.
    warehouse.publish(REPORT_CHANGES, load_id, updates)
    updates = warehouse.read_load(REPORT_CHANGES, load_id)
    keys = updates.groupBy(*FINDING_KEY).agg(
        F.bool_or(TOMBSTONE_COLUMN).alias(TOMBSTONE_COLUMN)
    )
    stored = warehouse.read(
        LIVE_REPORT,
        load_id,
        lambda df: null_safe_join(df, keys, FINDING_KEY, "left_semi"),
    )
    stored = null_safe_join(
        stored.withColumn("stored", F.lit(True)), keys, FINDING_KEY, "inner"
    )
    candidates = union_all([stored, updates.filter(F.col(TOMBSTONE_COLUMN).isNull())])
    order = [
        F.asc_nulls_first(TOMBSTONE_COLUMN),
        *latest_first_order(),
        F.asc_nulls_last("stored"),
    ]
    changes = first_per_group(candidates, FINDING_KEY, order).filter(
        F.col("stored").isNull() | F.col(TOMBSTONE_COLUMN)
    )
    warehouse.publish(LIVE_REPORT, load_id, changes)
