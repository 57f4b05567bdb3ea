"""Streaming alerts for expired documents and blacklisted passports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.functions.clock import DAY, start_of_day, to_period_index
from cardwarden.operators.relational import skew_join, union_all, union_with_label
from cardwarden.rules.documents import document_ends, find_transactions_after_expiry
from cardwarden.rules.owners import card_passports
from cardwarden.rules.subjects import listed_passports
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming.fact_log import get_fact_log_table, append_to_fact_log
from cardwarden.streaming.micro_batches import build_foreach_batch_writer
from cardwarden.tables import WriteMode, Table

CARD_PASSPORTS = Table("card_passports", "card_num string, passport string")
DOCUMENT_ENDS = Table(
    "document_ends",
    "card_num string, passport string, document string, hit_from timestamp_ntz",
)
EXPIRY_ALERTS = Table(
    "expiry_alerts",
    "passport string, document string, hits bigint, first_hit timestamp_ntz, last_hit timestamp_ntz",
    WriteMode.UPSERT,
    ("passport", "document"),
)
LISTED_PASSPORTS = Table(
    "listed_passports",
    "passport string, listed_since date",
    WriteMode.UPSERT,
    ("passport",),
)
BLACKLIST_MATCHES = Table(
    "blacklist_matches",
    "trans_id string, passport string, trans_date timestamp_ntz, card_num string, listed_since date",
    WriteMode.UPSERT,
    ("trans_id", "passport"),
)


def expiry_alerts(
    facts: DataFrame, warehouse: Warehouse, owners: DataFrame
) -> DataStreamWriter:
    """Maintain ``EXPIRY_ALERTS``: the count and time range of uses after expiry, per passport and document type."""
    expirations = warehouse.keep(DOCUMENT_ENDS, document_ends(owners))
    aggregates = (
        F.sum("hits").alias("hits"),
        F.min("first_hit").alias("first_hit"),
        F.max("last_hit").alias("last_hit"),
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_hits = find_transactions_after_expiry(batch, expirations).selectExpr(
            *EXPIRY_ALERTS.key,
            "1L AS hits",
            "trans_date AS first_hit",
            "trans_date AS last_hit",
            "true AS fresh",
        )
        merged = (
            union_all([warehouse.read(EXPIRY_ALERTS, before=load_id), new_hits])
            .groupBy(*EXPIRY_ALERTS.key)
            .agg(*aggregates, F.bool_or("fresh").alias("changed"))
        )
        warehouse.publish(EXPIRY_ALERTS, load_id, merged.filter("changed"))

    return build_foreach_batch_writer(
        facts, warehouse, EXPIRY_ALERTS.name, process_batch, compact=[EXPIRY_ALERTS]
    )


def blacklist_matches(
    facts: DataFrame, entries: DataFrame, warehouse: Warehouse, owners: DataFrame
) -> DataStreamWriter:
    """Maintain ``BLACKLIST_MATCHES`` by joining the transaction and blacklist streams, regardless of arrival order."""
    passports = warehouse.keep(CARD_PASSPORTS, card_passports(owners))
    log_table = get_fact_log_table(BLACKLIST_MATCHES)

    def find_matches(transactions: DataFrame, blacklist: DataFrame) -> DataFrame:
        on_or_after_listing = F.col("trans_date") >= start_of_day("listed_since")
        return skew_join(
            transactions,
            skew_join(passports, blacklist, "passport"),
            "card_num",
            condition=on_or_after_listing,
        )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_facts = append_to_fact_log(
            warehouse, log_table, batch.filter("feed = 'facts'"), load_id
        )
        stored_entries = warehouse.read(
            LISTED_PASSPORTS, before=load_id
        ).withColumnRenamed("listed_since", "known_since")
        incoming_entries = stored_entries.join(
            listed_passports(batch.filter("feed = 'entries'")), "passport", "right"
        )
        warehouse.publish(
            LISTED_PASSPORTS,
            load_id,
            incoming_entries.filter(
                "known_since IS NULL OR listed_since < known_since"
            ),
        )

        match_dfs = [find_matches(new_facts, warehouse.read(LISTED_PASSPORTS))]
        changed_entries = warehouse.read_load(LISTED_PASSPORTS, load_id)
        if (
            first_day := changed_entries.agg(
                to_period_index(start_of_day(F.min("listed_since")), DAY)
            ).first()[0]
        ) is not None:
            prior_facts = warehouse.read(log_table, before=load_id).filter(
                F.col("day_no") >= first_day
            )
            match_dfs.append(find_matches(prior_facts, changed_entries))
        warehouse.publish(BLACKLIST_MATCHES, load_id, union_all(match_dfs))

    combined_stream = union_with_label("feed", {"facts": facts, "entries": entries})
    tables_to_compact = [BLACKLIST_MATCHES, LISTED_PASSPORTS, log_table]
    return build_foreach_batch_writer(
        combined_stream,
        warehouse,
        BLACKLIST_MATCHES.name,
        process_batch,
        compact=tables_to_compact,
    )
