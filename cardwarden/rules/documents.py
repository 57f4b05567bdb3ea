"""Detect transactions made with a blacklisted passport, an expired passport or an expired account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.relational import skew_join
from cardwarden.rules.subjects import (
    ANY_USE,
    BLACKLISTED_PASSPORT,
    EXPIRED_PASSPORT,
    EXPIRY_RULES,
    tag_evidence,
    match_subjects,
    deduplicate_subjects,
    rule_subjects,
)


def find_blacklisted_transactions(
    facts: DataFrame, owners: DataFrame, staged_blacklist: DataFrame
) -> DataFrame:
    """Return one row per transaction and owner passport that was blacklisted at the transaction time."""
    subjects = deduplicate_subjects(
        rule_subjects(owners, staged_blacklist, [BLACKLISTED_PASSPORT])
    )
    hits = match_subjects(
        tag_evidence(facts, ANY_USE),
        subjects.withColumn("listed_since", F.to_date("hit_from")),
    )
    return hits.select(
        "trans_id",
        "passport",
        "trans_date",
        "card_num",
        "amt",
        "oper_result",
        "listed_since",
    )


def document_ends(owners: DataFrame) -> DataFrame:
    """Return the earliest expiry time, ``hit_from``, per card, owner passport and ``document`` type."""
    document_type = F.when(
        F.col("event_type") == EXPIRED_PASSPORT, "passport"
    ).otherwise("account")
    subjects = deduplicate_subjects(rule_subjects(owners, rules=EXPIRY_RULES))
    return subjects.select(
        "card_num", "passport", document_type.alias("document"), "hit_from"
    )


def find_transactions_after_expiry(
    facts: DataFrame, expirations: DataFrame
) -> DataFrame:
    """Join each transaction to its card's ``document_ends`` rows that had expired by the transaction time."""
    return skew_join(
        facts,
        expirations,
        "card_num",
        condition=F.col("trans_date") >= F.col("hit_from"),
    )


def expired_uses(facts: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one row per transaction, owner passport and document type that had expired by the transaction time."""
    hits = find_transactions_after_expiry(facts, document_ends(owners)).withColumn(
        "valid_to", F.to_date("hit_from")
    )
    days_overdue = F.datediff(F.to_date("trans_date"), "valid_to").alias("days_overdue")
    return hits.select(
        "trans_id",
        "passport",
        "document",
        "trans_date",
        "card_num",
        "valid_to",
        days_overdue,
    )


def find_expiring_documents(
    facts: DataFrame, owners: DataFrame, today: date, horizon_days: int = 30
) -> DataFrame:
    """Return passports and accounts in use that expire within ``horizon_days``, with their card usage statistics."""

    def document_struct(
        document_type: str, number_col: str, valid_to_col: str
    ) -> Column:
        return F.struct(
            F.lit(document_type).alias("document"),
            F.col(number_col).alias("document_num"),
            F.col(valid_to_col).alias("valid_to"),
        )

    documents = F.array(
        document_struct("passport", "passport", "passport_valid_to"),
        document_struct("account", "account", "account_valid_to"),
    )
    expiring_documents = (
        owners.select("card_num", "client_id", F.inline(documents))
        .withColumn("days_left", F.datediff("valid_to", F.lit(today)))
        .filter(F.col("days_left").between(1, horizon_days))
        .distinct()
    )
    card_usage = facts.groupBy("card_num").agg(
        F.count("*").alias("uses"), F.max("trans_date").alias("last_use")
    )
    return (
        skew_join(expiring_documents, card_usage, "card_num")
        .groupBy("client_id", "document", "document_num", "valid_to", "days_left")
        .agg(
            F.sum("uses").alias("transactions"),
            F.count("*").alias("card_count"),
            F.max("last_use").alias("last_used"),
        )
    )
