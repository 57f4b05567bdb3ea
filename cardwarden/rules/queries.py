"""Queries for fraud findings and their supporting evidence, run against a directory of bank tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.clock import run_time_of
from cardwarden.rules import cities, documents, guessing, subjects
from cardwarden.rules.findings import Rulebook, all_hits, build_findings
from cardwarden.rules.owners import read_owners, with_owner
from cardwarden.tables import STAGED_BLACKLIST, TERMINAL_HISTORY, TRANSACTIONS

# Business date used when a query is called without a run date.
DEFAULT_RUN_DATE = date(2024, 2, 21)


def _run_rule(
    rule: str, spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    return build_findings(
        TRANSACTIONS.read(spark, data_dir),
        Rulebook.read(spark, data_dir, [rule]),
        run_time_of(run_date),
    )


def fraud_blacklisted_passport(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each passport's latest transaction on or after the date it was blacklisted."""
    return _run_rule(subjects.BLACKLISTED_PASSPORT, spark, data_dir, run_date)


def fraud_expired_passport(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each passport's latest transaction after the passport expired."""
    return _run_rule(subjects.EXPIRED_PASSPORT, spark, data_dir, run_date)


def fraud_expired_account(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each passport's latest transaction on an expired account."""
    return _run_rule(subjects.EXPIRED_ACCOUNT, spark, data_dir, run_date)


def fraud_multi_city(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each passport's latest transaction in a clock hour when its card was used in multiple cities."""
    return _run_rule(subjects.MULTI_CITY, spark, data_dir, run_date)


def fraud_amount_guessing(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each passport's latest successful transaction soon after a rejection with at least 3 smaller attempts."""
    return _run_rule(subjects.AMOUNT_GUESSING, spark, data_dir, run_date)


def fraud_hit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for all rules, unlike the report, which keeps only the latest per passport."""
    return all_hits(TRANSACTIONS.read(spark, data_dir), Rulebook.read(spark, data_dir))


def transactions_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions enriched with each owner's account, client, passport, name and phone."""
    return with_owner(TRANSACTIONS.read(spark, data_dir), read_owners(spark, data_dir))


def blacklisted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose owner was blacklisted at transaction time."""
    return documents.find_blacklisted_transactions(
        TRANSACTIONS.read(spark, data_dir),
        read_owners(spark, data_dir),
        STAGED_BLACKLIST.read(spark, data_dir),
    )


def expired_document_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions made with an expired passport or account, with the number of days overdue."""
    return documents.expired_uses(
        TRANSACTIONS.read(spark, data_dir), read_owners(spark, data_dir)
    )


def expiring_documents(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return passports and accounts in use that expire within 30 days, so that clients can be notified."""
    return documents.find_expiring_documents(
        TRANSACTIONS.read(spark, data_dir), read_owners(spark, data_dir), run_date
    )


def multi_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock hours in which a card was used in multiple cities, with the list of cities."""
    flagged_hours_df = cities.flagged_hours(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )
    cities_col = F.array_join("cities", "|").alias("cities")
    return flagged_hours_df.select(
        "card_num", "hour_start", "city_count", cities_col, "transactions"
    )


def multi_city_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions in clock hours when their card was used in multiple cities."""
    hits_df = cities.get_facts_in_flagged_hours(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )
    return hits_df.select(
        "trans_id",
        "card_num",
        "trans_date",
        "terminal",
        "amt",
        "hour_start",
        "city_count",
    )


def multi_city_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions at most 60 minutes after one in another city, using point-in-time terminal locations."""
    return cities.city_hops(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )


def multi_city_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card hours flagged as multi-city only because a terminal moved, so that analysts can dismiss them."""
    return cities.find_false_positives(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )


def reject_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of smaller attempts after each rejection and whether they qualify as amount guessing."""
    return guessing.chain_summaries(TRANSACTIONS.read(spark, data_dir))


def guessing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions within 20 minutes after the start of an amount-guessing chain."""
    return guessing.guessing_hits(TRANSACTIONS.read(spark, data_dir))


def guessing_chain_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts in each amount-guessing chain, numbered in order, for manual investigation."""
    return guessing.chain_steps(TRANSACTIONS.read(spark, data_dir))


def guessing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount-guessing alert counts for 16 combinations of time window and minimum chain length."""
    return guessing.threshold_sweep(TRANSACTIONS.read(spark, data_dir))


def guessing_falling_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successes directly after three rejections, with all four amounts decreasing within 20 minutes."""
    return guessing.falling_amount_hits(TRANSACTIONS.read(spark, data_dir))
