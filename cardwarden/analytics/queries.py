"""Named queries that compute exact and approximate aggregates from a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.analytics import activity, cases, sketches
from cardwarden.operators import bloom
from cardwarden.rules.guessing import guessing_hits
from cardwarden.rules.owners import read_owners
from cardwarden.rules.queries import fraud_hit_transactions
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import (
    FRAUD_REPORT,
    STAGED_TRANSACTIONS,
    TERMINAL_HISTORY,
    TRANSACTIONS,
    WriteMode,
    Table,
)

LOADED_ID_FILTER = Table("loaded_id_filter", bloom.FILTER_DDL, WriteMode.REPLACE)


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transactions, cards, passports and successful amount flagged by each rule per day."""
    return cases.summarize_daily_hits(fraud_hit_transactions(spark, data_dir))


def passport_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged passport's hit counts per rule and whether it was previously reported."""
    return cases.build_passport_profiles(
        fraud_hit_transactions(spark, data_dir), FRAUD_REPORT.read(spark, data_dir)
    )


def terminal_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals per city by number of successful amount-guessing attacks."""
    facts = TRANSACTIONS.read(spark, data_dir)
    hits = guessing_hits(facts, carry=["terminal"])
    return cases.rank_terminals_by_hits(
        hits, facts, TERMINAL_HISTORY.read(spark, data_dir)
    )


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible skimmers: terminals used by multiple cards in the week before their first amount-guessing attack."""
    facts = TRANSACTIONS.read(spark, data_dir)
    return cases.find_points_of_compromise(guessing_hits(facts), facts)


def latest_transaction_per_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction for each passport across all its cards."""
    return activity.get_latest_per_passport(
        TRANSACTIONS.read(spark, data_dir), read_owners(spark, data_dir)
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's counts, rejections and spend over trailing 20- and 60-minute windows."""
    return activity.velocity(TRANSACTIONS.read(spark, data_dir))


def city_turnover_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transactions, rejections and turnover by day, city and operation type, with subtotals and a grand total."""
    return activity.rollup_city_turnover(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )


def approx_cards_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards used per city and day."""
    return sketches.estimate_cards_per_city_day(
        TRANSACTIONS.read(spark, data_dir), TERMINAL_HISTORY.read(spark, data_dir)
    )


def approx_weekly_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily HyperLogLog sketches and merge them to estimate trailing 7-day active and rejected card counts."""
    warehouse = Warehouse.for_run(spark, "card_sketches")
    daily_sketches = sketches.daily_card_sketches(TRANSACTIONS.read(spark, data_dir))
    return sketches.estimate_trailing_card_counts(
        warehouse.keep(sketches.DAILY_CARD_SKETCHES, daily_sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per operation type and result, for setting alert thresholds."""
    return sketches.estimate_amount_quantiles(TRANSACTIONS.read(spark, data_dir))


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards and terminals that account for at least 0.5% of all transactions."""
    return sketches.find_heavy_hitters(TRANSACTIONS.read(spark, data_dir))


def approx_known_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of loaded transaction IDs and probe it to identify staged IDs that are definitely new."""
    warehouse = Warehouse.for_run(spark, "id_filter")
    bloom_filter = warehouse.keep(
        LOADED_ID_FILTER,
        bloom.build_filter(TRANSACTIONS.read(spark, data_dir), "trans_id"),
    )
    staged = STAGED_TRANSACTIONS.read(spark, data_dir).filter(
        F.col("transaction_id").isNotNull()
    )
    staged_ids = staged.groupBy("transaction_id").agg(F.count("*").alias("staged_rows"))
    return bloom.probe_filter(
        staged_ids, "transaction_id", bloom_filter, "maybe_loaded"
    )
