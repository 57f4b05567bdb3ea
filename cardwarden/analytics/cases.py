"""Fraud rule hits aggregated by day, passport and terminal."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import MICROSECOND
from cardwarden.functions.measures import sum_money, success_amount
from cardwarden.operators.relational import skew_join, top_k_per_group
from cardwarden.rules import subjects
from cardwarden.runtime import materialize
from cardwarden.terminals.timeline import latest_cities

HIT_COLUMNS = {
    subjects.BLACKLISTED_PASSPORT: "blacklist_hits",
    subjects.EXPIRED_PASSPORT: "expired_passport_hits",
    subjects.EXPIRED_ACCOUNT: "expired_account_hits",
    subjects.MULTI_CITY: "multi_city_hits",
    subjects.AMOUNT_GUESSING: "guessing_hits",
}


def summarize_daily_hits(hits: DataFrame) -> DataFrame:
    """Aggregate ``all_hits`` rows into transaction, card and passport counts and successful amount per day and rule.

    A card's owners differ only in when a rule starts to apply to them, so the owner with the most hits covers all
    of the card's hits. Counting only that owner deduplicates transactions without a shuffle by transaction ID.
    """
    per_owner = hits.groupBy(
        F.to_date("trans_date").alias("event_day"), "event_type", "card_num", "passport"
    ).agg(F.count("*").alias("hits"), success_amount().alias("amount"))
    rank_window = Window.partitionBy("event_day", "event_type", "card_num").orderBy(
        F.desc("hits")
    )
    is_top_owner = F.col("counted")
    return (
        per_owner.withColumn("counted", F.row_number().over(rank_window) == 1)
        .groupBy("event_day", "event_type")
        .agg(
            F.sum(F.when(is_top_owner, F.col("hits"))).alias("transactions"),
            F.count_if(is_top_owner).alias("card_count"),
            F.count_distinct("passport").alias("passport_count"),
            sum_money(F.when(is_top_owner, F.col("amount"))).alias("success_amount"),
        )
    )


def build_passport_profiles(hits: DataFrame, fraud_report: DataFrame) -> DataFrame:
    """Aggregate ``all_hits`` rows into one fraud profile per passport."""
    hit_cols = list(HIT_COLUMNS.values())
    per_transaction = (
        hits.filter(F.col("passport").isNotNull())
        .groupBy("passport", "trans_id", "trans_date")
        .agg(
            *(
                F.count_if(F.col("event_type") == rule).alias(column)
                for rule, column in HIT_COLUMNS.items()
            )
        )
    )
    profiles = per_transaction.groupBy("passport").agg(
        *(F.sum(column).alias(column) for column in hit_cols),
        sum((F.sum(column) > 0).cast("int") for column in hit_cols).alias("rules_hit"),
        F.count("*").alias("transactions"),
        F.min("trans_date").alias("first_hit"),
        F.max("trans_date").alias("last_hit"),
    )
    reported_passports = (
        fraud_report.select("passport")
        .distinct()
        .withColumn("reported_before", F.lit(True))
    )
    return profiles.join(reported_passports, "passport", "left").fillna(
        False, "reported_before"
    )


def find_points_of_compromise(
    hits: DataFrame,
    facts: DataFrame,
    look_back: timedelta = timedelta(days=7),
    min_victims: int = 2,
) -> DataFrame:
    """Find terminals that cards used in the ``look_back`` window before their first attack in ``guessing_hits``.

    ``lift`` is the fraction of a terminal's cards that are such victims, divided by that fraction over all terminals.
    """
    first_attacks = hits.groupBy("card_num").agg(
        F.min("first_start").alias("attacked_at")
    )
    in_look_back = F.col("trans_date").between(
        F.col("attacked_at") - look_back, F.col("attacked_at") - MICROSECOND
    )
    terminal_stats = materialize(
        skew_join(
            facts.dropna(subset=["card_num", "terminal"]),
            first_attacks,
            "card_num",
            "left",
            in_look_back,
        )
        .groupBy("terminal", "card_num")
        .agg(F.max("attacked_at").alias("attacked_at"))
        .groupBy("terminal")
        .agg(
            F.count("attacked_at").alias("victim_cards"),
            F.count("*").alias("card_count"),
        ),
        "terminal_victims",
    )
    baseline_rate = terminal_stats.agg(
        F.sum("victim_cards") / F.sum("card_count")
    ).first()[0]
    lift = F.try_divide(
        F.col("victim_cards") / F.col("card_count"), F.lit(baseline_rate)
    )
    return terminal_stats.filter(F.col("victim_cards") >= min_victims).withColumn(
        "lift", lift
    )


def rank_terminals_by_hits(
    hits: DataFrame, facts: DataFrame, terminal_history: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` terminals per city by hit count, using the city from each terminal's latest version."""
    terminal_stats = (
        hits.groupBy("terminal")
        .agg(F.count("*").alias("hits"))
        .join(
            facts.groupBy("terminal").agg(F.count("*").alias("transactions")),
            "terminal",
        )
        .join(latest_cities(terminal_history), "terminal")
    )
    ranked = top_k_per_group(
        terminal_stats,
        ["terminal_city"],
        [F.desc("hits"), F.asc("terminal")],
        top_k,
        "place",
    )
    return ranked.selectExpr(
        "terminal_city",
        "place",
        "terminal AS terminal_id",
        "hits",
        "transactions",
        "hits / transactions AS hit_share",
    )
