"""Backfill the fraud report in a single pass, with the same result as a series of daily runs.

Each evidence row has a validity interval of run dates, from ``known_from`` (inclusive) to ``known_until`` (exclusive).
Only amount guessing needs an end date, because it is the only rule where a late transaction can invalidate a hit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import run_time
from cardwarden.functions.measures import has_card_and_time, latest_fact_struct
from cardwarden.operators.relational import first_per_group, skew_join, union_all
from cardwarden.rules.chains import (
    CARD_BLOCK_KEY,
    split_attempts_into_blocks,
    compute_cell_totals,
    aggregate_chains_and_candidates,
    count_qualifying_chains,
    number_anchors,
    prune_chains,
)
from cardwarden.rules.cities import assign_card_hours, get_terminal_cities
from cardwarden.rules.crowded_chains import condense_skewed_cards
from cardwarden.rules.findings import (
    FINDING_KEY,
    Rulebook,
    to_report_rows,
    latest_first_order,
)
from cardwarden.rules.guessing import MIN_CHAIN_LEN, CHAIN_WINDOW
from cardwarden.rules.subjects import (
    ANY_USE,
    CITY_HOP,
    GUESS,
    tag_evidence,
    match_subjects,
)


def build_backfill_report(
    facts_df: DataFrame, rule_set: Rulebook, run_dates: Sequence[date]
) -> DataFrame:
    """Return one report row per passport and rule, as of the first run that found a hit.

    ``run_dates`` must include every ``batch_date`` in the facts. Each run uses the facts delivered and the terminal
    versions started by its run time. Findings with a null passport are reported by every run that detects them.
    """
    run_dates_col = F.lit(sorted(run_dates)).cast("array<date>")
    evidence_builders = {
        ANY_USE: lambda: _uses(facts_df),
        CITY_HOP: lambda: _find_multi_city_hits(
            facts_df, rule_set.history, run_dates_col
        ),
        GUESS: lambda: _find_guessing_hits(facts_df),
    }
    evidence_df = union_all(
        tag_evidence(evidence_builders[kind](), kind)
        .groupBy("card_num", "kind", "known_from", "known_until")
        .agg(latest_fact_struct().alias("newest"))
        .select("card_num", "kind", "known_from", "known_until", "newest.*")
        for kind in rule_set.evidence_kinds()
    )
    is_null_passport = F.col("passport").isNull()
    valid_run_dates = F.filter(
        run_dates_col,
        lambda run_date: (run_date >= F.col("known_from"))
        & (run_date < F.col("known_until")),
    )
    candidates_df = (
        match_subjects(evidence_df, rule_set.subjects())
        .withColumn(
            "run",
            F.explode(
                F.when(is_null_passport, valid_run_dates).otherwise(
                    F.array("known_from")
                )
            ),
        )
        .withColumn("repeat", F.when(is_null_passport, F.col("run")))
    )
    findings_df = first_per_group(
        candidates_df, [*FINDING_KEY, "repeat"], [F.asc("run"), *latest_first_order()]
    )
    return to_report_rows(findings_df, run_time("run"))


def _max_date() -> Column:
    return F.lit(date.max.isoformat()).cast("date")


def _uses(facts_df: DataFrame) -> DataFrame:
    return facts_df.filter(has_card_and_time()).withColumns(
        {"known_from": F.col("batch_date"), "known_until": _max_date()}
    )


def _find_multi_city_hits(
    facts_df: DataFrame, history_df: DataFrame, run_dates_col: Column
) -> DataFrame:
    """Return the latest transaction of each flagged (card, hour), per run that added a transaction or city to it."""
    first_run_date = F.array_min(
        F.filter(run_dates_col, lambda run_date: run_time(run_date) >= F.col("since"))
    )
    cities_df = (
        get_terminal_cities(history_df)
        .groupBy("terminal", "city")
        .agg(F.min("effective_from").alias("since"))
        .select("terminal", "city", first_run_date.alias("city_run"))
    )
    # A city assigned to the terminal after the transaction arrived counts as a separate update.
    is_late_city = F.col("city_run") > F.col("batch_date")
    update_dates = F.when(is_late_city, F.array("batch_date", "city_run")).otherwise(
        F.array("batch_date")
    )
    known_city = F.when(F.col("city_run") <= F.col("known_from"), F.col("city"))
    updates_df = (
        skew_join(assign_card_hours(facts_df), cities_df, "terminal", "left")
        .withColumn("known_from", F.explode(update_dates))
        .groupBy("card_num", "hour_start", "known_from")
        .agg(
            F.min(known_city).alias("low"),
            F.max(known_city).alias("high"),
            latest_fact_struct().alias("newest"),
        )
    )
    cumulative_window = Window.partitionBy("card_num", "hour_start").orderBy(
        "known_from"
    )
    is_multi_city = F.min("low").over(cumulative_window) != F.max("high").over(
        cumulative_window
    )
    return (
        updates_df.withColumns(
            {
                "flagged": is_multi_city,
                "newest": F.max("newest").over(cumulative_window),
            }
        )
        .filter("flagged")
        .select("card_num", "newest.*", "known_from", _max_date().alias("known_until"))
    )


def _find_guessing_hits(facts_df: DataFrame) -> DataFrame:
    """Find amount-guessing hits, evaluating each card's time block once per batch that changed it (usually one)."""
    block_window = Window.partitionBy(*CARD_BLOCK_KEY)
    attempts_df = split_attempts_into_blocks(
        condense_skewed_cards(facts_df, MIN_CHAIN_LEN, ["batch_date"]),
        CHAIN_WINDOW,
        ["batch_date"],
    )
    attempts_df = attempts_df.withColumn(
        "first_batch", F.min("batch_date").over(block_window)
    )
    # Every run that reads a block includes its first batch, so chains invalidated by those rows are invalid in all runs.
    pruned_df = prune_chains(
        attempts_df,
        CHAIN_WINDOW,
        MIN_CHAIN_LEN,
        witness=F.col("batch_date") == F.col("first_batch"),
    )
    revisions_df = (
        pruned_df.withColumn(
            "batches", F.sort_array(F.collect_set("batch_date").over(block_window))
        )
        .select("*", F.posexplode("batches").alias("revision", "known_from"))
        .filter(F.col("batch_date") <= F.col("known_from"))
        .withColumn(
            "known_until",
            F.coalesce(F.get("batches", F.col("revision") + 1), _max_date()),
        )
    )
    partition_cols = (*CARD_BLOCK_KEY, "known_from", "known_until")
    return (
        aggregate_chains_and_candidates(
            compute_cell_totals(
                number_anchors(revisions_df, CHAIN_WINDOW, partition_cols),
                partition_cols,
            ),
            partition_cols,
        )
        .withColumn(
            "chains",
            count_qualifying_chains(CHAIN_WINDOW, MIN_CHAIN_LEN, partition_cols),
        )
        .filter(F.col("chains") > 0)
        .select(
            "card_num", "trans_date", "candidate.trans_id", "known_from", "known_until"
        )
    )
