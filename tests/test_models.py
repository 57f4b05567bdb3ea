"""Model tests: holdout accuracy, absence of data leakage, and detection of injected patterns."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwarden import tables
from cardwarden.functions.clock import OPEN_END_TIMESTAMP, moment
from cardwarden.graph.queries import fraud_ring_discovery
from cardwarden.models import passport_risk, queries, segments
from cardwarden.models.reject_risk import reject_features
from cardwarden.rules.subjects import MULTI_CITY
from tests.support.builders import (
    NOON,
    parse_attempts,
    make_fact_row,
    write_bank_tables,
)
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_reject_model_predicts_rejections_in_holdout_period(spark, sample_dir):
    scored_pdf = queries.reject_risk_model(spark, sample_dir).toArrow().to_pandas()
    expected_sql = """SELECT trans_id, oper_result = 'REJECT' FROM dwh_fact_transactions
        WHERE trans_date >= '2024-02-15' AND oper_result IN ('SUCCESS', 'REJECT')"""
    assert_same_rows(
        list(zip(scored_pdf.trans_id, scored_pdf.rejected)),
        fetch_sql_rows(sample_dir, expected_sql),
    )
    assert scored_pdf.reject_probability.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.rejected, scored_pdf.reject_probability) >= 0.75
    assert scored_pdf.reject_probability.mean() == pytest.approx(
        scored_pdf.rejected.mean(), abs=0.015
    )


def test_features_do_not_leak_current_outcomes_or_future_data(spark, hostile_dir):
    facts_df = tables.TRANSACTIONS.read(spark, hostile_dir)
    cutoff = moment(datetime(2024, 2, 15, 0, 30))
    flipped_result = F.expr(
        "decode(oper_result, 'REJECT', 'SUCCESS', 'SUCCESS', 'REJECT')"
    )
    altered_df = facts_df.where(F.col("trans_date") <= cutoff).withColumn(
        "oper_result",
        F.when(F.col("trans_date") == cutoff, flipped_result).otherwise(
            F.col("oper_result")
        ),
    )
    original_features, altered_features = (
        collect_rows(
            reject_features(df).where(F.col("trans_date") == cutoff).drop("rejected")
        )
        for df in (facts_df, altered_df)
    )
    assert original_features
    assert_same_rows(altered_features, original_features)


def test_passport_model_predicts_reported_passports_out_of_fold(spark, large_dir):
    scored_pdf = queries.reported_passport_model(spark, large_dir).toArrow().to_pandas()
    expected_sql = """SELECT passport_num, count(DISTINCT trans_id)
        FROM cardholders LEFT JOIN accounts ON client = client_id LEFT JOIN cards USING (account)
        LEFT JOIN dwh_fact_transactions USING (card_num) WHERE passport_num NOT NULL GROUP BY ALL"""
    assert_same_rows(
        list(zip(scored_pdf.passport, scored_pdf.transactions)),
        fetch_sql_rows(large_dir, expected_sql),
    )
    assert scored_pdf.risk_score.between(0, 1).all()
    assert compute_roc_auc(scored_pdf.reported, scored_pdf.risk_score) >= 0.72


def test_passport_label_does_not_leak_into_its_own_score(spark, tmp_path):
    features_df = spark.range(60).selectExpr(
        "string(id) AS passport",
        "id AS transactions",
        *(
            f"sin(id * {n + 1}) AS {name}"
            for n, name in enumerate(passport_risk.FEATURES)
        ),
    )

    def compute_scores(first_reported_id):
        report_df = features_df.where(
            F.col("transactions") >= first_reported_id
        ).withColumn("event_type", F.lit(MULTI_CITY))
        scored_df = passport_risk.score_passport_risk(
            features_df, report_df, str(tmp_path / str(first_reported_id)), folds=2
        )
        return dict(collect_rows(scored_df.select("passport", "risk_score")))

    scores_with_label = compute_scores(40)
    scores_without_label = compute_scores(41)
    assert scores_with_label["40"] == pytest.approx(
        scores_without_label["40"]
    ) and scores_with_label != pytest.approx(scores_without_label)


def test_segments_are_compact_and_saved_model_assigns_new_cards(
    spark, sample_dir, tmp_path
):
    model_path = str(tmp_path / "segments")
    result_df = queries.card_behaviour_segments(spark, sample_dir, model_path)
    cards_pdf = result_df.toArrow().to_pandas()
    features_sql = """SELECT card_num, avg(ln(amt)), count(*) FILTER (oper_type IN ('WITHDRAW', 'DEPOSIT')) / count(*),
        avg((hour(trans_date) < 6)::int) FROM dwh_fact_transactions
        WHERE card_num NOT NULL AND trans_date NOT NULL AND amt > 0 GROUP BY ALL HAVING count(*) >= 5"""
    assert_same_rows(
        collect_rows(result_df.drop("segment")),
        fetch_sql_rows(sample_dir, features_sql),
    )

    scaled_features = cards_pdf[list(segments.SEGMENT_FEATURES)].pipe(
        lambda values: values / values.std(ddof=0)
    )
    centroids = scaled_features.groupby(cards_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == cards_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(cards_pdf)), cards_pdf.segment].sum()
        <= 0.3 * scaled_features.size
    )

    new_cards_df = result_df.drop("segment").withColumn(
        "card_num", F.concat(F.lit("new "), "card_num")
    )
    segment_by_card = dict(
        collect_rows(
            segments.assign_segments(new_cards_df, model_path).select(
                "card_num", "segment"
            )
        )
    )
    assert segment_by_card == dict(zip("new " + cards_pdf.card_num, cards_pdf.segment))


def test_deviations_from_card_baseline_get_highest_anomaly_scores(spark, tmp_path):
    rng = random.Random(3)
    card_profiles = {
        "modest": (200, "T1", 0),
        "lavish": (90_000, "T2", 0),
        "night owl": (3000, "T1", -600),
    }
    facts = [
        make_fact_row(
            f"{card} {day}",
            day * 1440 + minute_offset,
            card,
            int(amount * rng.uniform(0.7, 1.4)),
            terminal=terminal,
        )
        for card, (amount, terminal, minute_offset) in card_profiles.items()
        for day in range(80)
    ]
    facts += [
        make_fact_row("amount", 5, "modest", 90_000),
        make_fact_row("city", 5, "lavish", 90_000),
    ]
    facts += [
        make_fact_row("day_part", 5, "night owl", 3000),
        make_fact_row("no card", 5, None, None),
    ]
    history = [
        (terminal, "POS", terminal, "", datetime(2020, 1, 1), OPEN_END_TIMESTAMP)
        for terminal in ("T1", "T2")
    ]
    data_dir = write_bank_tables(
        tmp_path, {tables.TRANSACTIONS: facts, tables.TERMINAL_HISTORY: history}
    )

    scored_pdf = (
        queries.transaction_anomaly_scores(spark, data_dir).toArrow().to_pandas()
    )
    top_anomalies = scored_pdf.nlargest(3, "anomaly_score")
    assert len(scored_pdf) == len(facts)
    assert (
        set(top_anomalies.trans_id) == {"amount", "city", "day_part"}
        and (top_anomalies.trans_id == top_anomalies.main_reason).all()
    )


def test_anomaly_scores_are_finite_for_edge_case_transactions(spark, hostile_dir):
    scored_pdf = (
        queries.transaction_anomaly_scores(spark, hostile_dir).toArrow().to_pandas()
    )
    assert sorted(scored_pdf.trans_id) == [
        row[0]
        for row in fetch_sql_rows(hostile_dir, "FROM dwh_fact_transactions ORDER BY 1")
    ]
    assert (
        np.isfinite(scored_pdf.anomaly_score).all()
        and (scored_pdf.anomaly_score >= 0).all()
    )


def test_detects_injected_fraud_rings_in_background_traffic(spark, tmp_path):
    rng = random.Random(9)
    background_cards = [f"card {number}" for number in range(300)]
    sampled_cards = (
        rng.choice(["pooled", *rng.sample(background_cards, 2)]) for _ in range(6000)
    )
    facts = [
        make_fact_row(f"noise {n}", rng.uniform(0, 30_000), card, terminal=f"T{n % 60}")
        for n, card in enumerate(sampled_cards)
    ]
    # Two groups share a client, one triggers amount guessing, one has a single reported member, and one is legitimate.
    card_groups = [
        ["a1", "a2", "a3"],
        ["a4", "a5"],
        ["b1", "b2"],
        ["c1", "c2"],
        ["d1", "d2"],
    ]
    for cards in card_groups:
        for visit_index, num_unrelated_cards in enumerate([1, 4, 40]):
            start_minute, terminal = (
                rng.uniform(0, 30_000),
                f"T{rng.randrange(20) * 3 + visit_index}",
            )
            card_sequence = [
                card_num
                for card in cards
                for card_num in (
                    card,
                    *map(str, rng.sample(range(10**6), num_unrelated_cards)),
                )
            ]
            minutes = (
                start_minute + 9 * n / len(card_sequence)
                for n in range(len(card_sequence))
            )
            facts += [
                make_fact_row(f"{minute} {card}", minute, card, terminal=terminal)
                for minute, card in zip(minutes, card_sequence)
            ]
    for card in ("b1", "b2"):
        facts += parse_attempts(
            card, "R100@0 R90@2 R80@4 S70@6", NOON - timedelta(days=1)
        )

    all_cards = [
        "pooled",
        *background_cards,
        *(card for cards in card_groups for card in cards),
    ]
    rows_by_table = {
        tables.TRANSACTIONS: facts,
        tables.CARDS: [(card, card) for card in all_cards if card != "b2"],
        tables.ACCOUNTS: [
            (card, None, "a3" if card == "a4" else card) for card in all_cards
        ],
        tables.CARDHOLDERS: [
            {"client_id": card, "passport_num": card} for card in all_cards
        ],
        tables.FRAUD_REPORT: [
            (NOON, passport, "", "", MULTI_CITY, NOON)
            for passport in ("a1", "a5", "c1", "pooled", *background_cards)
        ],
    }
    rings_df = fraud_ring_discovery(spark, write_bank_tables(tmp_path, rows_by_table))
    assert_same_rows(
        collect_rows(rings_df.select("ring_id", "card_num", "client_id", "ring_score")),
        [
            *(
                ("a1", card, "a3" if card == "a4" else card, 0.4)
                for card in ("a1", "a2", "a3", "a4", "a5")
            ),
            *[("b1", "b1", "b1", 1.0), ("b1", "b2", None, 1.0)],
        ],
    )
