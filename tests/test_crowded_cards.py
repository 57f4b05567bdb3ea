"""Test that skewed cards (hot keys) get the same results on the skew-handling path as on the default path."""

import random
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from cardwarden import tables
from cardwarden.analytics import sql as analytics_sql
from cardwarden.analytics.activity import velocity
from cardwarden.functions.clock import OPEN_END_TIMESTAMP
from cardwarden.models.reject_risk import reject_features
from cardwarden.operators.crowding import HOT_KEY_THRESHOLD_CONF, HotKeys
from cardwarden.plans.sql import FRAUD_REPORT_BACKFILL
from cardwarden.registry import get_all_queries
from cardwarden.rules import guessing
from cardwarden.rules import sql as rules_sql
from cardwarden.rules.crowded_chains import condense_skewed_cards
from cardwarden.runtime import materialize
from tests.support.builders import make_fact_row, write_bank_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.windows import record_window_sizes


@pytest.fixture(scope="module")
def bursts_dir(tmp_path_factory):
    """Write a dataset with bursts of transactions that share a card and timestamp.

    Most successful amounts are too large to follow a rejection, so individual rows determine whether a chain qualifies.
    """
    rng = random.Random(4)
    cards = [f"c{number}" for number in range(150)]

    def make_attempt(card, minute):
        result = rng.choice(["REJECT", "REJECT", "SUCCESS", "TIMEOUT"])
        is_small = rng.random() < {"REJECT": 1, "SUCCESS": 0.2, "TIMEOUT": 0.3}[result]
        amount = rng.choice([None, *range(12)]) if is_small else rng.randrange(50, 99)
        batch_date = date(2024, 2, rng.choice([10, 10, 11, 12]))
        return make_fact_row(
            f"{rng.getrandbits(48):x}",
            minute,
            card,
            amount,
            result,
            f"T{rng.randrange(4)}",
            batch=batch_date,
        )

    facts = [
        make_attempt(card, minute)
        for card in cards
        for minute in rng.sample(range(0, 150, 10), 5)
        for _ in range(rng.choice([1, 2, 8, 16, 30]))
    ]
    rows_by_table = {
        tables.TRANSACTIONS: facts,
        tables.TERMINAL_HISTORY: [
            (f"T{n}", "POS", f"city {n}", "", datetime(2020, 1, 1), OPEN_END_TIMESTAMP)
            for n in range(3)
        ],
        tables.CARDS: [(card, card) for card in cards],
        tables.ACCOUNTS: [(card, None, card) for card in cards],
        tables.CARDHOLDERS: [
            {"client_id": card, "passport_num": card} for card in cards
        ],
    }
    return write_bank_tables(tmp_path_factory.mktemp("bursts"), rows_by_table)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("guessing_transactions", rules_sql.GUESSING_TRANSACTIONS),
        ("reject_chains", rules_sql.REJECT_CHAINS),
        ("guessing_chain_steps", rules_sql.GUESSING_CHAIN_STEPS),
        ("guessing_threshold_sweep", rules_sql.GUESSING_THRESHOLD_SWEEP),
        ("guessing_falling_amounts", rules_sql.GUESSING_FALLING_AMOUNTS),
        ("fraud_hit_transactions", rules_sql.FRAUD_HIT_TRANSACTIONS),
        ("multi_city_within_hour", rules_sql.MULTI_CITY_WITHIN_HOUR),
        ("card_velocity", analytics_sql.CARD_VELOCITY),
        ("fraud_report_backfill", FRAUD_REPORT_BACKFILL),
    ],
    ids=lambda value: value if value.isidentifier() else "sql",
)
def test_mixed_hot_and_regular_keys_match_reference_sql(
    spark, bursts_dir, settings, name, sql
):
    settings({HOT_KEY_THRESHOLD_CONF: "25"})
    assert (
        75
        < HotKeys.among(
            tables.TRANSACTIONS.read(spark, bursts_dir), "card_num", "trans_date"
        ).values.count()
        < 150
    )
    assert (
        assert_matches_sql(
            get_all_queries()[name](spark, bursts_dir), connect(bursts_dir), sql
        )
        > 0
    )


def test_skew_handling_does_not_change_model_features(spark, hostile_dir, settings):
    facts_df = tables.TRANSACTIONS.read(spark, hostile_dir)
    baseline_rows = collect_rows(reject_features(facts_df))
    settings({HOT_KEY_THRESHOLD_CONF: "5"})
    assert_same_rows(collect_rows(reject_features(facts_df)), baseline_rows)


def test_skewed_card_is_condensed_to_few_rows_per_second(spark):
    facts_df = spark.range(600_000).selectExpr(
        "string(id) AS trans_id",
        "IF(id % 3 = 0, 'pooled', string(id % 1000)) AS card_num",
        "TIMESTAMP_NTZ '2024-02-01' + INTERVAL 1 SECOND * IF(id % 3 = 0, id div 10000, id) AS trans_date",
        "CAST(pmod(hash(id), 9999) AS decimal(18,2)) AS amt",
        "IF(id % 11 = 0, 'REJECT', 'SUCCESS') AS oper_result",
    )
    row_count, success_count = (
        condense_skewed_cards(facts_df, 3)
        .filter("card_num = 'pooled'")
        .agg(F.count("*"), F.sum("stands_for"))
        .first()
    )
    assert row_count <= 60 * 13
    assert (
        success_count
        == facts_df.filter("card_num = 'pooled' AND oper_result = 'SUCCESS'").count()
    )


def test_skew_handling_scales_to_many_hot_keys(spark, settings, monkeypatch):
    settings({HOT_KEY_THRESHOLD_CONF: "50"})
    facts_df = spark.range(1200 * 60).selectExpr(
        "string(id) AS trans_id",
        "string(id % 1200) AS card_num",
        "TIMESTAMP_NTZ '2024-02-01' AS trans_date",
        "CAST(id AS decimal(18,2)) AS amt",
        "'REJECT' AS oper_result",
    )
    window_sizes = record_window_sizes(monkeypatch)
    materialize(guessing.guessing_hits(facts_df), "hits")
    assert 0 < max(size.largest_group for size in window_sizes) < 20


@pytest.mark.parametrize(
    ("job", "tasks", "summary", "expected"),
    [
        (guessing.guessing_hits, 8, "trans_id, chains", [("11999", 2)]),
        (
            guessing.chain_summaries,
            8,
            "chain_len, qualifies",
            [(11_999, True), (5_999, True)],
        ),
        (
            guessing.chain_steps,
            8,
            "int(next_id) - step_no, count(*)",
            [(0, 11_999), (6_000, 5_999)],
        ),
        (
            partial(
                guessing.threshold_sweep,
                span_minutes=[5],
                min_chain_lens=[3, 6_000, 12_000],
            ),
            8,
            "min_chain_len, chains, hit_transactions, hit_cards",
            [(3, 2, 1, 1), (6_000, 1, 1, 1), (12_000, 0, 0, 0)],
        ),
        # velocity adds three marker rows per transaction, so the same partition size needs four times the tasks.
        (
            velocity,
            32,
            "count_20m - int(trans_id), rejects_20m, count(*)",
            [(1, 1, 6_000), (1, 2, 6_000)],
        ),
    ],
)
def test_window_partitions_stay_bounded_for_microsecond_burst(
    spark, settings, monkeypatch, job, tasks, summary, expected
):
    settings({"spark.sql.shuffle.partitions": str(tasks)})
    settings(
        {
            HOT_KEY_THRESHOLD_CONF: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    facts_df = spark.range(12_000).selectExpr(
        "string(id) AS trans_id",
        "'pooled' AS card_num",
        "TIMESTAMP_NTZ '2024-02-01 00:30:00' + INTERVAL 997 MICROSECONDS * id AS trans_date",
        "CAST(20000 - id AS decimal(18,2)) AS amt",
        "CASE WHEN id % 6000 = 0 THEN 'REJECT' WHEN id = 11999 THEN 'SUCCESS' END AS oper_result",
    )
    window_sizes = record_window_sizes(monkeypatch)
    result_df = materialize(job(facts_df), "burst")
    assert 0 < max(size.largest_group for size in window_sizes) < 4000
    assert_same_rows(
        collect_rows(
            spark.sql(f"SELECT {summary} FROM {{rows}} GROUP BY ALL", rows=result_df)
        ),
        expected,
    )
