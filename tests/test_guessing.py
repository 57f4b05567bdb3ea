from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwarden.functions.clock import MICROSECOND, moment
from cardwarden.rules.guessing import (
    chain_summaries,
    falling_amount_hits,
    guessing_hits,
)
from cardwarden.tables import TRANSACTIONS
from tests.support.builders import NOON, parse_attempts, make_fact_row, frame
from tests.support.compare import assert_same_rows, collect_rows

# Case name -> (attempt sequence, expected hit amounts, whether the strict falling-amount pattern matches).
CASES = {
    "the plain pattern": ("R100@0 R90@2 R80@4 S70@6", [70], True),
    "only two followers": ("R100@0 R90@2 S80@4", [], False),
    "amounts need only be below the anchor": ("R100@0 R50@2 R80@4 S90@6", [90], False),
    "the span includes its end": ("R100@0 R90@2 R80@4 S70@20", [70], True),
    "past the span": ("R100@0 R90@2 R80@4 S70@20.001", [], False),
    "the success is no longer last": ("R100@0 R90@2 R80@4 S70@6 S10@8", [], True),
    "a larger success is a hit but no follower": (
        "R100@0 S500@1 R90@2 R80@4 R70@6",
        [500],
        False,
    ),
    "no success": ("R100@0 R90@2 R80@4 R70@6", [], False),
    "a success in the middle": ("R100@0 R90@2 S85@3 R80@4 S70@6", [], False),
    "tied anchors count the success twice": (
        "R100@0 R100@0 R90@2 R80@4 S70@6",
        [],
        True,
    ),
    "tied anchors lengthen the chain": ("R100@0 R95@0 T10@1 S97@2", [97], False),
    "a simultaneous success is no hit": ("R100@0 S500@0 R90@2 R80@4 R70@6", [], False),
    "equal amounts do not follow": ("R100@0 R100@2 R100@4 S100@6", [], False),
}
# The second start time shifts the cases across a time bucket boundary.
STARTS = (NOON, NOON + timedelta(minutes=117))


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [
        row
        for name in CASES
        for start in STARTS
        for row in parse_attempts(f"{name} {start}", CASES[name][0], start)
    ]
    facts_df = frame(spark, TRANSACTIONS, rows)
    return [
        collect_rows(rule(facts_df).select("card_num", "amt"))
        for rule in (guessing_hits, falling_amount_hits)
    ]


@pytest.mark.parametrize("start", STARTS, ids=["within a block", "across blocks"])
@pytest.mark.parametrize("name", CASES)
def test_guessing_rules_return_expected_hits(outcomes, name, start):
    hits, strict_hits = (
        [amount for card, amount in rule_hits if card == f"{name} {start}"]
        for rule_hits in outcomes
    )
    assert (hits, bool(strict_hits)) == CASES[name][1:]


def find_chains_by_pairing(rows, span):
    chains = defaultdict(list)
    for anchor_id, start, card, _, anchor_amount, result, *_ in rows:
        for trans_id, time, other_card, _, amount, next_result, *_ in (
            rows if result == "REJECT" else ()
        ):
            if (
                card == other_card
                and start <= time <= start + span
                and None not in (amount, anchor_amount)
                and amount < anchor_amount
            ):
                chains[card, start].append((time, trans_id, anchor_id, next_result))
    return {
        key: (
            len({pair[2] for pair in pairs}),
            len(pairs),
            [pair[3] for pair in sorted(pairs)[:-1]].count("SUCCESS"),
        )
        for key, pairs in chains.items()
    }


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(
    rng=st.randoms(use_true_random=True),
    span_seconds=st.integers(7, 4000),
    min_chain_len=st.integers(1, 6),
)
def test_matches_brute_force_reference_for_random_parameters(
    spark, rng, span_seconds, min_chain_len
):
    span = timedelta(seconds=span_seconds)
    rows = [
        make_fact_row(
            str(i),
            NOON
            + span / 6 * rng.randrange(50)
            + MICROSECOND * rng.choice([0, 0, 0, 1, -1]),
            card=str(int(rng.paretovariate(0.7)) % 40),
            amt=rng.choice([None, *range(15)]),
            result=rng.choice(["REJECT", "REJECT", "REJECT", "SUCCESS", "TIMEOUT"]),
        )
        for i in range(900)
    ]
    chains = find_chains_by_pairing(rows, span)
    qualifying_keys = {
        key
        for key, (_, length, early_successes) in chains.items()
        if length >= min_chain_len and not early_successes
    }
    expected_hits = []
    for trans_id, time, card, _, amount, result, *_ in rows:
        starts = [
            start
            for chain_card, start in qualifying_keys
            if chain_card == card and start < time <= start + span
        ]
        if starts and result == "SUCCESS":
            expected_hits.append(
                (trans_id, card, time, amount, len(starts), min(starts))
            )

    facts_df = frame(spark, TRANSACTIONS, rows)
    expected_chains = [
        (*key, *counts, key in qualifying_keys) for key, counts in chains.items()
    ]
    assert expected_hits
    assert_same_rows(
        collect_rows(chain_summaries(facts_df, span, min_chain_len)), expected_chains
    )
    assert_same_rows(
        collect_rows(guessing_hits(facts_df, span, min_chain_len)), expected_hits
    )


def test_counts_are_exact_for_burst_with_billions_of_pairs(spark):
    num_rows = 70_000
    facts_df = spark.range(num_rows).select(
        F.col("id").cast("string").alias("trans_id"),
        (moment(NOON) + F.lit(timedelta(milliseconds=10)) * F.col("id")).alias(
            "trans_date"
        ),
        F.lit("card").alias("card_num"),
        (num_rows - F.col("id")).cast("decimal(18,2)").alias("amt"),
        F.when(F.col("id") == num_rows - 1, "SUCCESS")
        .otherwise("REJECT")
        .alias("oper_result"),
    )
    assert (
        chain_summaries(facts_df).agg(F.sum("chain_len")).first()[0]
        == num_rows * (num_rows - 1) // 2
    )
    assert collect_rows(guessing_hits(facts_df).select("chains", "first_start")) == [
        (num_rows - 3, NOON)
    ]
