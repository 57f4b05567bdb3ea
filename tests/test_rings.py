"""Tests for card co-occurrence and fraud ring detection at busy terminals. All cards and payments are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from cardwarden import tables
from cardwarden.graph.queries import fraud_ring_discovery
from cardwarden.graph.rings import find_co_occurring_cards
from cardwarden.rules.subjects import MULTI_CITY
from tests.support.builders import NOON, make_fact_row, frame, write_bank_tables
from tests.support.compare import assert_same_rows, collect_rows


def make_payment_facts(payments):
    return [
        make_fact_row(str(n), minute, card, terminal=terminal)
        for n, (card, terminal, minute) in enumerate(payments)
    ]


def compute_reference_partners(payments, min_meetings, min_terminals, min_share):
    payment_counts = Counter(card for card, *_ in payments)
    co_occurrences = defaultdict(set)
    for (card, terminal, minute), (other_card, other_terminal, other_minute) in product(
        payments, repeat=2
    ):
        is_canonical_order = (payment_counts[card], card) < (
            payment_counts[other_card],
            other_card,
        )
        if (
            is_canonical_order
            and terminal == other_terminal
            and abs(minute - other_minute) <= 10
        ):
            co_occurrences[card, other_card].add((terminal, minute // 10))
    for (card, other_card), visits in co_occurrences.items():
        terminals = {terminal for terminal, _ in visits}
        if (
            len(visits) >= max(min_meetings, min_share * payment_counts[other_card])
            and len(terminals) >= min_terminals
        ):
            yield card, other_card, len(visits), len(terminals)


def test_detects_ring_that_co_occurs_only_at_busy_terminals(spark, tmp_path):
    payments = []
    for terminal, minute in [("T1", 0), ("T2", 100), ("T1", 200)]:
        unrelated_cards = [f"stranger {minute} {n}" for n in range(100)]
        payments += [(card, terminal, minute) for card in ("a", "b", *unrelated_cards)]
        payments += [
            (card, f"shop of {card}", later_minute)
            for card in unrelated_cards
            for later_minute in (500, 600)
        ]
    rows_by_table = {
        tables.TRANSACTIONS: make_payment_facts(payments),
        tables.CARDS: [(card, card) for card in "ab"],
        tables.ACCOUNTS: [(card, None, card) for card in "ab"],
        tables.CARDHOLDERS: [
            {"client_id": card, "passport_num": card} for card in "ab"
        ],
        tables.FRAUD_REPORT: [(NOON, card, "", "", MULTI_CITY, NOON) for card in "ab"],
    }
    rings_df = fraud_ring_discovery(spark, write_bank_tables(tmp_path, rows_by_table))
    assert_same_rows(
        collect_rows(rings_df.select("ring_id", "card_num", "meetings")),
        [("a", "a", 3), ("a", "b", 3)],
    )


@pytest.mark.parametrize(
    ("crowd", "rule"),
    [
        (1, (3, 2, 0.02)),
        (32, (3, 2, 0.3)),
        (4, (2, 1, 0.1)),
        (8, (3, 3, 0)),
        (10**6, (3, 2, 0.02)),
    ],
)
def test_co_occurring_cards_match_brute_force_reference(spark, crowd, rule):
    rng = random.Random(4)
    cards = rng.choices(["pooled"] * 12 + [f"card {n}" for n in range(120)], k=800)
    payments = [
        (card, rng.choice("AAAAAAAABBBBCCDEF"), rng.randrange(180)) for card in cards
    ]
    expected = list(compute_reference_partners(payments, *rule))
    thresholds = dict(zip(("min_meetings", "min_terminals", "min_share"), rule))
    result_df = find_co_occurring_cards(
        frame(spark, tables.TRANSACTIONS, make_payment_facts(payments)),
        crowd=crowd,
        **thresholds,
    )
    assert expected
    assert_same_rows(collect_rows(result_df), expected)
