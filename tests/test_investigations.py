"""Query tests on small datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta

from cardwarden import tables
from cardwarden.analytics.queries import common_purchase_points
from cardwarden.functions.clock import OPEN_END_TIMESTAMP, SECOND
from cardwarden.plans.queries import quarantined_transactions
from cardwarden.rules.queries import multi_city_false_alarms
from cardwarden.terminals.queries import transactions_at_terminal_version
from tests.support.builders import (
    NOON,
    parse_attempts,
    make_fact_row,
    write_bank_tables,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_skimmed_terminal_has_highest_lift(spark, tmp_path):
    victim_cards = ["v1", "v2", "v3"]
    other_cards = [f"o{number}" for number in range(9)]
    facts = [
        row
        for card in victim_cards
        for row in parse_attempts(card, "R100@0 R90@2 R80@4 S70@6")
    ]
    for terminal, cards, day_offset in (
        ("skimmed", victim_cards, -2),
        ("grocer", victim_cards + other_cards, -1),
        ("old", victim_cards, -8),
    ):
        facts += [
            make_fact_row(
                f"{terminal} {card}",
                NOON + timedelta(days=day_offset),
                card,
                terminal=terminal,
            )
            for card in cards
        ]
    # Of the 21 (terminal, card) pairs, 6 involve a victim's card in the week before the attack.
    result_df = common_purchase_points(
        spark, write_bank_tables(tmp_path, {tables.TRANSACTIONS: facts})
    )
    assert_same_rows(
        collect_rows(result_df), [("skimmed", 3, 3, 3.5), ("grocer", 3, 12, 0.875)]
    )


def test_false_alarm_requires_all_transactions_in_hour_to_resolve_to_one_city(
    spark, tmp_path
):
    opened_at = datetime(2023, 1, 1)
    moved_at = datetime(2024, 1, 1)
    history = [
        ("moved", "POS", "Old", "", opened_at, moved_at - SECOND),
        ("moved", "POS", "New", "", moved_at, OPEN_END_TIMESTAMP),
        ("near", "POS", "New", "", opened_at, OPEN_END_TIMESTAMP),
        ("far", "POS", "Old", "", opened_at, OPEN_END_TIMESTAMP),
    ]
    cards = ("near", "far", "unknown")
    facts = [
        make_fact_row(f"{card} {terminal}", 5, card, terminal=terminal)
        for card in cards
        for terminal in ("moved", card)
    ]
    data_dir = write_bank_tables(
        tmp_path, {tables.TRANSACTIONS: facts, tables.TERMINAL_HISTORY: history}
    )
    assert collect_rows(multi_city_false_alarms(spark, data_dir)) == [
        ("near", NOON, 2, "New", 2)
    ]


def test_quarantines_null_keys_and_conflicting_keys_not_yet_loaded(spark, tmp_path):
    def make_staged_row(key, card, day):
        return key, None, None, card, None, None, None, date(2024, 3, day)

    null_key_rows = [make_staged_row(None, "a", 1)]
    conflicting_rows = [
        make_staged_row("new", "a", 1),
        make_staged_row("new", "b", 1),
        make_staged_row("new", "b", 1),
    ]
    unquarantined_rows = [
        make_staged_row("new", "c", 2),
        make_staged_row("new", "d", 3),
        make_staged_row("new", "e", 3),
    ]
    unquarantined_rows += [
        make_staged_row("known", "a", 1),
        make_staged_row("known", "b", 1),
        make_staged_row("twice", "a", 1),
        make_staged_row("twice", "a", 1),
    ]
    rows_by_table = {
        tables.TRANSACTIONS: [make_fact_row("known", 0)],
        tables.STAGED_TRANSACTIONS: null_key_rows
        + conflicting_rows
        + unquarantined_rows,
    }
    assert_same_rows(
        collect_rows(
            quarantined_transactions(spark, write_bank_tables(tmp_path, rows_by_table))
        ),
        [(*row, "null_key") for row in null_key_rows]
        + [(*row, "conflicting_key") for row in conflicting_rows],
    )


def test_null_timestamp_does_not_match_version_effective_from_min_datetime(
    spark, tmp_path
):
    rows_by_table = {
        tables.TRANSACTIONS: [
            make_fact_row("undated", None),
            make_fact_row("dated", datetime.min),
            make_fact_row("astray", None, terminal="T2"),
        ],
        tables.TERMINAL_HISTORY: [
            ("T1", "POS", "City", "", datetime.min, OPEN_END_TIMESTAMP)
        ],
    }
    result_df = transactions_at_terminal_version(
        spark, write_bank_tables(tmp_path, rows_by_table)
    )
    assert_same_rows(
        collect_rows(result_df.select("trans_id", "match_status", "terminal_city")),
        [
            ("undated", "no_version", None),
            ("dated", "matched", "City"),
            ("astray", "unknown_terminal", None),
        ],
    )
