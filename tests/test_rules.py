"""Edge cases for the document and city rules and the fraud report. Cards and passports are named after their case."""

from datetime import date, datetime

import pytest

from cardwarden import tables
from cardwarden.functions.clock import OPEN_END_TIMESTAMP, SECOND, MICROSECOND
from cardwarden.plans.queries import fraud_report, fraud_report_backfill
from cardwarden.rules.subjects import (
    AMOUNT_GUESSING,
    BLACKLISTED_PASSPORT,
    EXPIRED_ACCOUNT,
    EXPIRED_PASSPORT,
    MULTI_CITY,
)
from tests.support.builders import parse_attempts, make_fact_row, write_bank_tables
from tests.support.compare import assert_same_rows, collect_rows

DAY = date(2024, 2, 10)
MIDNIGHT = datetime(2024, 2, 10)
OLD = datetime(2023, 12, 1)

HISTORY = [
    ("T1", "POS", "North", "a", OLD, OPEN_END_TIMESTAMP, 0),
    ("T2", "POS", "South", "a", OLD, OPEN_END_TIMESTAMP, 0),
    ("moved", "POS", "North", "a", OLD, datetime(2024, 2, 12, 23, 59, 58), 0),
    (
        "moved",
        "POS",
        "South",
        "a",
        datetime(2024, 2, 12, 23, 59, 59),
        OPEN_END_TIMESTAMP,
        0,
    ),
]


def at(hour, minute=0):
    return MIDNIGHT.replace(hour=hour, minute=minute)


def bank(facts, client_overrides=None, account_expiry_dates=None):
    """Build rows per table, giving every card except ``ownerless`` an account and a client, with optional overrides."""
    cards = {row[2] for row in facts} - {"ownerless"}
    return {
        tables.TRANSACTIONS: facts,
        tables.TERMINAL_HISTORY: HISTORY,
        tables.CARDS: [(card, card) for card in cards] * 2,
        tables.ACCOUNTS: [
            (card, (account_expiry_dates or {}).get(card), card) for card in cards
        ]
        * 2,
        tables.CARDHOLDERS: [
            {"client_id": card, "passport_num": card}
            | (client_overrides or {}).get(card, {})
            for card in cards
        ]
        * 2,
    }


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    transactions = [
        ("before listing", MIDNIGHT - SECOND, "T1"),
        ("on listing", MIDNIGHT, "T1"),
        ("backdated", MIDNIGHT - SECOND, "T1"),
        ("last valid moment", MIDNIGHT, "T1"),
        ("just expired", MIDNIGHT + MICROSECOND, "T1"),
        ("undated", None, "moved"),
        ("ownerless", at(10), "moved"),
        *[
            ("same hour", at(10), "T1"),
            ("same hour", at(10, 30), "T2"),
            ("same hour", at(10, 59), "unknown"),
        ],
        *[("across hours", at(10, 59), "T1"), ("across hours", at(11, 1), "T2")],
        *[("two cards a", at(10), "T1"), ("two cards b", at(10), "T2")],
        ("terminal moved later", at(10), "moved"),
        ("reported", at(10), "moved"),
        ("no passport", at(9), "moved"),
        *[("tie a", at(8), "moved"), ("tie b", at(8), "moved")],
    ]
    expiry_cases = ["last valid moment", "just expired", "undated", "reported"]
    client_overrides = {name: {"passport_valid_to": DAY} for name in expiry_cases} | {
        "two cards b": {"passport_num": "two cards a"},
        "no passport": {"passport_num": None},
        "tie a": {"passport_num": "tie", "last_name": "A"},
        "tie b": {"passport_num": "tie", "last_name": "B"},
    }
    facts = [
        make_fact_row(f"{n:02}", timestamp, card, terminal=terminal)
        for n, (card, timestamp, terminal) in enumerate(transactions)
    ]
    rows_by_table = bank(
        facts, client_overrides, dict.fromkeys(expiry_cases[:3], DAY)
    ) | {
        tables.STAGED_BLACKLIST: [
            *(
                (DAY, name, DAY)
                for name in ("before listing", "on listing", "backdated", "undated")
            ),
            *[
                (date(2024, 2, 9), "backdated", date(2024, 2, 11)),
                (None, "across hours", DAY),
                (DAY, None, DAY),
            ],
        ],
        tables.FRAUD_REPORT: [
            (OLD, name, "old", None, MULTI_CITY, OLD) for name in ("reported", None)
        ],
    }
    return collect_rows(
        fraud_report(
            spark, write_bank_tables(tmp_path_factory.mktemp("edges"), rows_by_table)
        )
    )


@pytest.mark.parametrize(
    ("passport", "expected"),
    [
        ("before listing", []),
        ("on listing", [(BLACKLISTED_PASSPORT, MIDNIGHT)]),
        ("backdated", [(BLACKLISTED_PASSPORT, MIDNIGHT - SECOND)]),
        ("last valid moment", []),
        (
            "just expired",
            [
                (EXPIRED_PASSPORT, MIDNIGHT + MICROSECOND),
                (EXPIRED_ACCOUNT, MIDNIGHT + MICROSECOND),
            ],
        ),
        ("undated", []),
        ("same hour", [(MULTI_CITY, at(10, 59))]),
        ("across hours", []),
        ("two cards a", []),
        ("terminal moved later", [(MULTI_CITY, at(10))]),
        ("reported", [(MULTI_CITY, OLD), (EXPIRED_PASSPORT, at(10))]),
        (None, [(MULTI_CITY, OLD), (MULTI_CITY, at(9))]),
    ],
)
def test_report_contains_expected_events_per_passport(report, passport, expected):
    assert_same_rows(
        [(row[4], row[0]) for row in report if row[1] == passport], expected
    )


def test_timestamp_ties_resolve_to_owner_of_highest_transaction_id(report):
    assert [row[2] for row in report if row[1] == "tie"] == ["B  "]


def test_backfill_uses_only_data_available_at_each_run(spark, tmp_path):
    def with_batch_dates(rows, *days):
        return [(*row[:-1], date(2024, 2, day)) for row, day in zip(rows, days)]

    facts = [
        *with_batch_dates(
            parse_attempts("spoiled later", "R100@0 R90@2 R80@4 S70@6 S10@1"),
            10,
            10,
            10,
            10,
            11,
        ),
        *with_batch_dates(
            parse_attempts("extended later", "R100@0 R90@2 R80@4 S70@7 T10@15"),
            10,
            10,
            10,
            10,
            11,
        ),
        *with_batch_dates(
            parse_attempts("completed later", "R100@0 R90@2 R80@4 S70@6"),
            11,
            10,
            10,
            10,
        ),
        *with_batch_dates(
            parse_attempts("never", "R100@0 R90@2 R80@4 S70@6 S10@1"),
            10,
            10,
            14,
            11,
            11,
        ),
        make_fact_row("m", at(10), "moves on the 12th", terminal="moved"),
    ]
    rows = collect_rows(
        fraud_report_backfill(spark, write_bank_tables(tmp_path, bank(facts)))
    )
    assert_same_rows(
        [(row[1], row[4], row[5].day) for row in rows],
        [
            ("spoiled later", AMOUNT_GUESSING, 10),
            ("extended later", AMOUNT_GUESSING, 10),
            ("completed later", AMOUNT_GUESSING, 11),
            ("moves on the 12th", MULTI_CITY, 14),
        ],
    )
