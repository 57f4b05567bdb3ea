import random
from datetime import date, datetime, timedelta

import pytest

from cardwarden.functions.clock import OPEN_END_TIMESTAMP
from cardwarden.operators.relational import collect_batch_dates
from cardwarden.plans.loading import IMMEDIATE_CLOSE_LOADER, HISTORY_LOADER
from cardwarden.plans.sql import TERMINAL_HISTORY_AS_CODED, TERMINAL_HISTORY_REPLAY
from cardwarden.runtime import materialize
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import STAGED_TERMINALS, TERMINAL_HISTORY, TRANSACTIONS
from cardwarden.terminals.close_on_sight import apply_snapshots_closing_on_sight
from cardwarden.terminals.history import apply_snapshots, format_effective_to
from cardwarden.terminals.queries import (
    changed_terminals,
    transactions_at_terminal_version,
)
from cardwarden.terminals.sql import TRANSACTIONS_AT_TERMINAL_VERSION
from cardwarden.terminals.timeline import terminal_timeline
from cardwarden.terminals.upkeep import find_history_faults, repaired_history
from tests.support.builders import NOON, make_fact_row, frame, write_bank_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)

DATES = [date(2024, 3, day) for day in (1, 2, 3)]

# Maps a terminal's city in three daily snapshots ("-" is absent, "?" is null) to its expected SCD2 versions under
# the standard and immediate-close policies. "a12" means city "a" is effective from the day 1 run until the day 2
# run; "*" marks an open version and "x" a deleted one.
HISTORY_CASES = {
    "aaa": ("a1*", "a12"),
    "abb": ("a12 b2*", "a13 b23 b3*"),
    "aab": ("a13 b3*", "a12 b3*"),
    "aba": ("a12 b23 a3*", "a13 b23 a3*"),
    "a--": ("a12x", "a12x"),
    "aa-": ("a13x", "a12"),
    "-aa": ("a2*", "a23"),
    "a-a": ("a12x a3*", "a12x"),
    "?ab": ("?12 a23 b3*", "?12"),
}


def format_histories(history_df):
    versions_by_terminal = {}
    for terminal, _, city, _, start, end, deleted in sorted(
        collect_rows(history_df), key=lambda row: row[4]
    ):
        assert start.second == 59 and (end == OPEN_END_TIMESTAMP or end.second == 58)
        version = f"{city or '?'}{start.day}{'*' if end == OPEN_END_TIMESTAMP else end.day}{'x' * deleted}"
        versions_by_terminal.setdefault(terminal, []).append(version)
    return {
        terminal: " ".join(versions)
        for terminal, versions in versions_by_terminal.items()
    }


@pytest.mark.parametrize(
    ("policy", "place"), [(apply_snapshots, 0), (apply_snapshots_closing_on_sight, 1)]
)
def test_three_daily_snapshots_produce_expected_scd2_versions(spark, policy, place):
    rows = [
        (scenario, "POS", None if city == "?" else city, "street", batch_date)
        for scenario in HISTORY_CASES
        for city, batch_date in zip(scenario, DATES)
        if city != "-"
    ]
    history_df = policy(
        TERMINAL_HISTORY.empty(spark), frame(spark, STAGED_TERMINALS, rows), DATES
    )
    assert format_histories(history_df) == {
        scenario: expected[place] for scenario, expected in HISTORY_CASES.items()
    }


@pytest.mark.parametrize("policy", [apply_snapshots, apply_snapshots_closing_on_sight])
def test_empty_snapshot_soft_deletes_all_terminals(spark, policy):
    history_df = frame(
        spark,
        TERMINAL_HISTORY,
        [
            (
                "t",
                "POS",
                "a",
                "street",
                datetime(2024, 3, 1, 23, 59, 59),
                OPEN_END_TIMESTAMP,
            )
        ],
    )
    assert format_histories(
        policy(history_df, STAGED_TERMINALS.empty(spark), DATES[1:2])
    ) == {"t": "a12x"}


@pytest.mark.parametrize(
    ("loader", "sql"),
    [
        (HISTORY_LOADER, TERMINAL_HISTORY_REPLAY),
        (IMMEDIATE_CLOSE_LOADER, TERMINAL_HISTORY_AS_CODED),
    ],
    ids=["standard", "close on sight"],
)
def test_resumed_replay_applies_each_snapshot_once(
    spark, tmp_path, hostile_dir, loader, sql
):
    warehouse = Warehouse(spark, str(tmp_path), opening=hostile_dir)
    for end_date in (date(2024, 2, 24), date(2024, 2, 24), None, None):
        loader.catch_up(warehouse, end_date)
    assert warehouse.loads(TERMINAL_HISTORY) == [
        "opening_through_2024-02-23",
        "opening_through_2024-02-28",
    ]
    assert_matches_sql(
        format_effective_to(warehouse.read(TERMINAL_HISTORY)), connect(hostile_dir), sql
    )
    null_key_sql = (
        "SELECT *, 'null_key' AS reason FROM stg_terminals WHERE terminal_id IS NULL"
    )
    assert (
        assert_matches_sql(
            warehouse.read(loader.quarantine), connect(hostile_dir), null_key_sql
        )
        > 0
    )


def test_apply_snapshots_builds_valid_history_and_is_idempotent(spark, hostile_dir):
    staged_df = STAGED_TERMINALS.read(spark, hostile_dir)
    batch_dates = collect_batch_dates(staged_df)
    history_df = materialize(
        apply_snapshots(TERMINAL_HISTORY.empty(spark), staged_df, batch_dates),
        "history",
    )
    assert find_history_faults(history_df).isEmpty()
    assert_same_rows(
        collect_rows(apply_snapshots(history_df, staged_df, batch_dates[-1:])),
        collect_rows(history_df),
    )


def test_repaired_history_has_no_overlaps(spark, hostile_dir):
    history_df = TERMINAL_HISTORY.read(spark, hostile_dir)
    assert not find_history_faults(history_df).filter("fault = 'overlap'").isEmpty()
    assert (
        find_history_faults(repaired_history(history_df))
        .filter("fault = 'overlap'")
        .isEmpty()
    )


def test_point_in_time_join_handles_long_overlapping_history(spark, tmp_path):
    rng = random.Random(2)
    start_times = [
        NOON + timedelta(hours=hours) for hours in rng.sample(range(2000), 300)
    ]
    history_rows = [
        (
            terminal,
            "POS",
            str(start),
            "",
            start,
            start + timedelta(hours=rng.choice([-1, 0, 2, 9, 90])),
        )
        for terminal, version_count in (("long", 300), ("short", 3))
        for start in start_times[:version_count]
    ]
    minute_offsets = [None, *(60 * hours for hours in range(-100, 2200))]
    fact_rows = [
        make_fact_row(f"{terminal} {offset}", offset, terminal=terminal)
        for terminal in ("long", "short")
        for offset in minute_offsets
    ]
    data_dir = write_bank_tables(
        tmp_path, {TERMINAL_HISTORY: history_rows, TRANSACTIONS: fact_rows}
    )
    result_df = transactions_at_terminal_version(spark, data_dir)
    assert_matches_sql(result_df, connect(data_dir), TRANSACTIONS_AT_TERMINAL_VERSION)


def test_timeline_handles_many_nested_versions_without_pairwise_join(spark):
    """Version ``n`` is effective from ``n`` seconds before noon to ``n`` seconds after, so all 40,000 overlap."""
    noon_sql = f"TIMESTAMP_NTZ '{NOON}'"
    history_df = spark.range(1, 40_001).selectExpr(
        *(
            "'T' AS terminal_id",
            "'POS' AS terminal_type",
            "string(id) AS terminal_city",
            "'' AS terminal_address",
        ),
        f"{noon_sql} - INTERVAL 1 SECOND * id AS effective_from",
        f"{noon_sql} + INTERVAL 1 SECOND * id AS effective_to",
        "0S AS deleted_flg",
    )
    max_offset_sql = f"greatest(timestampdiff(SECOND, period_from, {noon_sql}), timestampdiff(SECOND, {noon_sql}, period_to))"
    in_service_df = terminal_timeline(history_df).filter("state = 'in_service'")
    assert in_service_df.selectExpr(
        "count(*)", f"count_if(terminal_city = string({max_offset_sql}))"
    ).first() == (79_999, 79_999)


def test_changed_terminals_returns_sorted_rows(spark, hostile_dir, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = collect_rows(changed_terminals(spark, hostile_dir))
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda row: (row[1], row[5]))
