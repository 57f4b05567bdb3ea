"""Tests for streaming jobs with late data, failures and varying micro-batch boundaries."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardwarden import tables
from cardwarden.plans.loading import HISTORY_LOADER, TRANSACTION_LOADER
from cardwarden.rules.findings import Rulebook
from cardwarden.rules.owners import read_owners
from cardwarden.sources.transaction_files import (
    REJECTED_LINES,
    STAGED_TRANSACTIONS_WITH_LINEAGE,
)
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming import (
    activity,
    behaviour,
    documents,
    intake,
    micro_batches,
    sql,
)
from cardwarden.streaming.fact_log import (
    AffectedRanges,
    get_fact_log_table,
    append_to_fact_log,
)
from cardwarden.streaming.micro_batches import run_available_now, replay
from cardwarden.terminals.history import format_effective_to
from tests.support.builders import (
    NOON,
    parse_attempts,
    make_fact_row,
    frame,
    read_folder,
    make_transaction_file,
    write_bank_tables,
    write_folder,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.faults import fail_after_call, fail_before_commit
from tests.support.windows import record_window_sizes


@pytest.fixture
def landing(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "landing"))


@pytest.fixture
def one_client(tmp_path):
    rows_by_table = {
        tables.CARDS: [("one", "account"), ("two", "account")],
        tables.ACCOUNTS: [("account", None, "client")],
        tables.CARDHOLDERS: [{"client_id": "client", "passport_num": "passport"}],
    }
    return write_bank_tables(tmp_path / "bank", rows_by_table)


def publish_batch(landing, rows, table=tables.TRANSACTIONS):
    landing.publish(
        table, str(len(landing.loads(table))), frame(landing.spark, table, rows)
    )


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_report_falls_back_then_retracts_when_late_rows_invalidate_chains(
    spark, warehouse, landing, one_client, monkeypatch
):
    def run_and_get_report_times():
        facts_stream = landing.follow(tables.TRANSACTIONS)
        run_available_now(
            warehouse,
            behaviour.live_report(
                facts_stream, warehouse, Rulebook.read(spark, one_client)
            ),
        )
        return [row[0] for row in collect_rows(warehouse.read(behaviour.LIVE_REPORT))]

    publish_batch(
        landing,
        parse_attempts("one", "R100@0 R90@2 R80@4 S70@6")
        + parse_attempts("two", "R9@715 R8@717 R7@719 S6@721"),
    )
    assert run_and_get_report_times() == [minutes_after_noon(721)]

    publish_batch(landing, [make_fact_row("late", 734, "two", amt=1)])
    fail_before_commit(monkeypatch, behaviour.LIVE_REPORT)
    with pytest.raises(StreamingQueryException):
        run_and_get_report_times()
    assert run_and_get_report_times() == [minutes_after_noon(6)]

    publish_batch(landing, [make_fact_row("later", 5, "one", amt=1)])
    assert run_and_get_report_times() == []
    assert (
        warehouse.loads(behaviour.REPORT_GUESSES)
        and warehouse.read(behaviour.REPORT_GUESSES).isEmpty()
    )


def test_late_row_does_not_change_alerts_whose_chains_extend_beyond_affected_range(
    warehouse, landing
):
    earlier_chain = "R100@35 R90@37 R80@39 S70@41"
    later_chain = "R100@130 R90@132 R80@134 S70@139 T10@145"
    for rows in (
        parse_attempts("one", f"{earlier_chain} {later_chain}"),
        [make_fact_row("between", 90, "one")],
    ):
        publish_batch(landing, rows)
        run_available_now(
            warehouse,
            behaviour.guessing_alerts(landing.follow(tables.TRANSACTIONS), warehouse),
        )
        assert [
            row[2] for row in collect_rows(warehouse.read(behaviour.GUESSING_ALERTS))
        ] == [minutes_after_noon(41)]


def test_backdated_blacklist_entry_flags_past_transactions_and_updates_match_dates(
    spark, warehouse, landing, one_client
):
    def run_and_get_matches():
        streams = map(landing.follow, (tables.TRANSACTIONS, tables.STAGED_BLACKLIST))
        run_available_now(
            warehouse,
            documents.blacklist_matches(
                *streams, warehouse, read_owners(spark, one_client)
            ),
        )
        return {
            row[0]: row[4].day
            for row in collect_rows(warehouse.read(documents.BLACKLIST_MATCHES))
        }

    publish_batch(
        landing, [make_fact_row("9th", -1440, "one"), make_fact_row("10th", 0, "two")]
    )
    publish_batch(landing, [(date(2024, 2, 10), "passport")], tables.STAGED_BLACKLIST)
    assert run_and_get_matches() == {"10th": 10}
    publish_batch(
        landing,
        [(date(2024, 2, 8), "passport"), (date(2024, 2, 20), "passport")],
        tables.STAGED_BLACKLIST,
    )
    assert run_and_get_matches() == {"9th": 8, "10th": 8}


def test_aggregation_state_is_correct_after_micro_batch_retry(
    warehouse, landing, monkeypatch
):
    def run_stream():
        run_available_now(
            warehouse,
            activity.reject_bursts(landing.follow(tables.TRANSACTIONS), warehouse),
        )

    publish_batch(
        landing, [make_fact_row(str(n), n, result="REJECT") for n in range(3)]
    )
    fail_after_call(monkeypatch, Warehouse, "publish")
    with pytest.raises(StreamingQueryException):
        run_stream()
    publish_batch(landing, [make_fact_row("late", -1)])
    run_stream()
    assert_same_rows(
        collect_rows(warehouse.read(activity.REJECT_BURSTS)),
        [
            ("T1", minutes_after_noon(-40), 4, 3, 0.75),
            ("T1", minutes_after_noon(-20), 4, 3, 0.75),
            ("T1", NOON, 3, 3, 1.0),
        ],
    )


def test_expiry_alerts_do_not_double_count_on_micro_batch_retry(
    spark, warehouse, landing, one_client, monkeypatch
):
    def run_stream(valid_to):
        owners_df = read_owners(spark, one_client).withColumn(
            "passport_valid_to", F.lit(valid_to)
        )
        run_available_now(
            warehouse,
            documents.expiry_alerts(
                landing.follow(tables.TRANSACTIONS), warehouse, owners_df
            ),
        )

    publish_batch(landing, [make_fact_row("1", 0, "one")])
    run_stream(date(2024, 1, 1))
    publish_batch(landing, [make_fact_row("2", 1, "two"), make_fact_row("3", 2, "one")])
    monkeypatch.setattr(micro_batches, "COMPACT_EVERY", 2)
    fail_after_call(monkeypatch, Warehouse, "compact")
    with pytest.raises(StreamingQueryException):
        run_stream(date(2024, 1, 1))
    run_stream(date(2024, 1, 1))
    # Renew the passport; the restarted query must pick up the new expiry date.
    publish_batch(landing, [make_fact_row("4", 3, "one")])
    run_stream(date(2034, 1, 1))
    assert [
        row[2:] for row in collect_rows(warehouse.read(documents.EXPIRY_ALERTS))
    ] == [(3, NOON, minutes_after_noon(2))]


def test_jobs_share_a_warehouse_and_handle_min_and_max_dates(
    spark, warehouse, tmp_path
):
    start_times = {"one": datetime(1, 1, 1), "two": datetime(9999, 12, 31, 23, 53, 59)}
    rows = [
        row
        for card, start in start_times.items()
        for row in parse_attempts(card, "R100@0 R90@2 R80@4 S70@6", start)
    ]
    rows_by_table = {
        tables.TRANSACTIONS: [
            (*row[:6], f"T{n % 2}", date(2024, 2, 1 + n % 2))
            for n, row in enumerate(rows)
        ],
        tables.TERMINAL_HISTORY: [
            (f"T{n}", "POS", f"city {n}", "", NOON, NOON) for n in range(2)
        ],
        tables.CARDS: [(card, card) for card in start_times],
        tables.ACCOUNTS: [(card, None, card) for card in start_times],
        tables.CARDHOLDERS: [
            {"client_id": card, "passport_num": card} for card in start_times
        ],
    }
    data_dir = write_bank_tables(tmp_path / "bank", rows_by_table)
    rule_set = Rulebook.read(spark, data_dir)
    sources = {tables.TRANSACTIONS: tables.TRANSACTIONS.read(spark, data_dir)}
    last_transaction_times = [
        (start + timedelta(minutes=6),) for start in start_times.values()
    ]
    for job, extra_args, table, column, rows_per_card in (
        (
            behaviour.multi_city_alerts,
            [rule_set.history],
            behaviour.CITY_ALERTS,
            "last_seen",
            1,
        ),
        (behaviour.guessing_alerts, [], behaviour.GUESSING_ALERTS, "trans_date", 1),
        (behaviour.live_report, [rule_set], behaviour.LIVE_REPORT, "trans_date", 2),
        (activity.card_sessions, [], activity.CARD_SESSIONS, "session_end", 1),
    ):
        replay(
            warehouse,
            sources,
            lambda facts_stream, job=job, extra_args=extra_args: job(
                facts_stream, warehouse, *extra_args
            ),
        )
        assert_same_rows(
            collect_rows(warehouse.read(table).select(column)),
            last_transaction_times * rows_per_card,
        )


def test_streaming_load_after_batch_load_does_not_duplicate_ids(
    spark, warehouse, landing
):
    existing_row, new_row = (
        (trans_id, *[None] * 6, date(2024, 3, 1)) for trans_id in ("old", "new")
    )
    TRANSACTION_LOADER.load(
        warehouse,
        frame(spark, tables.STAGED_TRANSACTIONS, [existing_row]),
        "2024-03-01",
    )
    publish_batch(landing, [existing_row, new_row], tables.STAGED_TRANSACTIONS)
    staged_stream = landing.follow(tables.STAGED_TRANSACTIONS)
    run_available_now(
        warehouse,
        intake.load_continuously(staged_stream, warehouse, TRANSACTION_LOADER),
    )
    assert_same_rows(
        collect_rows(warehouse.read(tables.TRANSACTIONS)), [existing_row, new_row]
    )


def make_high_volume_attempts(spark):
    """Return a four-transaction amount-guessing chain starting at noon for each of 5,000 cards."""
    return spark.range(20_000).selectExpr(
        "string(id) AS trans_id",
        f"TIMESTAMP_NTZ '{NOON}' + INTERVAL 1 MINUTE * (id % 4) AS trans_date",
        "string(id div 4) AS card_num",
        "'PAYMENT' AS oper_type",
        "100 - id % 4 AS amt",
        "IF(id % 4 = 3, 'SUCCESS', 'REJECT') AS oper_result",
        "'T1' AS terminal",
        "date(trans_date) AS batch_date",
    )


def test_late_row_lookup_pushes_down_bucket_filter_and_avoids_shuffling_fact_log(
    spark, warehouse, settings
):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "10k",
        }
    )
    log_table = get_fact_log_table(behaviour.CITY_ALERTS)
    append_to_fact_log(
        warehouse, log_table, make_high_volume_attempts(spark), "history"
    )
    late_df = append_to_fact_log(
        warehouse,
        log_table,
        frame(spark, tables.TRANSACTIONS, [make_fact_row("late", 9, "7")]),
        "late",
    )
    with AffectedRanges.by(late_df) as affected_ranges:
        neighbours_df = affected_ranges.neighbours(warehouse.read(log_table))
        assert len(collect_rows(neighbours_df)) == 5
        plan = neighbours_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"PushedFilters: \[[^\]]*shelf", plan) and "SortMergeJoin" not in plan
    )


def test_fact_log_lookup_is_limited_to_new_rows_near_logged_dates(
    warehouse, landing, monkeypatch
):
    lookup_counts = []
    original_neighbours = AffectedRanges.neighbours

    def spy_neighbours(affected_ranges, log_df, margin):
        neighbours_df = original_neighbours(affected_ranges, log_df, margin)
        lookup_counts.append((affected_ranges.stretches.count(), neighbours_df.count()))
        return neighbours_df

    monkeypatch.setattr(AffectedRanges, "neighbours", spy_neighbours)
    cross_midnight_rows = parse_attempts("one", "R100@717 R90@719 R80@721 S70@723")
    next_noon_rows = parse_attempts("two", "R100@1440 R90@1442 R80@1444 S70@1446")
    for rows in (cross_midnight_rows[:2], cross_midnight_rows[2:] + next_noon_rows):
        publish_batch(landing, rows)
        run_available_now(
            warehouse,
            behaviour.guessing_alerts(landing.follow(tables.TRANSACTIONS), warehouse),
        )
    assert sorted(
        row[2] for row in collect_rows(warehouse.read(behaviour.GUESSING_ALERTS))
    ) == [minutes_after_noon(723), minutes_after_noon(1446)]
    assert lookup_counts == [(0, 0), (1, 2)]


def test_late_row_does_not_merge_stored_results_of_other_cards(
    spark, warehouse, landing, monkeypatch
):
    owner_exprs = ["card_num", "card_num AS passport", "'' AS fio", "'' AS phone"]
    owners_df = make_high_volume_attempts(spark).selectExpr(
        *owner_exprs,
        "date(NULL) AS passport_valid_to",
        "date(NULL) AS account_valid_to",
    )
    rule_set = Rulebook(
        owners_df.distinct(),
        tables.STAGED_BLACKLIST.empty(spark),
        tables.TERMINAL_HISTORY.empty(spark),
    )

    def run_streams():
        run_available_now(
            warehouse,
            behaviour.live_report(
                landing.follow(tables.TRANSACTIONS), warehouse, rule_set
            ),
        )
        run_available_now(
            warehouse,
            activity.card_sessions(landing.follow(tables.TRANSACTIONS), warehouse),
        )

    for parity in (0, 1):
        landing.publish(
            tables.TRANSACTIONS,
            str(parity),
            make_high_volume_attempts(spark).filter(f"int(card_num) % 2 = {parity}"),
        )
        run_streams()
    publish_batch(landing, [make_fact_row("spoils the chain", 9, "7", amt=1)])
    windows = record_window_sizes(monkeypatch)
    run_streams()
    assert 0 < max(window.rows for window in windows) < 50
    assert [
        warehouse.read(table).count()
        for table in (behaviour.LIVE_REPORT, activity.CARD_SESSIONS)
    ] == [4999, 5000]


def test_inbox_files_are_staged_exactly_once_and_archived(
    warehouse, tmp_path, monkeypatch
):
    inbox_dir = str(tmp_path / "inbox")
    archive_dir = str(tmp_path / "archive")
    write_folder(
        inbox_dir,
        {
            "a/transactions_01032024.txt": make_transaction_file(["1;;;;;;", "short"]),
            "a/notes.txt": b"x",
        },
    )
    fail_before_commit(monkeypatch, STAGED_TRANSACTIONS_WITH_LINEAGE)
    with pytest.raises(StreamingQueryException):
        run_available_now(
            warehouse, intake.watch_inbox(warehouse, inbox_dir, archive_dir)
        )

    write_folder(
        inbox_dir,
        {
            f"_x/.{n}/transactions_29022024.txt": make_transaction_file([f"{n};;;;;;"])
            for n in (2, 3)
        },
    )
    fail_after_call(monkeypatch, intake, "archive_files")
    with pytest.raises(StreamingQueryException):
        run_available_now(
            warehouse, intake.watch_inbox(warehouse, inbox_dir, archive_dir)
        )
    run_available_now(
        warehouse,
        intake.watch_inbox(warehouse, inbox_dir, archive_dir, files_per_batch=1),
    )

    assert sorted(
        row[0] for row in collect_rows(warehouse.read(STAGED_TRANSACTIONS_WITH_LINEAGE))
    ) == ["1", "2", "3"]
    assert warehouse.read(REJECTED_LINES).count() == 1
    assert list(read_folder(inbox_dir)) == ["a/notes.txt"]
    assert "a/transactions_01032024_20240301_235959.txt" in read_folder(archive_dir)


@pytest.mark.parametrize(
    ("source", "job", "fixed", "target", "expected"),
    [
        (
            tables.TRANSACTIONS,
            behaviour.guessing_alerts,
            [],
            behaviour.GUESSING_ALERTS,
            sql.STREAM_AMOUNT_GUESSING,
        ),
        (
            tables.TRANSACTIONS,
            activity.card_sessions,
            [],
            activity.CARD_SESSIONS,
            sql.STREAM_CARD_SESSIONS,
        ),
        *(
            (loader.source, intake.load_continuously, [loader], loader.target, expected)
            for loader, expected in (
                (TRANSACTION_LOADER, sql.STREAM_LOAD_FACTS),
                (HISTORY_LOADER, sql.STREAM_TERMINAL_HISTORY),
            )
        ),
    ],
    ids=["guessing", "sessions", "facts", "terminals"],
)
def test_one_micro_batch_per_batch_date_matches_reference_sql(
    spark, warehouse, hostile_dir, monkeypatch, source, job, fixed, target, expected
):
    monkeypatch.setattr(micro_batches, "COMPACT_EVERY", 2)
    sources = {source: source.read(spark, hostile_dir)}
    replay(
        warehouse, sources, lambda stream: job(stream, warehouse, *fixed), deliveries=9
    )
    result_df = warehouse.read(target).drop("card_bucket", "last_day")
    result_df = (
        format_effective_to(result_df)
        if target == tables.TERMINAL_HISTORY
        else result_df
    )
    assert_matches_sql(result_df, connect(hostile_dir), expected)


def test_micro_batch_queries_use_adaptive_query_execution(warehouse, landing):
    aqe_enabled = []

    def record_aqe_status(batch_df, load_id):
        aqe_enabled.append(
            "AdaptiveSparkPlan"
            in batch_df.groupBy("card_num").count()._jdf.queryExecution().toString()
        )

    publish_batch(landing, [make_fact_row("1", 0)])
    run_available_now(
        warehouse,
        micro_batches.build_foreach_batch_writer(
            landing.follow(tables.TRANSACTIONS), warehouse, "probe", record_aqe_status
        ),
    )
    assert aqe_enabled == [True]
