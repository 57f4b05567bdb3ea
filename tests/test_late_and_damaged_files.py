"""Tests for late, redelivered and corrupt files, using synthetic data and hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from cardwarden import tables
from cardwarden.plans.audit import AUDIT_LOG
from cardwarden.plans.daily import DailyJob
from cardwarden.plans.deliveries import run_in_arrival_order, run_with_redelivery
from cardwarden.plans.rebuild import rebuild, get_facts_with_lineage
from cardwarden.sources import inbox, transaction_files
from cardwarden.sources.warehouse import Warehouse
from cardwarden.sources.workbooks import UNREADABLE_FILES
from tests.support.builders import (
    frame,
    read_folder,
    make_transaction_file,
    make_workbook,
    write_bank_tables,
    write_folder,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import InjectedFailure, fail_before_commit


@pytest.fixture
def job(spark, tmp_path):
    folders = (str(tmp_path / name) for name in ("inbox", "archive"))
    return DailyJob(
        Warehouse(spark, str(tmp_path / "daily")),
        *folders,
        write_bank_tables(tmp_path / "bank", {}),
        schema=None,
    )


def march_date(day):
    return date(2024, 3, day)


def transactions(branch, day, *transaction_ids):
    return {
        f"{branch}/transactions_{day:02}032024.txt": make_transaction_file(
            [f"{key};;{day};;;;" for key in transaction_ids]
        )
    }


def terminals(branch, day, *terminal_ids):
    return {
        f"{branch}/terminals_{day:02}032024.xlsx": make_workbook(
            [("terminal_id",), *zip(terminal_ids)]
        )
    }


def blacklist(branch, day, *passports):
    return {
        f"{branch}/passport_blacklist_{day:02}032024.xlsx": make_workbook(
            [("passport",), *zip(passports)]
        )
    }


def make_all_feed_files(branch, day):
    key = f"{branch}{day}"
    return (
        transactions(branch, day, key)
        | terminals(branch, day, branch)
        | blacklist(branch, day, key)
    )


def make_inbox_df(spark, files_by_day):
    rows = [
        (path, datetime(2024, 3, day, 1), files[path])
        for day, files in files_by_day.items()
        for path in files
    ]
    return frame(spark, tables.INBOX_FILES, rows)


def test_late_files_load_once_and_warehouse_rebuilds_from_archive(
    spark, job, warehouse
):
    files_by_day = {
        2: transactions("a", 1, "a1", "both") | terminals("a", 1, "gone"),
        3: make_all_feed_files("a", 2),
        4: make_all_feed_files("_b", 2)
        | transactions("a", 2, "a2", "both", "new", "new")
        | blacklist(".c", 1, "a2", "c1"),
        5: transactions("a", 9, "waits"),
    }
    totals_df = run_in_arrival_order(job, make_inbox_df(spark, files_by_day))
    assert sorted(collect_rows(totals_df)) == [
        (march_date(3), 3, 0, 1, 2, 1, 1, 1, 0),
        (march_date(4), 7, 7, 5, 8, 3, 2, 2, 0),
    ]
    assert (
        list(read_folder(job.inbox)) == ["a/transactions_09032024.txt"]
        and job.consume_all(march_date(6)) is None
    )
    ((path, _, error),) = collect_rows(job.warehouse.read(UNREADABLE_FILES))
    assert path == "a/terminals_01032024.xlsx" and error.startswith("too late")

    archived_files = read_folder(job.archive)
    rebuild(warehouse, job.archive)
    assert len(archived_files) == 10 and read_folder(job.archive) == archived_files
    for table in (tables.TRANSACTIONS, tables.BLACKLIST, tables.TERMINAL_HISTORY):
        assert_same_rows(
            collect_rows(warehouse.read(table)), collect_rows(job.warehouse.read(table))
        )
    lineage_by_id = {
        row[0]: row[-3:-1] for row in collect_rows(get_facts_with_lineage(warehouse))
    }
    assert [lineage_by_id[key] for key in ("a2", "both", "new")] == [
        ("a/transactions_02032024_20240303_235959.txt", 2),
        ("a/transactions_01032024_20240304_235959.txt", 3),
        ("a/transactions_02032024_20240304_235959.txt", 4),
    ]


def test_files_arriving_between_failure_and_restart_load_in_separate_run(
    job, monkeypatch
):
    write_folder(job.inbox, make_all_feed_files("a", 1))
    fail_before_commit(monkeypatch, tables.STAGED_TRANSACTIONS)
    with pytest.raises(InjectedFailure):
        job.run(march_date(1))
    write_folder(job.inbox, make_all_feed_files("b", 1))
    job.run(march_date(1))
    assert sorted(
        row[0] for row in collect_rows(job.warehouse.read(tables.STAGED_TRANSACTIONS))
    ) == ["a1", "b1"]
    versions_df = job.warehouse.read(tables.TERMINAL_HISTORY).select(
        "terminal_id", "effective_from", "deleted_flg"
    )
    assert sorted(collect_rows(versions_df)) == [
        ("a", datetime(2024, 3, 1, 23, 59, 59), 0),
        ("b", datetime(2024, 3, 2), 0),
    ]
    assert read_folder(job.inbox) == {} and len(read_folder(job.archive)) == 6

    warehouse_snapshot = read_folder(job.warehouse.root)
    job.run(march_date(1))
    job.catch_up()
    assert read_folder(job.warehouse.root) == warehouse_snapshot


def test_catch_up_lists_inbox_once_and_parses_each_date_once(job, monkeypatch):
    write_folder(job.inbox, make_all_feed_files("a", 1) | make_all_feed_files("a", 2))
    monkeypatch.setattr(inbox, "list_files", Mock(wraps=inbox.list_files))
    monkeypatch.setattr(
        transaction_files, "parse_files", Mock(wraps=transaction_files.parse_files)
    )
    job.catch_up()
    assert (inbox.list_files.call_count, transaction_files.parse_files.call_count) == (
        1,
        2,
    )


def test_strict_mode_rejects_batch_with_corrupt_files_until_redelivered(spark, job):
    invalid_header_files = {
        "b/terminals_02032024.xlsx": make_workbook(
            [("terminal_id", "Terminal_city"), ("b",)]
        ),
        "b/passport_blacklist_02032024.xlsx": make_workbook([(), ("passport",)]),
    }
    delivered_files = (
        make_all_feed_files("a", 1)
        | make_all_feed_files("a", 2)
        | invalid_header_files
        | make_all_feed_files("a", 3)
        | terminals("b", 3, "b")
    )
    inbox_df = make_inbox_df(
        spark, {4: delivered_files | {"a/terminals_03032024.xlsx": b""}}
    )
    totals_df = run_with_redelivery(
        replace(job, strict=True),
        inbox_df,
        make_inbox_df(spark, {5: terminals("a", 3, "a")}),
    )
    assert sorted(collect_rows(totals_df)) == [
        (march_date(1), 1, "success", 0, 3, 1, 1, 1, 0, 0),
        (march_date(2), 1, "failed", 2, 0, 1, 1, 1, 0, 0),
        (march_date(3), 1, "failed", 1, 0, 1, 1, 1, 0, 0),
        (march_date(3), 2, "success", 0, 4, 2, 2, 2, 0, 0),
    ]
    assert (
        read_folder(job.inbox).keys()
        == (make_all_feed_files("a", 2) | invalid_header_files).keys()
    )
    assert job.warehouse.read(tables.STAGED_TRANSACTIONS).count() == 2
    audit_df = (
        job.warehouse.read(AUDIT_LOG).filter("day(batch_date) = 2").sort("step_no")
    )
    process_name, status, error = collect_rows(
        audit_df.select("process_name", "status", "error")
    )[-1]
    assert (process_name, status) == ("load_to_staging", "failed") and all(
        path in error for path in invalid_header_files
    )
