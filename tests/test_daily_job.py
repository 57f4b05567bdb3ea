from datetime import date

import pytest

from cardwarden import tables
from cardwarden.cli import main
from cardwarden.functions.clock import utc_now
from cardwarden.plans import queries
from cardwarden.plans.audit import AUDIT_LOG
from cardwarden.plans.daily import DailyJob, IncompleteDeliveryError, OutOfOrderRunError
from cardwarden.plans.sql import (
    FIRST_FINDINGS,
    LOAD_BLACKLIST_FACTS,
    LOAD_TRANSACTION_FACTS,
    TERMINAL_HISTORY_REPLAY,
)
from cardwarden.rules.sql import RULES_CTE, STANDARD_SPAN_CTE
from cardwarden.sources.inbox import restore_inbox
from cardwarden.sources.sql import (
    ARCHIVE_CONSUMED_FILES,
    BATCH_READINESS,
    READ_TRANSACTION_FILES,
)
from cardwarden.sources.warehouse import Warehouse
from cardwarden.sources.workbooks import UNREADABLE_FILES
from cardwarden.terminals.history import format_effective_to
from tests.support.builders import make_arrow_table, read_folder
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)
from tests.support.faults import InjectedFailure, fail_before_commit
from tests.support.sheets import blacklist_rows, terminal_rows

DATA_TABLES = (*tables.STAGING_TABLES, *tables.WAREHOUSE_TABLES)


def build_expected_warehouse(data_dir):
    """Return a DuckDB connection with the tables expected after an uninterrupted series of daily runs."""
    conn = connect(data_dir)

    def register_table(table, sql):
        arrow_table = conn.sql(sql).to_arrow_table()
        conn.register(table.name, arrow_table)

    conn.execute(
        f"CREATE TABLE runs AS SELECT batch_date AS run FROM ({BATCH_READINESS}) WHERE complete"
    )
    for table in tables.WAREHOUSE_TABLES:
        register_table(table, f"FROM {table.name} LIMIT 0")
    register_table(
        tables.STAGED_TRANSACTIONS,
        f"SELECT * EXCLUDE (file_path) FROM ({READ_TRANSACTION_FILES})",
    )
    for table, read_rows in (
        (tables.STAGED_TERMINALS, terminal_rows),
        (tables.STAGED_BLACKLIST, blacklist_rows),
    ):
        conn.register(
            table.name,
            make_arrow_table(table, [row[2:] for row in read_rows(data_dir)]),
        )
    for table in tables.STAGING_TABLES:
        register_table(table, f"FROM {table.name} WHERE batch_date IN (FROM runs)")

    register_table(tables.TRANSACTIONS, LOAD_TRANSACTION_FACTS)
    register_table(tables.BLACKLIST, LOAD_BLACKLIST_FACTS)
    register_table(tables.TERMINAL_HISTORY, TERMINAL_HISTORY_REPLAY)
    register_table(
        tables.FRAUD_REPORT,
        f"""WITH facts AS (FROM runs JOIN dwh_fact_transactions ON batch_date <= run),
        versions AS (FROM runs JOIN dwh_dim_terminals_hist ON effective_from::date <= run),
        entries AS (FROM runs JOIN stg_passport_blacklist ON batch_date <= run),
        {STANDARD_SPAN_CTE}, {RULES_CTE} {FIRST_FINDINGS}""",
    )
    register_table(
        tables.STAGED_TERMINALS,
        "FROM stg_terminals WHERE batch_date = (SELECT max(run) FROM runs)",
    )
    return conn


def make_daily_job(spark, data_dir, work_dir):
    inbox = restore_inbox(spark, data_dir, str(work_dir / "files"))
    warehouse = Warehouse(spark, str(work_dir / "warehouse"))
    return DailyJob(
        warehouse, inbox, str(work_dir / "files/archive"), data_dir, schema=None
    )


def test_fraud_report_matches_reference_after_all_runs(spark, sample_dir):
    report_df = queries.daily_run_fraud_report(spark, sample_dir)
    assert (
        assert_matches_sql(
            report_df, build_expected_warehouse(sample_dir), "FROM rep_fraud"
        )
        > 0
    )


def test_recovery_from_failures_between_writes_matches_uninterrupted_runs(
    spark, hostile_dir, tmp_path, monkeypatch, capsys
):
    job = make_daily_job(spark, hostile_dir, tmp_path)

    fail_before_commit(monkeypatch, tables.STAGED_BLACKLIST)
    with pytest.raises(InjectedFailure):
        job.run("29022024")
    with pytest.raises(OutOfOrderRunError, match="unfinished"):
        job.run("02032024")
    assert read_folder(job.archive) == {}
    job.run("29022024")

    for table in (tables.TRANSACTIONS, tables.TERMINAL_HISTORY):
        fail_before_commit(monkeypatch, table)
        with pytest.raises(InjectedFailure):
            job.run("02032024")
    warehouse_args = ["--warehouse", job.warehouse.root]
    dir_args = [
        "--inbox",
        job.inbox,
        "--archive",
        job.archive,
        "--masters",
        hostile_dir,
    ]
    assert main(["run", *warehouse_args, *dir_args, "--schema", "restarted"]) == 0
    job.run("29022024")
    with pytest.raises(IncompleteDeliveryError):
        job.run("01032024")

    expected_db = build_expected_warehouse(hostile_dir)
    for table in DATA_TABLES:
        df = job.warehouse.read(table)
        df = format_effective_to(df) if table == tables.TERMINAL_HISTORY else df
        assert assert_matches_sql(df, expected_db, f"FROM {table.name}") > 0
    final_paths = {
        row[2] for row in expected_db.execute(ARCHIVE_CONSUMED_FILES).fetchall()
    }
    assert set(read_folder(tmp_path / "files")) == final_paths
    assert [row[0] for row in collect_rows(job.warehouse.read(UNREADABLE_FILES))] == [
        "c/terminals_02032024.xlsx"
    ]
    assert job.due_dates() == []

    failures_df = job.warehouse.read(AUDIT_LOG).filter(
        "status = 'failed' AND error LIKE 'Outage%'"
    )
    assert_same_rows(
        collect_rows(
            failures_df.selectExpr("day(batch_date)", "attempt", "process_name")
        ),
        [
            (29, 1, "load_to_staging"),
            (2, 1, "load_to_warehouse"),
            (2, 2, "update_hist_terminals"),
        ],
    )
    assert main(["sql", "SELECT file_path FROM quarantine_files", *warehouse_args]) == 0
    assert "c/terminals_02032024.xlsx" in capsys.readouterr().out


def test_invalid_or_incomplete_date_writes_nothing(spark, hostile_dir, tmp_path):
    job = make_daily_job(spark, hostile_dir, tmp_path)
    with pytest.raises(ValueError):
        job.run("30022024")
    with pytest.raises(
        IncompleteDeliveryError, match="no passport_blacklist_01032024.xlsx$"
    ):
        job.run("01032024")
    with pytest.raises(
        IncompleteDeliveryError, match="no transactions_05032024.txt and no terminals"
    ):
        job.run("05032024")
    assert not (tmp_path / "warehouse").exists()


def test_staging_counts(spark, hostile_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table.name}' AS table_name, batch_date, count(*) AS row_count, "
        f"count(DISTINCT {tables.KEY_COLUMN_BY_TABLE[table]}) AS distinct_keys, "
        f"{'sum(amount)' if 'amount' in table.ddl else 'NULL'}::decimal(28,2) AS amount_sum "
        f"FROM {table.name} GROUP BY batch_date"
        for table in tables.STAGING_TABLES
    )
    assert (
        assert_matches_sql(
            queries.load_to_staging(spark, hostile_dir),
            build_expected_warehouse(hostile_dir),
            counts_sql,
        )
        == 5
    )


def test_restart_row_counts_match_uninterrupted_run(spark, hostile_dir):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table.name}' AS table_name, count(*) AS row_count, "
        f"count(DISTINCT {tables.KEY_COLUMN_BY_TABLE[table]}) AS distinct_keys FROM {table.name}"
        for table in DATA_TABLES
    )
    assert_matches_sql(
        queries.daily_run_restart(spark, hostile_dir),
        build_expected_warehouse(hostile_dir),
        counts_sql,
    )


def test_audit_log_records_failed_attempt_and_retry(spark, hostile_dir):
    log_rows = sorted(collect_rows(queries.daily_run_audit_log(spark, hostile_dir)))
    first_date = date(2024, 2, 29)
    last_date = date(2024, 3, 2)
    assert [(*row[:3], row[4]) for row in log_rows] == [
        *((first_date, 1, step, "success") for step in range(1, 7)),
        *((last_date, 1, step, "success") for step in range(1, 5)),
        (last_date, 1, 5, "failed"),
        *((last_date, 2, step, "success") for step in range(1, 7)),
    ]
    timestamps = [ts for row in log_rows for ts in row[5:]]
    assert timestamps == sorted(timestamps)


def test_warehouse_checks_with_wall_clock_timestamps(spark, hostile_dir):
    started_at = utc_now()
    expected_db = build_expected_warehouse(hostile_dir)
    checks = {
        row[0]: row[1:]
        for row in collect_rows(queries.daily_run_warehouse_checks(spark, hostile_dir))
    }

    def get_expected_counts(relation, timestamp_col=None):
        run_count_expr = f"count(DISTINCT {timestamp_col})" if timestamp_col else "NULL"
        return expected_db.execute(
            f"SELECT count(*), {run_count_expr} FROM {relation}"
        ).fetchone()

    history_table = tables.TERMINAL_HISTORY.name
    changed_subquery = (
        f"(FROM {history_table} QUALIFY count(*) OVER (PARTITION BY terminal_id) > 1)"
    )
    assert {name: metrics[:2] for name, metrics in checks.items()} == {
        "tables": (11, None),
        "run_log": (12, None),
        "rep_fraud": get_expected_counts("rep_fraud", "report_dt"),
        **{
            table.name: get_expected_counts(table.name)
            for table in (tables.TRANSACTIONS, tables.BLACKLIST)
        },
        history_table: get_expected_counts(history_table, "effective_from"),
        "deleted_terminals": get_expected_counts(
            f"{history_table} WHERE deleted_flg = 1", "effective_from"
        ),
        "changed_terminals": get_expected_counts(changed_subquery, "effective_from"),
    }
    assert all(
        started_at <= last_run <= utc_now() if run_count else last_run is None
        for _, run_count, last_run in checks.values()
    )


def test_rebuild_from_archive_matches_daily_runs_and_tracks_lineage(spark, hostile_dir):
    rebuilt_df = queries.rebuild_from_archive(spark, hostile_dir)
    expected_db = build_expected_warehouse(hostile_dir)
    assert (
        assert_matches_sql(
            rebuilt_df.select(*tables.TRANSACTIONS.columns),
            expected_db,
            "FROM dwh_fact_transactions",
        )
        > 0
    )
    archived_sql = f"({ARCHIVE_CONSUMED_FILES}) JOIN inbox_files USING (file_path) WHERE final_path LIKE '%.txt'"
    text_by_path = dict(
        expected_db.sql(
            f"SELECT final_path, decode(file_bytes) FROM {archived_sql}"
        ).fetchall()
    )
    for trans_id, *_, batch_date, path, line_no, processed_at in collect_rows(
        rebuilt_df
    ):
        assert trans_id in text_by_path[path].split("\n")[line_no - 1]
        assert path.endswith(f"_{batch_date:%d%m%Y}_{processed_at:%Y%m%d_%H%M%S}.txt")
