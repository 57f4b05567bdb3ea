"""Loading and reporting jobs that run on a directory of the bank's tables.

Each job runs against a new warehouse in the shared work folder. Incremental jobs use the input tables as the
warehouse's initial data, which is read in place and never modified.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.clock import run_time_of
from cardwarden.functions.measures import MONEY_TOTAL_TYPE
from cardwarden.operators.relational import collect_batch_dates, union_all
from cardwarden.plans.audit import AUDIT_LOG, RunAttempt
from cardwarden.plans.daily import DailyJob, wall_clock
from cardwarden.plans.drill import run_with_injected_failure
from cardwarden.plans.inspection import inspect_schema
from cardwarden.plans.ledger import build_load_ledger
from cardwarden.plans.loading import (
    BLACKLIST_LOADER,
    IMMEDIATE_CLOSE_LOADER,
    HISTORY_LOADER,
    TRANSACTION_LOADER,
    Loader,
    load_masters,
    get_or_build_owners,
    load_rule_set,
    update_report,
)
from cardwarden.plans.rebuild import rebuild, get_facts_with_lineage
from cardwarden.plans.runs import RunTracker
from cardwarden.plans.staging import stage_run
from cardwarden.rules.backfill import build_backfill_report
from cardwarden.rules.findings import Rulebook
from cardwarden.rules.queries import DEFAULT_RUN_DATE
from cardwarden.runtime import run_concurrently, generate_unique_name
from cardwarden.sources.catalog import DEFAULT_SCHEMA
from cardwarden.sources.inbox import (
    archive_complete_dates,
    list_delivered_files,
    restore_inbox,
)
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import (
    BLACKLIST,
    FRAUD_REPORT,
    STAGED_TERMINALS,
    STAGING_TABLES,
    KEY_COLUMN_BY_TABLE,
    TERMINAL_HISTORY,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Table,
)
from cardwarden.terminals.history import format_effective_to

# Default business date for reporting on a backlog.
DEFAULT_BACKLOG_DATE = date(2024, 2, 28)


def fraud_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Evaluate the five rules against all transactions, append the new findings, and return the full report."""
    warehouse = Warehouse.for_run(spark, "fraud_report", data_dir)
    update_report(warehouse, run_date.isoformat(), run_time_of(run_date))
    return warehouse.read(FRAUD_REPORT)


def fraud_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report as if there had been one run per loaded batch, each using only the data available then."""
    warehouse = Warehouse.for_run(spark, "backfill")
    facts_df = TRANSACTIONS.read(spark, data_dir)
    if dates := collect_batch_dates(facts_df):
        report_df = build_backfill_report(
            facts_df, Rulebook.read(spark, data_dir), dates
        )
        warehouse.publish(FRAUD_REPORT, dates[-1].isoformat(), report_df)
    return warehouse.read(FRAUD_REPORT)


def staging_to_fraud_report(
    spark: SparkSession,
    data_dir: str,
    loaded_through: date = DEFAULT_RUN_DATE,
    run_date: date = DEFAULT_BACKLOG_DATE,
) -> DataFrame:
    """Build a baseline report, load the staged backlog, and return the findings that the backlog adds."""
    warehouse = Warehouse.for_run(spark, "backlog", data_dir)
    rule_set = load_rule_set(warehouse)
    baseline_blacklist_df = rule_set.staged_blacklist.filter(
        F.col("batch_date") <= loaded_through
    )
    update_report(
        warehouse,
        "before",
        run_time_of(loaded_through),
        replace(rule_set, staged_blacklist=baseline_blacklist_df),
    )
    run_concurrently(
        spark,
        *(
            partial(loader.catch_up, warehouse)
            for loader in (TRANSACTION_LOADER, HISTORY_LOADER)
        ),
    )
    update_report(warehouse, run_date.isoformat(), run_time_of(run_date))
    return warehouse.read_load(FRAUD_REPORT, run_date.isoformat())


def _run_loader_twice(
    spark: SparkSession, data_dir: str, loader: Loader, end_date: date | None = None
) -> Warehouse:
    """Run a loader twice. Loaders are idempotent, so the second run is a no-op."""
    warehouse = Warehouse.for_run(spark, loader.target.name, data_dir)
    for _ in range(2):
        loader.catch_up(warehouse, end_date)
    return warehouse


def load_transaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged transactions with new IDs, quarantine null and conflicting IDs, and return all facts."""
    return _run_loader_twice(spark, data_dir, TRANSACTION_LOADER).read(TRANSACTIONS)


def quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged transactions and return the rows quarantined for a null or conflicting ID."""
    return _run_loader_twice(spark, data_dir, TRANSACTION_LOADER).read(
        TRANSACTION_LOADER.quarantine
    )


def load_blacklist_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new staged passports, keeping the first date of each, and return the full blacklist."""
    return _run_loader_twice(spark, data_dir, BLACKLIST_LOADER).read(BLACKLIST)


def terminal_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the earliest staged snapshot to the terminal history, and return the history."""
    earliest_date = min(
        collect_batch_dates(STAGED_TERMINALS.read(spark, data_dir)), default=None
    )
    return format_effective_to(
        _run_loader_twice(spark, data_dir, HISTORY_LOADER, earliest_date).read(
            TERMINAL_HISTORY
        )
    )


def terminal_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged snapshots to the terminal history, and return the history."""
    return format_effective_to(
        _run_loader_twice(spark, data_dir, HISTORY_LOADER).read(TERMINAL_HISTORY)
    )


def terminal_history_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged snapshots with the immediate-close policy, for reconciliation with a warehouse that uses it."""
    return format_effective_to(
        _run_loader_twice(spark, data_dir, IMMEDIATE_CLOSE_LOADER).read(
            TERMINAL_HISTORY
        )
    )


def load_to_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_BACKLOG_DATE
) -> DataFrame:
    """Load pending staged data into both fact tables and the terminal history, and return per-batch load metrics."""
    warehouse = Warehouse.for_run(spark, "load_to_warehouse", data_dir)
    loaders = (TRANSACTION_LOADER, BLACKLIST_LOADER, HISTORY_LOADER)
    attempt = RunAttempt(warehouse, run_date)
    for loader in loaders:
        with attempt.step(f"load_{loader.target.name}"):
            loader.catch_up(warehouse)
    return build_load_ledger(warehouse, *loaders)


def load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cards, accounts and cardholders twice (the second load is a no-op), and return the owners of each card."""
    warehouse = Warehouse.for_run(spark, "masters")
    for _ in range(2):
        load_masters(warehouse, data_dir)
    return get_or_build_owners(warehouse).select(
        "card_num",
        "account",
        "account_valid_to",
        "client_id",
        "passport",
        "passport_valid_to",
        "fio",
        "phone",
    )


def _create_daily_job(spark: SparkSession, data_dir: str) -> DailyJob:
    """Create a daily job with an empty warehouse and its own copy of the delivered files."""
    job = DailyJob.on_trial(spark, data_dir)
    restore_inbox(spark, data_dir, job.warehouse.root)
    return job


def _read_with_key(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).withColumns(
        {"table_name": F.lit(table.name), "key": F.col(KEY_COLUMN_BY_TABLE[table])}
    )


def load_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the files for every complete date, and return totals per staging table and batch date."""
    job = _create_daily_job(spark, data_dir)
    tracker = RunTracker(job.warehouse)
    for run in tracker.plan_by_date(list_delivered_files(spark, job.inbox), job.clock):
        with RunAttempt(job.warehouse, run.day).step("load_to_staging"):
            stage_run(tracker, run, job.inbox)
    return (
        union_all(_read_with_key(job.warehouse, table) for table in STAGING_TABLES)
        .groupBy("table_name", "batch_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("key").alias("distinct_keys"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("amount_sum"),
        )
    )


def daily_run_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every complete date, starting from an empty warehouse, and return the report."""
    job = _create_daily_job(spark, data_dir)
    job.catch_up()
    return job.warehouse.read(FRAUD_REPORT)


def daily_run_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with an injected failure on the last date, and return the audit log of all attempts."""
    job = _create_daily_job(spark, data_dir)
    run_with_injected_failure(job)
    return job.warehouse.read(AUDIT_LOG).drop("error")


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job with an injected failure on the last date, rerun that date, and return table row counts."""
    job = _create_daily_job(spark, data_dir)
    if restarted_date := run_with_injected_failure(job):
        job.run(restarted_date)
    return union_all(
        job.warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(KEY_COLUMN_BY_TABLE[table]).alias("distinct_keys"),
        )
        for table in (*STAGING_TABLES, *WAREHOUSE_TABLES)
    )


def daily_run_warehouse_checks(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Run the daily job with wall-clock timestamps into a new catalog schema, and check its live tables via SQL."""
    job = replace(
        _create_daily_job(spark, data_dir),
        clock=wall_clock,
        schema=schema or generate_unique_name(DEFAULT_SCHEMA),
    )
    job.prepare()
    job.catch_up()
    return inspect_schema(spark, job.schema)


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a copy of the inbox, rebuild a warehouse from the archive alone, and return the facts with lineage."""
    job = _create_daily_job(spark, data_dir)
    archive_complete_dates(spark, job.inbox, job.archive)
    rebuild(job.warehouse, job.archive)
    archive_path = F.concat(F.lit("archive/"), "file_path").alias("archive_path")
    return get_facts_with_lineage(job.warehouse).select(
        *TRANSACTIONS.columns, archive_path, "line_no", "processed_at"
    )
