"""Queries that replay a directory of the bank's tables through the streaming jobs.

The input is split into deliveries, and the job is stopped and restarted from its checkpoint between them. Each
function returns the job's output table after the final delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.functions.measures import sum_money
from cardwarden.operators.relational import union_all
from cardwarden.plans.loading import HISTORY_LOADER, TRANSACTION_LOADER
from cardwarden.rules.findings import Rulebook
from cardwarden.rules.owners import read_owners
from cardwarden.sources.files import write_files
from cardwarden.sources.transaction_files import (
    REJECTED_LINES,
    STAGED_TRANSACTIONS_WITH_LINEAGE,
)
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming import activity, behaviour, documents, intake
from cardwarden.streaming.micro_batches import (
    build_delivery_filters,
    run_available_now,
    replay,
)
from cardwarden.tables import (
    INBOX_FILES,
    STAGED_BLACKLIST,
    STAGED_TERMINALS,
    STAGED_TRANSACTIONS,
    TERMINAL_HISTORY,
    TRANSACTIONS,
    Table,
)
from cardwarden.terminals.history import format_effective_to


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    source_tables: Sequence[Table],
    job: Callable[..., DataStreamWriter],
    *job_args: object,
) -> Warehouse:
    """Replay ``source_tables`` through ``job(*streams, warehouse, *job_args)`` and return the job's warehouse."""
    warehouse = Warehouse.for_run(spark, job.__name__)
    sources = {table: table.read(spark, data_dir) for table in source_tables}
    replay(warehouse, sources, lambda *streams: job(*streams, warehouse, *job_args))
    return warehouse


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transaction files from a watched directory and return row counts and the total amount per file."""
    warehouse = Warehouse.for_run(spark, "watch_inbox")
    inbox = f"{warehouse.root}/inbox"
    files = INBOX_FILES.read(spark, data_dir).withColumn(
        "batch_date", F.to_date("received_at")
    )
    for delivery_filter in build_delivery_filters(files, deliveries=2):
        write_files(files.filter(delivery_filter), inbox)
        run_available_now(warehouse, intake.watch_inbox(warehouse, inbox))
    return (
        union_all(
            [
                warehouse.read(STAGED_TRANSACTIONS_WITH_LINEAGE),
                warehouse.read(REJECTED_LINES),
            ]
        )
        .groupBy("file_path", "batch_date")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("staged_rows"),
            F.count("reason").alias("rejected_lines"),
            sum_money("amount").alias("amount_sum"),
        )
    )


def stream_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from a stream of staged batches, deduplicating by transaction ID."""
    warehouse = _replay_job(
        spark,
        data_dir,
        [STAGED_TRANSACTIONS],
        intake.load_continuously,
        TRANSACTION_LOADER,
    )
    return warehouse.read(TRANSACTIONS)


def stream_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 terminal history from a stream of full snapshots."""
    warehouse = _replay_job(
        spark, data_dir, [STAGED_TERMINALS], intake.load_continuously, HISTORY_LOADER
    )
    return format_effective_to(warehouse.read(TERMINAL_HISTORY))


def stream_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per passport and document type used after expiry."""
    warehouse = _replay_job(
        spark,
        data_dir,
        [TRANSACTIONS],
        documents.expiry_alerts,
        read_owners(spark, data_dir),
    )
    return warehouse.read(documents.EXPIRY_ALERTS)


def stream_blacklist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction and blacklist streams. A backdated entry also flags earlier transactions."""
    source_tables = [TRANSACTIONS, STAGED_BLACKLIST]
    warehouse = _replay_job(
        spark,
        data_dir,
        source_tables,
        documents.blacklist_matches,
        read_owners(spark, data_dir),
    )
    return warehouse.read(documents.BLACKLIST_MATCHES)


def stream_multi_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for the clock hours in which a card was used in more than one city."""
    history = TERMINAL_HISTORY.read(spark, data_dir)
    return _replay_job(
        spark, data_dir, [TRANSACTIONS], behaviour.multi_city_alerts, history
    ).read(behaviour.CITY_ALERTS)


def stream_amount_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount-guessing alerts, updated or retracted when late transactions change a chain."""
    return _replay_job(spark, data_dir, [TRANSACTIONS], behaviour.guessing_alerts).read(
        behaviour.GUESSING_ALERTS
    )


def stream_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hit per passport for each of the five rules."""
    warehouse = _replay_job(
        spark,
        data_dir,
        [TRANSACTIONS],
        behaviour.live_report,
        Rulebook.read(spark, data_dir),
    )
    return (
        warehouse.read(behaviour.LIVE_REPORT)
        .withColumnRenamed("trans_date", "event_dt")
        .drop("trans_id")
    )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's sessions, split on more than 20 minutes of inactivity."""
    warehouse = _replay_job(spark, data_dir, [TRANSACTIONS], activity.card_sessions)
    return warehouse.read(activity.CARD_SESSIONS).drop("card_bucket", "last_day")


def stream_terminal_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a terminal rejected three or more transactions."""
    return _replay_job(spark, data_dir, [TRANSACTIONS], activity.reject_bursts).read(
        activity.REJECT_BURSTS
    )
