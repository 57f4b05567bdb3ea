"""Rebuild a warehouse from the archive alone, recording the source file and line of each transaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.clock import moment
from cardwarden.plans.daily import load_facts, load_snapshot
from cardwarden.plans.runs import FINISHED_RUNS, Run, RunTracker
from cardwarden.plans.staging import stage_run
from cardwarden.runtime import run_concurrently
from cardwarden.sources.inbox import archived_files
from cardwarden.sources.transaction_files import STAGED_TRANSACTIONS_WITH_LINEAGE
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import TRANSACTIONS, Table

FACT_SOURCES = Table(
    "fact_sources",
    "trans_id string, file_path string, line_no bigint, processed_at timestamp_ntz",
)


def rebuild(warehouse: Warehouse, archive_dir: str) -> None:
    """Replay archived runs into a new warehouse: staging, both fact tables, terminal history and ``FACT_SOURCES``.

    Feeds, business dates and run times are parsed from the file names. The archive is never modified. Call this
    again to resume after a failure. Once it completes, the daily job can continue loading the warehouse.
    """
    tracker = RunTracker(warehouse)
    latest_loaded = None
    for run_time, files in archived_files(warehouse.spark, archive_dir).items():
        run = Run(run_time.date(), run_time, files, latest_loaded)
        if not warehouse.has(FINISHED_RUNS, run.load_id):
            stage_run(tracker, run, archive_dir)
            run_concurrently(
                warehouse.spark,
                partial(load_facts, warehouse, run),
                partial(load_snapshot, warehouse, run),
            )
            warehouse.publish(
                FACT_SOURCES, run.load_id, _get_first_source_lines(warehouse, run)
            )
            tracker.finish(run, len(files))
        latest_loaded = run.snapshot_date


def get_facts_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the facts of a rebuilt warehouse with their source ``file_path``, ``line_no`` and load time."""
    return warehouse.read(TRANSACTIONS).join(warehouse.read(FACT_SOURCES), "trans_id")


def _get_first_source_lines(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return the first source line of each transaction loaded by the run.

    Within the batch that loads an id, all lines with that id are duplicates, so the first one is sufficient.
    """
    staged_df = warehouse.read_load(STAGED_TRANSACTIONS_WITH_LINEAGE, run.load_id)
    first_lines_df = staged_df.groupBy(
        F.col("transaction_id").alias("trans_id"), "batch_date"
    ).agg(F.min(F.struct("file_path", "line_no")).alias("place"))
    loaded_df = first_lines_df.join(
        warehouse.read_load(TRANSACTIONS, run.load_id),
        ["trans_id", "batch_date"],
        "left_semi",
    )
    return loaded_df.select(
        "trans_id", "place.*", moment(run.time).alias("processed_at")
    )
