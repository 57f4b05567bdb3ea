"""Replay recorded deliveries through the daily job to show how each run handles late and corrupt files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.relational import collect_batch_dates, union_all
from cardwarden.plans.daily import DailyJob
from cardwarden.plans.inspection import summarize_warehouse
from cardwarden.plans.runs import CLAIMED_FILES, FINISHED_RUNS
from cardwarden.plans.staging import CorruptDeliveryError
from cardwarden.sources.files import write_files
from cardwarden.sources.inbox import filter_feed_files
from cardwarden.tables import Table

RUN_TOTALS = Table(
    "run_totals",
    "run_date date, consumed_files bigint, late_files bigint, fact_rows bigint, amount_sum decimal(28,2), "
    "blacklist_rows bigint, terminal_versions bigint, open_versions bigint, report_rows bigint",
)
ATTEMPT_TOTALS = Table(
    "attempt_totals",
    "batch_date date, attempt int, status string, damaged_files bigint, archived_files bigint, fact_rows bigint, "
    "blacklist_rows bigint, terminal_versions bigint, deleted_versions bigint, report_rows bigint",
)


def run_in_arrival_order(job: DailyJob, files_df: DataFrame) -> DataFrame:
    """Write each file to the inbox on its ``received_at`` date, and process all due files at the end of each day.

    Returns one ``RUN_TOTALS`` row per run, with its file counts and the warehouse totals after it.
    """
    arrivals_df = files_df.withColumn("batch_date", F.to_date("received_at"))
    totals = [RUN_TOTALS.empty(files_df.sparkSession)]
    for arrival_date in collect_batch_dates(arrivals_df):
        write_files(arrivals_df.filter(F.col("batch_date") == arrival_date), job.inbox)
        if run := job.consume_all(arrival_date):
            claimed_df = job.warehouse.read_load(CLAIMED_FILES, run.load_id)
            file_counts_df = claimed_df.selectExpr(
                "1 AS consumed_files", "int(late) AS late_files"
            )
            totals.append(
                summarize_warehouse(job.warehouse, file_counts_df).withColumn(
                    "run_date", F.lit(arrival_date)
                )
            )
    return union_all(totals).to(RUN_TOTALS.schema)


def run_with_redelivery(
    job: DailyJob, delivered_df: DataFrame, resent_df: DataFrame
) -> DataFrame:
    """Run each complete date in ``delivered_df``, continuing past corrupt deliveries, then retry those in ``resent_df``.

    Returns one ``ATTEMPT_TOTALS`` row per attempt, with its status and the warehouse totals after it.
    """

    def run_attempt(batch_date: date, attempt_no: int) -> DataFrame:
        prior_runs_df, corrupt_count = job.warehouse.read(FINISHED_RUNS), 0
        try:
            job.run(batch_date)
        except CorruptDeliveryError as error:
            corrupt_count = len(error.faults)
        archived_df = (
            job.warehouse.read(FINISHED_RUNS)
            .join(prior_runs_df, "run_time", "left_anti")
            .select("archived_files")
        )
        outcome = {
            "batch_date": batch_date,
            "attempt": attempt_no,
            "status": "failed" if corrupt_count else "success",
        }
        literal_cols = {
            name: F.lit(value)
            for name, value in {**outcome, "damaged_files": corrupt_count}.items()
        }
        return summarize_warehouse(job.warehouse, archived_df).withColumns(literal_cols)

    write_files(delivered_df, job.inbox)
    totals = [
        ATTEMPT_TOTALS.empty(delivered_df.sparkSession),
        *(run_attempt(day, 1) for day in job.due_dates()),
    ]
    write_files(resent_df, job.inbox)
    totals += [
        run_attempt(day, 2) for day in collect_batch_dates(filter_feed_files(resent_df))
    ]
    return union_all(totals).to(ATTEMPT_TOTALS.schema)
