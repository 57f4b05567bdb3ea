"""The daily job that ingests delivered files and builds the fraud report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from cardwarden.functions.clock import run_time_of, utc_now
from cardwarden.plans.audit import AUDIT_LOG, RunAttempt
from cardwarden.plans.loading import (
    BLACKLIST_LOADER,
    HISTORY_LOADER,
    TRANSACTION_LOADER,
    HistoryLoader,
    Loader,
    load_masters,
    update_report,
)
from cardwarden.plans.runs import CLAIMED_FILES, FINISHED_RUNS, Run, RunTracker
from cardwarden.plans.staging import STAGING_OUTPUTS, stage_run
from cardwarden.runtime import run_concurrently
from cardwarden.sources.catalog import DEFAULT_SCHEMA, register_external_tables
from cardwarden.sources.inbox import (
    TERMINAL_FEED,
    FeedFile,
    archive_files,
    list_delivered_files,
    find_missing_feeds,
    parse_business_date,
)
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import (
    BANK_TABLES,
    FRAUD_REPORT,
    MASTER_TABLES,
    RUN_LOG,
    WAREHOUSE_TABLES,
)

KEY_QUARANTINE_TABLES = tuple(
    loader.quarantine
    for loader in (TRANSACTION_LOADER, BLACKLIST_LOADER, HISTORY_LOADER)
)
CONTROL_TABLES = (CLAIMED_FILES, FINISHED_RUNS, AUDIT_LOG)
DAILY_TABLES = (
    *MASTER_TABLES,
    *STAGING_OUTPUTS,
    *WAREHOUSE_TABLES,
    *KEY_QUARANTINE_TABLES,
    *CONTROL_TABLES,
)
SCHEMA_TABLES = {
    table.name: AUDIT_LOG if table == RUN_LOG else table for table in BANK_TABLES
}

StepCallback = Callable[[str], None]


class IncompleteDeliveryError(Exception):
    """Raised when a business date is missing any of its three feeds."""


class OutOfOrderRunError(Exception):
    """Raised when a business date is started while the run for another date is unfinished."""


def wall_clock(_: date) -> datetime:
    return utc_now()


@dataclass(frozen=True)
class DailyJob:
    """Processes each delivered file exactly once. The job is stateless, so a new instance can resume any run.

    A file is *due* once all three feeds have arrived for its date, however late it is and whichever dates have run. It
    stays in the inbox until its run's report is written, and must not be overwritten while that run is unfinished.

    ``master_dir`` contains ``cards.parquet``, ``accounts.parquet`` and ``cardholders.parquet``. ``clock`` maps a date to
    the run timestamp used for findings, terminal versions and archived file names. A ``strict`` job fails on a corrupt
    workbook; by default its terminals are treated as deleted. Live tables are registered in the catalog under ``schema``.
    """

    warehouse: Warehouse
    inbox: str
    archive: str
    master_dir: str
    history_loader: HistoryLoader = HISTORY_LOADER
    clock: Callable[[date], datetime] = run_time_of
    strict: bool = False
    schema: str | None = DEFAULT_SCHEMA

    @classmethod
    def on_trial(cls, spark: SparkSession, master_dir: str) -> DailyJob:
        """Create a job with its own empty inbox, archive and warehouse in the shared folder, outside the catalog."""
        warehouse = Warehouse.for_run(spark, "daily")
        return cls(
            warehouse,
            f"{warehouse.root}/inbox",
            f"{warehouse.root}/archive",
            master_dir,
            schema=None,
        )

    def run(
        self, business_date: str | date, on_step: StepCallback | None = None
    ) -> None:
        """Process the files for one date, given as ``DDMMYYYY`` or as a date, and stop at the first failure.

        Nothing is written if the date is invalid, incomplete or has no new files. An unfinished run for the date is
        resumed first, and files that arrived since get a separate run. ``on_step`` is called with the name of each
        step as it starts, and may cancel the run by raising.
        """
        batch_date = (
            parse_business_date(business_date)
            if isinstance(business_date, str)
            else business_date
        )
        tracker = self._resume(batch_date, on_step)
        inbox_files = [
            file for file in self._waiting() if file.batch_date == batch_date
        ]
        if due_files := tracker.due(inbox_files):
            self._carry_out(
                tracker,
                tracker.plan(batch_date, self.clock(batch_date), due_files),
                on_step,
            )
        elif batch_date not in tracker.loaded_dates:
            missing_patterns = (
                feed.pattern(batch_date)
                for feed in find_missing_feeds(inbox_files, batch_date)
            )
            raise IncompleteDeliveryError(
                f"{self.inbox} has no {' and no '.join(missing_patterns)}"
            )

    def catch_up(self) -> None:
        """Resume any unfinished run, then execute one run per date with due files, in chronological order."""
        tracker = self._resume()
        for run in tracker.plan_by_date(self._waiting(), self.clock):
            self._carry_out(tracker, run)

    def consume_all(self, today: date) -> Run | None:
        """Resume any unfinished run, then process the due files of all dates, if any, in a single run."""
        tracker = self._resume()
        if not (due_files := tracker.due(self._waiting())):
            return None
        run = tracker.plan(today, self.clock(today), due_files)
        self._carry_out(tracker, run)
        return run

    def prepare(self) -> None:
        """Create any missing tables in the warehouse and the catalog schema. Also called by every run."""
        for table in DAILY_TABLES:
            self.warehouse.create(table)
        self._update_schema()

    def due_dates(self) -> list[date]:
        """Return the dates that have due files, in ascending order."""
        return sorted(
            {
                file.batch_date
                for file in RunTracker(self.warehouse).due(self._waiting())
            }
        )

    def _waiting(self) -> Sequence[FeedFile]:
        return list_delivered_files(self.warehouse.spark, self.inbox)

    def _resume(
        self, batch_date: date | None = None, on_step: StepCallback | None = None
    ) -> RunTracker:
        tracker = RunTracker(self.warehouse)
        if not (run := tracker.unfinished()):
            return tracker
        if self.warehouse.has(FRAUD_REPORT, run.load_id):
            self._finish(tracker, run)
        elif batch_date in (None, run.day):
            self._carry_out(tracker, run, on_step)
        else:
            raise OutOfOrderRunError(
                f"{run.day} is unfinished and must be run again before {batch_date}"
            )
        return tracker

    def _carry_out(
        self, tracker: RunTracker, run: Run, on_step: StepCallback | None = None
    ) -> None:
        # The keys are written to the audit log as process names.
        steps = {
            "create_cards_accounts_clients": partial(
                load_masters, self.warehouse, self.master_dir
            ),
            "create_bank_tables": self.prepare,
            "load_to_staging": partial(
                stage_run, tracker, run, self.inbox, self.strict
            ),
            "load_to_warehouse": partial(load_facts, self.warehouse, run),
            "update_hist_terminals": partial(
                load_snapshot, self.warehouse, run, self.history_loader
            ),
            "build_fraud_report": partial(
                update_report, self.warehouse, run.load_id, run.time
            ),
        }
        attempt = RunAttempt(self.warehouse, run.day)
        for name, execute_step in steps.items():
            with attempt.step(name):
                if on_step:
                    on_step(name)
                execute_step()
        self._finish(tracker, run)

    def _finish(self, tracker: RunTracker, run: Run) -> None:
        self._update_schema()
        claimed_df = self.warehouse.read_load(CLAIMED_FILES, run.load_id)
        tracker.finish(
            run, archive_files(claimed_df, self.inbox, self.archive, run.time)
        )

    def _update_schema(self) -> None:
        if self.schema:
            register_external_tables(self.warehouse, self.schema, SCHEMA_TABLES)


def load_facts(warehouse: Warehouse, run: Run) -> None:
    """Load a run's staged transactions and blacklist entries, treating each of its dates as a batch."""

    def run_loader(loader: Loader) -> None:
        loader.load(
            warehouse,
            warehouse.read_load(loader.source, run.load_id),
            run.load_id,
            run.dates,
        )

    run_concurrently(
        warehouse.spark,
        partial(run_loader, TRANSACTION_LOADER),
        partial(run_loader, BLACKLIST_LOADER),
    )


def load_snapshot(
    warehouse: Warehouse, run: Run, loader: HistoryLoader = HISTORY_LOADER
) -> None:
    """Apply the staged terminal snapshot as of the run timestamp, if the run includes terminal files."""
    if run.files_of(TERMINAL_FEED):
        staged_df = warehouse.read_load(loader.source, run.load_id)
        loader.load(warehouse, staged_df, run.load_id, [run.snapshot_date], [run.time])
