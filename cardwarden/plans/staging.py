"""Load the files of a run into the staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.relational import union_all, union_with_label
from cardwarden.plans.runs import CLAIMED_FILES, Run, RunTracker
from cardwarden.runtime import cached, run_concurrently
from cardwarden.sources import workbooks
from cardwarden.sources.inbox import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Feed,
    to_original_name,
)
from cardwarden.sources.scans import FileSet
from cardwarden.sources.transaction_files import REJECTED_LINES, stage_lines
from cardwarden.sources.warehouse import Warehouse
from cardwarden.sources.workbooks import UNREADABLE_FILES
from cardwarden.tables import (
    STAGED_BLACKLIST,
    STAGED_TERMINALS,
    STAGED_TRANSACTIONS,
    STAGING_TABLES,
    WriteMode,
    Table,
)

STAGING_OUTPUTS = (*STAGING_TABLES, REJECTED_LINES, UNREADABLE_FILES)

# The terminal staging table, extended with each row's source workbook.
_STAGED_TERMINALS_WITH_LINEAGE = Table(
    STAGED_TERMINALS.name,
    f"{STAGED_TERMINALS.ddl}, file_path string",
    WriteMode.REPLACE,
)


class CorruptDeliveryError(Exception):
    """Raised in strict mode when a run has corrupt workbooks. ``faults`` maps each file path to its error."""

    def __init__(self, errors: dict[str, str]):
        super().__init__(
            "damaged workbooks: "
            + "; ".join(f"{path} ({errors[path]})" for path in sorted(errors))
        )
        self.faults = errors


def stage_run(book: RunTracker, run: Run, folder: str, strict: bool = False) -> None:
    """Claim the run's files, append their transactions and blacklist entries, and replace the staged terminals.

    Malformed lines, unreadable workbooks and superseded snapshots go to quarantine tables. If ``strict`` is set, a
    corrupt workbook fails the run before anything is claimed or staged. A retry keeps data that is already staged.
    """
    warehouse = book.warehouse
    if warehouse.has(STAGED_TRANSACTIONS, run.load_id) and warehouse.has(
        UNREADABLE_FILES, run.load_id
    ):
        return

    def get_file_set(feed: Feed) -> FileSet:
        return FileSet(
            warehouse.spark,
            folder,
            {file.file_path: file.size_bytes for file in run.files_of(feed)},
        )

    def read_contents(feed: Feed) -> DataFrame:
        return get_file_set(feed).contents().withColumn("file_path", to_original_name())

    parsed_by_feed = {
        "terminals": workbooks.parse_terminal_workbooks(
            read_contents(TERMINAL_FEED), strict
        ),
        "blacklist": workbooks.parse_blacklist_workbooks(
            read_contents(BLACKLIST_FEED), strict
        ),
    }
    with cached(union_with_label("feed", parsed_by_feed).hint("rebalance")) as parsed:
        if strict and (
            errors := dict(
                workbooks.filter_unreadable_files(parsed)
                .select("file_path", "error")
                .collect()
            )
        ):
            raise CorruptDeliveryError(errors)
        book.claim(run)
        run_concurrently(
            warehouse.spark,
            lambda: stage_lines(warehouse, run.load_id, get_file_set(TRANSACTION_FEED)),
            partial(_stage_workbooks, warehouse, run, parsed),
        )


def _stage_workbooks(warehouse: Warehouse, run: Run, parsed: DataFrame) -> None:
    terminals_df = workbooks.filter_readable_rows(parsed.filter("feed = 'terminals'"))
    quarantined_df = workbooks.filter_unreadable_files(parsed)
    if run.snapshot_date == run.latest_loaded:
        # Merge late-arriving branch workbooks into the staged snapshot. A resent workbook replaces its previous rows.
        previous_df = warehouse.read(_STAGED_TERMINALS_WITH_LINEAGE, before=run.load_id)
        terminals_df = union_all(
            [
                terminals_df,
                previous_df.join(
                    terminals_df.select("file_path").distinct(), "file_path", "anti"
                ),
            ]
        )
    if run.dates[0] < run.snapshot_date:
        is_superseded = TERMINAL_FEED.matches(F.col("file_path")) & (
            F.col("batch_date") < run.snapshot_date
        )
        superseded_df = warehouse.read_load(CLAIMED_FILES, run.load_id).filter(
            is_superseded
        )
        error = F.lit(
            f"too late: the snapshot of {run.snapshot_date} is applied instead"
        )
        quarantined_df = union_all(
            [quarantined_df, superseded_df.withColumn("error", error)]
        )
    blacklist_df = workbooks.filter_readable_rows(parsed.filter("feed = 'blacklist'"))
    snapshot_output = (
        {_STAGED_TERMINALS_WITH_LINEAGE: terminals_df}
        if run.files_of(TERMINAL_FEED)
        else {}
    )
    warehouse.publish_all(
        run.load_id,
        {
            **snapshot_output,
            STAGED_BLACKLIST: blacklist_df,
            UNREADABLE_FILES: quarantined_df,
        },
    )
