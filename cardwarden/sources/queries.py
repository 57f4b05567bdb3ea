"""File ingestion and table export jobs that run against a directory of the bank's tables.

The input directory is read-only; these jobs write their output to a new working directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.relational import collect_batch_dates
from cardwarden.runtime import materialize, new_work_folder_path
from cardwarden.sources import catalog, inbox, transaction_files, workbooks
from cardwarden.sources.database import Database, too_long
from cardwarden.sources.files import list_files, repartition_files, add_checksums
from cardwarden.sources.scans import FileSet
from cardwarden.sources.transaction_files import (
    REJECTED_LINES,
    STAGED_TRANSACTIONS_WITH_LINEAGE,
)
from cardwarden.sources.warehouse import SINGLE_LOAD_ID, Warehouse
from cardwarden.tables import BANK_TABLES, INBOX_FILES, STAGED_TRANSACTIONS, Table

OVERLONG_ROWS = Table("quarantine_export", STAGED_TRANSACTIONS.ddl)


def batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered business date and whether it has all three feeds and is ready to process."""
    return inbox.compute_batch_readiness(
        inbox.list_stored_files(INBOX_FILES.read(spark, data_dir))
    )


def _restore_transaction_files(
    spark: SparkSession, data_dir: str, root: str
) -> FileSet:
    feed = inbox.TRANSACTION_FEED
    return FileSet.matching(
        spark, inbox.restore_inbox(spark, data_dir, root, only=feed), feed.pattern()
    )


def _stage_transaction_files(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.for_run(spark, "read_transactions")
    transaction_files.stage_lines(
        warehouse,
        SINGLE_LOAD_ID,
        _restore_transaction_files(spark, data_dir, warehouse.root),
    )
    return warehouse


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all transaction files into typed rows, quarantining malformed lines."""
    return (
        _stage_transaction_files(spark, data_dir)
        .read(STAGED_TRANSACTIONS_WITH_LINEAGE)
        .drop("line_no")
    )


def transaction_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined transaction lines with file, line number and reason, for the branches to correct."""
    return _stage_transaction_files(spark, data_dir).read(REJECTED_LINES)


def convert_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a comma-separated copy of every transaction file and return the written lines."""
    root = new_work_folder_path(spark, "convert")
    transaction_files.convert_to_csv(
        _restore_transaction_files(spark, data_dir, root), f"{root}/csv"
    )
    csv_lines_df = FileSet.matching(spark, f"{root}/csv", "*.csv").lines()
    return csv_lines_df.selectExpr(
        "file_path AS csv_path", "line_no", "line AS csv_line"
    )


def _read_workbooks(
    spark: SparkSession, data_dir: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    parsed_df = materialize(
        parse(repartition_files(INBOX_FILES.read(spark, data_dir))), "sheets"
    )
    Warehouse.for_run(spark, "workbooks").publish(
        workbooks.UNREADABLE_FILES,
        SINGLE_LOAD_ID,
        workbooks.filter_unreadable_files(parsed_df),
    )
    return workbooks.filter_readable_rows(parsed_df)


def read_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all terminal workbooks, recording unreadable files in a quarantine table."""
    return _read_workbooks(spark, data_dir, workbooks.parse_terminal_workbooks)


def read_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all blacklist workbooks, recording unreadable files in a quarantine table."""
    return _read_workbooks(spark, data_dir, workbooks.parse_blacklist_workbooks)


def archive_consumed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the files of complete dates from a copy of the inbox and return each file's final location."""
    root = new_work_folder_path(spark, "archive")
    inbox.archive_complete_dates(
        spark, inbox.restore_inbox(spark, data_dir, root), f"{root}/archive"
    )

    def build_manifest(subdir: str) -> DataFrame:
        is_archived = subdir == "archive"
        return add_checksums(
            list_files(spark, f"{root}/{subdir}"), f"{root}/{subdir}"
        ).select(
            (inbox.to_original_name() if is_archived else F.col("file_path")).alias(
                "file_path"
            ),
            F.lit(is_archived).alias("archived"),
            F.concat(F.lit(f"{subdir}/"), "file_path").alias("final_path"),
            "size_bytes",
            "sha256",
        )

    return build_manifest("inbox").unionByName(build_manifest("archive"))


def export_staging_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the staged transactions to a database table and read it back, quarantining rows with overlong values.

    Defaults to the database at ``spark.cardwarden.export.url`` or, in local mode only, an embedded database.
    """
    warehouse = Warehouse.for_run(spark, "export")
    database = database or Database.configured(spark, warehouse.root)
    staged_df = STAGED_TRANSACTIONS.read(spark, data_dir)
    warehouse.publish(
        OVERLONG_ROWS, SINGLE_LOAD_ID, staged_df.filter(too_long(staged_df))
    )
    database.append(STAGED_TRANSACTIONS.name, staged_df.filter(~too_long(staged_df)))
    return database.read(STAGED_TRANSACTIONS.name, collect_batch_dates(staged_df))


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Create the bank's tables in the catalog, repeat the install to check idempotency, and profile the stored data.

    The schema defaults to ``bank``, with a numeric suffix if ``bank`` already holds tables from another directory.
    """
    schema = schema or catalog.resolve_schema_name(spark, data_dir)
    location = new_work_folder_path(spark, "schema")
    table_dfs = {table: table.read(spark, data_dir) for table in BANK_TABLES}
    for _ in range(2):
        catalog.install_schema(spark, schema, data_dir, location, table_dfs)
    return catalog.profile_schema(spark, schema)
