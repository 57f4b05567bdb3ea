"""Parse the terminal and blacklist feeds: Excel workbooks, read in parallel with one workbook per parser call.

A workbook is a compressed archive and is not splittable, but the format limits a sheet to about a million rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.text import parse_date, parse_serial_date
from cardwarden.sources import xlsx
from cardwarden.sources.files import flat_map_files
from cardwarden.sources.inbox import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    Feed,
    filter_feed_files,
)
from cardwarden.sources.xlsx import READ_ERRORS, read_columns
from cardwarden.tables import Table

cloudpickle.register_pickle_by_value(xlsx)

TERMINAL_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")

UNREADABLE_FILES = Table(
    "quarantine_files", "file_path string, batch_date date, error string"
)


def _read_sheet_rows(
    files: DataFrame, feed: Feed, column_names: Sequence[str], strict: bool
) -> DataFrame:
    """Return one row per sheet row, with arrays ordered by ``column_names``; one ``error`` row per unreadable file."""
    ddl = "file_path string, batch_date date, row_no bigint, texts array<string>, numeric array<boolean>, error string"

    def parse_workbook(path: str, batch_date: date, content: bytes) -> list[tuple]:
        try:
            return [
                (path, batch_date, row_no, *zip(*cells), None)
                for row_no, cells in read_columns(content, column_names, strict)
            ]
        except READ_ERRORS as error:
            return [
                (path, batch_date, None, None, None, f"{type(error).__name__}: {error}")
            ]

    return flat_map_files(
        filter_feed_files(files, feed).select("file_path", "batch_date", "file_bytes"),
        parse_workbook,
        ddl,
    )


def parse_terminal_workbooks(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the terminal workbooks. Split the result with ``filter_readable_rows`` and ``filter_unreadable_files``."""
    value_cols = [
        F.col("texts")[i].alias(name) for i, name in enumerate(TERMINAL_COLUMNS)
    ]
    rows_df = _read_sheet_rows(files, TERMINAL_FEED, TERMINAL_COLUMNS, strict)
    return rows_df.select("file_path", "row_no", *value_cols, "batch_date", "error")


def parse_blacklist_workbooks(files: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the blacklist workbooks. Split the result with ``filter_readable_rows`` and ``filter_unreadable_files``."""
    raw_date = F.col("texts")[0]
    passport = F.col("texts")[1]
    entry_date = F.when(F.col("numeric")[0], parse_serial_date(raw_date)).otherwise(
        parse_date(raw_date)
    )
    return _read_sheet_rows(files, BLACKLIST_FEED, ("date", "passport"), strict).select(
        "file_path",
        "row_no",
        entry_date.alias("entry_date"),
        passport.alias("passport"),
        "batch_date",
        "error",
    )


def filter_readable_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("error").isNull()).drop("error")


def filter_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("error").isNotNull()).select(
        *UNREADABLE_FILES.columns
    )
