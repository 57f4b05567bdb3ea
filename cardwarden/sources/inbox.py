"""File discovery and archiving for the inbox, where each branch delivers three feed files per business date."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.clock import format_timestamp, moment, run_time
from cardwarden.functions.text import parse_date_token, parse_timestamp
from cardwarden.operators.relational import collect_batch_dates
from cardwarden.sources.files import list_files, move_files, write_files
from cardwarden.tables import INBOX_FILES


@dataclass(frozen=True)
class Feed:
    """An input feed whose files are named ``<stem>_DDMMYYYY.<extension>``."""

    stem: str
    extension: str
    count_column: str

    def pattern(self, batch_date: date | None = None) -> str:
        """Return a glob pattern matching the feed's files for ``batch_date``, or for all dates if omitted."""
        token = (
            f"{batch_date.day:02}{batch_date.month:02}{batch_date.year:04}"
            if batch_date
            else "[0-9]" * 8
        )
        return f"{self.stem}_{token}.{self.extension}"

    def matches(self, file_path: Column) -> Column:
        return file_path.rlike(rf"(\A|/){self.stem}_[0-9]{{8}}\.{self.extension}\z")


TRANSACTION_FEED = Feed("transactions", "txt", "transaction_files")
TERMINAL_FEED = Feed("terminals", "xlsx", "terminal_files")
BLACKLIST_FEED = Feed("passport_blacklist", "xlsx", "blacklist_files")
FEEDS = (TRANSACTION_FEED, TERMINAL_FEED, BLACKLIST_FEED)

_TIMESTAMP_SUFFIX_PATTERN = "_[0-9]{8}_[0-9]{6}"


class FeedFile(NamedTuple):
    file_path: str
    size_bytes: int
    batch_date: date

    @property
    def feed(self) -> Feed:
        return next(
            feed
            for feed in FEEDS
            if posixpath.basename(self.file_path).startswith(feed.stem)
        )


def find_missing_feeds(files: Iterable[FeedFile], batch_date: date) -> list[Feed]:
    delivered_feeds = {file.feed for file in files if file.batch_date == batch_date}
    return [feed for feed in FEEDS if feed not in delivered_feeds]


def parse_business_date(token: str) -> date:
    """Read a ``DDMMYYYY`` argument, refusing anything that is not a calendar date."""
    if not re.fullmatch("[0-9]{8}", token):
        raise ValueError(f"{token!r} is not written as DDMMYYYY")
    try:
        return date(int(token[4:]), int(token[2:4]), int(token[:2]))
    except ValueError as error:
        raise ValueError(f"{token!r} is not a calendar date") from error


def _extract_date_token() -> Column:
    return F.regexp_extract(
        "file_path", rf"_([0-9]{{8}})({_TIMESTAMP_SUFFIX_PATTERN})?\.[a-z]+\z", 1
    )


def extract_file_date() -> Column:
    """Extract the date from the original or archived feed file name in ``file_path``; null if the date is invalid."""
    return parse_date_token(_extract_date_token())


def _matches_any_feed(feeds: tuple[Feed, ...]) -> Column:
    return F.array_contains(
        F.array(*(feed.matches(F.col("file_path")) for feed in feeds)), True
    )


def filter_feed_files(files_df: DataFrame, *feeds: Feed) -> DataFrame:
    """Keep files that match one of ``feeds`` (any feed by default) and have a valid date, added as ``batch_date``."""
    matched_df = files_df.filter(_matches_any_feed(feeds or FEEDS)).withColumn(
        "batch_date", extract_file_date()
    )
    return matched_df.filter(F.col("batch_date").isNotNull())


def list_delivered_files(spark: SparkSession, inbox: str) -> list[FeedFile]:
    """List the inbox's feed files recursively. Like Spark's own readers, jobs plan from a driver-side file listing."""
    return sorted(
        FeedFile(*row)
        for row in filter_feed_files(list_files(spark, inbox))
        .select(*FeedFile._fields)
        .collect()
    )


def archived_files(spark: SparkSession, archive: str) -> dict[datetime, list[FeedFile]]:
    """Return the archived feed files grouped by the run timestamp in their names, in ascending order."""
    timestamp_pattern = r"(?s).*_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\.[a-z]+\z"
    timestamp = parse_timestamp(
        F.regexp_replace("file_path", timestamp_pattern, "$1-$2-$3 $4:$5:$6")
    )
    listing_df = list_files(spark, archive).withColumns(
        {"path": F.col("file_path"), "time": timestamp}
    )
    files_df = filter_feed_files(
        listing_df.withColumn("file_path", to_original_name())
    ).filter(F.col("time").isNotNull())
    files_by_run: dict[datetime, list[FeedFile]] = {}
    for time, *file_fields in sorted(
        files_df.select("time", "path", "size_bytes", "batch_date").collect()
    ):
        files_by_run.setdefault(time, []).append(FeedFile(*file_fields))
    return files_by_run


def compute_batch_readiness(listing_df: DataFrame) -> DataFrame:
    """Aggregate a ``file_path``/``size_bytes`` listing by date token: file counts, total size and completeness."""
    count_exprs = [
        F.count_if(feed.matches(F.col("file_path"))).alias(feed.count_column)
        for feed in FEEDS
    ]
    count_columns = [feed.count_column for feed in FEEDS]
    return (
        listing_df.filter(_matches_any_feed(FEEDS))
        .groupBy(_extract_date_token().alias("date_token"))
        .agg(*count_exprs, F.sum("size_bytes").alias("total_bytes"))
        .select(
            "date_token",
            parse_date_token(F.col("date_token")).alias("batch_date"),
            *count_columns,
            "total_bytes",
        )
        .withColumn(
            "complete", F.col("batch_date").isNotNull() & (F.least(*count_columns) > 0)
        )
    )


def get_complete_dates(listing_df: DataFrame) -> list[date]:
    """Return the dates for which all three feeds have arrived, in ascending order."""
    return collect_batch_dates(compute_batch_readiness(listing_df).filter("complete"))


def to_archive_name(time: datetime | None = None) -> Column:
    """Insert ``_yyyyMMdd_HHmmss`` before the extension of ``file_path``, defaulting to the ``batch_date`` run time."""
    timestamp = F.translate(
        format_timestamp(moment(time) if time else run_time("batch_date")), " -:", "_"
    )
    return F.regexp_replace(
        "file_path", r"\.[a-z]+\z", F.concat(F.lit("_"), timestamp, F.lit("$0"))
    )


def archive_files(
    consumed_df: DataFrame, inbox: str, archive: str, time: datetime | None = None
) -> int:
    """Archive the files in ``consumed_df`` that are still in the inbox and return the number moved."""
    return move_files(
        consumed_df.withColumn("new_path", to_archive_name(time)), inbox, archive
    )


def archive_complete_dates(spark: SparkSession, inbox: str, archive: str) -> int:
    """Archive the feed files of every complete date and return the number moved.

    Files already in the archive count towards completeness, so a rerun finishes an interrupted run.
    """
    inbox_df = list_files(spark, inbox)
    archived_df = list_files(spark, archive).withColumn("file_path", to_original_name())
    complete_dates = get_complete_dates(inbox_df.unionByName(archived_df))
    return archive_files(
        filter_feed_files(inbox_df).filter(F.col("batch_date").isin(complete_dates)),
        inbox,
        archive,
    )


def to_original_name() -> Column:
    """Strip the archive timestamp from ``file_path``; the inverse of ``to_archive_name``."""
    return F.regexp_replace(
        "file_path", rf"{_TIMESTAMP_SUFFIX_PATTERN}(\.[a-z]+)\z", "$1"
    )


def list_stored_files(files_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for files stored as table rows."""
    return files_df.select(
        "file_path", F.length("file_bytes").cast("long").alias("size_bytes")
    )


def restore_inbox(
    spark: SparkSession, data_dir: str, root: str, only: Feed | None = None
) -> str:
    """Write the files stored in the ``inbox_files`` table to ``<root>/inbox`` and return that path."""
    inbox = f"{root}/inbox"
    files_df = INBOX_FILES.read(spark, data_dir)
    write_files(
        files_df.filter(only.matches(F.col("file_path"))) if only else files_df, inbox
    )
    return inbox
