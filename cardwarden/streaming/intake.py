"""Streaming ingestion of incoming files, staged transactions and terminal snapshots into the warehouse."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.plans.loading import Loader
from cardwarden.sources.files import list_files
from cardwarden.sources.inbox import TRANSACTION_FEED, archive_files, filter_feed_files
from cardwarden.sources.scans import FileSet
from cardwarden.sources.transaction_files import stage_lines
from cardwarden.sources.warehouse import Warehouse
from cardwarden.streaming.micro_batches import build_foreach_batch_writer
from cardwarden.tables import Table

WATCHED_FILES = Table(
    "watched_files", "file_path string, size_bytes bigint, batch_date date"
)


def watch_inbox(
    warehouse: Warehouse,
    inbox: str,
    archive: str | None = None,
    files_per_batch: int = 10_000,
) -> DataStreamWriter:
    """Stage each new transaction file exactly once, then move it to ``archive`` if one is given.

    Files must be moved into the inbox atomically. Spark's file source skips directories that start with ``_`` or
    ``.``, so each trigger lists the inbox directly and records new paths in ``WATCHED_FILES`` before reading
    them, ``files_per_batch`` at a time.
    """
    spark = warehouse.spark

    def claim_files(load_id: str) -> dict[str, int]:
        if warehouse.has(WATCHED_FILES, load_id):
            files = warehouse.read_load(WATCHED_FILES, load_id).collect()
        else:
            inbox_files = filter_feed_files(list_files(spark, inbox), TRANSACTION_FEED)
            if files := inbox_files.join(
                warehouse.read(WATCHED_FILES), "file_path", "left_anti"
            ).take(files_per_batch):
                warehouse.publish_records(WATCHED_FILES, load_id, files)
        return {file.file_path: file.size_bytes for file in files}

    def stage_new_files(_: DataFrame, batch_id: str) -> None:
        for load_id in (f"{batch_id}_{part}" for part in count()):
            if not (file_sizes := claim_files(load_id)):
                return
            stage_lines(warehouse, load_id, FileSet(spark, inbox, file_sizes))
            if archive:
                archive_files(
                    warehouse.read_load(WATCHED_FILES, load_id), inbox, archive
                )

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return build_foreach_batch_writer(
        trigger_stream,
        warehouse,
        WATCHED_FILES.name,
        stage_new_files,
        compact=[WATCHED_FILES],
    )


def load_continuously(
    staged: DataFrame, warehouse: Warehouse, loader: Loader
) -> DataStreamWriter:
    """Load a stream of staged rows with the daily job's loader. Batches must arrive complete and in date order."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        loader.load(warehouse, batch, load_id)

    return build_foreach_batch_writer(
        staged, warehouse, loader.target.name, process_batch
    )
