"""Parquet tables written as atomic, idempotent loads.

A load is written to a hidden directory and committed by renaming it to ``<root>/<table>/load_id=<number>_<id>``, so
readers never see a partial load. The sequence number totally orders a table's loads, regardless of which job writes
them. An existing load is never rewritten. Jobs derive load IDs from the run or micro-batch and read state only from
earlier loads, which makes any job safe to rerun after any failure.

Requires atomic directory renames and a single writer per table at a time. Nothing is ever deleted.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cardwarden.operators.relational import first_per_group, union_all
from cardwarden.runtime import (
    run_concurrently,
    generate_unique_name,
    new_work_folder_path,
)
from cardwarden.sources.paths import Folder
from cardwarden.tables import BANK_TABLES, WriteMode, Table

TOMBSTONE_COLUMN = "withdrawn"
# Load ID for tables that are written only once.
SINGLE_LOAD_ID = "all"

_LOAD_PREFIX = "load_id="
# A compacted entry named <last>.since.<first> supersedes all entries from <first> to <last>.
_SINCE_MARKER = ".since."
_INITIAL_TABLE_NAMES = {table.name for table in BANK_TABLES}


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``. Each table's loads are applied in commit order.

    ``opening`` is an optional directory with an initial snapshot of the bank's tables as ``<table>.parquet``. It is
    treated as a read-only first load, so a warehouse can be bootstrapped from existing tables without copying them.
    """

    spark: SparkSession
    root: str
    opening: str | None = None

    @classmethod
    def for_run(
        cls, spark: SparkSession, job_name: str, snapshot_dir: str | None = None
    ) -> Warehouse:
        """Return a new warehouse in the session's shared working directory."""
        return cls(spark, new_work_folder_path(spark, job_name), snapshot_dir)

    def create(self, table: Table) -> None:
        self._folder(table).create()

    def loads(self, table: Table) -> list[str]:
        """Return the IDs of all published loads, oldest first, including those that have been compacted."""
        return list(self._entries_by_id(table))

    def has(self, table: Table, load_id: str) -> bool:
        return load_id in self._entries_by_id(table)

    def publish(self, table: Table, load_id: str, df: DataFrame) -> None:
        """Write ``df`` as a load, matching columns by name. Do nothing if the load already exists.

        In an upsert table, a row with ``withdrawn`` set to true is a tombstone that deletes its key.
        """
        self.publish_all(load_id, {table: df})

    def publish_all(self, load_id: str, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Publish a load to several tables, writing concurrently and then committing in the given order.

        If the last table has the load, all the others are therefore guaranteed to have it too.
        """
        pending_dir = generate_unique_name("_pending")
        pending_tables = [table for table in table_dfs if not self.has(table, load_id)]
        run_concurrently(
            self.spark,
            *(
                partial(self._write, table, table_dfs[table], pending_dir)
                for table in pending_tables
            ),
        )
        for table in pending_tables:
            self._reveal(table, pending_dir, load_id)

    def publish_split(
        self, load_id: str, df: DataFrame, conditions: Mapping[Table, Column]
    ) -> None:
        """Like ``publish_all``, but in one pass over ``df``, routing each row to the first table it matches."""
        if not (
            pending_tables := [
                table for table in conditions if not self.has(table, load_id)
            ]
        ):
            return
        target_table = F.coalesce(
            *(F.when(condition, table.name) for table, condition in conditions.items())
        )
        column_types = {
            field.name: field.dataType for table in conditions for field in table.schema
        }

        def project_column(name: str) -> Column:
            in_target_schema = target_table.isin(
                [table.name for table in conditions if name in table.columns]
            )
            return F.when(in_target_schema, F.col(name).cast(column_types[name])).alias(
                name
            )

        pending_dir = f"{self._folder(pending_tables[-1]).qualified}/{generate_unique_name('_pending')}"
        df.select(
            *map(project_column, column_types), target_table.alias("target")
        ).write.partitionBy("target").parquet(pending_dir)
        for table in pending_tables:
            self.create(table)
            Folder(self.spark, f"{pending_dir}/target={table.name}").create()
            self._reveal(table, f"{pending_dir}/target={table.name}", load_id)

    def publish_records(
        self, table: Table, load_id: str, records: Iterable[Sequence]
    ) -> None:
        """Publish job metadata directly from the driver, so it is saved even when no executors are available."""
        if self.has(table, load_id):
            return
        buffer = io.BytesIO()
        row_dicts = [dict(zip(table.columns, record)) for record in records]
        parquet.write_table(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(table.schema)), buffer
        )
        pending_dir = generate_unique_name("_pending")
        self._folder(table).add_file(
            f"{pending_dir}/records.parquet", buffer.getvalue()
        )
        self._reveal(table, pending_dir, load_id)

    def keep(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new load and read it back, giving a stream a stable snapshot until it restarts."""
        load_id = generate_unique_name("kept")
        self.publish(table, load_id, df)
        return self.read_load(table, load_id)

    def read(
        self,
        table: Table,
        before: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table's current state, or its state just before the load with ID ``before``.

        ``narrow`` filters rows by key. It is applied first, so only versions of the selected keys are deduplicated.
        """
        cutoff_entry = self._entries_by_id(table).get(before) if before else None
        active_entries = _get_active_entries(
            [
                entry
                for entry in self._entries(table)
                if not cutoff_entry or entry < cutoff_entry
            ]
        )
        if table.mode is WriteMode.REPLACE and active_entries:
            return self._scan(table, active_entries[-1:], narrow)
        dfs = [self._scan(table, active_entries, narrow)] if active_entries else []
        if self.opening_path(table) or not active_entries:
            dfs.append(narrow(self.read_opening(table)))
        return union_all(dfs)

    def read_opening(self, table: Table) -> DataFrame:
        return (
            table.read(self.spark, self.opening)
            if self.opening_path(table)
            else table.empty(self.spark)
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read a single load as it was published, including tombstones."""
        path = self._load_path(table, self._entries_by_id(table)[load_id])
        return self.spark.read.schema(_get_storage_ddl(table)).parquet(path)

    def opening_path(self, table: Table) -> str | None:
        return (
            table.path_in(self.opening)
            if self.opening and table.name in _INITIAL_TABLE_NAMES
            else None
        )

    def live_paths(self, table: Table) -> list[str]:
        """Return the directories of the loads not superseded by compaction, oldest first."""
        return [
            self._load_path(table, entry)
            for entry in _get_active_entries(self._entries(table))
        ]

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register the current state of each table as a temporary view with the same name."""
        if not Folder(self.spark, self.root).exists():
            raise FileNotFoundError(f"there is no warehouse at {self.root}")
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def follow(self, table: Table) -> DataFrame:
        """Read the table's loads as a stream. Each load arrives in full within a single micro-batch."""
        self.create(table)
        return (
            self.spark.readStream.schema(table.ddl)
            .option("recursiveFileLookup", True)
            .parquet(self._path(table))
        )

    def compact(self, table: Table, since: str | None = None) -> None:
        """Compact the loads from ``since`` onwards into one, so that readers open fewer files.

        Upsert tables are always compacted in full, which drops superseded rows and tombstones. A stream reading the
        table would receive the compacted rows again.
        """
        start_entry = (
            self._entries_by_id(table).get(since, "")
            if table.mode is WriteMode.APPEND
            else ""
        )
        entries = [
            entry
            for entry in _get_active_entries(self._entries(table))
            if entry >= start_entry
        ]
        if table.mode is not WriteMode.REPLACE and len(entries) > 1:
            compacted_entry = (
                entries[-1].partition(_SINCE_MARKER)[0]
                + _SINCE_MARKER
                + entries[0].rpartition(_SINCE_MARKER)[2]
            )
            pending_dir = generate_unique_name("_pending")
            self._write(table, self._scan(table, entries, lambda df: df), pending_dir)
            self._folder(table).rename_child(
                pending_dir, _LOAD_PREFIX + compacted_entry
            )

    def _entries(self, table: Table) -> list[str]:
        names = self._folder(table).children()
        return [
            name.removeprefix(_LOAD_PREFIX)
            for name in names
            if name.startswith(_LOAD_PREFIX)
        ]

    def _entries_by_id(self, table: Table) -> dict[str, str]:
        return {
            entry.partition("_")[2]: entry
            for entry in self._entries(table)
            if _SINCE_MARKER not in entry
        }

    def _reveal(self, table: Table, pending_dir: str, load_id: str) -> None:
        sequence_no = 1 + max(
            (int(entry.partition("_")[0]) for entry in self._entries(table)), default=0
        )
        self._folder(table).rename_child(
            pending_dir, f"{_LOAD_PREFIX}{sequence_no:09}_{load_id}"
        )

    def _write(self, table: Table, df: DataFrame, dir_name: str) -> None:
        select_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in table.schema
        ]
        if table.mode is WriteMode.UPSERT:
            select_exprs.append(
                f"{TOMBSTONE_COLUMN if TOMBSTONE_COLUMN in df.columns else 'false'} IS TRUE AS {TOMBSTONE_COLUMN}"
            )
        output_df = df.selectExpr(*select_exprs)
        if table.sparse:
            output_df = output_df.hint("rebalance")
        if table.sorted_by:
            output_df = output_df.sortWithinPartitions(*table.sorted_by)
        output_df.write.parquet(f"{self._path(table)}/{dir_name}")

    def _scan(
        self, table: Table, entries: list[str], narrow: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{_get_storage_ddl(table)}, load_id string"
        ).option("basePath", self._path(table))
        df = narrow(
            reader.parquet(*(self._load_path(table, entry) for entry in entries))
        )
        if table.mode is WriteMode.UPSERT:
            latest_df = (
                first_per_group(df, table.key, [F.desc("load_id")])
                if len(entries) > 1
                else df
            )
            df = latest_df.where(~F.col(TOMBSTONE_COLUMN))
        return df.drop("load_id", TOMBSTONE_COLUMN)

    def _path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _load_path(self, table: Table, entry: str) -> str:
        return f"{self._path(table)}/{_LOAD_PREFIX}{entry}"

    def _folder(self, table: Table) -> Folder:
        return Folder(self.spark, self._path(table))


def _get_active_entries(entries: list[str]) -> list[str]:
    """Return the entries not superseded by compaction. ``entries`` must be sorted in ascending order."""
    active_entries: list[str] = []
    for entry in reversed(entries):
        if (
            not active_entries
            or entry < active_entries[-1].rpartition(_SINCE_MARKER)[2]
        ):
            active_entries.append(entry)
    return active_entries[::-1]


def _get_storage_ddl(table: Table) -> str:
    return (
        f"{table.ddl}, {TOMBSTONE_COLUMN} boolean"
        if table.mode is WriteMode.UPSERT
        else table.ddl
    )
