"""Load the warehouse from staging: master data, both fact tables, the terminal history and the fraud report.

Each function writes one load per table, with the target table last, and is a no-op if the target's load already
exists. Loads are therefore idempotent and safe to retry after a failure at any point.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.insert_only import (
    classify_staged_keys,
    get_null_key_rows,
    get_rows_to_insert,
    get_rows_to_quarantine,
)
from cardwarden.operators.relational import collect_batch_dates
from cardwarden.rules.findings import Rulebook, build_findings
from cardwarden.rules.owners import card_owners
from cardwarden.runtime import cached, run_concurrently
from cardwarden.sources.paths import Folder
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import (
    BLACKLIST,
    FRAUD_REPORT,
    MASTER_TABLES,
    STAGED_BLACKLIST,
    STAGED_TERMINALS,
    STAGED_TRANSACTIONS,
    KEY_COLUMN_BY_TABLE,
    TERMINAL_HISTORY,
    TRANSACTIONS,
    WriteMode,
    Table,
)
from cardwarden.terminals.close_on_sight import apply_snapshots_closing_on_sight
from cardwarden.terminals.history import apply_snapshots

# The blacklist table plus the batch date that loaded each row, which is null for rows in the initial data.
DATED_BLACKLIST = Table(BLACKLIST.name, f"{BLACKLIST.ddl}, batch_date date")
# Materialized join of the three master tables, which change far less often than the rules run.
CARD_OWNERS = Table(
    "card_owners",
    "card_num string, account string, account_valid_to date, client_id string, passport string, "
    "passport_valid_to date, fio string, phone string",
    WriteMode.REPLACE,
)

_INITIAL_LOAD_PREFIX = "opening_through_"


@dataclass(frozen=True)
class Loader(ABC):
    """Loads rows from the ``source`` staging table into ``target``."""

    source: Table
    target: Table

    @property
    def quarantine(self) -> Table:
        return Table(
            self.source.name.replace("stg_", "quarantine_"),
            f"{self.source.ddl}, reason string",
            sparse=True,
        )

    @abstractmethod
    def load(
        self,
        warehouse: Warehouse,
        staged_df: DataFrame,
        load_id: str,
        dates: Sequence[date] | None = None,
    ) -> None:
        """Apply complete batches as one load. ``dates`` are their business dates, by default those in ``staged_df``."""

    def catch_up(self, warehouse: Warehouse, end_date: date | None = None) -> None:
        """Apply all pending staged data: the initial batches through ``end_date``, then each later load."""
        applied_ids = warehouse.loads(self.target)
        staged_df = warehouse.read_opening(self.source)
        if watermarks := [
            load.removeprefix(_INITIAL_LOAD_PREFIX)
            for load in applied_ids
            if load.startswith(_INITIAL_LOAD_PREFIX)
        ]:
            staged_df = staged_df.filter(
                F.col("batch_date") > date.fromisoformat(max(watermarks))
            )
        if end_date:
            staged_df = staged_df.filter(F.col("batch_date") <= end_date)
        if dates := collect_batch_dates(staged_df):
            self.load(warehouse, staged_df, f"{_INITIAL_LOAD_PREFIX}{dates[-1]}", dates)
        for load_id in warehouse.loads(self.source):
            if load_id not in applied_ids:
                self.load(warehouse, warehouse.read_load(self.source, load_id), load_id)


@dataclass(frozen=True)
class FactLoader(Loader):
    """Appends rows whose keys are not yet in the target. Redeliveries and corrections are ignored."""

    renames: Mapping[str, str]

    def judge(
        self, staged_df: DataFrame, target_df: DataFrame, one_batch: bool = False
    ) -> DataFrame:
        key = KEY_COLUMN_BY_TABLE[self.source]
        return classify_staged_keys(
            staged_df, key, target_df.select(self.renames[key]), one_batch
        )

    def as_facts(self, staged_df: DataFrame) -> DataFrame:
        return staged_df.withColumnsRenamed(dict(self.renames))

    def load(
        self,
        warehouse: Warehouse,
        staged_df: DataFrame,
        load_id: str,
        dates: Sequence[date] | None = None,
    ) -> None:
        if warehouse.has(self.target, load_id):
            return
        with cached(
            self.judge(staged_df, warehouse.read(self.target), len(dates or ()) == 1)
        ) as classified_df:
            quarantine_df = get_rows_to_quarantine(
                staged_df, KEY_COLUMN_BY_TABLE[self.source], classified_df
            )
            new_facts_df = self.as_facts(get_rows_to_insert(classified_df))
            warehouse.publish_all(
                load_id, {self.quarantine: quarantine_df, self.target: new_facts_df}
            )


@dataclass(frozen=True)
class HistoryLoader(Loader):
    """Merges full snapshots into the history table using the given ``policy``."""

    policy: Callable[
        [DataFrame, DataFrame, Sequence[date], Sequence[datetime] | None], DataFrame
    ]

    def load(
        self,
        warehouse: Warehouse,
        staged_df: DataFrame,
        load_id: str,
        dates: Sequence[date] | None = None,
        run_times: Sequence[datetime] | None = None,
    ) -> None:
        if warehouse.has(self.target, load_id):
            return
        history_df = self.policy(
            warehouse.read(self.target),
            staged_df,
            dates or collect_batch_dates(staged_df),
            run_times,
        )
        quarantine_df = get_null_key_rows(staged_df, KEY_COLUMN_BY_TABLE[self.source])
        warehouse.publish_all(
            load_id, {self.quarantine: quarantine_df, self.target: history_df}
        )


TRANSACTION_LOADER = FactLoader(
    STAGED_TRANSACTIONS,
    TRANSACTIONS,
    {"transaction_id": "trans_id", "transaction_date": "trans_date", "amount": "amt"},
)
BLACKLIST_LOADER = FactLoader(
    STAGED_BLACKLIST,
    DATED_BLACKLIST,
    {"passport": "passport_num", "entry_date": "entry_dt"},
)
HISTORY_LOADER = HistoryLoader(STAGED_TERMINALS, TERMINAL_HISTORY, apply_snapshots)
IMMEDIATE_CLOSE_LOADER = HistoryLoader(
    STAGED_TERMINALS, TERMINAL_HISTORY, apply_snapshots_closing_on_sight
)


def load_masters(warehouse: Warehouse, master_dir: str) -> None:
    """Overwrite cards, accounts and cardholders from ``master_dir``, skipping tables whose files are unchanged.

    ``CARD_OWNERS`` is rebuilt after any change.
    """

    def load_if_changed(table: Table) -> None:
        source_version = Folder(warehouse.spark, table.path_in(master_dir)).version()
        load_ids = warehouse.loads(table)
        if not (load_ids and load_ids[-1].endswith(source_version)):
            warehouse.publish(
                table,
                f"{len(load_ids) + 1}_{source_version}",
                table.read(warehouse.spark, master_dir),
            )

    run_concurrently(
        warehouse.spark, *(partial(load_if_changed, table) for table in MASTER_TABLES)
    )
    if not warehouse.has(
        CARD_OWNERS, master_version := _get_master_data_version(warehouse)
    ):
        warehouse.publish(CARD_OWNERS, master_version, get_or_build_owners(warehouse))


def _get_master_data_version(warehouse: Warehouse) -> str:
    return "_".join(str(len(warehouse.loads(table))) for table in MASTER_TABLES)


def get_or_build_owners(warehouse: Warehouse) -> DataFrame:
    """Return the current card owners, joining the master tables only if the result is not already materialized."""
    if warehouse.has(
        CARD_OWNERS, master_version := _get_master_data_version(warehouse)
    ):
        return warehouse.read_load(CARD_OWNERS, master_version)
    return card_owners(*map(warehouse.read, MASTER_TABLES))


def load_rule_set(warehouse: Warehouse) -> Rulebook:
    """Build the rule set from the warehouse. The blacklist rule reads staging, which retains backdated entries."""
    return Rulebook(
        get_or_build_owners(warehouse),
        warehouse.read(STAGED_BLACKLIST),
        warehouse.read(TERMINAL_HISTORY),
    )


def update_report(
    warehouse: Warehouse,
    load_id: str,
    run_time: datetime,
    rulebook: Rulebook | None = None,
) -> None:
    """Evaluate all rules against all stored facts and append the new findings as one load.

    Old facts are re-evaluated because a late row, a backdated entry or a terminal's new city can make them match a rule.
    """
    if not warehouse.has(FRAUD_REPORT, load_id):
        facts_df = warehouse.read(TRANSACTIONS)
        report_df = warehouse.read(FRAUD_REPORT)
        findings_df = build_findings(
            facts_df, rulebook or load_rule_set(warehouse), run_time, report_df
        )
        warehouse.publish(FRAUD_REPORT, load_id, findings_df)
