"""Data-quality reports over a directory of the bank's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators.relational import union_with_label
from cardwarden.quality import constraints, reconciliation
from cardwarden.quality.run_log import compute_step_durations
from cardwarden.rules.owners import read_owners
from cardwarden.tables import (
    ACCOUNTS,
    BLACKLIST,
    CARDHOLDERS,
    CARDS,
    RUN_LOG,
    STAGED_BLACKLIST,
    STAGED_TRANSACTIONS,
    STAGING_TABLES,
    KEY_COLUMN_BY_TABLE,
    TERMINAL_HISTORY,
    TRANSACTIONS,
)

MASTER_KEYS = (
    (CARDS, "card_num"),
    (ACCOUNTS, "account"),
    (CARDHOLDERS, "client_id"),
    (CARDHOLDERS, "passport_num"),
)
FOREIGN_KEYS = {
    "transaction_card": (TRANSACTIONS, "card_num", CARDS, "card_num"),
    "transaction_terminal": (TRANSACTIONS, "terminal", TERMINAL_HISTORY, "terminal_id"),
    "card_account": (CARDS, "account", ACCOUNTS, "account"),
    "account_client": (ACCOUNTS, "client", CARDHOLDERS, "client_id"),
}


def staging_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged keys that are null, duplicated or conflicting within a batch, and strings that are too long."""
    violations_by_table = {
        table.name: constraints.find_constraint_violations(
            table.read(spark, data_dir), KEY_COLUMN_BY_TABLE[table]
        )
        for table in STAGING_TABLES
    }
    return union_with_label("table_name", violations_by_table)


def master_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-unique card, account, client and passport numbers, whether exact duplicates or conflicting rows."""
    duplicates_by_key = {
        f"{table.name}.{key}": constraints.find_duplicate_keys(
            table.read(spark, data_dir), key
        )
        for table, key in MASTER_KEYS
    }
    return union_with_label("key_name", duplicates_by_key)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned card, terminal, account and client references, which hide transactions from the fraud rules."""
    orphans_by_constraint = {
        name: constraints.find_orphan_keys(
            child.read(spark, data_dir), foreign_key, parent.read(spark, data_dir), key
        )
        for name, (child, foreign_key, parent, key) in FOREIGN_KEYS.items()
    }
    return union_with_label("link", orphans_by_constraint)


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each staged batch by outcome: loaded as is, loaded with different values, not loaded or missing id."""
    staged_df = STAGED_TRANSACTIONS.read(spark, data_dir)
    return reconciliation.reconcile_batches(
        staged_df, TRANSACTIONS.read(spark, data_dir)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction corrections that are ignored because the load is insert-only."""
    staged_df = STAGED_TRANSACTIONS.read(spark, data_dir)
    return reconciliation.find_unapplied_corrections(
        staged_df, TRANSACTIONS.read(spark, data_dir)
    )


def backdated_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passports whose blacklist entry was backdated after loading, with the number of affected transactions."""
    input_dfs = (
        table.read(spark, data_dir)
        for table in (BLACKLIST, STAGED_BLACKLIST, TRANSACTIONS)
    )
    return reconciliation.find_backdated_entries(
        *input_dfs, read_owners(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each batch's transactions arrived and how many hourly card windows they reopen."""
    return reconciliation.profile_late_arrivals(TRANSACTIONS.read(spark, data_dir))


def run_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration of each step in the ``run_log`` table, along with its run number and run status."""
    return compute_step_durations(RUN_LOG.read(spark, data_dir))
