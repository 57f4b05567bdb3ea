"""Definitions of the bank's tables: names, schemas and write modes."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class WriteMode(Enum):
    """How a new load is combined with a table's existing rows."""

    APPEND = "append"
    REPLACE = "replace"
    UPSERT = "upsert"


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` lists the columns that identify a row for upserts.

    A ``sparse`` table receives a few rows from each of many tasks, so its output is consolidated to avoid small files.
    Files are sorted by ``sorted_by``, so that filters on those columns can skip row groups.
    """

    name: str
    ddl: str
    mode: WriteMode = WriteMode.APPEND
    key: tuple[str, ...] = ()
    sparse: bool = False
    sorted_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<data_dir>/<name>.parquet`` with the declared schema."""
        return spark.read.schema(self.ddl).parquet(self.path_in(data_dir))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this table's schema that the optimizer recognises as empty."""
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return spark.range(1).filter("false").selectExpr(*null_columns)


CARDS = Table(
    "cards",
    "card_num string, account string, create_dt date, update_dt date",
    WriteMode.REPLACE,
)
ACCOUNTS = Table(
    "accounts",
    "account string, valid_to date, client string, create_dt date, update_dt date",
    WriteMode.REPLACE,
)
CARDHOLDERS = Table(
    "cardholders",
    "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
    "passport_num string, passport_valid_to date, phone string, create_dt date, update_dt date",
    WriteMode.REPLACE,
)

STAGED_TRANSACTIONS = Table(
    "stg_transactions",
    "transaction_id string, transaction_date timestamp_ntz, amount decimal(18,2), card_num string, "
    "oper_type string, oper_result string, terminal string, batch_date date",
)
STAGED_TERMINALS = Table(
    "stg_terminals",
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, batch_date date",
    WriteMode.REPLACE,
)
STAGED_BLACKLIST = Table(
    "stg_passport_blacklist", "entry_date date, passport string, batch_date date"
)

TRANSACTIONS = Table(
    "dwh_fact_transactions",
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), "
    "oper_result string, terminal string, batch_date date",
)
TERMINAL_HISTORY = Table(
    "dwh_dim_terminals_hist",
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg smallint",
    WriteMode.REPLACE,
)
BLACKLIST = Table("dwh_fact_passport_blacklist", "passport_num string, entry_dt date")
FRAUD_REPORT = Table(
    "rep_fraud",
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt timestamp_ntz",
)
RUN_LOG = Table(
    "run_log",
    "id bigint, process_name string, status string, start_time timestamp_ntz, end_time timestamp_ntz",
)

INBOX_FILES = Table(
    "inbox_files", "file_path string, received_at timestamp_ntz, file_bytes binary"
)

MASTER_TABLES = (CARDS, ACCOUNTS, CARDHOLDERS)
STAGING_TABLES = (STAGED_TRANSACTIONS, STAGED_TERMINALS, STAGED_BLACKLIST)
WAREHOUSE_TABLES = (TRANSACTIONS, TERMINAL_HISTORY, BLACKLIST, FRAUD_REPORT)
BANK_TABLES = (*MASTER_TABLES, *STAGING_TABLES, *WAREHOUSE_TABLES, RUN_LOG)

# Each table's business key: the column that identifies the transaction, terminal or passport.
KEY_COLUMN_BY_TABLE = {
    STAGED_TRANSACTIONS: "transaction_id",
    STAGED_TERMINALS: "terminal_id",
    STAGED_BLACKLIST: "passport",
    TRANSACTIONS: "trans_id",
    TERMINAL_HISTORY: "terminal_id",
    BLACKLIST: "passport_num",
    FRAUD_REPORT: "passport",
}


def get_max_text_length(column: str) -> int:
    """Return the maximum number of characters the bank's relational tables allow in a staged text column."""
    return 256 if column == "terminal_address" else 128
