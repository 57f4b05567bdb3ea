"""Post-run operational checks: table row counts and changed terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.relational import skew_join, union_all, union_with_label
from cardwarden.sources.catalog import quote_identifier
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import (
    BANK_TABLES,
    BLACKLIST,
    FRAUD_REPORT,
    RUN_LOG,
    TERMINAL_HISTORY,
    TRANSACTIONS,
    Table,
)
from cardwarden.terminals.history import is_deleted, is_open


def summarize_warehouse(warehouse: Warehouse, *extra_dfs: DataFrame) -> DataFrame:
    """Return a single row with the current warehouse totals and the sum of every column in ``extra_dfs``."""
    version_flags = {
        "terminal_versions": F.lit(True),
        "open_versions": is_open(),
        "deleted_versions": is_deleted(),
    }
    metric_dfs = [
        warehouse.read(TRANSACTIONS).selectExpr("1 AS fact_rows", "amt AS amount_sum"),
        warehouse.read(BLACKLIST).selectExpr("1 AS blacklist_rows"),
        warehouse.read(TERMINAL_HISTORY).select(
            *(flag.cast("int").alias(name) for name, flag in version_flags.items())
        ),
        warehouse.read(FRAUD_REPORT).selectExpr("1 AS report_rows"),
    ]
    combined_df = union_all([*metric_dfs, *extra_dfs])
    return combined_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in combined_df.columns)
    )


def inspect_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Run eight checks on the bank's tables in ``schema``, returning row counts and, where recorded, run times."""

    def read_table(table: Table) -> DataFrame:
        return spark.table(quote_identifier(schema, table.name))

    def summarize(df: DataFrame, time_col: str | None = None) -> DataFrame:
        time_aggs = (
            [
                F.count_distinct(time_col).alias("run_times"),
                F.max(time_col).alias("last_run_time"),
            ]
            if time_col
            else []
        )
        return df.agg(F.count("*").alias("row_count"), *time_aggs)

    tables_df = spark.sql(f"SHOW TABLES IN {quote_identifier(schema)}").filter(
        "NOT isTemporary"
    )
    history_df = read_table(TERMINAL_HISTORY)
    changed_df = history_df.groupBy("terminal_id").count().filter(F.col("count") > 1)
    checks = {
        "tables": summarize(
            tables_df.filter(
                F.col("tableName").isin([table.name for table in BANK_TABLES])
            )
        ),
        FRAUD_REPORT.name: summarize(read_table(FRAUD_REPORT), "report_dt"),
        **{
            table.name: summarize(read_table(table))
            for table in (RUN_LOG, TRANSACTIONS, BLACKLIST)
        },
        TERMINAL_HISTORY.name: summarize(history_df, "effective_from"),
        "deleted_terminals": summarize(
            history_df.filter(is_deleted()), "effective_from"
        ),
        "changed_terminals": summarize(
            skew_join(history_df, changed_df, "terminal_id", "left_semi"),
            "effective_from",
        ),
    }
    return union_with_label("check_name", checks)
