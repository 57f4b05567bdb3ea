"""Per-batch load metrics, derived by comparing the warehouse tables before and after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.operators.relational import skew_join, union_all
from cardwarden.plans.loading import HistoryLoader, Loader
from cardwarden.sources.warehouse import Warehouse
from cardwarden.terminals.history import is_open
from cardwarden.terminals.upkeep import VERSION_KEY

_COUNT_COLUMNS = ("staged", "inserted", "closed", "deleted")


def _entries(df: DataFrame, kind: str, date_expr: str = "batch_date") -> DataFrame:
    return df.selectExpr(
        f"CAST({date_expr} AS date) AS batch_date", f"'{kind}' AS kind"
    )


def _build_history_entries(
    before_df: DataFrame, after_df: DataFrame, staged_df: DataFrame
) -> list[DataFrame]:
    prior_state_df = before_df.select(*VERSION_KEY, is_open().alias("was_open"))
    versions_df = after_df.join(prior_state_df, list(VERSION_KEY), "left")
    closed_df = versions_df.filter(~is_open() & ~F.col("was_open").eqNullSafe(False))
    staged_on_close_date = F.col("batch_date") == F.to_date("effective_to")
    staged_keys_df = staged_df.select("terminal_id", "batch_date").distinct()
    deleted_df = skew_join(
        closed_df, staged_keys_df, "terminal_id", "left_anti", staged_on_close_date
    )
    return [
        _entries(
            versions_df.filter(F.col("was_open").isNull()), "inserted", "effective_from"
        ),
        _entries(closed_df, "closed", "effective_to"),
        _entries(deleted_df, "deleted", "effective_to"),
    ]


def _build_table_entries(warehouse: Warehouse, loader: Loader) -> DataFrame:
    staged_df = warehouse.read(loader.source)
    initial_df = warehouse.read_opening(loader.target)
    if isinstance(loader, HistoryLoader):
        change_dfs = _build_history_entries(
            initial_df, warehouse.read(loader.target), staged_df
        )
    else:
        change_dfs = [
            _entries(
                Warehouse(warehouse.spark, warehouse.root).read(loader.target),
                "inserted",
            )
        ]
    entries_df = union_all(
        [
            _entries(initial_df, "opening", "NULL"),
            _entries(staged_df, "staged"),
            *change_dfs,
        ]
    )
    return entries_df.withColumn("table_name", F.lit(loader.target.name))


def build_load_ledger(warehouse: Warehouse, *loaders: Loader) -> DataFrame:
    """Return staged, inserted, closed and deleted row counts per table and batch, with the resulting table size."""
    count_aggs = [
        F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
        for kind in ("opening", *_COUNT_COLUMNS)
    ]
    cumulative_window = Window.partitionBy("table_name").orderBy(
        F.asc_nulls_first("batch_date")
    )
    return (
        union_all(_build_table_entries(warehouse, loader) for loader in loaders)
        .groupBy("table_name", "batch_date")
        .agg(*count_aggs)
        .withColumn(
            "total_rows",
            F.sum(F.col("opening_rows") + F.col("inserted_rows")).over(
                cumulative_window
            ),
        )
        .filter(F.col("staged_rows") > 0)
        .drop("opening_rows")
    )
