"""Register the bank's tables as a schema in the Spark catalog for SQL users and tools."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.relational import union_all
from cardwarden.runtime import run_concurrently
from cardwarden.sources.paths import Folder
from cardwarden.sources.warehouse import SINGLE_LOAD_ID, Warehouse
from cardwarden.tables import WriteMode, Table

DEFAULT_SCHEMA = "bank"


class SchemaInUseError(Exception):
    """Raised when the requested schema already exists for a different source."""


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_schema_comment(spark: SparkSession, source_dir: str) -> str:
    return f"The bank's tables from {Folder(spark, source_dir).qualified}"


def _is_schema_available(spark: SparkSession, schema: str, source_dir: str) -> bool:
    catalog = spark.catalog
    return not catalog.databaseExists(schema) or catalog.getDatabase(
        schema
    ).description == _build_schema_comment(spark, source_dir)


def resolve_schema_name(spark: SparkSession, source_dir: str) -> str:
    """Return the first of ``bank``, ``bank_2``, ... that is unused or already belongs to ``source_dir``."""
    candidates = (
        DEFAULT_SCHEMA if suffix == 1 else f"{DEFAULT_SCHEMA}_{suffix}"
        for suffix in count(1)
    )
    return next(
        name for name in candidates if _is_schema_available(spark, name, source_dir)
    )


def create_schema(
    spark: SparkSession, schema: str, source_dir: str, location: str
) -> None:
    """Create the schema if it does not exist. Its comment records ``source_dir``, so no other source can use it."""
    if not _is_schema_available(spark, schema, source_dir):
        raise SchemaInUseError(
            f"the schema {schema} holds other tables than those of {source_dir}"
        )
    quoted_comment = _quote_literal(_build_schema_comment(spark, source_dir))
    quoted_location = _quote_literal(Folder(spark, location).qualified)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} COMMENT {quoted_comment} LOCATION {quoted_location}"
    )


def register_external_tables(
    warehouse: Warehouse, schema: str, tables: Mapping[str, Table]
) -> None:
    """Create or update external tables in ``schema`` to point at the currently active loads.

    Append-mode tables are partitioned by an additional ``load_id`` column, with one partition per load.
    """
    spark = warehouse.spark
    create_schema(spark, schema, warehouse.root, warehouse.root)

    def location_clause(path: str) -> str:
        return f"LOCATION {_quote_literal(Folder(spark, path).qualified)}"

    def register_replace_table(name: str, table: Table) -> None:
        latest_path = [
            warehouse.opening_path(table) or f"{warehouse.root}/{table.name}",
            *warehouse.live_paths(table),
        ][-1]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {location_clause(latest_path)}"
        )
        spark.sql(f"ALTER TABLE {name} SET {location_clause(latest_path)}")

    def register_append_table(name: str, table: Table) -> None:
        paths_by_load = {
            path.rpartition("=")[2]: path for path in warehouse.live_paths(table)
        }
        if warehouse.opening_path(table):
            paths_by_load["opening"] = _ensure_initial_load_folder(warehouse, table)
        table_definition = (
            f"({table.ddl}, load_id string) USING parquet PARTITIONED BY (load_id)"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {table_definition} {location_clause(f'{warehouse.root}/{table.name}')}"
        )
        registered_loads = {
            row.partition.partition("=")[2]
            for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale_loads := registered_loads - paths_by_load.keys():
            spark.sql(
                f"ALTER TABLE {name} DROP {', '.join(map(_partition_clause, stale_loads))}"
            )
        if new_partitions := [
            f"{_partition_clause(load)} {location_clause(path)}"
            for load, path in paths_by_load.items()
            if load not in registered_loads
        ]:
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(new_partitions)}")

    for name, table in tables.items():
        warehouse.create(table)
        (
            register_replace_table
            if table.mode is WriteMode.REPLACE
            else register_append_table
        )(quote_identifier(schema, name), table)


def _partition_clause(load: str) -> str:
    return f"PARTITION (load_id = {_quote_literal(load)})"


def _ensure_initial_load_folder(warehouse: Warehouse, table: Table) -> str:
    """Return the initial load's folder. A single file is first copied into one, since a partition must be a folder."""
    if not Folder(warehouse.spark, warehouse.opening_path(table)).is_file():
        return warehouse.opening_path(table)
    initial_load_table = replace(table, name=f"{table.name}_opening")
    warehouse.publish(initial_load_table, SINGLE_LOAD_ID, warehouse.read_opening(table))
    return warehouse.live_paths(initial_load_table)[0]


def install_schema(
    spark: SparkSession,
    schema: str,
    source_dir: str,
    location: str,
    data_by_table: Mapping[Table, DataFrame],
) -> None:
    """Idempotently create the schema and tables, and populate any empty tables, matching columns by name."""
    create_schema(spark, schema, source_dir, location)

    def install_table(table: Table, df: DataFrame) -> None:
        name = quote_identifier(schema, table.name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet")
        if spark.table(name).isEmpty():
            df.select(*spark.table(name).columns).write.insertInto(name)

    run_concurrently(
        spark,
        *(partial(install_table, table, df) for table, df in data_by_table.items()),
    )


def profile_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Return row and null counts for each column of each table in the schema, scanning each table once."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(quote_identifier(schema, table_name))
        column_stats = [
            F.struct(
                F.lit(column.lower()).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
            )
            for position, column in enumerate(df.columns, start=1)
        ]
        stats_df = df.agg(F.array(*column_stats).alias("columns"))
        return stats_df.select(
            F.lit(table_name.lower()).alias("table_name"), F.inline("columns")
        )

    tables = (
        spark.sql(f"SHOW TABLES IN {quote_identifier(schema)}")
        .filter("NOT isTemporary")
        .collect()
    )
    return union_all(profile_table(table.tableName) for table in tables)
