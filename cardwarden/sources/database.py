"""Export tables to a relational database over JDBC with exactly-once semantics."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.relational import union_all
from cardwarden.runtime import materialize, generate_unique_name
from cardwarden.sources.paths import Folder
from cardwarden.tables import get_max_text_length

URL_SETTING = "spark.cardwarden.export.url"

# Suffix of the overflow table, which stores rows whose strings exceed the length limit only in UTF-16 code units.
_WIDE_SUFFIX = "_wide"

_SQL_TYPES = {
    "timestamp_ntz": "timestamp",
    "int": "integer",
    "double": "double precision",
}


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _any_text_exceeds(df: DataFrame, length_fn: Callable[[str], Column]) -> Column:
    exceeds_limit = [
        length_fn(name) > get_max_text_length(name) for name in _get_string_columns(df)
    ]
    return F.array_contains(F.array(*exceeds_limit), True).eqNullSafe(True)


def too_long(df: DataFrame) -> Column:
    """Return a predicate that is true when any string exceeds its column's declared length in characters."""
    return _any_text_exceeds(df, F.length)


def _utf16_length(name: str) -> Column:
    return F.length(name) + F.regexp_count(name, F.lit(r"[\x{10000}-\x{10FFFF}]"))


def _build_column_ddl(df: DataFrame, units_per_character: int) -> str:
    def to_sql_type(name: str, dtype: str) -> str:
        return (
            f"varchar({get_max_text_length(name) * units_per_character})"
            if dtype == "string"
            else _SQL_TYPES.get(dtype, dtype)
        )

    return ", ".join(
        f'"{name}" {to_sql_type(name, dtype)}' for name, dtype in df.dtypes
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database that supports standard SQL. ``connections`` limits how many tasks connect concurrently."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, folder: str) -> Database:
        """Return the database at the session's ``URL_SETTING``, falling back to an ``embedded`` one in ``folder``."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark, folder)

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Create a Derby database in a local folder. Requires local mode, since only this process can open it."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {URL_SETTING} to a JDBC URL"
            )
        database_folder = Folder(spark, folder)
        database_folder.create()
        path = database_folder.qualified.removeprefix("file:")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{path}/database;create=true")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table``, creating the table with explicit column types if it does not exist.

        Derby measures string length in UTF-16 code units. Rows that fit the limit in characters but not in code
        units are written untruncated to an overflow table with wider columns, which ``read`` includes.
        """
        if self.url.startswith("jdbc:derby:"):
            is_wide = _any_text_exceeds(df, _utf16_length) & ~too_long(df)
            if not df.filter(is_wide).isEmpty():
                self._append_once(
                    table + _WIDE_SUFFIX, df.filter(is_wide), units_per_character=2
                )
                df = df.filter(~is_wide)
        self._append_once(table, df, units_per_character=1)

    def _append_once(self, table: str, df: DataFrame, units_per_character: int) -> None:
        """Write uniquely keyed rows to a staging table, then deduplicate and insert them in a single statement.
        Spark commits each task separately, so a task retried after its commit would otherwise duplicate rows.
        """
        string_columns = _get_string_columns(df)
        # Encode null strings with a flag column: Spark binds them as CLOBs, which some databases reject for varchar.
        staging_df = materialize(
            df.withColumns(
                {
                    f"{name}_given": F.col(name).isNotNull().cast("int")
                    for name in string_columns
                }
            )
            .fillna("", string_columns)
            .withColumn("row_key", F.monotonically_increasing_id()),
            "export",
        )
        column_list = ", ".join(f'"{name}"' for name in df.columns)
        select_list = ", ".join(
            (
                f'CASE WHEN "{name}_given" = 1 THEN "{name}" END'
                if name in string_columns
                else f'"{name}"'
            )
            for name in df.columns
        )
        staging_table = generate_unique_name("landing")
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            if not self._has_table(connection, table):
                statement.execute(
                    f'CREATE TABLE "{table}" ({_build_column_ddl(df, units_per_character)})'
                )
            statement.execute(
                f'CREATE TABLE "{staging_table}" ({_build_column_ddl(staging_df, units_per_character)})'
            )
            try:
                self._send(staging_df, staging_table)
                count_result = statement.executeQuery(
                    f'SELECT count(*) FROM "{staging_table}"'
                )
                count_result.next()
                distinct_keyword = (
                    "" if count_result.getLong(1) == staging_df.count() else "DISTINCT"
                )
                subquery = (
                    f'(SELECT {distinct_keyword} * FROM "{staging_table}") AS landed'
                )
                statement.execute(
                    f'INSERT INTO "{table}" ({column_list}) SELECT {select_list} FROM {subquery}'
                )
            finally:
                statement.execute(f'DROP TABLE "{staging_table}"')

    def read(self, table: str, batch_dates: Sequence[date] = ()) -> DataFrame:
        """Read all rows of ``table``. If the expected ``batch_dates`` are given, read date ranges in parallel."""
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
        if batch_dates:
            reader = reader.options(
                partitionColumn="batch_date",
                lowerBound=min(batch_dates).isoformat(),
                upperBound=(max(batch_dates) + timedelta(days=1)).isoformat(),
                numPartitions=min(self.connections, len(batch_dates)),
            )
        with self._connect() as connection:
            table_names = (
                [table, table + _WIDE_SUFFIX]
                if self._has_table(connection, table + _WIDE_SUFFIX)
                else [table]
            )
        return union_all(
            reader.jdbc(self.url, f'"{name}"', properties=dict(self.properties))
            for name in table_names
        )

    def _send(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(
            self.url, f'"{table}"', mode="append", properties=dict(self.properties)
        )

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    @staticmethod
    def _has_table(connection, table: str) -> bool:
        with closing(
            connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
        ) as result_set:
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
        return False
