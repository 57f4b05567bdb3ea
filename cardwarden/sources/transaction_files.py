"""Parse the transaction feed: semicolon-delimited UTF-8 text with a header row and decimal commas.

Spark's CSV reader assumes the same column order in every file, reads ``1046,40`` as 104640 and does not provide line
numbers, so the output of ``FileSet.lines`` is parsed with column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.text import (
    parse_amount,
    parse_timestamp,
    quote_field,
    split_fields,
    unquote,
)
from cardwarden.operators.relational import with_columns_no_pushdown, union_all
from cardwarden.sources.files import write_chunks
from cardwarden.sources.inbox import extract_file_date
from cardwarden.sources.scans import FileSet, is_blank, strip_carriage_return
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import STAGED_TRANSACTIONS, Table

SEPARATOR = ";"
FEED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)

REJECTED_LINES = Table(
    "quarantine_lines",
    "file_path string, line_no bigint, batch_date date, reason string, raw_line string",
)
# The transaction staging table, plus lineage columns for each row's source file and line number.
STAGED_TRANSACTIONS_WITH_LINEAGE = Table(
    STAGED_TRANSACTIONS.name,
    f"{STAGED_TRANSACTIONS.ddl}, file_path string, line_no bigint",
)

_LINES_PER_CHUNK = 50_000


def _read_records(files: FileSet, separator: str, **per_file_cols: Column) -> DataFrame:
    """Read the non-blank lines of files with a valid date in their name, as ``raw_line`` and split into ``fields``."""
    lines_df = (
        files.lines({"batch_date": extract_file_date(), **per_file_cols})
        .filter(F.col("batch_date").isNotNull() & ~is_blank(F.col("line")))
        .withColumn("raw_line", strip_carriage_return(F.col("line")))
    )
    return with_columns_no_pushdown(
        lines_df, {"fields": split_fields(F.col("raw_line"), separator)}
    )


def _value_or_null(field: Column) -> Column:
    return F.when(~field.isin("", '""'), unquote(field))


def parse_files(files: FileSet, separator: str = SEPARATOR) -> DataFrame:
    """Parse each data line using its own file's header. ``reason`` holds the rejection reason, or null if valid."""
    header_names = F.transform(
        split_fields(strip_carriage_return(F.col("header")), separator), unquote
    )
    field_indices = F.transform(
        F.lit(list(FEED_COLUMNS)),
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )
    records_df = _read_records(
        files, separator, places=field_indices, width=F.size(header_names)
    ).filter("line_no > header_no")

    fields_df = with_columns_no_pushdown(
        records_df,
        {
            name: F.expr(f"get(fields, places[{i}])")
            for i, name in enumerate(FEED_COLUMNS)
        },
    )
    unquoted_df = fields_df.withColumns(
        {name: _value_or_null(F.col(name)) for name in FEED_COLUMNS}
    )
    typed_df = with_columns_no_pushdown(
        unquoted_df,
        {
            "time": parse_timestamp(F.col("transaction_date")),
            "money": parse_amount(F.col("amount")),
        },
    )
    reason = (
        F.when(F.size("fields") != F.col("width"), "field_count")
        .when(
            F.col("transaction_date").isNotNull() & F.col("time").isNull(),
            "bad_timestamp",
        )
        .when(F.col("amount").isNotNull() & F.col("money").isNull(), "bad_amount")
    )
    validated_df = typed_df.withColumns(
        {"reason": reason, "transaction_date": F.col("time"), "amount": F.col("money")}
    )
    return validated_df.select(*FEED_COLUMNS, *REJECTED_LINES.columns)


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).select(
        *STAGED_TRANSACTIONS.columns, "file_path"
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNotNull()).select(*REJECTED_LINES.columns)


def stage_lines(warehouse: Warehouse, load_id: str, files: FileSet) -> None:
    """Parse the files into the staging and quarantine tables in a single pass, unless the load already exists."""
    if not warehouse.has(STAGED_TRANSACTIONS_WITH_LINEAGE, load_id):
        is_rejected = F.col("reason").isNotNull()
        warehouse.publish_split(
            load_id,
            parse_files(files),
            {
                REJECTED_LINES: is_rejected,
                STAGED_TRANSACTIONS_WITH_LINEAGE: ~is_rejected,
            },
        )


def convert_to_csv(files: FileSet, output_dir: str) -> None:
    """Write a ``.csv`` copy of each transaction file with the same fields, including the header and invalid records.

    A small file is converted and written by the task that reads it. A large file is converted in parallel chunks,
    which a single task then concatenates.
    """
    csv_line = F.array_join(
        F.transform("fields", lambda field: quote_field(unquote(field), ",")), ","
    )

    def to_csv_chunks(file_set: FileSet) -> DataFrame:
        """Convert each line to a CSV chunk. Blank lines become empty chunks, so all-blank files are still written."""
        lines_df = file_set.lines({"batch_date": extract_file_date()}).filter(
            F.col("batch_date").isNotNull()
        )
        records_df = lines_df.withColumn(
            "fields", split_fields(strip_carriage_return(F.col("line")), SEPARATOR)
        )
        chunk = F.when(is_blank(F.col("line")), "").otherwise(
            F.concat(csv_line, F.lit("\n"))
        )
        return records_df.select("file_path", "line_no", chunk.alias("chunk"))

    def write_csv(chunks_df: DataFrame) -> None:
        write_chunks(
            chunks_df.withColumn(
                "file_path", F.regexp_replace("file_path", r"\.txt\z", ".csv")
            ),
            output_dir,
        )

    empty_files_df = (
        files.empty_files()
        .filter(extract_file_date().isNotNull())
        .select("file_path", F.lit("").alias("chunk"))
    )
    write_csv(union_all([to_csv_chunks(files.small), empty_files_df]))
    if files.large.sizes:
        sorted_chunks = F.sort_array(F.collect_list(F.struct("line_no", "chunk")))[
            "chunk"
        ]
        part_no = F.expr(f"line_no div {_LINES_PER_CHUNK}").alias("part")
        parts_df = (
            to_csv_chunks(files.large)
            .groupBy("file_path", part_no)
            .agg(F.array_join(sorted_chunks, "").alias("chunk"))
        )
        write_csv(
            parts_df.repartition("file_path").sortWithinPartitions("file_path", "part")
        )
