"""Read input files with Spark's file sources, either as binary content or as numbered lines."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.runtime import default_settings
from cardwarden.sources.files import list_files
from cardwarden.sources.paths import Folder

# Text files up to this size are read whole to avoid a shuffle. Larger files are split across tasks.
WHOLE_FILE_LIMIT = 32 << 20

_BYTES_PER_TASK = 8 << 20
_BYTE_ORDER_MARK = "\ufeff"


def relative_path(spark: SparkSession, base_dir: str) -> Column:
    """Return the path of each row's source file, relative to ``base_dir``."""
    depth = (
        Folder(spark, base_dir).qualified.replace(":///", ":/").rstrip("/").count("/")
        + 1
    )
    encoded_path = F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))
    encoded_relative_path = F.regexp_replace(
        encoded_path, f"^(?:[^/]*/){{{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_relative_path, F.lit("+"), F.lit("%2B")))


@dataclass(frozen=True)
class FileSet:
    """An explicit set of files. ``sizes`` maps each path, relative to ``folder``, to its size in bytes.

    Paths are passed to Spark individually, because its file listing skips directories that start with ``_`` or ``.``.
    """

    spark: SparkSession
    folder: str
    sizes: Mapping[str, int]
    whole_file_limit: int = WHOLE_FILE_LIMIT

    @classmethod
    def matching(cls, spark: SparkSession, folder: str, pattern: str) -> FileSet:
        """Recursively find the files under ``folder`` whose names match the glob ``pattern``."""
        listing = list_files(spark, folder).collect()
        sizes = {
            path: size
            for path, size in listing
            if fnmatchcase(posixpath.basename(path), pattern)
        }
        return cls(spark, folder, sizes)

    @property
    def small(self) -> FileSet:
        """The files small enough to be read whole by a single task, which preserves line order."""
        return replace(
            self,
            sizes={
                path: size
                for path, size in self.sizes.items()
                if size <= self.whole_file_limit
            },
        )

    @property
    def large(self) -> FileSet:
        return replace(
            self,
            sizes={
                path: size
                for path, size in self.sizes.items()
                if size > self.whole_file_limit
            },
        )

    def empty_files(self) -> DataFrame:
        """Return ``file_path`` and ``file_bytes`` for zero-byte files, which Spark's file sources skip."""
        empty_paths = [path for path, size in self.sizes.items() if not size]
        path_col = F.explode(F.lit(empty_paths).cast("array<string>")).alias(
            "file_path"
        )
        single_row_df = self.spark.range(1, numPartitions=1).filter(
            F.lit(bool(empty_paths))
        )
        return single_row_df.select(path_col, F.lit(b"").alias("file_bytes"))

    def contents(self) -> DataFrame:
        """Return one row per file, with ``file_path`` and ``file_bytes``.

        Spark assumes an open cost of several megabytes per file, so thousands of small files would produce hundreds
        of tasks and as many tiny output files. To avoid this, partitions are coalesced based on the actual data size.
        """
        if not any(self.sizes.values()):
            return self.empty_files()
        path_col = relative_path(self.spark, self.folder).alias("file_path")
        non_empty_df = self._load(self.spark.read.format("binaryFile")).select(
            path_col, F.col("content").alias("file_bytes")
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            sum(self.sizes.values()) // _BYTES_PER_TASK,
        )
        non_empty_df = non_empty_df.coalesce(num_partitions)
        return (
            non_empty_df
            if all(self.sizes.values())
            else non_empty_df.unionByName(self.empty_files())
        )

    def lines(self, per_file_cols: Mapping[str, Column] | None = None) -> DataFrame:
        """Return one row per physical line: ``file_path``, 1-based ``line_no``, and ``line`` without its line feed.

        ``header_no`` is the number of the file's first non-blank line. Expressions in ``per_file_cols`` can reference
        that line as ``header``, and are evaluated once per file instead of once per line.
        """
        per_file_cols = dict(per_file_cols or {})
        lines_df = _split_contents_into_lines(self.small.contents(), per_file_cols)
        if not self.large.sizes:
            return lines_df
        text_df = self.large._load(
            self.spark.read.format("text").option("lineSep", "\n")
        )
        return lines_df.unionByName(
            _number_lines_across_splits(
                text_df, relative_path(self.spark, self.folder), per_file_cols
            )
        )

    def _load(self, reader: DataFrameReader) -> DataFrame:
        paths = [f"{self.folder}/{path}" for path, size in self.sizes.items() if size]
        escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
        # Cap the file listing parallelism; by default Spark launches one listing task per path.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return reader.option("recursiveFileLookup", True).load(escaped_paths)


def is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _split_contents_into_lines(
    files_df: DataFrame, per_file_cols: dict[str, Column]
) -> DataFrame:
    text = F.col("text")
    text_without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    # Text after the last line feed counts as a line only if it is non-empty.
    line_count = F.size("pieces") - F.right(text, F.lit(1)).isin("", "\n").cast("int")
    return (
        files_df.withColumn(
            "text", F.make_valid_utf8(F.col("file_bytes").cast("string"))
        )
        .withColumn("pieces", F.split(text_without_bom, "\n"))
        .withColumn(
            "header_no", F.array_position(F.transform("pieces", is_blank), False)
        )
        .withColumn("header", F.get("pieces", (F.col("header_no") - 1).cast("int")))
        .withColumns(per_file_cols)
        .select(
            "file_path",
            "header_no",
            *per_file_cols,
            F.posexplode(F.slice("pieces", 1, line_count)).alias("at", "line"),
        )
        .selectExpr(
            "file_path", "at + 1L AS line_no", "line", "header_no", *per_file_cols
        )
    )


def _number_lines_across_splits(
    text_df: DataFrame, file_path: Column, per_file_cols: dict[str, Column]
) -> DataFrame:
    """Number the lines within each split, then offset them by the line count of the file's preceding splits."""
    split_keys = ["file_path", "split_start"]
    lines_df = text_df.select(
        file_path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.make_valid_utf8("value").alias("line"),
    )
    numbered_df = lines_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*split_keys).orderBy("read_order")),
    )

    file_window = Window.partitionBy("file_path")
    first_non_blank = F.min(F.when(~is_blank(F.col("line")), F.struct("place", "line")))
    header = F.struct(
        (F.col("offset") + F.col("first.place")).alias("header_no"),
        F.col("first.line").alias("header"),
    )
    splits_df = (
        numbered_df.groupBy(*split_keys)
        .agg(F.max("place").alias("size"), first_non_blank.alias("first"))
        .withColumn(
            "offset",
            F.sum("size").over(file_window.orderBy("split_start")) - F.col("size"),
        )
        .withColumn(
            "head", F.min(F.when(F.col("first").isNotNull(), header)).over(file_window)
        )
        .select(*split_keys, "offset", "head.*")
        .withColumns(per_file_cols)
    )
    line_no = (F.col("offset") + F.col("place")).alias("line_no")
    return numbered_df.join(splits_df, split_keys).select(
        "file_path", line_no, "line", "header_no", *per_file_cols
    )
