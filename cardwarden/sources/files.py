"""Spark jobs that list, write and move individual files.

Spark's built-in data sources are unsuitable because they skip empty files and generate their own output file names.
``file_path`` is always relative to the folder passed to the function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden.sources import file_tasks
from cardwarden.sources.file_tasks import SharedFolder, concat_chunks_by_path, iter_rows
from cardwarden.sources.paths import Folder

cloudpickle.register_pickle_by_value(file_tasks)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition files across all cores, unless the source table already has at least one input file per core.

    AQE sizes partitions by row size, which greatly underestimates the cost of processing a file.
    """
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if len(files_df.inputFiles()) >= parallelism
        else files_df.repartition(parallelism, "file_path")
    )


def flat_map_files(
    files_df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Call ``func(*row)`` for each file on the executors and return the resulting rows as a DataFrame."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            if results := list(func(*row)):
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return files_df.mapInArrow(process_batches, schema)


def _flat_map_in_folder(
    files_df: DataFrame,
    folder: str,
    func: Callable[..., Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    return flat_map_files(
        files_df,
        partial(func, SharedFolder(Folder(files_df.sparkSession, folder).uri)),
        schema_ddl,
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for every file under ``folder``, listing subfolders in parallel."""
    schema_ddl = "file_path string, size_bytes bigint"
    seed_df = spark.range(1, numPartitions=1)
    top_level_df = _flat_map_in_folder(
        seed_df,
        folder,
        lambda shared_folder, _: shared_folder.entries("", recursive=False),
        schema_ddl,
    )

    def expand_entry(
        shared_folder: SharedFolder, path: str, size: int | None
    ) -> Iterable[tuple]:
        return (
            shared_folder.entries(path, recursive=True)
            if size is None
            else [(path, size)]
        )

    return _flat_map_in_folder(
        repartition_files(top_level_df), folder, expand_entry, schema_ddl
    ).where(F.col("size_bytes").isNotNull())


def add_checksums(files_df: DataFrame, folder: str) -> DataFrame:
    """Add the ``sha256`` of each file to the result of ``list_files``."""
    return _flat_map_in_folder(
        repartition_files(files_df.select("file_path", "size_bytes")),
        folder,
        lambda shared_folder, path, size: [(path, size, shared_folder.sha256(path))],
        "file_path string, size_bytes bigint, sha256 string",
    )


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` to its ``file_path``."""

    def write_file(
        shared_folder: SharedFolder, path: str, content: bytes
    ) -> Iterable[tuple]:
        shared_folder.write(path, [content])
        return [(path,)]

    Folder(files_df.sparkSession, folder).create()
    _force_evaluation(
        _flat_map_in_folder(
            repartition_files(files_df.select("file_path", "file_bytes")),
            folder,
            write_file,
            "file_path string",
        )
    )


def write_chunks(chunks_df: DataFrame, folder: str) -> None:
    """Write one file per ``file_path`` from its binary ``chunk`` values, which must be contiguous in one partition."""
    target_folder = Folder(chunks_df.sparkSession, folder)
    target_folder.create()
    shared_folder = SharedFolder(target_folder.uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, path_chunks in groupby(
            concat_chunks_by_path(batches), key=itemgetter(0)
        ):
            shared_folder.write(path, map(itemgetter(1), path_chunks))
            yield pa.record_batch({"file_path": [path]})

    _force_evaluation(
        chunks_df.select("file_path", F.col("chunk").cast("binary")).mapInArrow(
            write_partition, "file_path string"
        )
    )


def move_files(moves_df: DataFrame, folder: str, new_folder: str) -> int:
    """Move each ``file_path`` to its ``new_path`` in ``new_folder`` and return the number of files moved."""
    target_folder = Folder(moves_df.sparkSession, new_folder)
    target_folder.create()
    destination = SharedFolder(target_folder.uri)
    results_df = _flat_map_in_folder(
        repartition_files(moves_df.select("file_path", "new_path")),
        folder,
        lambda shared_folder, path, new_path: [
            (shared_folder.move(path, destination, new_path),)
        ],
        "moved boolean",
    )
    return results_df.where("moved").count()
