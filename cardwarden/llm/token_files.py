"""Read and write a tokenized corpus as flat files that a training data loader can memory-map.

Each part stores a range of documents in ascending ``doc_id`` order, in three headerless little-endian files:

- ``<name>.tokens``: concatenated token ids, as unsigned 16-bit integers, or 32-bit if the vocabulary requires it;
- ``<name>.offsets``: unsigned 64-bit offsets into the tokens file, one per document plus a final end offset;
- ``<name>.doc_ids``: signed 64-bit document ids. Documents with a null id come first and have no entry.

The ``manifest`` Parquet table lists the parts with ``token_base`` and ``doc_base``, the prefix sums that convert
offsets within a part to global offsets. Each task attempt writes under a unique name, and only the attempt that
Spark commits is recorded in the manifest, so a lost executor cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm.batches import (
    SLICE_BYTES,
    from_byte_buffer,
    slice_by_size,
    prepare_udf_text,
    slice_texts,
)
from cardwarden.llm.encoding import ID_TYPE, BroadcastTokenizer
from cardwarden.runtime import materialize
from cardwarden.sources.paths import Folder

OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")

_PART_DDL = "part long, name string, token_type string, n_docs long, n_tokens long"
MANIFEST_DDL = f"{_PART_DDL}, doc_base long, token_base long"

_DOCS_PER_BATCH = SLICE_BYTES // OFFSET_TYPE.itemsize


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to ``folder`` and return the manifest.

    A null or empty text yields only ``end_id``. Duplicate rows are all written; rows with the same id are ordered by
    a hash of their text. Empty input gives an empty manifest. Texts are never truncated, and other columns are
    ignored. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if Folder(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    target = Folder(spark, folder)
    target.create()
    uri = target.uri
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)
    token_type = np.dtype("<u2" if tokenizer.greatest_id < 1 << 16 else "<u4")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        part_id = TaskContext.get().partitionId()
        name = f"part-{part_id:06d}-{uuid.uuid4().hex[:12]}"
        n_docs = 0
        n_tokens = 0
        filesystem, base_path = _locate(uri)
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    filesystem.open_output_stream(f"{base_path}/{name}.{extension}")
                )
                for extension in ("tokens", "offsets", "doc_ids")
            )
            offsets_file.write(np.zeros(1, OFFSET_TYPE))
            for chunk in chain([first_chunk], chunks):
                token_ids, doc_offsets = tokenizer.encoder().encode(chunk["text"])
                tokens_file.write(token_ids.astype(token_type))
                offsets_file.write((n_tokens + doc_offsets[1:]).astype(OFFSET_TYPE))
                doc_ids_file.write(
                    chunk["doc_id"].drop_null().to_numpy().astype(DOC_ID_TYPE)
                )
                n_docs, n_tokens = n_docs + len(chunk), n_tokens + len(token_ids)
        entry = {
            "part": part_id,
            "name": name,
            "token_type": token_type.str,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("tie"),
        prepare_udf_text(),
    )
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    parts = materialize(ordered.mapInArrow(write_part, _PART_DDL), "token_parts")
    window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base_cols = {
        f"{unit}_base": F.sum(f"n_{unit}s").over(window) - F.col(f"n_{unit}s")
        for unit in ("doc", "token")
    }
    parts.withColumns(base_cols).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_DDL).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, global ``start`` offset, ``n_tokens`` and 32-bit ``ids``.

    Files are read a few megabytes at a time, so a part can be much larger than a task's memory.
    """
    uri = Folder(spark, folder).uri

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            for start in range(0, part["n_docs"], _DOCS_PER_BATCH):
                yield from read_documents(
                    uri, part, start, min(start + _DOCS_PER_BATCH, part["n_docs"])
                )

    manifest = read_manifest(spark, folder)
    n_parts = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    partitioned = manifest.repartitionById(n_parts, F.col("part").cast("int"))
    return partitioned.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_documents(
    uri: str, part: Mapping, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the documents in ``[start, stop)`` from the part described by the manifest row ``part``."""
    name = part["name"]
    token_type = np.dtype(part["token_type"])
    offsets = load_file_slice(
        uri, f"{name}.offsets", OFFSET_TYPE, slice(start, stop + 1)
    ).astype(np.int64)
    # Null ids come first and have no entry, so index the non-null ids from the end of the file.
    slice_from_end = slice(start - part["n_docs"], stop - part["n_docs"] or None)
    non_null_ids = pa.array(
        load_file_slice(uri, f"{name}.doc_ids", DOC_ID_TYPE, slice_from_end)
    )
    doc_ids = pa.concat_arrays(
        [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
    )
    for row_slice in slice_by_size(np.diff(offsets), SLICE_BYTES // ID_TYPE.itemsize):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        token_ids = load_file_slice(
            uri, f"{name}.tokens", token_type, slice(bounds[0], bounds[-1])
        ).astype(ID_TYPE)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[row_slice],
                "start": part["token_base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": from_byte_buffer(
                    token_ids, (bounds - bounds[0]) * ID_TYPE.itemsize
                ),
            }
        )


def load_file_slice(
    uri: str, filename: str, dtype: np.dtype, item_slice: slice = slice(None)
) -> np.ndarray:
    """Load a slice of a file as a read-only array, memory-mapped on a local file system and fetched otherwise."""
    filesystem, base_path = _locate(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with open_file(f"{base_path}/{filename}") as source:
        start, stop, _ = item_slice.indices(source.size() // dtype.itemsize)
        if start >= stop:
            return np.zeros(0, dtype)
        source.seek(start * dtype.itemsize)
        return np.frombuffer(source.read_buffer((stop - start) * dtype.itemsize), dtype)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
