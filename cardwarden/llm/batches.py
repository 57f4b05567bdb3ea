"""Helpers for running vectorised kernels over a text column in Arrow slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm.corpus import sanitized_text

SLICE_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# A batch includes the row that exceeds this limit, so leave headroom for it to still fit in two slices.
_BATCH_BYTES = SLICE_BYTES * 15 // 8

TextKernel = Callable[[pa.Array], pa.Array]


def prepare_udf_text() -> Column:
    """Return ``sanitized_text`` as a Python UDF input and cap the session's Arrow batch size.

    Spark's default text batches use hundreds of megabytes of off-heap memory. Because evaluation is lazy, the lower
    limit stays set on the session. An explicitly configured limit is left unchanged.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, str(_BATCH_BYTES))
    return sanitized_text().alias("text")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + limit, "right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def apply_text_kernel(
    kernel_factory: Callable[[], TextKernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a column from each full ``text`` value, using a kernel that ``kernel_factory`` creates once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for text_slice in slice_texts(texts, slice_bytes):
                yield kernel(texts[text_slice].cast(pa.string()))

    return F.arrow_udf(apply, result_type)(prepare_udf_text())


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values in that view."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and value offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so that each distinct word is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one integer per vocabulary entry, over the words of each text."""
        return np.diff(sizes_to_offsets(word_values[self.codes])[self.bounds])

    def by_text(self) -> Iterator[np.ndarray]:
        return (
            self.codes[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    encoded = pc.dictionary_encode(
        word_lists.values if non_empty.all() else word_lists.values.filter(non_empty)
    )
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def extract_lowercase_words(texts: pa.Array, char_class: str) -> EncodedWords:
    """Lowercase the texts and extract the runs of characters in the regex character class ``char_class``."""
    tokens = split_on_whitespace(texts)
    words = split_on_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), f"[^{char_class}]+", " "
        )
    )
    word_codes = pa.LargeListArray.from_arrays(words.bounds, words.codes).take(
        tokens.codes
    )
    return EncodedWords(
        words.vocabulary,
        word_codes.values.to_numpy(),
        word_codes.offsets.to_numpy()[tokens.bounds],
    )
