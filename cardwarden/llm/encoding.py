"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardwarden.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    slice_texts,
)

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 24 << 20
_BYTES_PER_CALL = 16 << 10

# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"
# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_UNICODE_SPACE_BYTES = np.array([0x80, 0x81, 0x9A, 0xA0, 0xC2], np.uint8)

# Normalizers and pre-tokenizers for which no token spans a chunk boundary from ``_find_chunk_offsets``.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LOCAL_PRE_TOKENIZERS = (
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class BroadcastTokenizer:
    """A tokenizer file that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.greatest_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast(
            {"settings": (tokenizer_json, end_id)}
        )

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder, stored on the broadcast value so that later tasks reuse its cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(*worker_state["settings"])
        return worker_state["encoder"]


class CachingEncoder:
    """Produces the same ids as the tokenizer, but only calls it for uncached chunks (mostly single words).

    Special token strings are encoded as plain text, so that a document cannot inject a document boundary.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, memo_bytes: int = _CACHE_BYTES
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts_words = _is_word_local(config)
        self._word_end = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marks_word[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
        self._end_id = end_id
        self._memo_bytes = memo_bytes
        self._chunks = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        data, text_offsets = to_byte_buffer(texts.cast(pa.string()))
        chunk_offsets = (
            _find_chunk_offsets(data, text_offsets)
            if self._cuts_words
            else np.unique(text_offsets)
        )
        id_bytes, id_byte_offsets = to_byte_buffer(
            self._look_up(from_byte_buffer(data, chunk_offsets))
        )
        offsets = (
            id_byte_offsets[np.searchsorted(chunk_offsets, text_offsets)].astype(
                np.int64
            )
            // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, tokenizing cache misses and updating the LRU cache."""
        encoded = pc.dictionary_encode(chunks)
        unique_chunks = encoded.dictionary
        positions = pc.index_in(self._chunks, value_set=unique_chunks)
        hits = positions.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(unique_chunks)), hits, assume_unique=True)
        is_word = (
            np.array(
                pc.match_substring_regex(
                    unique_chunks.take(misses).view(pa.string()), r"^ \pL+$"
                )
            )
            & self._cuts_words
        )
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        new_ids = [
            *self._tokenize_words(unique_chunks.take(word_misses)),
            *self._tokenize(unique_chunks.take(other_misses)),
        ]
        unordered_ids = pa.concat_arrays(
            [self._ids.filter(positions.is_valid()), *new_ids]
        )
        ids = unordered_ids.take(
            np.argsort(np.concatenate((hits, word_misses, other_misses)))
        )

        self._chunks = pa.concat_arrays(
            [unique_chunks, self._chunks.filter(positions.is_null())]
        )
        self._ids = pa.concat_arrays([ids, self._ids.filter(positions.is_null())])
        capacity = (
            len(self._chunks)
            * self._memo_bytes
            // max(self._chunks.nbytes + self._ids.nbytes, 1)
        )
        self._chunks, self._ids = self._chunks[:capacity], self._ids[:capacity]
        return ids.take(encoded.indices)

    def _tokenize(self, chunks: pa.Array) -> Iterator[pa.Array]:
        for batch_slice in slice_texts(chunks, _BYTES_PER_CALL):
            texts = chunks[batch_slice].view(pa.string()).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            offsets = (
                sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
                * ID_TYPE.itemsize
            )
            yield from_byte_buffer(
                np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets
            )

    def _tokenize_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Tokenize chunks of a space followed by letters as one concatenated text, which is much faster.

        Every word has a word-boundary token. If each has exactly one, the ids are split on those tokens; otherwise
        this falls back to ``_tokenize``.
        """
        for batch_slice in slice_texts(words, _BYTES_PER_CALL):
            text = to_byte_buffer(words[batch_slice])[0].tobytes().decode()
            ids = np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
            boundaries = np.flatnonzero(self._marks_word[ids])
            if len(boundaries) == len(words[batch_slice]):
                offsets = (
                    np.append(0, boundaries + 1)
                    if self._word_end
                    else np.append(boundaries, len(ids))
                )
                yield from_byte_buffer(ids, offsets * ID_TYPE.itemsize)
            else:
                yield from self._tokenize(words[batch_slice])


def _is_word_local(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    model = config["model"]
    suffixes = ("", model.get("end_of_word_suffix") or "")
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and config["pre_tokenizer"] in _WORD_LOCAL_PRE_TOKENIZERS
        and all(token["special"] for token in config["added_tokens"])
        and model["type"] == "BPE"
        and not model.get("dropout")
        and all(
            symbol + suffix in model["vocab"]
            for symbol in ByteLevel.alphabet()
            for suffix in suffixes
        )
    )


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split between texts, where spaces or newlines begin, and between an ASCII letter and an ASCII non-letter."""
    is_visible = data > 0x20
    is_visible[1:] &= (data[1:] < 0x80) | ~np.isin(
        data[:-1], _UNICODE_SPACE_BYTES, kind="sort"
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
