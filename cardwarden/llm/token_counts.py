"""Greedy WordPiece token counting in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

The vocabulary is stored as a byte trie. When a node has no edge for the next byte, its failure link gives the state
that greedy matching would reach after popping the longest matching pieces, and its pop count gives the number of
pieces popped. Each byte is read only once, and the pieces themselves are never materialized.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.llm.batches import TextKernel, apply_text_kernel, split_on_whitespace

# Prefix of word-initial pieces; it never occurs inside a word. All other pieces are continuation pieces.
WORD_START = b" "
UNKNOWN = -1

_ROOT_NODE = 0


class PieceAutomaton:
    def __init__(self, pieces: Iterable[bytes]):
        pieces = set(pieces)
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)},
            key=len,
        )
        node_ids = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        self._edges = {
            node_ids[prefix[:-1]] << 8 | prefix[-1]: node_ids[prefix]
            for prefix in prefixes
        }
        self._links, self._pops = [UNKNOWN], [0]
        for prefix in prefixes:
            link, pops = (
                (_ROOT_NODE, 1)
                if prefix in pieces
                else self._fall_back(node_ids[prefix[:-1]], prefix[-1])
            )
            self._links.append(link)
            self._pops.append(pops)

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links from ``node`` until one has an edge for ``byte``; return the child and pop count."""
        pops = 0
        while node != UNKNOWN:
            pops += self._pops[node]
            node = self._links[node]
            if child := self._edges.get(node << 8 | byte):
                return child, pops
        return UNKNOWN, 0

    def count(self, word: bytes) -> int:
        """Return the number of greedy longest-match pieces in ``word``, or ``UNKNOWN`` if it cannot be tokenized."""
        get_child = self._edges.get
        node = _ROOT_NODE
        n_pieces = 0
        for byte in WORD_START + word:
            child = get_child(node << 8 | byte)
            if child is None:
                child, pops = self._fall_back(node, byte)
                n_pieces += pops
            node = child
        while node > _ROOT_NODE:
            n_pieces += self._pops[node]
            node = self._links[node]
        return n_pieces if node == _ROOT_NODE else UNKNOWN


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row; counts are 0 for null or empty text.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized with ``pieces``
    counts as a single unknown token. Duplicate rows and null ids are processed like any other row, other columns are
    ignored, and empty input gives empty output.
    """
    broadcast_pieces = docs.sparkSession.sparkContext.broadcast(sorted(pieces))

    def make_kernel() -> TextKernel:
        automaton = PieceAutomaton(broadcast_pieces.value)

        def count_batch(texts: pa.Array) -> pa.Array:
            words = split_on_whitespace(texts)
            n_pieces = np.fromiter(
                map(automaton.count, words.vocabulary.view(pa.binary()).to_pylist()),
                np.int64,
            )
            totals = [
                np.diff(words.bounds),
                words.total(np.maximum(n_pieces, 1)),
                words.total(n_pieces == UNKNOWN),
            ]
            return pa.StructArray.from_arrays(
                totals, ["n_words", "n_tokens", "n_unknown"]
            )

        return count_batch

    counts = apply_text_kernel(
        make_kernel, "n_words long, n_tokens long, n_unknown long", slice_bytes=16 << 20
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces of a WordPiece or byte-level vocabulary from a ``tokenizers`` JSON file."""
    model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
    if subword_prefix := model.get("continuing_subword_prefix"):
        return parse_wordpiece_vocab(model["vocab"], subword_prefix)
    if model.get("end_of_word_suffix"):
        raise ValueError(
            f"{path} marks the ends of words; longest-match counting needs their beginnings"
        )
    # Byte-level vocabularies map printable Latin-1 bytes (except space) to themselves, and the rest to U+0100 onward.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = {
        256 + index: byte
        for index, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    return [token.translate(byte_decoder).encode("latin-1") for token in model["vocab"]]


def parse_wordpiece_vocab(
    vocab: Iterable[str], subword_prefix: str = "##"
) -> list[bytes]:
    """Convert a WordPiece vocabulary, whose continuation tokens start with ``subword_prefix``, to byte pieces."""
    return [
        (
            token.removeprefix(subword_prefix).encode()
            if token.startswith(subword_prefix)
            else WORD_START + token.encode()
        )
        for token in vocab
    ]
