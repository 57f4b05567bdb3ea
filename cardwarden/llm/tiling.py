"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of word sequences."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def compute_rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash (mod 2 ** 64) of each window of ``width`` 64-bit words, in O(n) for any width."""
    if len(words) < width:
        return np.zeros(0, np.int64)
    inverse_powers = np.full(len(words), _HASH_BASE_INVERSE, np.uint64).cumprod()
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), (words.view(np.uint64) * inverse_powers).cumsum())
    )
    powers = np.full(len(words), _HASH_BASE, np.uint64).cumprod()[width - 1 :]
    return ((prefix_sums[width:] - prefix_sums[:-width]) * powers).view(np.int64)


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked words as a tile, until none has at least ``min_match`` words.

    Ties are broken by earliest position in the item, then in the document. The search width starts at the longest
    possible match and is halved each pass, so the many short matches are only searched for among the remaining words.
    """
    item_unmarked = np.ones(len(item), bool)
    doc_unmarked = np.ones(len(doc), bool)
    tiles, width = [], min(len(item), len(doc))
    while width >= min_match and item_unmarked.sum() >= min_match:
        heap = sorted(
            _find_maximal_matches(item, doc, item_unmarked, doc_unmarked, width)
        )
        while heap:
            neg_length, i, j = heapq.heappop(heap)
            unmarked = (
                item_unmarked[i : i - neg_length] & doc_unmarked[j : j - neg_length]
            )
            if unmarked.all():
                tiles.append(Tile(i, j, -neg_length))
                item_unmarked[i : i - neg_length] = doc_unmarked[j : j - neg_length] = (
                    False
                )
                continue
            for is_unmarked, run in groupby(unmarked.tolist()):
                length = len(list(run))
                if is_unmarked and length >= width:
                    heapq.heappush(heap, (-length, i, j))
                i, j = i + length, j + length
        width = max(width // 2, min_match) if width > min_match else 0
    return tiles


def _iter_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    marked_cumsum = np.concatenate(([0], np.cumsum(~unmarked)))
    starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
    return zip(starts.tolist(), compute_rolling_hashes(words, width)[starts].tolist())


def _find_maximal_matches(
    item: np.ndarray,
    doc: np.ndarray,
    item_unmarked: np.ndarray,
    doc_unmarked: np.ndarray,
    width: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, doc_start)`` for each maximal unmarked match of at least ``width`` words."""
    starts_by_hash = defaultdict(list)
    for i, window_hash in _iter_unmarked_windows(item, item_unmarked, width):
        starts_by_hash[window_hash].append(i)
    end_by_diagonal: dict[int, int] = {}
    for j, window_hash in _iter_unmarked_windows(doc, doc_unmarked, width):
        for i in starts_by_hash.get(window_hash, ()):
            if end_by_diagonal.get(j - i, 0) > j:
                continue
            limit = min(len(item) - i, len(doc) - j)
            matches = (
                (item[i : i + limit] == doc[j : j + limit])
                & item_unmarked[i : i + limit]
                & doc_unmarked[j : j + limit]
            )
            length = limit if matches.all() else int(matches.argmin())
            end_by_diagonal[j - i] = j + length
            if length >= width:
                yield -length, i, j
