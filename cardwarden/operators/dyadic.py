"""Dyadic interval join keys for matching positions to ranges without materializing every pair.

A cell is an aligned interval of 1, 2, 4, ... positions. A range decomposes into a logarithmic number of disjoint
cells, and a position belongs to one cell of each size. A position is in a range if and only if they share a cell,
and they never share more than one, so per-cell totals add up to the totals over the matching ranges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_LEVELS = 64


def _levels_for_length(length: Column) -> Column:
    """Return the levels whose cell size is at most ``length``."""
    return F.sequence(F.lit(0), F.length(F.bin(length)) - 1)


def _cell_index(position: Column, level: Column) -> Column:
    return F.call_function("shiftright", position, level)


def cells_containing(position: Column, num_positions: Column) -> Column:
    """Return the cells that contain ``position``, a zero-based index into ``num_positions`` positions."""
    return F.transform(
        _levels_for_length(num_positions),
        lambda level: _cell_index(position, level) * _NUM_LEVELS + level,
    )


def cells_covering(start: Column, stop: Column) -> Column:
    """Decompose the non-empty, half-open range ``[start, stop)`` into cells."""

    def boundary_cells(level: Column) -> Column:
        first = _cell_index(start - 1, level) + 1
        last = _cell_index(stop, level) - 1
        # Only the first and last cells in the range can lack a sibling; the rest merge at the next level up.
        return F.array(
            F.when(
                (first <= last) & (first.bitwiseAND(1) == 1),
                first * _NUM_LEVELS + level,
            ),
            F.when(
                (first <= last) & (last.bitwiseAND(1) == 0), last * _NUM_LEVELS + level
            ),
        )

    return F.array_compact(
        F.flatten(F.transform(_levels_for_length(stop - start), boundary_cells))
    )
