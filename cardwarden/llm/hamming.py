"""Hamming-distance similarity join on 64-bit fingerprints, using the generalized pigeonhole principle.

Implements Qin et al., "GPH: Similarity Search in Hamming Space" (2018). If the bits are split into ``m`` parts
whose thresholds sum to ``max_distance - m + 1``, two fingerprints within ``max_distance`` differ in some part by
at most its threshold; a part with threshold -1 is not searched. Each fingerprint uses the thresholds that minimize
its estimated candidate count, which avoids the parts in which its value is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import sizes_to_offsets, slice_by_size
from cardwarden.operators.relational import union_all
from cardwarden.runtime import materialize

FINGERPRINT_BITS = 64
MAX_CELL_ROWS = 512

_SKETCH_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_MAX_PAIRS_PER_BATCH = 1 << 20


class IndexLayout(NamedTuple):
    """The bit mask of each part and a hashed histogram of that part's values over all fingerprints."""

    masks: list[int]
    sketches: np.ndarray


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must have a distinct, non-null long column ``fingerprint`` and is scanned several times. A
    *cell* holds the fingerprints and probes that agree on the bits of a mask. Cells with more than ``max_cell_rows``
    rows are split again using the basic pigeonhole principle on the remaining bits, so no match is lost.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"the distance must be between 0 and {FINGERPRINT_BITS // 4 - 1}"
        )
    layout = fit_index_layout(fingerprints_df, max_distance)
    index_df, masks, edge_dfs = (
        _build_index_and_probes(fingerprints_df, layout, max_distance),
        layout.masks,
        [],
    )
    while masks:
        refined_masks = {
            mask: _refine_mask(mask, max_distance)
            for mask in masks
            if FINGERPRINT_BITS - mask.bit_count() > max_distance
        }
        index_df = materialize(
            index_df.withColumn("key", F.expr("(fingerprint ^ flips) & mask")),
            "hamming_cells",
        )
        # Use a single struct as the join key so that AQE can split a skewed cell; see ``skew_join``.
        keyed_df = index_df.withColumn("cell", F.struct("mask", "key"))
        by_cell = keyed_df.filter(
            F.col("mask").isin(_to_signed(list(refined_masks)))
        ).groupBy("cell")
        oversized_df = by_cell.agg(
            F.count("*").alias("n"), F.bool_or("probes").alias("probed")
        ).filter(f"n > {max_cell_rows}")
        oversized_df = materialize(oversized_df, "hamming_crowds")
        edge_dfs.append(
            _verify_candidates(
                keyed_df.join(oversized_df, "cell", "left_anti"), max_distance
            )
        )
        if oversized_df.filter("probed").isEmpty():
            break
        mask_lookup = F.create_map(
            *(
                F.lit(_to_signed(item))
                for entry in refined_masks.items()
                for item in entry
            )
        )
        to_split_df = keyed_df.join(
            oversized_df.filter("probed"), "cell", "left_semi"
        ).drop("cell")
        index_df = to_split_df.withColumn(
            "mask", F.explode(mask_lookup.cast("map<long, array<long>>")[F.col("mask")])
        )
        masks = sorted(
            {mask for child_masks in refined_masks.values() for mask in child_masks}
        )
    return union_all(edge_dfs)


def fit_index_layout(fingerprints_df: DataFrame, max_distance: int) -> IndexLayout:
    """Compute the masks and histograms in two passes over the fingerprints, each with a fixed-size result."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack((to_bit_matrix(values), np.ones(len(values))))
        return bits.T @ bits

    moments = _aggregate_counts(
        fingerprints_df,
        count_cooccurrences,
        (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1),
    )
    masks = group_bits(
        moments,
        _number_of_parts(
            int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS]), max_distance
        ),
    )

    def build_histograms(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(
                    _hash_to_bucket(values & np.uint64(mask)),
                    minlength=1 << _SKETCH_BITS,
                )
                for mask in masks
            ]
        )

    return IndexLayout(
        masks,
        _aggregate_counts(
            fingerprints_df, build_histograms, (len(masks), 1 << _SKETCH_BITS)
        ),
    )


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack values into a ``[value, bit]`` matrix, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def group_bits(moments: np.ndarray, n_parts: int) -> list[int]:
    """Greedily group correlated bits into equal-width parts, so that skew is concentrated in few of them.

    ``moments[a, b]`` counts the fingerprints with both bits set; an extra, constant last bit gives the totals.
    """
    frequencies = moments / max(moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    means = frequencies[FINGERPRINT_BITS, :FINGERPRINT_BITS]
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(
        frequencies[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    masks = []
    for parts_left in range(n_parts, 0, -1):
        width = len(unassigned) // parts_left
        part = [
            unassigned.pop(
                int(correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(
                    int(correlation[np.ix_(unassigned, part)].sum(axis=1).argmax())
                )
            )
        masks.append(sum(1 << bit for bit in part))
    return masks


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed ``[fingerprint, part]``, using dynamic programming.

    ``costs[fingerprint, part, t + 1]`` is the cost of threshold ``t``, from -1 to the maximum distance. The shifted
    thresholds ``t + 1`` must sum to the maximum distance plus one.
    """
    n_fingerprints, n_parts, n_levels = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for part in range(1, n_parts):
        candidate_costs = np.full((n_fingerprints, n_levels, n_levels), np.inf)
        for allocated in range(n_levels):
            candidate_costs[:, allocated:, allocated] = (
                min_costs[:, : n_levels - allocated] + costs[:, part, allocated, None]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    remaining = np.full(n_fingerprints, n_levels - 1)
    allocated = []
    for backpointer in reversed(backpointers):
        allocated.append(backpointer[np.arange(n_fingerprints), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack([remaining, *reversed(allocated)]) - 1


def _number_of_parts(n_fingerprints: int, max_distance: int) -> int:
    """Return the part count with the lowest estimated cost.

    A few wide parts need more probes, while many narrow parts yield more false positives as the corpus grows.
    """

    def estimate_cost(n_parts: int) -> float:
        width = FINGERPRINT_BITS // n_parts
        thresholds = [
            len(allocation) - 1
            for allocation in np.array_split(range(max_distance + 1), n_parts)
        ]
        n_probes = sum(
            comb(width, n_flips)
            for threshold in thresholds
            for n_flips in range(threshold + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _hash_to_bucket(keys: np.ndarray) -> np.ndarray:
    return (
        (keys ^ keys >> np.uint64(32)) * _HASH_MULTIPLIER
        >> np.uint64(FINGERPRINT_BITS - _SKETCH_BITS)
    ).view(np.int64)


def _split_bit_mask(mask: int) -> list[int]:
    return [1 << bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return wider masks such that any pair within ``max_distance`` agrees on the added bits of at least one."""
    return [
        mask | sum(_split_bit_mask(~mask)[start :: max_distance + 1])
        for start in range(max_distance + 1)
    ]


def _to_signed(masks: int | Sequence[int]) -> int | list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _aggregate_counts(
    fingerprints_df: DataFrame, count_fn, shape: tuple[int, int]
) -> np.ndarray:
    """Sum the count arrays from ``count_fn`` over all fingerprints: first per partition, then by array element."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                count_fn(batch["fingerprint"].to_numpy().view(np.uint64))
                for batch in batches
            ),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.flatnonzero(total), "n": total[total > 0]})

    partial_counts_df = fingerprints_df.select("fingerprint").mapInArrow(
        aggregate_partition, "cell long, n double"
    )
    counts_table = (
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[counts_table["cell"].to_numpy()] = counts_table["n"].to_numpy()
    return total


def _build_index_and_probes(
    fingerprints_df: DataFrame, layout: IndexLayout, max_distance: int
) -> DataFrame:
    """For each fingerprint and part, emit an index row (``flips`` = 0) and one row per additional probe."""
    # Thresholds above an even split plus one would cost more to estimate than they can save.
    max_threshold = min(max_distance, max_distance // len(layout.masks) + 1)
    flips = [
        [
            np.array(
                [sum(bits) for bits in combinations(_split_bit_mask(mask), n_flips)],
                np.uint64,
            )
            for n_flips in range(max_threshold + 1)
        ]
        for mask in layout.masks
    ]
    # Attribute a bucket's count above the median to a hot key, then add the expected random collisions.
    bucket_costs = [
        np.maximum(sketch - np.median(sketch), 0)
        + sketch.sum() / 2 ** mask.bit_count()
        + _PROBE_COST
        for mask, sketch in zip(layout.masks, layout.sketches)
    ]
    masks = np.array(layout.masks, np.uint64)

    def expand_fingerprints(values: np.ndarray) -> Iterator[pa.RecordBatch]:
        costs = np.full((len(values), len(masks), max_distance + 2), np.inf)
        costs[:, :, 0] = 0
        for part, mask in enumerate(masks):
            for n_flips, flip_masks in enumerate(flips[part]):
                probe_costs = bucket_costs[part][
                    _hash_to_bucket((values & mask)[:, None] ^ flip_masks)
                ].sum(axis=1)
                costs[:, part, n_flips + 1] = costs[:, part, n_flips] + probe_costs
        thresholds = allocate_thresholds(costs)
        for part, mask in enumerate(masks):
            for n_flips, flip_masks in enumerate(flips[part]):
                is_probe = thresholds[:, part] >= n_flips
                indices = np.repeat(
                    np.flatnonzero(is_probe | (n_flips == 0)), len(flip_masks)
                )
                yield pa.record_batch(
                    {
                        "mask": np.full(len(indices), mask).view(np.int64),
                        "fingerprint": values[indices].view(np.int64),
                        "flips": np.resize(flip_masks, len(indices)).view(np.int64),
                        "probes": is_probe[indices],
                    }
                )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(
            _MAX_PAIRS_PER_BATCH // max(len(part_flips[-1]) for part_flips in flips), 1
        )
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(values), chunk_size):
                yield from expand_fingerprints(values[start : start + chunk_size])

    return fingerprints_df.select("fingerprint").mapInArrow(
        expand_partition, "mask long, fingerprint long, flips long, probes boolean"
    )


def _verify_candidates(rows: DataFrame, max_distance: int) -> DataFrame:
    """Compare each cell's probes with its members, and reduce the matches to edges that preserve connectivity."""
    cells_df = rows.groupBy("mask", "key").agg(
        F.collect_set(F.when(F.col("probes"), F.col("fingerprint"))).alias("probes"),
        F.collect_set(F.when(F.col("flips") == 0, F.col("fingerprint"))).alias(
            "members"
        ),
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_probes, n_members = (
                pc.list_value_length(column).to_numpy().astype(np.int64)
                for column in batch.columns
            )
            for batch_slice in slice_by_size(
                n_probes * n_members, _MAX_PAIRS_PER_BATCH
            ):
                probes, members = (
                    column[batch_slice].flatten().to_numpy() for column in batch.columns
                )
                pairs_per_probe = np.repeat(
                    n_members[batch_slice], n_probes[batch_slice]
                )
                shifts = (
                    np.repeat(
                        sizes_to_offsets(n_members[batch_slice])[:-1],
                        n_probes[batch_slice],
                    )
                    - sizes_to_offsets(pairs_per_probe)[:-1]
                )
                one = np.repeat(probes, pairs_per_probe)
                other = members[
                    np.arange(len(one)) + np.repeat(shifts, pairs_per_probe)
                ]
                is_match = (one < other) & (
                    np.bitwise_count((one ^ other).view(np.uint64)) <= max_distance
                )
                yield pa.record_batch(
                    list(_to_star_edges(one[is_match], other[is_match])),
                    ["one", "other"],
                )

    # Both fingerprints of a pair probe for each other, so only the smaller one needs to find the larger.
    candidates_df = cells_df.filter(
        F.array_min("probes") < F.array_max("members")
    ).select("probes", "members")
    return candidates_df.mapInArrow(verify_partition, "one long, other long")


def _to_star_edges(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one edge from each node to the minimum node of its connected component."""
    nodes, endpoints = np.unique(np.concatenate((one, other)), return_inverse=True)
    roots = np.arange(len(nodes))
    low, high = np.sort(endpoints.reshape(2, -1), axis=0)
    while (low != high).any():
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
        low, high = np.sort((roots[low], roots[high]), axis=0)
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
