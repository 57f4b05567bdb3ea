"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, which has at most
``capacity`` entries regardless of corpus size. Each piece is then assigned a position from its rank among pieces
of the same length. The packing is therefore global: its quality does not degrade with more partitions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    prepare_udf_text,
    slice_texts,
)
from cardwarden.llm.corpus import nest_columns, unnest_columns
from cardwarden.llm.encoding import ID_TYPE, BroadcastTokenizer
from cardwarden.runtime import materialize

# Approximate number of salt buckets per shuffle partition when ranking pieces of equal length.
_SALTS_PER_PARTITION = 4


class PackingPattern(NamedTuple):
    """The piece count per length for one sequence, and the number of sequences that use this pattern."""

    pieces: dict[int, int]
    repeats: int


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer than ``capacity`` tokens
    are split, into full pieces and a remainder. A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows and null ids are processed like any other row. Other columns are ignored, and empty input gives
    empty output.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                token_ids, doc_offsets = tokenizer.encoder().encode(
                    batch["text"][row_slice]
                )
                piece_counts = -(-np.diff(doc_offsets) // capacity)
                doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_index = (
                    np.arange(len(doc_index))
                    - sizes_to_offsets(piece_counts)[doc_index]
                )
                piece_offsets = np.append(
                    doc_offsets[doc_index] + piece_index * capacity, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": piece_index * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": from_byte_buffer(
                            token_ids, piece_offsets * ID_TYPE.itemsize
                        ),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), prepare_udf_text())
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` within that sequence.

    Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``. The assignment order for pieces
    of equal length depends on ``key`` and the number of shuffle partitions; duplicate rows each get a position.
    Other columns are preserved, except that the two output columns overwrite existing columns of the same name.
    """
    nested = materialize(
        nest_columns(pieces, length=F.col("length").cast("int"), draw=F.xxhash64(*key)),
        "pieces",
    )
    histogram = dict(
        nested.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = _build_slot_table(plan_sequences(histogram, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_position(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        first_rank, length, first_sequence, offset, copies = slots[
            np.searchsorted(slots[:, 0], rank, "right") - 1
        ].T
        repeat, copy = np.divmod(rank - first_rank, copies)
        return pa.StructArray.from_arrays(
            [first_sequence + repeat, offset + copy * length], ["sequence_id", "offset"]
        )

    assigned = _rank_by_length(nested, histogram).withColumn(
        "place", lookup_position("rank")
    )
    return unnest_columns(
        assigned, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan: start each sequence with the longest remaining piece and fill it with minimum slack.

    Among combinations with equal slack, one made of long pieces is fastest to find and nearly always reaches the
    lower bound on the sequence count. If it does not, a second plan is tried that prefers the lengths with the most
    remaining tokens, so that a very common length is not left over with no other pieces to fill its gaps.
    """

    def count_sequences(patterns: list[PackingPattern]) -> int:
        return sum(pattern.repeats for pattern in patterns)

    plan = _pack_minimum_slack(histogram, capacity, common_first=False)
    if (count_sequences(plan) - 1) * capacity < sum(
        length * count for length, count in histogram.items()
    ):
        return plan
    return min(
        plan,
        _pack_minimum_slack(histogram, capacity, common_first=True),
        key=count_sequences,
    )


def _pack_minimum_slack(
    histogram: Mapping[int, int], capacity: int, common_first: bool
) -> list[PackingPattern]:
    """Build minimum-slack patterns, repeating each until its pieces run out, since it stays optimal until then."""
    remaining = dict(histogram)
    lengths = sorted(remaining)
    patterns = []
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        candidates = lengths[: bisect_right(lengths, capacity - longest)][::-1]
        if common_first:
            candidates.sort(key=lambda length: length * remaining[length])
        pieces = solve_subset_sum(
            candidates, remaining, capacity - longest, stop_at_fit=not common_first
        )
        remaining[longest] += 1
        pieces[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pieces.items())
        patterns.append(
            PackingPattern(dict(sorted(pieces.items(), reverse=True)), repeats)
        )
        for length, copies in pieces.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                lengths.remove(length)
    return patterns


def solve_subset_sum(
    lengths: Sequence[int],
    available: Mapping[int, int],
    capacity: int,
    stop_at_fit: bool,
) -> Counter:
    """Select the pieces from ``available`` with the largest total length that fits within ``capacity``.

    ``reachable`` is a bitset in which bit ``s`` is set if some combination sums to ``s``. ``lengths`` are processed
    in order, stopping at the first exact fit if ``stop_at_fit`` is set. Backtracking takes as many copies as
    possible of the last length processed.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length in lengths:
        if stop_at_fit and reachable >> capacity:
            break
        history.append((length, reachable))
        remaining, copies = min(available[length], capacity // length), 1
        while remaining:
            reachable |= (reachable << length * copies) & mask
            remaining -= copies
            copies = min(2 * copies, remaining)
    total, selected = reachable.bit_length() - 1, Counter()
    while total:
        length, prev_reachable = history.pop()
        copy_counts = range(min(available[length], total // length), -1, -1)
        if copies := next(
            copies
            for copies in copy_counts
            if prev_reachable >> (total - length * copies) & 1
        ):
            selected[length] = copies
            total -= length * copies
    return selected


def _build_slot_table(patterns: Sequence[PackingPattern]) -> np.ndarray:
    """Return (first rank, length, first sequence, offset, copies) per pattern and length, sorted by length."""
    rows, first_sequence = [], 0
    for pieces, repeats in patterns:
        offset = 0
        for length, copies in pieces.items():
            rows.append((length, first_sequence, offset, copies, copies * repeats))
            offset += length * copies
        first_sequence += repeats
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return np.column_stack((sizes_to_offsets(table[:, 4])[:-1], table[:, :4]))


def _rank_by_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank all pieces from 0 by ascending length. Skewed lengths are salted (``lane``) and ranked in parallel."""
    total_salts = _SALTS_PER_PARTITION * int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_size = sum(histogram.values()) // total_salts + 1
    skew_map = [
        n
        for length, count in histogram.items()
        if count > salt_size
        for n in (length, count // salt_size + 1)
    ]
    n_salts = F.coalesce(
        F.create_map(*map(F.lit, [0, 1, *skew_map]))[F.col("length")], F.lit(1)
    )
    salted = pieces.withColumn("lane", F.pmod("draw", n_salts))

    # There is at most one bucket per length plus ``total_salts`` more, so an unpartitioned window is safe here.
    window = Window.orderBy("length", "lane").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_sizes = salted.groupBy("length", "lane").count()
    offsets = bucket_sizes.select(
        "length", "lane", (F.sum("count").over(window) - F.col("count")).alias("base")
    )
    numbered = salted.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("draw")),
    )
    return numbered.join(offsets, ["length", "lane"]).withColumn(
        "rank", F.col("base") + F.col("number") - 1
    )
