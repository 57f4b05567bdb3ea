import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.encoding import resolve_tokenizer_path
from cardwarden.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from cardwarden.llm.stages import PACKING_VOCABULARY
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.llm.test_encoding import build_reference_tokenizer
from tests.support.compare import assert_same_rows, collect_rows


def validate_and_count_sequences(packed_df, capacity):
    """Return the sequence count, asserting that IDs are consecutive and pieces fit without gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=14), st.integers(0, 70), st.booleans())
def test_subset_sum_finds_largest_total_within_capacity(lengths, capacity, stop_at_fit):
    totals = {0}
    for length in lengths:
        totals |= {total + length for total in totals if total + length <= capacity}
    subset = solve_subset_sum(
        list(Counter(lengths)), Counter(lengths), capacity, stop_at_fit
    )
    assert sum(subset.elements()) == max(totals) and subset <= Counter(lengths)


def test_plan_fills_two_sequences_where_best_fit_decreasing_needs_three():
    assert plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(1, 10**10 // (length + 100)) for length in range(1, 1025)
    }
    patterns = plan_sequences(histogram, 1024)
    planned_counts = Counter()
    for pieces, repeats in patterns:
        planned_counts.update(
            {length: copies * repeats for length, copies in pieces.items()}
        )
    assert planned_counts == histogram and len(patterns) < 5000
    assert (
        sum(repeats for _, repeats in patterns)
        < 1.001 * sum(n * count for n, count in histogram.items()) / 1024
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer = build_reference_tokenizer(PACKING_VOCABULARY)
    capacity = 512
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    packed_df = pack_pieces(
        split_into_pieces(
            docs, resolve_tokenizer_path(PACKING_VOCABULARY), capacity, end_id=1
        ),
        capacity,
    )
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_rows(assemble_sequences(packed_df))
    }
    actual = [
        (doc_id, piece, start, tuple(sequences[sequence_id][offset : offset + length]))
        for doc_id, piece, start, length, sequence_id, offset in collect_rows(
            packed_df.drop("ids")
        )
    ]
    encoded = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]
    assert_same_rows(actual, expected)
    assert validate_and_count_sequences(packed_df, capacity) == len(sequences)


def test_packs_skewed_length_distribution(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 37, id % 61 + 1) AS length"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df).selectExpr("*", "'stale' AS Offset"), 100
    )
    assert packed_df.columns == [
        *pieces_df.columns,
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert (
        validate_and_count_sequences(packed_df, 100)
        <= 1.01 * pieces_df.groupBy().sum("length").first()[0] / 100
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []),
                resolve_tokenizer_path(PACKING_VOCABULARY),
                8,
                end_id=1,
            ),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 9), (2, 0, 0), (3, 0), (4, 0, 8)],
            ),
            8,
        )
