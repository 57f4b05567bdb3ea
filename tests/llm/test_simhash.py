import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardwarden.llm import hamming
from cardwarden.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    pad_with_conflicting_columns,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_edges_brute_force(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in product(fingerprints, repeat=2)
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints():
    """Generate long chains of nearby fingerprints, a dense cluster varying in a few bits, and singletons."""
    rng = random.Random(8)
    fingerprints = {rng.getrandbits(64) for _ in range(200)} | {0, 2**63, 2**64 - 1}
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprints.add(
                fingerprint := fingerprint
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    centre = rng.getrandbits(64)
    varying_bits = rng.sample(range(64), 22)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(2, 5)))
        for _ in range(500)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    ("distance", "n_parts", "max_cell_rows"),
    [(2, 3, 512), (2, 3, 12), (3, 2, 60), (0, 1, 512)],
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, monkeypatch, distance, n_parts, max_cell_rows
):
    monkeypatch.setattr(hamming, "_number_of_parts", lambda *_: n_parts)
    fingerprints = make_clustered_fingerprints()
    edges_df = hamming.find_hamming_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), distance, max_cell_rows
    )
    assert find_connected_components(
        fingerprints, collect_rows(edges_df)
    ) == find_connected_components(
        fingerprints, find_edges_brute_force(fingerprints, distance)
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(2).random((200, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row_costs, thresholds in zip(
        costs, hamming.allocate_thresholds(costs).tolist()
    ):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: row_costs[range(3), np.add(allocation, 1)].sum(),
        )


def test_groups_correlated_bits_and_uses_fewer_parts_for_large_corpus():
    bits = np.random.default_rng(4).integers(0, 2, (2000, 65)).astype(float)
    bits[:, 64] = 1
    bits[:, [20, 41, 63]] = bits[:, [3]]
    masks = hamming.group_bits(bits.T @ bits, 3)
    correlated_mask = sum(1 << bit for bit in (3, 20, 41, 63))
    assert sum(masks) == 2**64 - 1 and any(
        mask & correlated_mask == correlated_mask for mask in masks
    )
    assert [
        hamming._number_of_parts(n_fingerprints, 2)
        for n_fingerprints in (10**6, 10**10)
    ] == [3, 2]


def test_grouping_and_deduplication_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, generate_text(12, 90).upper()),
        (None, generate_text(13, 30)),
        (None, generate_text(13, 30) + " "),
    ]
    rows += [
        (100 + n, f"{generate_text(n % 3, 400)} {generate_text(n, n % 7)}")
        for n in range(90)
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_edges_brute_force(set(fingerprints), 2)
    )

    def get_min_doc_id(fingerprint):
        ids = (
            doc_id
            for (doc_id, _), doc_fingerprint in zip(rows, fingerprints)
            if doc_fingerprint in components[fingerprint] and doc_id is not None
        )
        return min(ids, default=None)

    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(collect_rows(find_near_duplicate_groups(docs)), expected)
    assert max(map(len, components.values())) > 3

    deduplicated_rows = collect_rows(drop_near_duplicates(docs))
    assert set(deduplicated_rows) <= set(pad_with_conflicting_columns(rows))
    representatives = [
        (row[0], components[compute_reference_fingerprint(row[1])])
        for row in deduplicated_rows
    ]
    assert_same_rows(
        representatives,
        [
            (get_min_doc_id(min(members)), members)
            for members in set(components.values())
        ],
    )
