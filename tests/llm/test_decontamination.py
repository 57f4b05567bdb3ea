import random
import re
from itertools import product, takewhile

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.corpus import BENCHMARK
from cardwarden.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from cardwarden.llm.tiling import find_greedy_tiles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    pad_with_conflicting_columns,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def find_tiles_brute_force(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def rank_match(i, d):
        return (
            -len(
                list(takewhile(lambda pair: pair[0] == pair[1], zip(item[i:], doc[d:])))
            ),
            i,
            d,
        )

    while True:
        neg_length, i, d = min(
            (
                rank_match(*offsets)
                for offsets in product(range(len(item)), range(len(doc)))
            ),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, d, -neg_length))
        item[i : i - neg_length], doc[d : d - neg_length] = [
            "marked in item"
        ] * -neg_length, ["marked in doc"] * -neg_length


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_running_karp_rabin_tiling_matches_brute_force(item, doc, min_match):
    actual = find_greedy_tiles(
        np.array(item, np.int64), np.array(doc, np.int64), min_match
    )
    assert actual == find_tiles_brute_force(item, doc, min_match)


def test_seed_join_finds_all_overlapping_pairs(spark):
    rng = random.Random(6)
    phrases = [generate_text(n, rng.randint(2, 7)) for n in range(14)]
    items = [
        (n, " ".join([phrases[0], *rng.choices(phrases, k=rng.randint(0, 4))]))
        for n in range(25)
    ]
    docs = [
        (
            n,
            ". ".join(
                rng.choices([*phrases, generate_text(n + 99, 9)], k=rng.randint(0, 9))
            ),
        )
        for n in range(60)
    ]
    expected = []
    for (doc_id, text), (item_id, item) in product(docs, items):
        tiles = find_tiles_brute_force(item.split(), re.findall(r"\w+", text), 4)
        if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5:
            expected.append((doc_id, item_id, coverage, tuple(tiles)))
    overlaps = find_overlaps(
        documents(spark, docs + docs[:9]),
        create_df(spark, BENCHMARK.ddl, items + items[:9]),
    )
    actual = [
        (row.document.doc_id, *row[1:3], tuple(map(tuple, row.tiles)))
        for row in overlaps.collect()
    ]
    assert len(expected) > 100
    assert_same_rows(actual, expected)


def test_detects_reordered_passages_among_edge_case_rows(spark):
    passages = [generate_text(100 + n, 6) for n in range(4)]
    items = [
        (1, " ".join(passages)),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, generate_text(200, 10)),
    ]
    contaminated_rows = [
        (
            20,
            f"{generate_text(1, 30_000)}\n{'; so, '.join(reversed(passages)).upper()}!",
        ),
        (None, f"{passages[3]} and {passages[1]}"),
        (10, generate_text(200, 10)),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (21, " ".join([passages[0]] * 9))]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    benchmark = create_df(spark, BENCHMARK.ddl, items)
    assert_same_rows(
        collect_rows(flag_contaminated(docs, benchmark)),
        [
            (20, True, 1, 1, 1.0, 4),
            (None, True, 1, 1, 0.5, 2),
            (10, True, 1, None, 1.0, 1),
        ]
        + [(doc_id, False, 0, None, 0.0, 0) for doc_id, _ in clean_rows],
    )
    assert_same_rows(
        collect_rows(drop_contaminated(docs, with_conflicting_columns(benchmark))),
        pad_with_conflicting_columns(clean_rows),
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), create_df(spark, BENCHMARK.ddl, [])
    ).count() == len(EDGE_CASE_ROWS)
