import pytest

from cardwarden.graph.clients import group_linked_clients, compute_blacklist_distance
from cardwarden.graph.sql import BLACKLIST_LINK_DISTANCE
from cardwarden.operators import distances
from cardwarden.tables import ACCOUNTS, BLACKLIST, CARDHOLDERS
from tests.support.builders import frame
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)


@pytest.mark.parametrize("block_links", [0, 6])
def test_distances_are_independent_of_block_size(spark, hostile_dir, block_links):
    input_dfs = (
        table.read(spark, hostile_dir) for table in (CARDHOLDERS, ACCOUNTS, BLACKLIST)
    )
    assert_matches_sql(
        compute_blacklist_distance(*input_dfs, block_links),
        connect(hostile_dir),
        BLACKLIST_LINK_DISTANCE,
    )


def test_long_chain_is_fully_traversed(spark):
    clients = [
        {
            "client_id": f"{n:03}",
            "passport_num": str(n // 2),
            "phone": str((n + 1) // 2),
        }
        for n in range(301)
    ]
    input_dfs = (
        frame(spark, CARDHOLDERS, clients),
        ACCOUNTS.empty(spark),
        frame(spark, BLACKLIST, [("0",), ("150",)]),
    )
    expected = [
        (f"{n:03}", *min((abs(n - source), f"{source:03}") for source in (0, 1, 300)))
        for n in range(301)
    ]
    assert_same_rows(collect_rows(compute_blacklist_distance(*input_dfs)), expected)


def test_long_chain_into_large_group_converges_in_few_iterations(spark, monkeypatch):
    cardholders_df = spark.range(5000).selectExpr(
        "lpad(id, 4, '0') AS client_id",
        "string(IF(id < 1000, id div 2, id)) AS passport_num",
        "string(least((id + 1) div 2, 500)) AS phone",
    )
    search_calls = []
    original_search = distances._searched
    monkeypatch.setattr(
        distances, "_searched", lambda df: search_calls.append(1) or original_search(df)
    )
    result_df = compute_blacklist_distance(
        cardholders_df, ACCOUNTS.empty(spark), frame(spark, BLACKLIST, [("0",)]), 1500
    )
    expected = [
        (f"{n:04}", max(min(n, 1000) - 1, 0), "0001" if n else "0000")
        for n in range(5000)
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert len(search_calls) < 25


def test_handles_skewed_phone_shared_by_a_third_of_clients(spark):
    cardholders_df = spark.range(90_000).selectExpr(
        "lpad(id, 5, '0') AS client_id",
        "string(id) AS passport_num",
        "IF(id % 3 = 0, '+0', string(id)) AS phone",
    )
    input_dfs = (
        cardholders_df,
        ACCOUNTS.empty(spark),
        frame(spark, BLACKLIST, [("300",), ("33",)]),
    )
    group_counts_df = (
        group_linked_clients(*input_dfs)
        .groupBy("group_size", "blacklisted_members")
        .count()
    )
    assert_same_rows(
        collect_rows(group_counts_df), [(30_000, 2, 30_000), (1, 0, 60_000)]
    )
    hop_counts_df = (
        compute_blacklist_distance(*input_dfs).groupBy("hops", "nearest_source").count()
    )
    assert_same_rows(
        collect_rows(hop_counts_df),
        [(0, "00033", 1), (0, "00300", 1), (1, "00033", 29_998)],
    )
