import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from cardwarden.llm.queries import document_shards
from cardwarden.llm.sharding import (
    assign_hilbert_shards,
    with_hilbert_index,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    pad_with_conflicting_columns,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows


def validate_and_group_by_shard(sharded_df):
    """Group rows by shard, asserting that slots are consecutive and (shard, slot) follows Hilbert curve order."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    grid_df = create_df(
        spark, ", ".join(f"{axis} int" for axis in axes), cells
    ).selectExpr("*", "array(*) AS cell")
    curve = sorted(
        collect_rows(
            with_hilbert_index(grid_df, list(axes), bits, "index").select(
                "index", "cell"
            )
        )
    )
    assert [index for index, _ in curve] == list(range(len(cells)))
    assert {
        sum(abs(a - b) for a, b in zip(prev, curr))
        for (_, prev), (_, curr) in pairwise(curve)
    } == {1}


def test_filter_on_either_skewed_dimension_prunes_three_quarters_of_shards(
    spark, tmp_path
):
    df = spark.range(4096).selectExpr(
        "id", "exp(id % 64) AS size", "concat('s', 100 + id div 64) AS source"
    )
    ranges_df = write_shards(
        assign_hilbert_shards(df, ["size", "source"], 16),
        str(tmp_path),
        ["size", "source"],
    )
    for predicate in (
        "exp(5) BETWEEN box.size.min AND box.size.max",
        "'s140' BETWEEN box.source.min AND box.source.max",
    ):
        assert ranges_df.where(predicate).select("shard").distinct().count() == 4
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/data").select(*df.columns)),
        collect_rows(df),
    )


def test_shard_weights_are_balanced_despite_key_skew(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "nullif(id % 100, 7) - 1 AS size"
    )
    shards = validate_and_group_by_shard(
        assign_hilbert_shards(df, ["key"], 7, weight="size")
    )
    totals = [sum(max(row.size or 0, 0) for row in shard) for shard in shards.values()]
    assert len(totals) == 7 and all(
        abs(total - sum(totals) / 7) <= 98 for total in totals
    )


def test_preserves_columns_of_edge_case_rows_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded_df = assign_hilbert_shards(
        docs.selectExpr("*", "'stale' AS shard"), ["doc_id", "lang"], 4
    )
    assert sorted(map(len, validate_and_group_by_shard(sharded_df).values())) == [
        3,
        4,
        4,
        4,
    ]
    assert_same_rows(
        collect_rows(sharded_df.drop("curve_index", "shard", "slot")),
        pad_with_conflicting_columns(EDGE_CASE_ROWS),
    )
    assert (
        assign_hilbert_shards(documents(spark, []), ["doc_id", "lang"], 4).count() == 0
    )


def test_document_shards_are_balanced_without_python_udfs_or_single_partition(
    spark, sample_dir
):
    sharded_df = document_shards(spark, sample_dir)
    counts = list(map(len, validate_and_group_by_shard(sharded_df).values()))
    assert len(counts) == 16 and max(counts) - min(counts) <= 1
    expected_sizes = fetch_sql_rows(
        sample_dir, "SELECT doc_id, strlen(coalesce(text, '')) + 1 FROM documents"
    )
    assert_same_rows(collect_rows(sharded_df.select("doc_id", "size")), expected_sizes)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition",
        sharded_df._jdf.queryExecution().executedPlan().toString(),
    )
