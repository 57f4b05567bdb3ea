"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from collections import Counter

import pytest

from cardwarden.analytics.activity import velocity
from cardwarden.plans.loading import TRANSACTION_LOADER
from cardwarden.registry import get_all_queries
from cardwarden.rules import cities, documents, guessing
from cardwarden.rules.findings import Rulebook, all_hits, newest_hits
from cardwarden.rules.owners import read_owners, with_owner
from cardwarden.tables import STAGED_TRANSACTIONS, TERMINAL_HISTORY, TRANSACTIONS
from cardwarden.terminals.timeline import use_out_of_service


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_tables(settings):
    """Simulate large tables by disabling auto-broadcast joins and lowering the AQE partition size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def skewed_facts(spark):
    """Return transactions in which one card and one terminal each account for a third of the rows."""
    return spark.range(60_000, numPartitions=4).selectExpr(
        "string(xxhash64(id)) AS trans_id",
        "TIMESTAMP_NTZ '2024-02-01' + INTERVAL 30 SECONDS * id AS trans_date",
        "concat('c', IF(id % 3 = 0, 0, id % 5000)) AS card_num",
        "CAST(pmod(hash(id), 9999) AS decimal(18,2)) AS amt",
        "IF(id % 11 = 0, 'REJECT', 'SUCCESS') AS oper_result",
        "concat('t', IF(id % 3 = 1, 0, id % 4999)) AS terminal",
    )


@pytest.mark.parametrize(
    ("job", "lookup"),
    [
        (with_owner, read_owners),
        (documents.expired_uses, read_owners),
        (cities.newest_in_flagged_hours, TERMINAL_HISTORY.read),
        (use_out_of_service, TERMINAL_HISTORY.read),
    ],
)
def test_hot_join_key_triggers_skew_join(
    spark, hostile_dir, large_tables, skewed_facts, job, lookup
):
    result_df = job(skewed_facts, lookup(spark, hostile_dir))
    result_df.toArrow()
    assert "skew=true" in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "job",
    [guessing.guessing_hits, guessing.chain_summaries, guessing.falling_amount_hits],
)
def test_sequence_rules_shuffle_transactions_once_by_card_and_block(
    large_tables, skewed_facts, job
):
    plan = get_executed_plan(job(skewed_facts))
    shuffle_keys = [
        re.sub(r"#\w+", "", key)
        for key in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]
    assert [key for key in shuffle_keys if "trans_id" not in key] == ["card_num, block"]
    assert "Join" not in plan


def test_chain_steps_are_distributed_across_partitions(spark, settings):
    settings({"spark.cardwarden.rowsPerTask": "500"})
    decreasing_rejections_df = spark.range(40 * 30).selectExpr(
        "string(id) AS trans_id",
        "string(id div 30) AS card_num",
        "TIMESTAMP_NTZ '2024-02-01' + INTERVAL 1 SECOND * (id % 30) AS trans_date",
        "CAST(100 - id % 30 AS decimal(18,2)) AS amt",
        "'REJECT' AS oper_result",
    )
    steps_df = guessing.chain_steps(decreasing_rejections_df).selectExpr(
        "spark_partition_id() AS task", "*"
    )
    rows_per_task = Counter(steps_df.toArrow()["task"].to_pylist())
    assert rows_per_task.total() == 40 * sum(range(3, 30))
    assert "Broadcast" not in get_executed_plan(steps_df)
    assert max(rows_per_task.values()) < 1000


def test_transaction_windows_avoid_sliding_range_frames(large_tables, skewed_facts):
    plans = get_executed_plan(velocity(skewed_facts)) + get_executed_plan(
        guessing.guessing_hits(skewed_facts)
    )
    assert set(re.findall(r"RangeFrame, (\w+)", plans)) == {"unboundedpreceding"}


@pytest.mark.parametrize("job", [newest_hits, all_hits])
def test_rules_avoid_forced_broadcasts_and_python_udfs(
    spark, hostile_dir, large_tables, job
):
    plan = get_executed_plan(
        job(TRANSACTIONS.read(spark, hostile_dir), Rulebook.read(spark, hostile_dir))
    )
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
    assert "oper_type" not in plan and "date_of_birth" not in plan


def test_full_rule_set_scans_transactions_twice(spark, hostile_dir, large_tables):
    plan = get_executed_plan(
        newest_hits(
            TRANSACTIONS.read(spark, hostile_dir), Rulebook.read(spark, hostile_dir)
        )
    )
    assert plan.count(f"{TRANSACTIONS.name}.parquet") == 2


def test_single_batch_load_shuffles_staged_rows_and_loaded_keys_once_each(
    spark, hostile_dir, large_tables
):
    staged_df, loaded_df = (
        table.read(spark, hostile_dir) for table in (STAGED_TRANSACTIONS, TRANSACTIONS)
    )
    plan = get_executed_plan(
        TRANSACTION_LOADER.judge(staged_df, loaded_df, one_batch=True)
    )
    assert plan.count("Exchange") == 2 and "Window" not in plan


def test_filter_is_pushed_down_to_file_scan(spark, hostile_dir, large_tables):
    plan = get_executed_plan(get_all_queries()["deleted_terminals"](spark, hostile_dir))
    assert re.search(r"PushedFilters: \[[^\]]*deleted_flg", plan)
