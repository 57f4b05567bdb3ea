import random
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from cardwarden.operators import bloom, dyadic, insert_only
from cardwarden.operators.components import connected_components
from cardwarden.operators.ordering import with_running_totals
from cardwarden.tables import BLACKLIST, STAGED_BLACKLIST
from tests.support.builders import frame
from tests.support.compare import assert_same_rows, collect_rows


def test_position_shares_one_dyadic_cell_with_containing_ranges_and_none_with_others(
    spark,
):
    cases_df = spark.range(1, 34).toDF("size")
    for col_name, bounds in (
        ("start", "0, size - 1"),
        ("stop", "start + 1, size"),
        ("position", "0, size - 1"),
    ):
        cases_df = cases_df.withColumn(col_name, F.expr(f"explode(sequence({bounds}))"))
    range_cells = dyadic.cells_covering(F.col("start"), F.col("stop"))
    position_cells = dyadic.cells_containing(F.col("position"), F.col("size"))
    shared_cell_count = F.size(
        F.filter(range_cells, lambda cell: F.array_contains(position_cells, cell))
    )
    assert cases_df.filter(
        shared_cell_count != F.expr("int(position >= start AND position < stop)")
    ).isEmpty()


def test_running_totals_accumulate_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    unsorted_df = spark.range(1000).selectExpr("(id * 37) % 1000 AS id")
    totals_df = with_running_totals(
        unsorted_df, ["id"], {"row_no": F.lit(1), "thirds": F.col("id") % 3}
    )
    assert_same_rows(
        collect_rows(totals_df),
        list(zip(range(1000), range(1, 1001), accumulate(n % 3 for n in range(1000)))),
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(200, 500)), (7000, 7000)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    edges = [(str(src), str(dst)) for src, dst in edges]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (node, min(component))
            for node, component in component_by_node.items()
            if len(component) > 1
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(spark):
    keys_df = spark.range(60_000).selectExpr(
        "string(id) AS key", "id % 3 = 0 AS member"
    )
    probed_df = bloom.probe_filter(
        keys_df, "key", bloom.build_filter(keys_df.filter("member"), "key"), "maybe"
    )
    positive_rates = dict(
        collect_rows(
            probed_df.groupBy("member").agg(F.count_if("maybe") / F.count("*"))
        )
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01


def test_key_is_inserted_from_first_batch_without_conflicts(spark):
    day1, day2, day3 = (date(2024, 2, day) for day in (1, 2, 3))
    conflicting_rows = [
        (day1, "late", day1),
        (None, "late", day1),
        (None, "late", day1),
    ]
    staged_df = frame(
        spark,
        STAGED_BLACKLIST,
        [
            *conflicting_rows,
            *[(day2, "late", day2), (day1, "late", day3), (day2, "late", day3)],
            *[(None, "twice", day1), (None, "twice", day1)],
            *[(day1, "known", day1), (day2, "known", day1), (day1, None, day2)],
        ],
    )
    loaded_keys_df = frame(spark, BLACKLIST, [("known",), ("a",), ("z",)]).select(
        "passport_num"
    )
    classified_df = insert_only.classify_staged_keys(
        staged_df, "passport", loaded_keys_df
    )

    assert_same_rows(
        collect_rows(insert_only.get_rows_to_insert(classified_df)),
        [("late", day2, day2), ("twice", None, day1)],
    )
    assert_same_rows(
        collect_rows(
            insert_only.get_rows_to_quarantine(staged_df, "passport", classified_df)
        ),
        [
            *((*row, "conflicting_key") for row in conflicting_rows),
            (day1, None, day2, "null_key"),
        ],
    )
