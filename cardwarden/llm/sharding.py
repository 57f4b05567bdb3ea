"""Sharding along a Hilbert curve through several metadata columns, in built-in functions only.

Rows that are close on the curve are close in every dimension, so each shard spans a small box, and a reader that
filters on any of the columns can skip most shards by their ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.corpus import nest_columns, unnest_columns
from cardwarden.operators.ordering import with_running_totals
from cardwarden.runtime import materialize


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, its ``shard`` from 0, and its ``slot`` there, gapless from 0 along the curve.

    Every dimension, of any ordered type, is cut at exact quantiles into ``2 ** bits`` cells; null is the least
    value. Shards differ by at most one row or, given a column of ``weight``, stay within one row's weight of an even
    share; null and negative weights count as 0. Rows in one cell are ordered by a hash of all their columns, so a
    crowded cell spreads over tasks and shards, and repeated rows each get a slot. The three results replace columns
    of their names, all other columns are carried along, and no rows give no rows.
    """
    values = {f"value_{axis}": F.col(name) for axis, name in enumerate(dimensions)}
    size = (
        F.greatest(F.col(weight).cast("long"), F.lit(0))
        if weight
        else F.lit(1).cast("long")
    )
    stored = materialize(nest_columns(rows, weight=size, **values), "shard_input")
    indexed = with_hilbert_index(
        _quantize(stored, list(values), bits), list(values), bits, "curve_index"
    )
    keyed = indexed.select(
        "row",
        "weight",
        "curve_index",
        F.xxhash64(F.col("row").cast("string")).alias("tie"),
    )
    ordered = with_running_totals(
        keyed, ["curve_index", "tie"], {"rank": F.lit(1), "reached": F.col("weight")}
    )

    total = stored.agg(F.sum("weight")).first()[0] or 1
    before = (F.col("reached") - F.col("weight")).cast("decimal(20)")
    shard = F.least(
        F.call_function("div", before * n_shards, F.lit(total)), F.lit(n_shards - 1)
    ).cast("int")
    cut = ordered.withColumn("shard", shard)
    # One row per shard.
    firsts = F.broadcast(cut.groupBy("shard").agg(F.min("rank").alias("first")))
    slot = F.col("rank") - F.col("first")
    return unnest_columns(
        cut.join(firsts, "shard"),
        curve_index=F.col("curve_index"),
        shard=F.col("shard"),
        slot=slot,
    )


def write_shards(
    sharded: DataFrame, folder: str, dimensions: Sequence[str]
) -> DataFrame:
    """Store the rows under ``data/shard=N`` in slot order, and under ``ranges`` the box that each file spans.

    A large shard is written by several tasks, as files that each hold one run of slots. Returns the ranges.
    """
    runs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    runs.write.partitionBy("shard").parquet(f"{folder}/data")
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(f"{folder}/data")
    boxes = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    ranges = stored.groupBy("shard", F.col("_metadata.file_path").alias("file")).agg(
        F.struct(*boxes).alias("box")
    )
    ranges.write.parquet(f"{folder}/ranges")
    return sharded.sparkSession.read.parquet(f"{folder}/ranges")


def with_hilbert_index(
    rows: DataFrame, axes: Sequence[str], bits: int, name: str
) -> DataFrame:
    """Replace the integer columns ``axes``, each below ``2 ** bits``, by their place on the curve.

    This is the transform of Skilling, "Programming the Hilbert curve" (2004), with one projection per step.
    """
    if not 0 < len(axes) * bits < 64:
        raise ValueError("the index must take between 1 and 63 bits")
    rows = rows.withColumns({axis: F.col(axis).cast("long") for axis in axes})
    lead = axes[0]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {level}) = 1"
            swap = f"(({lead} ^ {axis}) & {below})"
            changes = {
                axis: f"{axis} ^ if({is_set}, 0, {swap})",
                lead: f"{lead} ^ if({is_set}, {below}, {swap})",
            }
            rows = rows.withColumns(
                {column: F.expr(change) for column, change in changes.items()}
            )
    digits = [
        f"(({axis} >> {level}) & 1)" for level in range(bits) for axis in reversed(axes)
    ]
    gray = rows.withColumn(
        name,
        F.expr(
            " | ".join(f"({digit} << {place})" for place, digit in enumerate(digits))
        ),
    )
    halvings = (F.expr(f"{name} ^ ({name} >> {1 << power})") for power in range(6))
    return reduce(
        lambda done, step: done.withColumn(name, step), halvings, gray.drop(*axes)
    )


def _quantize(rows: DataFrame, values: Sequence[str], bits: int) -> DataFrame:
    """Replace each value by the cell in which its middle row falls when all rows are ordered by that value."""
    axis_of = F.grouping_id(*values).alias("axis")
    counts = rows.groupingSets([[value] for value in values], *values).agg(
        axis_of, F.count("*").alias("n")
    )
    ranked = with_running_totals(counts, ["axis", *values], {"reached": F.col("n")})
    n_rows = max(rows.count(), 1)
    cell = F.floor(
        ((F.col("reached") - F.col("n")) % n_rows + F.col("n") / 2)
        / n_rows
        * (1 << bits)
    )
    starts = ranked.groupBy("axis", cell.alias("cell")).agg(
        F.min(F.struct(*values)).alias("start")
    )

    def steps(place: int) -> Column:
        axis = (1 << len(values)) - 1 - (1 << len(values) - 1 - place)
        step = F.struct(F.col("start")[values[place]].alias("start"), "cell")
        return F.sort_array(F.collect_list(F.when(F.col("axis") == axis, step))).alias(
            values[place]
        )

    # A single row of at most ``2 ** bits`` steps per dimension.
    table = materialize(starts.agg(*map(steps, range(len(values)))), "quantiles")
    for value in values:
        rows = _lookup_quantile_bucket(rows, value, table.select(value).scalar(), bits)
    return rows


def _lookup_quantile_bucket(
    rows: DataFrame, value: str, steps: Column, bits: int
) -> DataFrame:
    """Replace ``value`` by the cell of the last step that starts at or before it, found by binary search."""
    rows = rows.withColumns({"steps": steps, "place": F.lit(0)})
    for level in reversed(range(bits)):
        further = f"place + {1 << level}"
        rows = rows.withColumn(
            "place",
            F.expr(f"if(get(steps, {further}).start <= {value}, {further}, place)"),
        )
    return rows.withColumn(value, F.expr("get(steps, place).cell")).drop(
        "steps", "place"
    )
