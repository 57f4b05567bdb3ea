"""Exactly-once micro-batch sinks and helpers for replaying stored tables through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.operators.relational import collect_batch_dates, union_all
from cardwarden.runtime import STATE_SETTINGS, default_settings
from cardwarden.sources.warehouse import Warehouse
from cardwarden.tables import Table

COMPACT_EVERY = 25


def build_foreach_batch_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    compact: Sequence[Table] = (),
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch, load_id)`` per micro-batch and checkpoints under ``name``.

    After a failure Spark retries a micro-batch with the same batch ID and rows. The load ID is derived from the job
    name and batch ID, so retries are idempotent: published loads are left unchanged and only the rest are written.

    The tables in ``compact`` use tiered compaction, so both read amplification (loads opened per read) and write
    amplification (rewrites per log row) grow only logarithmically.
    """

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, _make_load_id(name, batch_id))
        completed_batches, tier_size = batch_id + 1, 1
        while completed_batches % (tier_size * COMPACT_EVERY) == 0:
            tier_size *= COMPACT_EVERY
        if tier_size > 1:
            for table in compact:
                warehouse.compact(
                    table, since=_make_load_id(name, completed_batches - tier_size)
                )

    return stream.writeStream.foreachBatch(process_and_compact).option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
    )


def _make_load_id(name: str, batch_id: int) -> str:
    return f"{name}_{batch_id}"


def run_available_now(warehouse: Warehouse, writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    with default_settings(warehouse.spark, STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def build_delivery_filters(rows: DataFrame, deliveries: int) -> list[Column]:
    """Return filters that split ``rows`` into at most ``deliveries`` consecutive ``batch_date`` ranges."""
    dates = collect_batch_dates(rows)
    chunk_size = max(-(-len(dates) // deliveries), 1)
    chunks = (
        dates[start : start + chunk_size] for start in range(0, len(dates), chunk_size)
    )
    return [F.col("batch_date").between(chunk[0], chunk[-1]) for chunk in chunks]


def replay(
    warehouse: Warehouse,
    sources: Mapping[Table, DataFrame],
    job: Callable[..., DataStreamWriter],
    deliveries: int = 2,
) -> None:
    """Replay stored tables through ``job(*streams)`` in batch date order, restarting the job after each delivery."""
    landing = Warehouse(warehouse.spark, f"{warehouse.root}/landing")
    batch_dates = union_all(df.select("batch_date") for df in sources.values())
    for index, delivery_filter in enumerate(
        build_delivery_filters(batch_dates, deliveries)
    ):
        landing.publish_all(
            f"{index:06}",
            {table: df.filter(delivery_filter) for table, df in sources.items()},
        )
        run_available_now(warehouse, job(*map(landing.follow, sources)))
