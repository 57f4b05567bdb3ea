"""Measure window partition sizes in the query plans of the DataFrames a job writes."""

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter


class WindowSize(NamedTuple):
    rows: int
    largest_group: int


def _scala_seq_to_list(seq):
    return [seq.apply(i) for i in range(seq.size())]


def _collect_window_sizes(spark, plan):
    if plan.nodeName() == "Window":
        input_jdf = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
            spark._jsparkSession, plan.child()
        )
        counts_df = (
            DataFrame(input_jdf, spark)
            .groupBy(*(key.name() for key in _scala_seq_to_list(plan.partitionSpec())))
            .count()
        )
        yield WindowSize(
            *counts_df.selectExpr(
                "ifnull(sum(count), 0)", "ifnull(max(count), 0)"
            ).first()
        )
    for child in _scala_seq_to_list(plan.children()):
        yield from _collect_window_sizes(spark, child)


def record_window_sizes(monkeypatch):
    """Patch Parquet writes and return a list that collects a WindowSize for each Window node in their plans."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        sizes.extend(
            _collect_window_sizes(
                writer._spark, writer._df._jdf.queryExecution().optimizedPlan()
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return sizes
