"""Derive step durations from a run log whose rows record the run's start time rather than the step's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.clock import SECOND, MICROSECOND, to_micros
from cardwarden.operators.ordering import with_running_totals

LAST_STEP = "build_fraud_report"


def compute_step_durations(log_df: DataFrame) -> DataFrame:
    """Assign run numbers and measure each step's duration from the end of the previous step.

    A run ends at a failed step or at ``LAST_STEP``.
    """
    final_status = F.when(F.col("status") == "failed", "failed").when(
        F.col("process_name") == LAST_STEP, "success"
    )
    run_end_flag = final_status.isNotNull().cast("int")
    steps_df = with_running_totals(
        log_df, ["id"], {"row_no": F.lit(1), "runs_ended": run_end_flag}
    )
    steps_df = steps_df.withColumn("run_no", F.col("runs_ended") - run_end_flag + 1)

    previous_df = steps_df.selectExpr(
        "run_no", "row_no + 1 AS row_no", "end_time AS previous_end"
    )
    outcomes_df = steps_df.filter(final_status.isNotNull()).select(
        "run_no", final_status.alias("outcome")
    )
    duration_micros = to_micros("end_time") - to_micros(
        F.coalesce("previous_end", "start_time")
    )
    return (
        steps_df.join(previous_df, ["run_no", "row_no"], "left")
        .join(outcomes_df, "run_no", "left")
        .select(
            "id",
            "run_no",
            "process_name",
            "status",
            (duration_micros / (SECOND // MICROSECOND)).alias("own_seconds"),
            F.coalesce("outcome", F.lit("unfinished")).alias("run_status"),
        )
    )
