"""Approximate aggregations using mergeable sketches, so tasks shuffle bounded-size summaries instead of raw values."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.measures import has_card_and_time, is_reject
from cardwarden.operators.relational import skew_join
from cardwarden.tables import Table
from cardwarden.terminals.timeline import latest_cities

DAILY_CARD_SKETCHES = Table(
    "daily_card_sketches",
    "trans_day date, transactions bigint, active_cards binary, rejected_cards binary",
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error of about 0.0004.
_QUANTILE_SKETCH_SIZE = 8192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_card_sketch(condition: Column) -> Column:
    """Build an HLL sketch of cards matching ``condition``, hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.when(condition, F.xxhash64("card_num")), _HLL_LG_CONFIG_K)


def estimate_cards_per_city_day(
    facts: DataFrame, terminal_history: DataFrame
) -> DataFrame:
    """Return the exact transaction count and approximate distinct card count per day and latest terminal city."""
    return (
        skew_join(
            facts.filter(F.col("trans_date").isNotNull()),
            latest_cities(terminal_history),
            "terminal",
            "left",
        )
        .groupBy(F.to_date("trans_date").alias("trans_day"), "terminal_city")
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_estimate(
                _build_card_sketch(F.col("card_num").isNotNull())
            ).alias("approx_cards"),
        )
    )


def daily_card_sketches(facts: DataFrame) -> DataFrame:
    """Build one ``DAILY_CARD_SKETCHES`` row for each day with card activity."""
    return (
        facts.filter(has_card_and_time())
        .groupBy(F.to_date("trans_date").alias("trans_day"))
        .agg(
            F.count("*").alias("transactions"),
            _build_card_sketch(F.lit(True)).alias("active_cards"),
            _build_card_sketch(is_reject()).alias("rejected_cards"),
        )
    )


def estimate_trailing_card_counts(
    sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Merge daily sketches over a trailing window. Late-arriving data may be stored as extra sketches for its day."""
    window_ends = F.explode(
        F.array(*(F.date_add("trans_day", offset) for offset in range(window_days)))
    )
    return (
        sketches.withColumn("period_end", window_ends)
        .groupBy("period_end")
        .agg(
            F.max("trans_day").alias("trans_day"),
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("active_cards")).alias(
                "approx_active_cards"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("rejected_cards")).alias(
                "approx_rejected_cards"
            ),
        )
        .filter(F.col("trans_day") == F.col("period_end"))
        .drop("period_end")
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate amount quantiles per operation type and result, in integer cents so each is an observed amount."""
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amt") * 100).cast("long"), _QUANTILE_SKETCH_SIZE
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(_QUANTILES.values()))
    )
    aggregated = (
        facts.filter(F.col("amt").isNotNull())
        .groupBy("oper_type", "oper_result")
        .agg(
            F.count("*").alias("transactions"),
            quantile_cents.cast("array<decimal(18,0)>").alias("cents"),
        )
    )
    quantile_cols = {
        name: (F.col("cents")[i] / 100).cast("decimal(18,2)")
        for i, name in enumerate(_QUANTILES)
    }
    return aggregated.withColumns(quantile_cols).drop("cents")


def find_heavy_hitters(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find cards and terminals with at least ``min_share`` of all transactions, in one scan with no shuffle by key.

    The count error is less than a tenth of that share. Every key at or above ``min_share`` is returned, and no key
    below half of it is.
    """
    report_threshold = 0.75 * min_share

    def build_top_k_summary(key_kind: str, column: str) -> Column:
        top_k = F.call_function(
            "approx_top_k",
            column,
            F.lit(ceil(2 / min_share) + 1),
            F.lit(ceil(50 / min_share)),
        )
        return F.struct(
            F.lit(key_kind).alias("key_kind"),
            F.count(column).alias("total"),
            top_k.alias("top"),
        )

    return (
        facts.agg(
            F.array(
                build_top_k_summary("card", "card_num"),
                build_top_k_summary("terminal", "terminal"),
            ).alias("summaries")
        )
        .select(F.inline("summaries"))
        .select(
            "key_kind",
            "total",
            F.inline("top").alias("key_value", "approx_transactions"),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_transactions") >= report_threshold * F.col("total"))
        )
        .drop("total")
    )
