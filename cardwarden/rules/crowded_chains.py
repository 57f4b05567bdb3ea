"""Skew-tolerant versions of the ``chains`` steps, for hot cards whose time blocks are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.clock import MICROSECOND, to_micros
from cardwarden.functions.measures import has_card_and_time, is_reject, is_success
from cardwarden.operators.crowding import HotKeys
from cardwarden.operators.ordering import running_across_tasks
from cardwarden.operators.relational import skew_join, top_k_per_group, union_all
from cardwarden.operators.time_blocks import ZERO_DURATION
from cardwarden.rules.chains import (
    CARD_BLOCK_KEY,
    split_attempts_into_blocks,
    compute_cell_totals,
    aggregate_chains_and_candidates,
    qualifies,
)
from cardwarden.runtime import materialize

ATTEMPT_COLUMNS = ("trans_id", "card_num", "trans_date", "amt", "oper_result")


def deciding_attempts(
    facts: DataFrame, min_chain_len: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Reduce each timestamp of a hot card to the few transactions that determine which chains qualify.

    The smallest amounts and the largest rejections determine whether a chain is long enough. Those rows, the two
    smallest successes and the smallest amount after the smallest success determine whether it is disqualified.
    The last success is kept as the candidate, with the timestamp's success count as its weight in ``stands_for``;
    all other rows have weight zero. With ``extra_keys``, this also holds after any filter on those columns.
    """
    group_keys = ("card_num", "trans_date", *extra_keys)
    success_stats = (
        facts.filter(is_success())
        .groupBy(*group_keys)
        .agg(
            F.min_by("trans_id", F.expr("struct(amt IS NULL, amt, trans_id)")).alias(
                "least_id"
            ),
            F.max("trans_id").alias("last_id"),
            F.count("*").alias("successes"),
        )
    )
    success_lookup = success_stats.selectExpr(
        "card_num", "trans_date AS marked_at", "least_id", "last_id", "successes"
    )
    is_last_success = F.col("trans_id") == F.col("last_id")
    # A row is ranked under each criterion that gives it a non-null score, and the lowest scores are kept.
    ranking_criteria = {
        "smallest": F.col("amt"),
        "largest rejection": F.when(is_reject(), -F.col("amt")),
        "smallest success": F.when(is_success(), F.col("amt")),
        "smallest after that": F.when(
            F.col("trans_id") > F.col("least_id"), F.col("amt")
        ),
        "last success": F.when(is_last_success, 0),
    }
    scored_attempts = (
        skew_join(
            facts,
            success_lookup,
            "card_num",
            "left",
            F.col("trans_date") == F.col("marked_at"),
        )
        .select(
            "*",
            F.posexplode(F.array(*ranking_criteria.values())).alias("contest", "merit"),
        )
        .filter(F.col("merit").isNotNull())
    )
    order_cols = [F.asc("merit"), F.asc("trans_id")]
    top_attempts = top_k_per_group(
        scored_attempts,
        [*group_keys, "least_id", "contest"],
        order_cols,
        max(min_chain_len, 2),
        "place",
    )
    weight = F.max(F.when(is_last_success, F.col("successes")).otherwise(0))
    return top_attempts.groupBy(*facts.columns).agg(weight.alias("stands_for"))


def condense_skewed_cards(
    facts: DataFrame, min_chain_len: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Apply ``deciding_attempts`` to hot cards and keep all other transactions with ``stands_for`` set to 1."""
    return HotKeys.among(facts, "card_num", "trans_date").route(
        facts.select(*ATTEMPT_COLUMNS, *extra_keys),
        lambda df: df.withColumn("stands_for", F.lit(1)),
        lambda df: deciding_attempts(df, min_chain_len, extra_keys),
    )


def compute_skewed_cell_totals(attempts: DataFrame, span: timedelta) -> DataFrame:
    """Run ``compute_cell_totals`` over all pairs, without requiring a block or a cell to fit in one task."""
    chain_starts = materialize(
        attempts.filter("is_anchor").select(*CARD_BLOCK_KEY, "tick").distinct(),
        "chain_starts",
    )
    start_counts = chain_starts.groupBy(
        "card_num", F.col("block").alias("sized_block")
    ).agg(F.count("*").alias("in_block"))
    numbered_attempts = _filter_in_range_of_starts(
        attempts, chain_starts, CARD_BLOCK_KEY, ZERO_DURATION, span
    )
    attempts_with_counts = skew_join(
        numbered_attempts,
        start_counts,
        "card_num",
        condition=F.col("block") == F.col("sized_block"),
    )
    return compute_cell_totals(
        attempts_with_counts.drop("sized_block"), running=running_across_tasks
    )


def find_skewed_hits(
    facts: DataFrame, span: timedelta, min_chain_len: int, carry: Sequence[str]
) -> DataFrame:
    """Find hits for cards with so many distinct timestamps that they remain hot after ``deciding_attempts``."""
    chains = aggregate_chains_and_candidates(
        compute_skewed_cell_totals(split_attempts_into_blocks(facts, span), span)
    )
    chain_starts = chains.filter(qualifies(min_chain_len)).select(
        "card_num", "tick", F.col("trans_date").alias("first_start")
    )
    chain_starts = materialize(
        running_across_tasks(
            chain_starts, ["card_num"], ["tick"], {"number": F.lit(1)}
        ),
        "chain_starts",
    )
    successes = facts.filter(has_card_and_time() & is_success()).withColumn(
        "tick", to_micros("trans_date")
    )
    hits = _filter_in_range_of_starts(
        successes, chain_starts, ["card_num"], MICROSECOND, span
    )
    return skew_join(
        hits,
        chain_starts.drop("tick"),
        "card_num",
        condition=F.expr("number = too_old + 1"),
    ).selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        *carry,
        "so_far - too_old AS chains",
        "first_start",
    )


def sweep_skewed_thresholds(
    attempts: DataFrame, span: timedelta, min_chain_lens: Sequence[int]
) -> DataFrame:
    """Return each qualifying chain (``is_chain``) and each hit ``candidate`` per ``min_chain_len``.

    Intended for the same cards as ``find_skewed_hits``.
    """
    exploded_lengths = F.explode(F.lit(list(min_chain_lens))).alias("min_chain_len")
    chains = aggregate_chains_and_candidates(
        compute_skewed_cell_totals(split_attempts_into_blocks(attempts, span), span)
    ).select("*", exploded_lengths)
    partition_cols = ["card_num", "min_chain_len"]
    chain_starts = materialize(
        chains.filter(qualifies(F.col("min_chain_len"))).select(
            *partition_cols, "tick"
        ),
        "chain_starts",
    )
    successes = attempts.filter(has_card_and_time() & is_success()).withColumn(
        "tick", to_micros("trans_date")
    )
    hits = _filter_in_range_of_starts(
        successes.select("*", exploded_lengths),
        chain_starts,
        partition_cols,
        MICROSECOND,
        span,
    )
    candidate = F.struct("trans_id", "amt", "stands_for").alias("candidate")
    return union_all(
        [
            chain_starts.select(*partition_cols, F.lit(True).alias("is_chain")),
            hits.select(*partition_cols, candidate),
        ]
    )


def _filter_in_range_of_starts(
    df: DataFrame,
    chain_starts: DataFrame,
    partition_cols: Sequence[str],
    min_offset: timedelta,
    max_offset: timedelta,
) -> DataFrame:
    """Keep rows from ``min_offset`` to ``max_offset`` after any chain start.

    The matching starts have indexes in ``[too_old, so_far)``. This is a sweep line: each start emits one event when
    its interval opens and one when it closes, and running sums of those events give the bounds.
    """
    boundary_events = chain_starts.selectExpr(
        *partition_cols,
        f"stack(2, tick + {min_offset // MICROSECOND}, 1, 0, tick + {max_offset // MICROSECOND + 1}, 0, 1) AS (tick, begins, ends)",
    )
    timeline = union_all([df.withColumn("is_row", F.lit(True)), boundary_events])
    sums = {"so_far": F.zeroifnull("begins"), "too_old": F.zeroifnull("ends")}
    running_totals = running_across_tasks(
        timeline, partition_cols, ["tick", "is_row", "trans_id"], sums
    )
    return running_totals.filter("is_row AND too_old < so_far").drop(
        "is_row", "begins", "ends"
    )
