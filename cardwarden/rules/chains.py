"""Compute chains of lower-amount attempts after a rejection without a self-join.

An *anchor* is a rejected transaction. Its *followers* are the card's transactions with a smaller amount from the
anchor's time to ``span`` later. All anchor-follower pairs that share a card and an anchor time form one *chain*.
A chain is *disqualified* if any pair but its last has a successful follower.

A self-join is quadratic on a high-volume card. Instead, the transactions are shuffled once, by card and time
block, and all later steps use window functions within that partitioning:

1. ``filter_near_anchors`` and ``prune_chains`` drop, in linear time, rows that cannot affect the result.
2. ``number_anchors`` indexes the anchors by time, so that each follower maps to a range of anchors.
3. ``compute_cell_totals`` decomposes the ranges into dyadic cells. Running totals by amount within each cell give
   exact counts for all anchors in O(n log n).
4. ``aggregate_chains_and_candidates`` sums those per chain, and ``count_qualifying_chains`` identifies the
   successes that are hits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwarden.functions.clock import MICROSECOND
from cardwarden.functions.measures import has_card_and_time, is_reject, is_success
from cardwarden.operators.dyadic import cells_covering, cells_containing
from cardwarden.operators.ordering import running_in_groups
from cardwarden.operators.time_blocks import (
    shifted_period_index,
    split_into_blocks,
    aggregate_between,
    range_frame_up_to,
)

CARD_BLOCK_KEY = ("card_num", "block")

# Transaction roles. Anchors sort before followers of the same amount, so only strictly smaller amounts are counted.
ANCHOR, FOLLOWER, CANDIDATE = 0, 1, 2

_SLOTS_PER_SPAN = 3


def split_attempts_into_blocks(
    facts: DataFrame, span: timedelta, carry: Sequence[str] = ()
) -> DataFrame:
    """Split each card's transactions into time blocks with a ``span`` look-ahead. Each anchor counts in one block."""
    attempts = facts.filter(has_card_and_time()).select(
        "card_num",
        "trans_id",
        "trans_date",
        "amt",
        *carry,
        is_reject().alias("rejected"),
        is_success().alias("passed"),
    )
    return (
        split_into_blocks(attempts, "trans_date", 3 * span, look_ahead=span)
        .withColumn(
            "is_anchor", F.col("is_home") & F.col("rejected") & F.col("amt").isNotNull()
        )
        .drop("is_home", "rejected")
    )


def _window_through_slot(offset: int) -> WindowSpec:
    return (
        Window.partitionBy(*CARD_BLOCK_KEY)
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, offset)
    )


def _max_slot_offset(span: timedelta) -> int:
    """Return the maximum number of slots after a row's own that its span can overlap."""
    return -(-span // (span // _SLOTS_PER_SPAN))


def _filter_within_slot_range(
    attempts: DataFrame, is_start: Column, span: timedelta
) -> DataFrame:
    latest_start_slot = F.max(F.when(is_start, F.col("slot"))).over(
        _window_through_slot(0)
    )
    return attempts.withColumn("slots_since", F.col("slot") - latest_start_slot).filter(
        f"slots_since <= {_max_slot_offset(span)}"
    )


def filter_near_anchors(attempts: DataFrame, span: timedelta) -> DataFrame:
    """Keep only the transactions within slot range of an anchor. On a typical card, this drops most rows."""
    return _filter_within_slot_range(
        attempts.withColumn("slot", shifted_period_index(span // _SLOTS_PER_SPAN)),
        F.col("is_anchor"),
        span,
    )


def prune_chains(
    attempts: DataFrame,
    span: timedelta,
    min_chain_len: int,
    witness: Column | None = None,
) -> DataFrame:
    """Drop chains that are provably too short or disqualified, along with rows that no other chain needs.

    The two slots after an anchor's own lie entirely within its span. A smaller success in the first and any smaller
    attempt in the second imply a success before the last pair, which eliminates nearly every chain of a high-volume
    card. Only rows matching ``witness`` are used for this check. Remaining chains keep all anchors and followers.
    """
    is_eligible = (
        F.col("amt").isNotNull()
        if witness is None
        else F.col("amt").isNotNull() & witness
    )
    # The maximum of this struct gives the smallest amount in the latest slot.
    slot_amount = F.expr("struct(slot, -amt AS minus_amt)")
    lookahead_columns = {
        "success": F.max(F.when(is_eligible & F.col("passed"), slot_amount)).over(
            _window_through_slot(1)
        ),
        "later": F.max(F.when(is_eligible, slot_amount)).over(_window_through_slot(2)),
        "nearby": F.count("*").over(_window_through_slot(_max_slot_offset(span)))
        - F.count("*").over(_window_through_slot(-1)),
    }
    disqualified_sql = "success.slot = slot + 1 AND later.slot = slot + 2 AND -least(success.minus_amt, later.minus_amt) < amt"
    too_short_sql = f"nearby / 2 * (nearby - 1) < {min_chain_len}"
    flagged_attempts = (
        filter_near_anchors(attempts, span)
        .withColumns(lookahead_columns)
        .withColumn(
            "hopeless",
            F.expr(f"(is_anchor AND ({disqualified_sql} OR {too_short_sql})) IS TRUE"),
        )
    )
    time_window = Window.partitionBy(*CARD_BLOCK_KEY).orderBy("tick")
    is_chain_pruned = (
        F.expr("max(IF(hopeless, tick, NULL))")
        .over(range_frame_up_to(time_window))
        .eqNullSafe(F.col("tick"))
    )
    retained_attempts = _filter_within_slot_range(
        flagged_attempts, F.expr("is_anchor AND NOT hopeless"), span
    )
    return retained_attempts.withColumn(
        "is_anchor", F.col("is_anchor") & ~is_chain_pruned
    )


def number_anchors(
    attempts: DataFrame, span: timedelta, partition_cols: Sequence[str] = CARD_BLOCK_KEY
) -> DataFrame:
    """Keep rows within the span of an anchor and add the index range ``[too_old, so_far)`` of those anchors."""
    time_window = Window.partitionBy(*partition_cols).orderBy("tick")
    anchor_count = F.count_if("is_anchor")
    return attempts.withColumns(
        {
            "too_old": anchor_count.over(
                range_frame_up_to(time_window, -span - MICROSECOND)
            ),
            "so_far": anchor_count.over(range_frame_up_to(time_window)),
            "in_block": anchor_count.over(
                time_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).filter(F.col("too_old") < F.col("so_far"))


def compute_cell_totals(
    numbered_attempts: DataFrame,
    partition_cols: Sequence[str] = CARD_BLOCK_KEY,
    running: Callable[..., DataFrame] = running_in_groups,
) -> DataFrame:
    """Return one row per transaction, ``role`` and ``cell``, with running totals over the cell's followers by amount.

    On anchor rows, ``pairs``, ``successes`` and ``last`` describe the anchor's followers in that cell. On follower
    rows, ``pairs`` is the follower's rank in the cell. Successes that could be hits pass through as candidates,
    in separate cells with negative IDs.
    """
    role = F.col("role")
    is_follower = role == FOLLOWER
    cell_ids = (
        F.when(
            (role == ANCHOR) & F.col("is_anchor"),
            cells_containing(F.col("so_far") - 1, F.col("in_block")),
        )
        .when(
            is_follower & F.col("amt").isNotNull(),
            cells_covering(F.col("too_old"), F.col("so_far")),
        )
        .when((role == CANDIDATE) & F.col("passed"), F.array(-1 - F.col("tick")))
    )
    attempts_by_role = numbered_attempts.withColumn(
        "role", F.explode(F.lit([ANCHOR, FOLLOWER, CANDIDATE]))
    )
    return running(
        attempts_by_role.withColumn("cell", F.explode(cell_ids)),
        group=[*partition_cols, "cell"],
        order=["amt", "role", "trans_id"],
        sums={
            "pairs": is_follower.cast("int"),
            "successes": (is_follower & F.col("passed")).cast("int"),
        },
        maxima={"last": F.when(is_follower, F.struct("tick", "trans_id", "passed"))},
    )


def aggregate_chains_and_candidates(
    cells: DataFrame,
    partition_cols: Sequence[str] = CARD_BLOCK_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``compute_cell_totals`` output to one row per chain (null ``candidate``) and one per candidate."""
    candidate = F.when(F.col("role") == CANDIDATE, F.struct("trans_id", "amt", *carry))
    return (
        cells.filter(
            (F.col("role") == CANDIDATE)
            | ((F.col("role") == ANCHOR) & (F.col("pairs") > 0))
        )
        .groupBy(*partition_cols, "tick", "trans_date", candidate.alias("candidate"))
        .agg(
            F.count_distinct("trans_id").alias("anchors"),
            F.sum("pairs").alias("chain_len"),
            (F.sum("successes") - F.max("last")["passed"].cast("int")).alias(
                "early_successes"
            ),
        )
    )


def qualifies(min_chain_len: Column | int) -> Column:
    """Match the chains from ``aggregate_chains_and_candidates`` that are long enough and have no early success."""
    return (
        F.col("candidate").isNull()
        & (F.col("chain_len") >= min_chain_len)
        & (F.col("early_successes") == 0)
    )


def count_qualifying_chains(
    span: timedelta,
    min_chain_len: Column | int,
    partition_cols: Sequence[str] = CARD_BLOCK_KEY,
) -> Column:
    """Count the block's qualifying chains that started within ``span`` before each candidate. Null on chain rows."""
    time_window = Window.partitionBy(*partition_cols).orderBy("tick")
    chain_count = aggregate_between(
        F.count_if(qualifies(min_chain_len)), time_window, -span, -MICROSECOND
    )
    return F.when(F.col("candidate").isNotNull(), chain_count)
