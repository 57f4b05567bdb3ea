"""Detect amount guessing: a rejection, several smaller attempts, and a success soon after.

See ``chains`` for the terminology and the underlying algorithm.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.measures import has_card_and_time, is_reject, is_success
from cardwarden.operators.crowding import (
    HotKeys,
    DataFrameTransform,
    get_hot_key_threshold,
    repartition_by_row_count,
)
from cardwarden.operators.ordering import running_across_tasks, running_in_groups
from cardwarden.operators.relational import union_all, union_with_label
from cardwarden.operators.time_blocks import split_for_lag, range_frame_up_to
from cardwarden.rules.chains import (
    ANCHOR,
    CANDIDATE,
    CARD_BLOCK_KEY,
    FOLLOWER,
    split_attempts_into_blocks,
    compute_cell_totals,
    aggregate_chains_and_candidates,
    count_qualifying_chains,
    filter_near_anchors,
    number_anchors,
    qualifies,
    prune_chains,
)
from cardwarden.rules.crowded_chains import (
    ATTEMPT_COLUMNS,
    deciding_attempts,
    compute_skewed_cell_totals,
    find_skewed_hits,
    sweep_skewed_thresholds,
)
from cardwarden.runtime import materialize

CHAIN_WINDOW = timedelta(minutes=20)
MIN_CHAIN_LEN = 3


def _compute_pair_cells(
    facts: DataFrame, span: timedelta, prune: DataFrameTransform
) -> DataFrame:
    """Compute cell totals for all anchors and followers, applying ``prune`` first to cards that are not hot."""
    hot_keys = HotKeys.among(facts, "card_num", "trans_date")
    cells = hot_keys.route(
        split_attempts_into_blocks(facts, span, ["oper_result"]),
        lambda df: compute_cell_totals(
            number_anchors(
                prune(
                    repartition_by_row_count(df, hot_keys.total_rows, CARD_BLOCK_KEY)
                ),
                span,
            )
        ),
        lambda df: compute_skewed_cell_totals(df, span),
    )
    return cells.filter(F.col("role") != CANDIDATE)


def _compute_pruned_cells(
    attempts: DataFrame, span: timedelta, min_chain_len: int
) -> DataFrame:
    return compute_cell_totals(
        number_anchors(prune_chains(attempts, span, min_chain_len), span)
    )


def chain_summaries(
    facts: DataFrame, span: timedelta = CHAIN_WINDOW, min_chain_len: int = MIN_CHAIN_LEN
) -> DataFrame:
    """Return one row per chain with its exact counts, including chains that do not qualify."""
    cells = _compute_pair_cells(
        facts, span, lambda attempts: filter_near_anchors(attempts, span)
    )
    return aggregate_chains_and_candidates(cells).select(
        "card_num",
        F.col("trans_date").alias("start_time"),
        "anchors",
        "chain_len",
        "early_successes",
        qualifies(min_chain_len).alias("qualifies"),
    )


def guessing_hits(
    facts: DataFrame,
    span: timedelta = CHAIN_WINDOW,
    min_chain_len: int = MIN_CHAIN_LEN,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return successful transactions of any amount within ``span`` after a qualifying chain starts on their card.

    ``chains`` counts those chains and ``first_start`` is the earliest start. ``carry`` lists extra columns to keep.
    """
    hot_keys = HotKeys.among(facts, "card_num", "trans_date")

    def find_regular_card_hits(df: DataFrame) -> DataFrame:
        return _find_hits(df, span, min_chain_len, carry)

    def find_hot_card_hits(df: DataFrame) -> DataFrame:
        condensed_attempts = materialize(
            deciding_attempts(df, min_chain_len), "deciding_attempts"
        )
        condensed_hits = HotKeys.among(
            condensed_attempts, "card_num", "trans_date"
        ).route(
            condensed_attempts,
            lambda regular_df: _find_hits(
                regular_df, span, min_chain_len, [*carry, "stands_for"]
            ),
            lambda hot_df: find_skewed_hits(
                hot_df, span, min_chain_len, [*carry, "stands_for"]
            ),
        )
        hits_per_timestamp = condensed_hits.filter("stands_for > 0").drop("stands_for")
        return hot_keys.hand_back(
            df.filter(is_success()), hits_per_timestamp, ["trans_date"]
        )

    return hot_keys.route(
        facts.select(*dict.fromkeys([*ATTEMPT_COLUMNS, *carry])),
        find_regular_card_hits,
        find_hot_card_hits,
    )


def _find_hits(
    facts: DataFrame, span: timedelta, min_chain_len: int, carry: Sequence[str]
) -> DataFrame:
    cells = _compute_pruned_cells(
        split_attempts_into_blocks(facts, span, carry), span, min_chain_len
    )
    latest_first_window = Window.partitionBy(*CARD_BLOCK_KEY).orderBy(F.desc("tick"))
    first_start = F.min(F.when(qualifies(min_chain_len), F.col("trans_date"))).over(
        range_frame_up_to(latest_first_window, span)
    )
    hits_per_block = (
        aggregate_chains_and_candidates(cells, carry=carry)
        .withColumn("chains", count_qualifying_chains(span, min_chain_len))
        .withColumn("first_start", first_start)
        .filter(F.col("chains") > 0)
        .select("card_num", "trans_date", "candidate.*", "chains", "first_start")
    )
    # A success early in a block may also match chains from the previous block.
    return hits_per_block.groupBy(
        "trans_id", "card_num", "trans_date", "amt", *carry
    ).agg(F.sum("chains").alias("chains"), F.min("first_start").alias("first_start"))


def chain_steps(
    facts: DataFrame, span: timedelta = CHAIN_WINDOW, min_chain_len: int = MIN_CHAIN_LEN
) -> DataFrame:
    """Return the numbered anchor-follower pairs of every qualifying chain.

    An anchor's followers in a cell are those ranked 1 to ``pairs`` there. Using the rank as a join key produces
    exactly the output rows, with no extra pairs to filter out. Long chains are expanded and numbered across tasks.
    """
    cells = materialize(
        _compute_pair_cells(
            facts, span, lambda attempts: prune_chains(attempts, span, min_chain_len)
        ),
        "chain_cells",
    )
    chains = (
        aggregate_chains_and_candidates(cells)
        .filter(qualifies(min_chain_len))
        .select(*CARD_BLOCK_KEY, "tick", "chain_len")
    )
    anchors = materialize(
        cells.filter((F.col("role") == ANCHOR) & (F.col("pairs") > 0))
        .join(chains, [*CARD_BLOCK_KEY, "tick"])
        .withColumnsRenamed(
            {"trans_date": "start_time", "trans_id": "start_id", "amt": "start_amount"}
        )
        .select(
            *CARD_BLOCK_KEY,
            "cell",
            "pairs",
            "start_time",
            "chain_len",
            "start_id",
            "start_amount",
        ),
        "chain_anchors",
    )
    followers = cells.filter(F.col("role") == FOLLOWER).selectExpr(
        *CARD_BLOCK_KEY,
        "cell",
        "pairs AS rank",
        "trans_id AS next_id",
        "trans_date AS next_time",
        "amt AS next_amount",
        "oper_result AS next_result",
    )

    def join_followers(anchor_ranks: DataFrame, row_count: int) -> DataFrame:
        # Force a sort-merge join: Spark estimates the exploded ranks at the anchors' size and would broadcast them.
        join_keys = [*CARD_BLOCK_KEY, "cell", "rank"]
        return (
            repartition_by_row_count(anchor_ranks, row_count, join_keys)
            .hint("merge")
            .join(followers, join_keys)
        )

    chain_key = ["card_num", "start_time"]
    order_cols = ["next_time", "next_id", "start_id"]
    step_counter = {"step_no": F.lit(1)}
    hot_key_threshold = get_hot_key_threshold(facts.sparkSession)
    is_long = F.col("chain_len") > hot_key_threshold
    pair_counts = dict(anchors.groupBy(is_long).sum("pairs").collect())
    short_pair_count = pair_counts.get(False, 0)
    long_pair_count = pair_counts.get(True, 0)
    follower_count = followers.count()

    short_chain_ranks = anchors.filter(~is_long).selectExpr(
        "*", "explode(sequence(1, pairs)) AS rank"
    )
    pairs = repartition_by_row_count(
        join_followers(short_chain_ranks, short_pair_count + follower_count),
        short_pair_count,
        chain_key,
    )
    step_dfs = [running_in_groups(pairs, chain_key, order_cols, step_counter)]
    if long_pair_count:
        rank_chunks = anchors.filter(is_long).selectExpr(
            "*", f"explode(sequence(1, pairs, {hot_key_threshold})) AS first"
        )
        repartitioned_chunks = rank_chunks.repartition(
            int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "start_id",
            "first",
        )
        rank_sql = f"explode(sequence(first, least(first + {hot_key_threshold - 1}, pairs))) AS rank"
        pairs = join_followers(
            repartitioned_chunks.selectExpr("*", rank_sql),
            long_pair_count + follower_count,
        )
        step_dfs.append(
            running_across_tasks(pairs, chain_key, order_cols, step_counter)
        )
    return union_all(step_dfs).select(
        *("card_num", "start_time", "step_no", "chain_len"),
        *(
            "start_id",
            "start_amount",
            "next_id",
            "next_time",
            "next_amount",
            "next_result",
        ),
    )


def threshold_sweep(
    facts: DataFrame,
    span_minutes: Sequence[int] = (5, 10, 20, 30),
    min_chain_lens: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Count chains, hits and cards for every parameter combination, sharing one shuffle for cards that are not hot."""
    spans = {minutes: timedelta(minutes=minutes) for minutes in span_minutes}
    exploded_lengths = F.explode(F.lit(list(min_chain_lens)))
    min_chain_len = F.col("min_chain_len")

    def find_chains_and_hits(attempts: DataFrame, span: timedelta) -> DataFrame:
        cells = _compute_pruned_cells(attempts, span, min(min_chain_lens))
        chains_and_candidates = aggregate_chains_and_candidates(
            cells, carry=["stands_for"]
        ).withColumn("min_chain_len", exploded_lengths)
        return chains_and_candidates.select(
            "min_chain_len",
            "card_num",
            "candidate",
            qualifies(min_chain_len).alias("is_chain"),
            (
                count_qualifying_chains(
                    span, min_chain_len, (*CARD_BLOCK_KEY, "min_chain_len")
                )
                > 0
            ).alias("is_hit"),
        ).filter("is_chain OR is_hit")

    def sweep_in_blocks(df: DataFrame) -> DataFrame:
        attempts = split_attempts_into_blocks(
            df, max(spans.values()), ["stands_for"]
        ).repartition(*CARD_BLOCK_KEY)
        return union_with_label(
            "span_minutes",
            {
                minutes: find_chains_and_hits(attempts, span)
                for minutes, span in spans.items()
            },
        )

    def sweep_across_tasks(df: DataFrame) -> DataFrame:
        results_by_span = {
            minutes: sweep_skewed_thresholds(df, span, min_chain_lens)
            for minutes, span in spans.items()
        }
        return union_with_label("span_minutes", results_by_span)

    def sweep_hot_cards(df: DataFrame) -> DataFrame:
        condensed_attempts = materialize(
            deciding_attempts(df, max(min_chain_lens)), "deciding_attempts"
        )
        return HotKeys.among(condensed_attempts, "card_num", "trans_date").route(
            condensed_attempts, sweep_in_blocks, sweep_across_tasks
        )

    chains_and_hits = HotKeys.among(facts, "card_num", "trans_date").route(
        facts.select(*ATTEMPT_COLUMNS),
        lambda df: sweep_in_blocks(df.withColumn("stands_for", F.lit(1))),
        sweep_hot_cards,
    )
    parameter_grid = (
        facts.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(span_minutes))).alias("span_minutes"))
        .withColumn("min_chain_len", exploded_lengths)
    )
    return (
        union_all([chains_and_hits, parameter_grid])
        .groupBy("span_minutes", "min_chain_len", "card_num", "candidate")
        .agg(F.count_if("is_chain").alias("chains"))
        .groupBy("span_minutes", "min_chain_len")
        .agg(
            F.sum("chains").alias("chains"),
            F.coalesce(F.sum("candidate.stands_for"), F.lit(0)).alias(
                "hit_transactions"
            ),
            F.count_distinct(
                F.when(F.col("candidate").isNotNull(), F.col("card_num"))
            ).alias("hit_cards"),
        )
    )


def falling_amount_hits(
    facts: DataFrame, span: timedelta = CHAIN_WINDOW, rejections: int = MIN_CHAIN_LEN
) -> DataFrame:
    """Find the strict pattern: consecutive rejections of decreasing amounts, then a smaller success, within ``span``."""
    attempts = facts.filter(has_card_and_time()).select(
        "trans_id",
        "card_num",
        "trans_date",
        "amt",
        is_reject().alias("rejected"),
        is_success().alias("passed"),
    )
    time_window = Window.partitionBy(*CARD_BLOCK_KEY).orderBy("trans_date", "trans_id")

    def lag_column(column: str, offset: int) -> Column:
        return F.lag(column, offset).over(time_window) if offset else F.col(column)

    matches_pattern = (
        F.col("is_home")
        & F.col("passed")
        & (lag_column("trans_date", rejections) >= F.col("trans_date") - span)
    )
    for offset in range(1, rejections + 1):
        matches_pattern &= lag_column("rejected", offset) & (
            lag_column("amt", offset) > lag_column("amt", offset - 1)
        )
    return (
        split_for_lag(attempts, "card_num", "trans_date", "trans_id", rejections, span)
        .select(
            *("trans_id", "card_num", "trans_date", "amt"),
            lag_column("trans_id", rejections).alias("first_trans_id"),
            lag_column("trans_date", rejections).alias("first_date"),
            lag_column("amt", rejections).alias("first_amt"),
            matches_pattern.alias("matches"),
        )
        .filter("matches")
        .drop("matches")
    )
