"""Personalised PageRank on the graph of cards and the terminals they were used at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.relational import skew_join
from cardwarden.runtime import materialize


def get_reported_cards(owners: DataFrame, report: DataFrame) -> DataFrame:
    """Return the distinct cards that have an owner whose passport is in the report."""
    reported_passports = report.select("passport").distinct()
    return (
        skew_join(owners, reported_passports, "passport", "left_semi")
        .select("card_num")
        .distinct()
    )


def propagate_terminal_risk(
    facts: DataFrame,
    flagged_cards: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score every terminal by the risk propagated from ``flagged_cards`` over ``iterations`` synchronous updates.

    The graph is bipartite, so the final terminal scores depend only on the card scores one iteration earlier,
    which depend on the terminal scores before that, and so on. Only that half of the updates is computed. Degrees
    are stored on the edges, so each update takes one join and one aggregation.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    pairs = facts.select("card_num", "terminal").dropna().distinct()
    cards = (
        pairs.groupBy("card_num")
        .agg(F.count("*").alias("card_degree"))
        .join(flagged_cards.withColumn("flagged", F.lit(True)), "card_num", "left")
        .fillna(False, "flagged")
    )
    edges = materialize(skew_join(pairs, cards, "card_num"), "card_terminal_edges")
    flagged_count = edges.filter("flagged").select("card_num").distinct().count()
    restart_prob = F.col("flagged").cast("double") / max(flagged_count, 1)

    def score_terminals(scored_edges: DataFrame) -> DataFrame:
        return scored_edges.groupBy("terminal").agg(
            F.count("*").alias("card_count"),
            F.count_if("flagged").alias("flagged_cards"),
            (damping * F.sum(F.col("card_score") / F.col("card_degree"))).alias(
                "score"
            ),
        )

    # Terminal scores start at zero, so after one iteration a card's score is only its restart term.
    terminals = score_terminals(
        edges.withColumn(
            "card_score",
            restart_prob if iterations % 2 else (1 - damping) * restart_prob,
        )
    )
    for _ in range((iterations - 1) // 2):
        contributions = materialize(
            terminals.selectExpr("terminal", "score / card_count AS share"),
            "terminal_scores",
        )
        card_scores = (
            skew_join(edges, contributions, "terminal")
            .groupBy("card_num")
            .agg(
                ((1 - damping) * F.max(restart_prob) + damping * F.sum("share")).alias(
                    "card_score"
                )
            )
        )
        terminals = score_terminals(skew_join(edges, card_scores, "card_num"))
    return terminals
