"""Fraud ring detection from card co-occurrence, card ownership and fraud signals.

Two cards *co-occur* when they are used at the same terminal within a few minutes, regardless of any transactions in
between. They are *partners* if they co-occur repeatedly and at several terminals, and if the co-occurrences are a
significant share of both cards' usage, since a pooled card co-occurs with many unrelated cards. A *ring* is a
connected component of partners, where cards of the same client also count as connected.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.clock import to_period_index
from cardwarden.functions.measures import has_card_and_time
from cardwarden.graph.risk import get_reported_cards
from cardwarden.operators.components import connected_components
from cardwarden.operators.relational import skew_join
from cardwarden.rules.guessing import guessing_hits
from cardwarden.runtime import materialize


def find_co_occurring_cards(
    facts: DataFrame,
    gap: timedelta = timedelta(minutes=10),
    min_meetings: int = 3,
    min_terminals: int = 2,
    min_share: float = 0.02,
    crowd: int = 32,
) -> DataFrame:
    """Return ``card_num`` and ``partner`` pairs with counts of co-occurrences (``meetings``) and ``terminals``.

    A visit is a card's use of a terminal in one time slot of length ``gap``; co-occurrences are counted in visits of
    the less used card. Candidate pairs are generated from all of a card's visits except those in its hottest buckets,
    which are too few to qualify a pair on their own and are checked only for existing candidates. A (terminal, slot)
    bucket is hot if it and its two neighbours hold more than ``crowd`` visits. This threshold only affects
    performance and never changes the result.
    """
    visits = materialize(
        facts.filter(has_card_and_time() & F.col("terminal").isNotNull())
        .groupBy(
            "terminal", to_period_index("trans_date", gap).alias("slot"), "card_num"
        )
        .agg(
            F.min("trans_date").alias("first"),
            F.max("trans_date").alias("last"),
            F.count("*").alias("uses"),
        ),
        "visits",
    )
    usage = (
        visits.groupBy("card_num")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") >= min_meetings)
    )
    cards = usage.withColumn(
        "needed", F.ceil(F.greatest(F.lit(min_meetings), min_share * F.col("uses")))
    )
    visits = materialize(
        skew_join(visits.drop("uses"), cards, "card_num"), "card_visits"
    )
    deferred = materialize(
        _select_deferred_visits(visits, min_terminals, crowd), "deferred_visits"
    ).drop("needed")

    probes = visits.drop("needed").join(
        deferred, ["card_num", "terminal", "slot"], "left_anti"
    )
    others = visits.withColumn("place", _place()).selectExpr(
        "place",
        "card_num AS other",
        "uses AS other_uses",
        "first AS other_first",
        "last AS other_last",
        "needed",
    )
    within_gap = (F.col("first") - gap <= F.col("other_last")) & (
        F.col("other_first") - gap <= F.col("last")
    )
    is_less_used = F.expr("uses < other_uses OR uses = other_uses AND card_num < other")
    matches = _join_adjacent_buckets(
        probes,
        others,
        within_gap & is_less_used & (F.col("uses") >= F.col("needed")),
        crowd,
    )
    matches = materialize(
        matches.selectExpr(
            "card_num", "other AS partner", "needed", "terminal", "slot"
        ),
        "meetings",
    )

    pairs = matches.groupBy("card_num", "partner", "needed").agg(
        F.count("*").alias("n_met")
    )
    candidates = skew_join(
        pairs, deferred, "card_num", condition=F.expr("n_met + n_deferred >= needed")
    )
    candidates = candidates.withColumn("place", _adjacent_buckets())
    hot_matches = skew_join(
        candidates,
        others,
        "place",
        "left_semi",
        (F.col("partner") == F.col("other")) & within_gap,
    )
    return (
        matches.unionByName(hot_matches.select(matches.columns))
        .groupBy("card_num", "partner", "needed")
        .agg(
            F.count_distinct("terminal", "slot").alias("meetings"),
            F.count_distinct("terminal").alias("terminals"),
        )
        .filter(
            (F.col("meetings") >= F.col("needed"))
            & (F.col("terminals") >= min_terminals)
        )
        .drop("needed")
    )


def find_fraud_rings(
    partners: DataFrame,
    facts: DataFrame,
    owners: DataFrame,
    report: DataFrame,
    min_flagged: int = 2,
) -> DataFrame:
    """Return one row per card and owning client for every ring with at least ``min_flagged`` flagged cards.

    A card is flagged if its owner is in the report or it has an amount-guessing hit. ``ring_score`` is the
    fraction of the ring's cards that are flagged.
    """
    partners = materialize(partners, "partners")
    cards = (
        partners.select(
            F.explode(F.array("card_num", "partner")).alias("card_num"), "meetings"
        )
        .groupBy("card_num")
        .agg(F.count("*").alias("partners"), F.sum("meetings").alias("meetings"))
    )
    ring_owners = materialize(
        skew_join(owners, cards, "card_num", "left_semi"), "ring_owners"
    )
    cardholders = ring_owners.select("card_num", "client_id").distinct()
    first_cards = cardholders.groupBy("client_id").agg(
        F.min("card_num").alias("partner")
    )
    same_client_edges = skew_join(cardholders, first_cards, "client_id").drop(
        "client_id"
    )
    edges = partners.select("card_num", "partner").unionByName(same_client_edges)

    hits = guessing_hits(
        materialize(skew_join(facts, cards, "card_num", "left_semi"), "ring_facts")
    )
    members = materialize(
        cards.join(connected_components(edges).toDF("card_num", "ring_id"), "card_num")
        .join(
            get_reported_cards(ring_owners, report).withColumn("reported", F.lit(True)),
            "card_num",
            "left",
        )
        .join(
            hits.groupBy("card_num").agg(F.count("*").alias("guessing_hits")),
            "card_num",
            "left",
        )
        .fillna({"reported": False, "guessing_hits": 0}),
        "ring_members",
    )
    rings = (
        members.groupBy("ring_id")
        .agg(
            F.count("*").alias("ring_cards"),
            F.expr("count_if(reported OR guessing_hits > 0)").alias("flagged_cards"),
        )
        .filter(F.col("flagged_cards") >= min_flagged)
        .withColumn("ring_score", F.col("flagged_cards") / F.col("ring_cards"))
    )
    return skew_join(
        skew_join(members, rings, "ring_id"), cardholders, "card_num", "left"
    ).select(
        "ring_id",
        "card_num",
        "client_id",
        "partners",
        "meetings",
        "reported",
        "guessing_hits",
        *rings.columns[1:],
    )


def _place(slot_offset: int = 0) -> Column:
    return F.concat_ws(" ", F.col("slot") + slot_offset, "terminal")


def _adjacent_buckets() -> Column:
    """Explode a visit into its own and both adjacent bucket keys, which cover all visits within one gap of it."""
    return F.explode(F.array(_place(-1), _place(), _place(1)))


def _find_hot_buckets(visits: DataFrame, crowd: int) -> DataFrame:
    """Return the buckets with more than ``crowd`` visits in or adjacent to them, with that count as ``company``."""
    counts = (
        visits.select(_adjacent_buckets().alias("place"))
        .groupBy("place")
        .agg(F.count("*").alias("company"))
    )
    return materialize(counts.filter(F.col("company") > crowd), "crowds")


def _select_deferred_visits(
    visits: DataFrame, min_terminals: int, crowd: int
) -> DataFrame:
    """Select, per card, ``n_deferred`` hot-bucket visits that candidate generation can skip without losing a pair.

    They are either fewer than the card's ``needed`` co-occurrences, a threshold that a more used partner can only
    raise, or span fewer than ``min_terminals`` terminals, whichever saves more comparisons. Applying both strategies
    together could miss a pair.
    """
    card_window = Window.partitionBy("card_num")

    def count_saved_comparisons(flag_col: str) -> Column:
        return F.sum(F.when(F.col(flag_col), F.col("company")).otherwise(0)).over(
            card_window
        )

    ranked = (
        skew_join(
            visits.withColumn("place", _place()),
            _find_hot_buckets(visits, crowd),
            "place",
        )
        .withColumn(
            "by_visit",
            F.row_number().over(card_window.orderBy(F.desc("company"), "place"))
            < F.col("needed"),
        )
        .withColumn(
            "traffic", F.sum("company").over(Window.partitionBy("card_num", "terminal"))
        )
        .withColumn(
            "by_terminal",
            F.dense_rank().over(card_window.orderBy(F.desc("traffic"), "terminal"))
            < min_terminals,
        )
    )
    is_deferred = F.when(
        count_saved_comparisons("by_terminal") > count_saved_comparisons("by_visit"),
        F.col("by_terminal"),
    ).otherwise(F.col("by_visit"))
    deferred = ranked.withColumn("deferred", is_deferred).filter("deferred")
    return deferred.select(
        *visits.columns, F.count("*").over(card_window).alias("n_deferred")
    )


def _join_adjacent_buckets(
    probes: DataFrame, others: DataFrame, condition: Column, crowd: int
) -> DataFrame:
    """Join each visit in ``probes`` to the ``others`` in the same or an adjacent bucket (``place``).

    A hot bucket has few input rows but many output pairs, so adaptive query execution would not split it. Its probes
    are salted into groups of about ``crowd`` rows, and the other side is replicated for every salt value.
    """
    salt_counts = _find_hot_buckets(probes, crowd).select(
        "place", F.ceil(F.col("company") / max(crowd, 1)).alias("lanes")
    )
    n_salts = F.coalesce("lanes", F.lit(1))
    salted = skew_join(
        probes.withColumn("place", _adjacent_buckets()), salt_counts, "place", "left"
    )
    salted = salted.withColumn("lane", F.pmod(F.xxhash64("card_num"), n_salts)).drop(
        "lanes"
    )
    replicated = skew_join(others, salt_counts, "place", "left")
    replicated = replicated.withColumn(
        "other_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("lanes")
    return skew_join(
        salted,
        replicated,
        "place",
        condition=(F.col("lane") == F.col("other_lane")) & condition,
    )
