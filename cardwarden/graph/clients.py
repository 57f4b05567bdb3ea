"""Graph analysis of clients linked by a shared passport, phone or account.

Clients are joined to their shared identifiers rather than to each other, so the edge count stays linear instead
of quadratic even when a million clients share a placeholder phone number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.operators.components import connected_components
from cardwarden.operators.distances import find_nearest_sources
from cardwarden.operators.relational import skew_join
from cardwarden.runtime import materialize

_CLIENT_NODE_PREFIX = "client:"


def flag_blacklisted_clients(cardholders: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return one row per ``client_id``, with ``blacklisted`` true if any of its passports is on the blacklist."""
    blacklisted_passports = blacklist.select(
        "passport_num", F.lit(True).alias("listed")
    )
    joined = skew_join(
        cardholders.filter(F.col("client_id").isNotNull()),
        blacklisted_passports,
        "passport_num",
        "left",
    )
    return joined.groupBy("client_id").agg((F.count("listed") > 0).alias("blacklisted"))


def find_shared_identifiers(cardholders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per client and shared identifier (``link``); ``hub`` is the lowest client ID that shares it."""

    def build_link_key(column: str) -> Column:
        return F.concat(F.lit(f"{column}:"), F.nullif(F.col(column), F.lit("")))

    matched_accounts = skew_join(
        accounts.withColumnRenamed("client", "client_id"),
        cardholders,
        "client_id",
        "left_semi",
    )
    client_identifiers = (
        cardholders.select(
            "client_id",
            F.explode(
                F.array(build_link_key("passport_num"), build_link_key("phone"))
            ).alias("link"),
        )
        .unionByName(
            matched_accounts.select(
                "client_id", build_link_key("account").alias("link")
            )
        )
        .dropna()
        .distinct()
    )
    link_stats = client_identifiers.groupBy("link").agg(
        F.min("client_id").alias("hub"), F.count("*").alias("holders")
    )
    return skew_join(
        client_identifiers, link_stats.filter("holders > 1").drop("holders"), "link"
    )


def group_linked_clients(
    cardholders: DataFrame, accounts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Assign each client to a connected component, using the component's lowest client ID as ``group_id``."""
    components = connected_components(
        find_shared_identifiers(cardholders, accounts).select("client_id", "hub")
    )
    members = (
        flag_blacklisted_clients(cardholders, blacklist)
        .join(components.withColumnRenamed("node", "client_id"), "client_id", "left")
        .select(
            "client_id",
            F.coalesce("component", "client_id").alias("group_id"),
            "blacklisted",
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_if("blacklisted").alias("blacklisted_members"),
    )
    return skew_join(members.drop("blacklisted"), group_stats, "group_id")


def compute_blacklist_distance(
    cardholders: DataFrame,
    accounts: DataFrame,
    blacklist: DataFrame,
    edges_per_block: int = 10_000,
) -> DataFrame:
    """Compute multi-source shortest paths from blacklisted clients. A hop is two edges: client-identifier-client."""
    client_node = F.concat(F.lit(_CLIENT_NODE_PREFIX), "client_id").alias("client")
    edges = materialize(
        find_shared_identifiers(cardholders, accounts).select(client_node, "link"),
        "links",
    )
    sources = (
        flag_blacklisted_clients(cardholders, blacklist)
        .filter("blacklisted")
        .select(client_node)
    )
    return (
        find_nearest_sources(edges, sources, edges_per_block)
        .filter(F.col("node").startswith(_CLIENT_NODE_PREFIX))
        .select(
            F.substr("node", F.lit(len(_CLIENT_NODE_PREFIX) + 1)).alias("client_id"),
            F.expr("int(steps div 2)").alias("hops"),
            F.substr("source", F.lit(len(_CLIENT_NODE_PREFIX) + 1)).alias(
                "nearest_source"
            ),
        )
    )
