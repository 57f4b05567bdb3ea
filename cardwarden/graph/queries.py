"""Named queries that run link analysis on a directory of bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwarden.graph import clients, rings, risk
from cardwarden.rules.owners import read_owners
from cardwarden.tables import (
    ACCOUNTS,
    BLACKLIST,
    CARDHOLDERS,
    FRAUD_REPORT,
    TRANSACTIONS,
)

_CLIENT_TABLES = (CARDHOLDERS, ACCOUNTS, BLACKLIST)


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients connected by shared passports, phones or accounts, and count each group's blacklisted members."""
    return clients.group_linked_clients(
        *(table.read(spark, data_dir) for table in _CLIENT_TABLES)
    )


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest blacklisted client and the distance in hops for each client connected to one."""
    return clients.compute_blacklist_distance(
        *(table.read(spark, data_dir) for table in _CLIENT_TABLES)
    )


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score terminals by propagating risk from the cards of reported passports through shared terminals."""
    reported_cards = risk.get_reported_cards(
        read_owners(spark, data_dir), FRAUD_REPORT.read(spark, data_dir)
    )
    return risk.propagate_terminal_risk(
        TRANSACTIONS.read(spark, data_dir), reported_cards
    )


def fraud_ring_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and clients in groups that repeatedly co-occur at multiple terminals and include two flagged cards."""
    facts = TRANSACTIONS.read(spark, data_dir)
    owners = read_owners(spark, data_dir)
    fraud_report = FRAUD_REPORT.read(spark, data_dir)
    return rings.find_fraud_rings(
        rings.find_co_occurring_cards(facts), facts, owners, fraud_report
    )
