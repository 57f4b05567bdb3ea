"""Resolve cards to their owners through the account and client master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.text import format_full_name
from cardwarden.operators.relational import skew_join
from cardwarden.tables import MASTER_TABLES


def card_owners(
    cards: DataFrame, accounts: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Return one row per distinct combination of card, account and client records.

    Joint accounts and conflicting master rows give a card multiple owners. Inputs are deduplicated before the joins
    so that duplicates do not fan out.
    """
    clients = cardholders.select(
        "client_id",
        F.col("passport_num").alias("passport"),
        "passport_valid_to",
        format_full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
    )
    client_accounts = accounts.selectExpr(
        "account", "valid_to AS account_valid_to", "client AS client_id"
    )
    account_holders = skew_join(
        client_accounts.distinct(), clients.distinct(), "client_id"
    )
    return skew_join(
        cards.select("card_num", "account").distinct(), account_holders, "account"
    )


def read_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_owners(*(table.read(spark, data_dir) for table in MASTER_TABLES))


def card_passports(owners: DataFrame) -> DataFrame:
    return owners.select("card_num", "passport").distinct()


def with_owner(facts: DataFrame, owners: DataFrame) -> DataFrame:
    """Join each transaction to every distinct owner of its card. Transactions without an owner are dropped."""
    distinct_owners = owners.select(
        "card_num", "account", "client_id", "passport", "fio", "phone"
    ).distinct()
    return skew_join(
        facts.select("trans_id", "trans_date", "card_num", "amt", "oper_result"),
        distinct_owners,
        "card_num",
    )
