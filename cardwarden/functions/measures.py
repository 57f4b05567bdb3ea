"""Predicates and aggregates over transaction facts. Result code matching is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_success() -> Column:
    return F.col("oper_result").eqNullSafe("SUCCESS")


def is_reject() -> Column:
    return F.col("oper_result").eqNullSafe("REJECT")


def has_card_and_time() -> Column:
    """Check that both the card number and the transaction timestamp are non-null."""
    return F.col("card_num").isNotNull() & F.col("trans_date").isNotNull()


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def success_amount() -> Column:
    """Sum the amounts of successful transactions."""
    return sum_money(F.when(is_success(), F.col("amt")))


def latest_fact_struct(*columns: str) -> Column:
    """Return a struct of the timestamp, ID and ``columns`` of a group's latest fact, breaking ties by highest ID."""
    return F.max(F.struct("trans_date", "trans_id", *columns))
