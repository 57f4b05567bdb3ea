"""Rule subjects: the card owners each rule applies to and the time from which it applies."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.clock import MIN_TIMESTAMP, MICROSECOND, start_of_day, moment
from cardwarden.operators.relational import skew_join

# Values of the report's event_type column.
BLACKLISTED_PASSPORT = "Паспорт в черном списке"
EXPIRED_PASSPORT = "Просроченный паспорт"
EXPIRED_ACCOUNT = "Просроченный договор"
MULTI_CITY = "Разные города"
AMOUNT_GUESSING = "Подбор суммы"

EXPIRY_RULES = (EXPIRED_PASSPORT, EXPIRED_ACCOUNT)
DOCUMENT_RULES = (BLACKLISTED_PASSPORT, *EXPIRY_RULES)
ALL_RULES = (*DOCUMENT_RULES, MULTI_CITY, AMOUNT_GUESSING)

# The kind of transaction each rule requires as evidence. Document rules match any transaction.
ANY_USE = "any_use"
CITY_HOP = "city_hop"
GUESS = "guess"
EVIDENCE_KIND_BY_RULE = {
    **dict.fromkeys(DOCUMENT_RULES, ANY_USE),
    MULTI_CITY: CITY_HOP,
    AMOUNT_GUESSING: GUESS,
}


def listed_passports(staged_blacklist_df: DataFrame) -> DataFrame:
    """Return each passport's earliest entry date across all blacklists, including backdated and removed entries."""
    valid_entries_df = staged_blacklist_df.dropna(subset=["passport", "entry_date"])
    return valid_entries_df.groupBy("passport").agg(
        F.min("entry_date").alias("listed_since")
    )


def _hit_start_time(rule: str) -> Column:
    if rule == BLACKLISTED_PASSPORT:
        return start_of_day("listed_since")
    if rule in EXPIRY_RULES:
        # A document is valid through 00:00:00 on its expiry date and expired at any later time.
        return (
            start_of_day(
                "passport_valid_to" if rule == EXPIRED_PASSPORT else "account_valid_to"
            )
            + MICROSECOND
        )
    return moment(MIN_TIMESTAMP)


def rule_subjects(
    owners_df: DataFrame,
    staged_blacklist_df: DataFrame | None = None,
    rules: Collection[str] = ALL_RULES,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per card, owner and applicable rule.

    A transaction on the card is a hit if its kind matches ``evidence`` and it occurs at or after ``hit_from``.
    Representing the rules as rows allows all five to be evaluated in a single join with the transactions.
    ``extra_columns`` lists additional columns to keep.
    """
    if BLACKLISTED_PASSPORT in rules:
        if staged_blacklist_df is None:
            raise ValueError("the blacklist rule needs the staged blacklist")
        owners_df = skew_join(
            owners_df, listed_passports(staged_blacklist_df), "passport", "left"
        )
    rule_structs = [
        F.struct(
            F.lit(rule).alias("event_type"),
            F.lit(EVIDENCE_KIND_BY_RULE[rule]).alias("evidence"),
            _hit_start_time(rule).alias("hit_from"),
        )
        for rule in rules
    ]
    subjects_df = owners_df.select(
        "card_num",
        *extra_columns,
        "passport",
        "fio",
        "phone",
        F.inline(F.array(*rule_structs)),
    )
    return subjects_df.filter(F.col("hit_from").isNotNull())


def deduplicate_subjects(subjects_df: DataFrame) -> DataFrame:
    """Deduplicate subjects that differ only in name, phone or ``hit_from``, so a transaction hits a passport once."""
    return subjects_df.groupBy("card_num", "passport", "event_type", "evidence").agg(
        F.min("hit_from").alias("hit_from")
    )


def tag_evidence(transactions_df: DataFrame, kind: str) -> DataFrame:
    return transactions_df.withColumn("kind", F.lit(kind))


def _is_hit() -> Column:
    return (F.col("kind") == F.col("evidence")) & (
        F.col("trans_date") >= F.col("hit_from")
    )


def match_subjects(evidence_df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Join transactions tagged by ``tag_evidence`` to every subject for which they are a hit."""
    return skew_join(evidence_df, subjects_df, "card_num", condition=_is_hit()).drop(
        "kind", "evidence"
    )


def match_owners(
    evidence_df: DataFrame,
    owners_df: DataFrame,
    staged_blacklist_df: DataFrame | None,
    rules: Collection[str],
) -> DataFrame:
    """Variant of ``match_subjects`` for few transactions per card. Shuffles each owner once, not once per rule."""
    extra_columns = [name for name in evidence_df.columns if name != "card_num"]
    subjects_df = rule_subjects(
        skew_join(evidence_df, owners_df, "card_num"),
        staged_blacklist_df,
        rules,
        extra_columns,
    )
    return subjects_df.filter(_is_hit()).drop("kind", "evidence")
