"""Evaluate all rules to produce their hits, the latest hit per passport, and the unreported findings."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.clock import moment
from cardwarden.functions.measures import has_card_and_time, latest_fact_struct
from cardwarden.operators.relational import first_per_group, union_all
from cardwarden.rules.cities import (
    get_facts_in_flagged_hours,
    newest_in_flagged_hours,
    get_latest_per_card_hour,
)
from cardwarden.rules.guessing import guessing_hits
from cardwarden.rules.owners import read_owners
from cardwarden.rules.subjects import (
    ALL_RULES,
    ANY_USE,
    BLACKLISTED_PASSPORT,
    CITY_HOP,
    EVIDENCE_KIND_BY_RULE,
    GUESS,
    MULTI_CITY,
    tag_evidence,
    match_owners,
    match_subjects,
    deduplicate_subjects,
    rule_subjects,
)
from cardwarden.tables import STAGED_BLACKLIST, TERMINAL_HISTORY

FINDING_KEY = ("passport", "event_type")


@dataclass(frozen=True)
class Rulebook:
    """The rules to evaluate and the reference tables they require.

    ``staged_blacklist`` is needed only for the blacklist rule, and ``history`` only for the city rule.
    """

    owners: DataFrame
    staged_blacklist: DataFrame | None = None
    history: DataFrame | None = None
    rules: Collection[str] = ALL_RULES

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rules: Collection[str] = ALL_RULES
    ) -> Rulebook:
        return cls(
            read_owners(spark, data_dir),
            (
                STAGED_BLACKLIST.read(spark, data_dir)
                if BLACKLISTED_PASSPORT in rules
                else None
            ),
            TERMINAL_HISTORY.read(spark, data_dir) if MULTI_CITY in rules else None,
            rules,
        )

    def subjects(self) -> DataFrame:
        return rule_subjects(self.owners, self.staged_blacklist, self.rules)

    def evidence_kinds(self) -> list[str]:
        return list(dict.fromkeys(EVIDENCE_KIND_BY_RULE[rule] for rule in self.rules))


def all_hits(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return one row per transaction, owner passport and matching rule."""
    detail_cols = ["trans_date", "card_num", "amt", "oper_result", "terminal"]
    evidence_builders = {
        ANY_USE: lambda: facts,
        CITY_HOP: lambda: get_facts_in_flagged_hours(facts, rulebook.history),
        GUESS: lambda: guessing_hits(facts, carry=["oper_result", "terminal"]),
    }
    evidence = union_all(
        tag_evidence(evidence_builders[kind]().select("trans_id", *detail_cols), kind)
        for kind in rulebook.evidence_kinds()
    )
    hits = match_subjects(evidence, deduplicate_subjects(rulebook.subjects()))
    return hits.select("trans_id", "passport", "event_type", *detail_cols)


def get_latest_evidence(facts: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return each card's latest transaction for every evidence kind that the rules require.

    A rule that matches a transaction also matches every later one of the same kind, so no older row can be the
    latest hit. Owners are then joined to at most three rows per card instead of to all transactions.
    """
    evidence_builders = {
        ANY_USE: lambda: facts.filter(has_card_and_time()),
        CITY_HOP: lambda: newest_in_flagged_hours(facts, rulebook.history),
        GUESS: lambda: guessing_hits(facts),
    }
    kinds, evidence_dfs = rulebook.evidence_kinds(), []
    if ANY_USE in kinds and CITY_HOP in kinds:
        kinds, evidence_dfs = [kind for kind in kinds if kind == GUESS], [
            get_latest_use_and_city_hop(facts, rulebook.history)
        ]
    return union_all(
        [
            *evidence_dfs,
            *(
                tag_evidence(get_latest_per_card(evidence_builders[kind]()), kind)
                for kind in kinds
            ),
        ]
    )


def get_latest_use_and_city_hop(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the ``ANY_USE`` and ``CITY_HOP`` rows of ``get_latest_evidence`` in a single pass.

    A card's latest use is the maximum over its hourly results, so both kinds can share the hourly aggregation.
    """
    latest_hop = F.max(F.when(F.col("flagged"), F.struct("trans_date", "trans_id")))
    latest_per_card = (
        get_latest_per_card_hour(facts, history)
        .groupBy("card_num")
        .agg(latest_fact_struct().alias(ANY_USE), latest_hop.alias(CITY_HOP))
    )
    evidence = latest_per_card.unpivot(
        "card_num", [ANY_USE, CITY_HOP], "kind", "newest"
    ).filter(F.col("newest").isNotNull())
    return evidence.select("card_num", "newest.*", "kind")


def get_latest_per_card(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("card_num")
        .agg(latest_fact_struct().alias("newest"))
        .select("card_num", "newest.*")
    )


def latest_first_order() -> list[Column]:
    """Return the sort order used to select which of a passport's hits is reported."""
    return [
        F.desc("trans_date"),
        F.desc("trans_id"),
        F.asc_nulls_last("fio"),
        F.asc_nulls_last("phone"),
    ]


def newest_hits(
    facts: DataFrame, rulebook: Rulebook, report: DataFrame | None = None
) -> DataFrame:
    """Return the latest hit per passport and rule, excluding those in ``report``. Null passports form one group."""
    hits = match_owners(
        get_latest_evidence(facts, rulebook),
        rulebook.owners,
        rulebook.staged_blacklist,
        rulebook.rules,
    )
    return first_per_group(
        hits if report is None else filter_unreported(hits, report),
        FINDING_KEY,
        latest_first_order(),
    )


def to_report_rows(hits: DataFrame, report_time: Column) -> DataFrame:
    return hits.select(
        F.col("trans_date").alias("event_dt"),
        "passport",
        "fio",
        "phone",
        "event_type",
        report_time.alias("report_dt"),
    )


def build_findings(
    facts: DataFrame,
    rulebook: Rulebook,
    run_time: datetime,
    report: DataFrame | None = None,
) -> DataFrame:
    """Return ``newest_hits`` projected to the report schema."""
    return to_report_rows(newest_hits(facts, rulebook, report), moment(run_time))


def filter_unreported(findings: DataFrame, report: DataFrame) -> DataFrame:
    """Drop findings whose passport and rule are already in ``report``, so that each pair is reported only once.

    A null passport does not identify a client, so it never counts as reported.
    """
    return findings.join(
        report.select(*FINDING_KEY).distinct(), list(FINDING_KEY), "left_anti"
    ).select(*findings.columns)
