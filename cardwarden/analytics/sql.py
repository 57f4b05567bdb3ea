"""DuckDB reference SQL for the exact analytics queries, used by the tests to validate Spark results."""

from cardwarden.rules import subjects
from cardwarden.rules.sql import LOCATED_CTE, WITH_RULES

FRAUD_DAILY_SUMMARY = f"""{WITH_RULES},
marked AS (SELECT *, row_number() OVER (PARTITION BY trans_id, event_type) = 1 AS once FROM hits)
SELECT trans_date::date AS event_day, event_type, count(DISTINCT trans_id) AS transactions,
    count(DISTINCT card_num) AS card_count, count(DISTINCT passport) AS passport_count,
    coalesce(sum(amt) FILTER (once AND oper_result = 'SUCCESS'), 0)::decimal(28,2) AS success_amount
FROM marked GROUP BY ALL"""

PASSPORT_FRAUD_PROFILE = f"""{WITH_RULES}
SELECT passport,
    count(DISTINCT trans_id) FILTER (event_type = '{subjects.BLACKLISTED_PASSPORT}') AS blacklist_hits,
    count(DISTINCT trans_id) FILTER (event_type = '{subjects.EXPIRED_PASSPORT}') AS expired_passport_hits,
    count(DISTINCT trans_id) FILTER (event_type = '{subjects.EXPIRED_ACCOUNT}') AS expired_account_hits,
    count(DISTINCT trans_id) FILTER (event_type = '{subjects.MULTI_CITY}') AS multi_city_hits,
    count(DISTINCT trans_id) FILTER (event_type = '{subjects.AMOUNT_GUESSING}') AS guessing_hits,
    count(DISTINCT event_type)::int AS rules_hit, count(DISTINCT trans_id) AS transactions,
    min(trans_date) AS first_hit, max(trans_date) AS last_hit,
    EXISTS (FROM rep_fraud r WHERE r.passport = hits.passport) AS reported_before
FROM hits WHERE passport NOT NULL GROUP BY passport"""

LATEST_CITIES_CTE = """
latest_cities AS (
    SELECT DISTINCT ON (terminal_id) terminal_id, terminal_city FROM dwh_dim_terminals_hist ORDER BY effective_from DESC
)"""

TERMINAL_FRAUD_RANKING = f"""{WITH_RULES}, {LATEST_CITIES_CTE},
counted AS (
    SELECT terminal_city, terminal_id, count(guesses.chains) AS hits, count(*) AS transactions
    FROM facts JOIN latest_cities ON terminal_id = terminal LEFT JOIN guesses USING (trans_id) GROUP BY ALL
)
SELECT terminal_city, row_number() OVER (PARTITION BY terminal_city ORDER BY hits DESC, terminal_id)::int AS place,
    terminal_id, hits, transactions, hits / transactions AS hit_share
FROM counted WHERE hits > 0 QUALIFY place <= 10"""

COMMON_PURCHASE_POINTS = f"""{WITH_RULES},
attacked AS (SELECT card_num, min(first_start) AS began FROM guesses GROUP BY ALL),
counted AS (
    SELECT terminal,
        count(DISTINCT card_num) FILTER (trans_date < began AND trans_date + INTERVAL 7 DAY >= began) AS victim_cards,
        count(DISTINCT card_num) AS card_count
    FROM facts LEFT JOIN attacked USING (card_num) WHERE terminal NOT NULL GROUP BY ALL
)
SELECT *, victim_cards / card_count / (SELECT sum(victim_cards) / sum(card_count) FROM counted) AS lift
FROM counted WHERE victim_cards >= 2"""

LATEST_TRANSACTION_PER_PASSPORT = f"""{WITH_RULES}
SELECT DISTINCT ON (passport) passport, trans_id, trans_date, card_num, amt, oper_result,
    count(DISTINCT trans_id) OVER (PARTITION BY passport) AS transactions
FROM owned WHERE trans_date NOT NULL ORDER BY trans_date DESC, trans_id DESC"""

CARD_VELOCITY = """
SELECT trans_id, card_num, trans_date, count(*) OVER short AS count_20m,
    count(*) FILTER (oper_result = 'REJECT') OVER short AS rejects_20m, count(*) OVER long AS count_60m,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS') OVER long, 0)::decimal(28,2) AS success_amount_60m,
    max(trans_date) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS previous_date
FROM dwh_fact_transactions WHERE card_num NOT NULL AND trans_date NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date),
    short AS (card RANGE INTERVAL 20 MINUTE PRECEDING), long AS (card RANGE INTERVAL 60 MINUTE PRECEDING)"""

CITY_TURNOVER_TOTALS = f"""WITH {LOCATED_CTE}
SELECT level, IF(level >= 1, trans_date::date, NULL) AS trans_day, IF(level >= 2, terminal_city, NULL) AS terminal_city,
    IF(level >= 3, oper_type, NULL) AS oper_type, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::decimal(28,2) AS success_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM located) GROUP BY 1, 2, 3, 4"""
