"""Reference DuckDB SQL for the rule queries, using naive pairwise joins. Tests compare the Spark results with it."""

from cardwarden.rules.subjects import (
    AMOUNT_GUESSING,
    BLACKLISTED_PASSPORT,
    EXPIRED_ACCOUNT,
    EXPIRED_PASSPORT,
    MULTI_CITY,
)

OWNERS_CTE = """
owners AS (
    SELECT DISTINCT card_num, account, valid_to AS account_valid_to, client_id, passport_num AS passport,
        passport_valid_to,
        coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio, phone
    FROM cards JOIN accounts USING (account) JOIN cardholders ON client = client_id
)"""

# Evaluates the rules for any number of runs. The inputs are `facts`, `versions` and `entries`, whose `run` column
# is the date of a run to which the row is visible.
RULES_CTE = f"""{OWNERS_CTE},
owned AS (SELECT * FROM facts JOIN owners USING (card_num)),
listed AS (SELECT run, passport, min(entry_date) AS listed_since FROM entries GROUP BY ALL),
hourly AS (SELECT *, date_trunc('hour', trans_date) AS hour_start FROM facts WHERE card_num || trans_date NOT NULL),
city_hours AS (
    SELECT hourly.run, card_num, hour_start, count(DISTINCT terminal_city) AS city_count,
        string_agg(DISTINCT terminal_city, '|' ORDER BY terminal_city) AS cities,
        count(DISTINCT trans_id) AS transactions, max(trans_date) AS last_seen
    FROM hourly LEFT JOIN versions ON versions.run = hourly.run AND terminal_id = terminal
    GROUP BY ALL HAVING city_count > 1
),
city_facts AS (SELECT hourly.*, city_count FROM hourly JOIN city_hours USING (run, card_num, hour_start)),
pairs AS (
    SELECT a.run, minutes, a.card_num, a.trans_date AS start_time, a.trans_id AS start_id, a.amt AS start_amount,
        b.trans_id AS next_id, b.trans_date AS next_time, b.amt AS next_amount, b.oper_result AS next_result
    FROM spans, facts a JOIN facts b USING (run, card_num)
    WHERE a.oper_result = 'REJECT' AND b.amt < a.amt
        AND b.trans_date >= a.trans_date AND b.trans_date <= a.trans_date + to_minutes(minutes)
),
chains AS (
    SELECT run, minutes, card_num, start_time, count(DISTINCT start_id) AS anchors, count(*) AS chain_len,
        len([r FOR r IN list(next_result ORDER BY next_time, next_id)[:-2] IF r = 'SUCCESS']) AS early_successes
    FROM pairs GROUP BY run, minutes, card_num, start_time
),
chain_hits AS (
    SELECT * FROM facts JOIN chains USING (run, card_num)
    WHERE early_successes = 0 AND oper_result = 'SUCCESS'
        AND trans_date > start_time AND trans_date <= start_time + to_minutes(minutes)
),
guesses AS (
    SELECT run, trans_id, card_num, trans_date, amt, count(*) AS chains, min(start_time) AS first_start
    FROM chain_hits WHERE chain_len >= 3 GROUP BY ALL
),
hits AS (
    SELECT owned.*, '{BLACKLISTED_PASSPORT}' AS event_type FROM owned JOIN listed USING (run, passport)
    WHERE listed_since <= trans_date
    UNION ALL SELECT *, '{EXPIRED_PASSPORT}' FROM owned WHERE passport_valid_to < trans_date
    UNION ALL SELECT *, '{EXPIRED_ACCOUNT}' FROM owned WHERE account_valid_to < trans_date
    UNION ALL SELECT *, '{MULTI_CITY}' FROM owned SEMI JOIN city_facts USING (run, trans_id)
    UNION ALL SELECT *, '{AMOUNT_GUESSING}' FROM owned SEMI JOIN guesses USING (run, trans_id)
),
findings AS (
    SELECT DISTINCT ON (run, passport, event_type)
        trans_date AS event_dt, passport, fio, phone, event_type, run + TIME '23:59:59' AS report_dt
    FROM hits ORDER BY trans_date DESC, trans_id DESC, fio NULLS LAST, phone NULLS LAST
)"""

STANDARD_SPAN_CTE = "spans AS (SELECT 20 AS minutes)"

_STORED_TABLES_CTE = """
facts AS (SELECT DATE '2024-02-21' AS run, * FROM dwh_fact_transactions),
versions AS (SELECT DATE '2024-02-21' AS run, * FROM dwh_dim_terminals_hist),
entries AS (SELECT DATE '2024-02-21' AS run, * FROM stg_passport_blacklist)"""

WITH_RULES = f"WITH {STANDARD_SPAN_CTE}, {_STORED_TABLES_CTE}, {RULES_CTE}"

FRAUD_BLACKLISTED_PASSPORT = (
    f"{WITH_RULES} SELECT * FROM findings WHERE event_type = '{BLACKLISTED_PASSPORT}'"
)
FRAUD_EXPIRED_PASSPORT = (
    f"{WITH_RULES} SELECT * FROM findings WHERE event_type = '{EXPIRED_PASSPORT}'"
)
FRAUD_EXPIRED_ACCOUNT = (
    f"{WITH_RULES} SELECT * FROM findings WHERE event_type = '{EXPIRED_ACCOUNT}'"
)
FRAUD_MULTI_CITY = (
    f"{WITH_RULES} SELECT * FROM findings WHERE event_type = '{MULTI_CITY}'"
)
FRAUD_AMOUNT_GUESSING = (
    f"{WITH_RULES} SELECT * FROM findings WHERE event_type = '{AMOUNT_GUESSING}'"
)

FRAUD_HIT_TRANSACTIONS = f"""{WITH_RULES}
SELECT DISTINCT trans_id, passport, event_type, trans_date, card_num, amt, oper_result, terminal FROM hits"""

TRANSACTIONS_WITH_OWNER = f"""{WITH_RULES}
SELECT DISTINCT trans_id, trans_date, card_num, amt, oper_result, account, client_id, passport, fio, phone
FROM owned"""

BLACKLISTED_TRANSACTIONS = f"""{WITH_RULES}
SELECT DISTINCT trans_id, passport, trans_date, card_num, amt, oper_result, listed_since
FROM owned JOIN listed USING (passport) WHERE listed_since <= trans_date"""

_DOCUMENTS_CTE = """
documents AS (
    SELECT *, 'passport' AS document, passport AS document_num, passport_valid_to AS ends FROM owned
    UNION ALL SELECT *, 'account', account, account_valid_to FROM owned
)"""

EXPIRED_DOCUMENT_TRANSACTIONS = f"""{WITH_RULES}, {_DOCUMENTS_CTE}
SELECT trans_id, passport, document, trans_date, card_num, min(ends) AS valid_to,
    max(trans_date::date - ends)::int AS days_overdue
FROM documents WHERE ends < trans_date GROUP BY ALL"""

EXPIRING_DOCUMENTS = f"""{WITH_RULES}, {_DOCUMENTS_CTE}
SELECT client_id, document, document_num, ends AS valid_to, (ends - run)::int AS days_left,
    count(DISTINCT trans_id) AS transactions, count(DISTINCT card_num) AS card_count, max(trans_date) AS last_used
FROM documents WHERE ends - run BETWEEN 1 AND 30 GROUP BY ALL"""

MULTI_CITY_HOURS = f"{WITH_RULES} SELECT card_num, hour_start, city_count, cities, transactions FROM city_hours"

MULTI_CITY_TRANSACTIONS = f"""{WITH_RULES}
SELECT trans_id, card_num, trans_date, terminal, amt, hour_start, city_count FROM city_facts"""

LOCATED_CTE = """
located AS (
    SELECT DISTINCT ON (trans_id) * FROM dwh_fact_transactions LEFT JOIN dwh_dim_terminals_hist
        ON terminal_id = terminal AND trans_date BETWEEN effective_from AND effective_to
    ORDER BY effective_from DESC
)"""

MULTI_CITY_WITHIN_HOUR = f"""WITH {LOCATED_CTE}
SELECT DISTINCT ON (a.trans_id) a.trans_id, card_num, a.trans_date, a.terminal_city AS city,
    b.trans_id AS other_trans_id, b.trans_date AS other_date, b.terminal_city AS other_city
FROM located a JOIN located b USING (card_num)
WHERE a.terminal_city != b.terminal_city AND b.trans_date BETWEEN a.trans_date - INTERVAL 1 HOUR AND a.trans_date
ORDER BY b.trans_date DESC, b.trans_id DESC"""

MULTI_CITY_FALSE_ALARMS = f"""{WITH_RULES}, {LOCATED_CTE}
SELECT city_facts.card_num, hour_start, city_count, any_value(terminal_city) AS city, count(*) AS transactions
FROM city_facts JOIN located USING (trans_id)
GROUP BY ALL HAVING count(DISTINCT terminal_city) = 1 AND bool_and(terminal_city NOT NULL)"""

REJECT_CHAINS = f"""{WITH_RULES}
SELECT * EXCLUDE (run, minutes), chain_len >= 3 AND early_successes = 0 AS qualifies FROM chains"""

GUESSING_TRANSACTIONS = f"{WITH_RULES} SELECT * EXCLUDE (run) FROM guesses"

GUESSING_CHAIN_STEPS = f"""{WITH_RULES}
SELECT card_num, start_time,
    row_number() OVER (PARTITION BY card_num, start_time ORDER BY next_time, next_id, start_id) AS step_no,
    chain_len, start_id, start_amount, next_id, next_time, next_amount, next_result
FROM pairs JOIN chains USING (card_num, start_time) WHERE chain_len >= 3 AND early_successes = 0"""

GUESSING_THRESHOLD_SWEEP = f"""
WITH spans AS (SELECT unnest([5, 10, 20, 30]) AS minutes), {_STORED_TABLES_CTE}, {RULES_CTE},
settings AS (SELECT minutes AS span_minutes, unnest([2, 3, 4, 5]) AS min_chain_len FROM spans)
SELECT * FROM settings,
    (SELECT count(*) AS chains FROM chains
     WHERE minutes = span_minutes AND chain_len >= min_chain_len AND early_successes = 0),
    (SELECT count(DISTINCT trans_id) AS hit_transactions, count(DISTINCT card_num) AS hit_cards FROM chain_hits
     WHERE minutes = span_minutes AND chain_len >= min_chain_len)"""

GUESSING_FALLING_AMOUNTS = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS n
    FROM dwh_fact_transactions WHERE trans_date NOT NULL
)
SELECT d.trans_id, d.card_num, d.trans_date, d.amt,
    a.trans_id AS first_trans_id, a.trans_date AS first_date, a.amt AS first_amt
FROM numbered a
JOIN numbered b ON b.card_num = a.card_num AND b.n = a.n + 1 AND b.amt < a.amt AND b.oper_result = 'REJECT'
JOIN numbered c ON c.card_num = a.card_num AND c.n = a.n + 2 AND c.amt < b.amt AND c.oper_result = 'REJECT'
JOIN numbered d ON d.card_num = a.card_num AND d.n = a.n + 3 AND d.amt < c.amt AND d.oper_result = 'SUCCESS'
WHERE a.oper_result = 'REJECT' AND d.trans_date <= a.trans_date + INTERVAL 20 MINUTE"""
