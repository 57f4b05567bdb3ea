"""Reference DuckDB SQL for the data-quality queries. The tests compare the Spark results against it."""

from cardwarden.plans.sql import FIRST_STAGED_ROWS_CTE
from cardwarden.rules.sql import WITH_RULES

STAGING_CONSTRAINT_VIOLATIONS = """
WITH staged AS (
    SELECT 'stg_transactions' AS table_name, batch_date, transaction_id AS key_value, to_json(t) AS whole,
        greatest(len(transaction_id), len(card_num), len(oper_type), len(oper_result), len(terminal)) > 128 AS long
    FROM stg_transactions t
    UNION ALL
    SELECT 'stg_terminals', batch_date, terminal_id, to_json(t),
        greatest(len(terminal_id), len(terminal_type), len(terminal_city)) > 128 OR len(terminal_address) > 256
    FROM stg_terminals t
    UNION ALL
    SELECT 'stg_passport_blacklist', batch_date, passport, to_json(t), len(passport) > 128
    FROM stg_passport_blacklist t
)
SELECT table_name, batch_date, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN count(DISTINCT whole) = 1 THEN 'repeated_key'
        ELSE 'conflicting_key' END AS violation,
    count(*) AS row_count
FROM staged GROUP BY table_name, batch_date, key_value HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT table_name, batch_date, key_value, 'too_long', count(*) FROM staged WHERE long GROUP BY ALL"""

MASTER_KEY_CONFLICTS = """
SELECT key_name, key_value, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows FROM (
    SELECT 'cards.card_num' AS key_name, card_num AS key_value, to_json(t) AS whole FROM cards t
    UNION ALL SELECT 'accounts.account', account, to_json(t) FROM accounts t
    UNION ALL SELECT 'cardholders.client_id', client_id, to_json(t) FROM cardholders t
    UNION ALL SELECT 'cardholders.passport_num', passport_num, to_json(t) FROM cardholders t
) WHERE key_value NOT NULL GROUP BY ALL HAVING row_count > 1"""

ORPHAN_REFERENCES = """
SELECT link, key_value, count(*) AS row_count FROM (
    SELECT 'transaction_card' AS link, card_num AS key_value FROM dwh_fact_transactions ANTI JOIN cards USING (card_num)
    UNION ALL SELECT 'transaction_terminal', terminal
    FROM dwh_fact_transactions ANTI JOIN dwh_dim_terminals_hist ON terminal = terminal_id
    UNION ALL SELECT 'card_account', account FROM cards ANTI JOIN accounts USING (account)
    UNION ALL SELECT 'account_client', client FROM accounts ANTI JOIN cardholders ON client = client_id
) GROUP BY ALL"""

STAGING_RECONCILIATION = """
SELECT s.batch_date,
    CASE WHEN transaction_id IS NULL THEN 'no_id' WHEN trans_id IS NULL THEN 'not_loaded'
        WHEN (transaction_date, amount, s.card_num, s.oper_type, s.oper_result, s.terminal)
            IS NOT DISTINCT FROM (trans_date, amt, f.card_num, f.oper_type, f.oper_result, f.terminal)
        THEN 'loaded_equal' ELSE 'loaded_different' END AS outcome,
    count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
    coalesce(sum(amount), 0)::decimal(28,2) AS amount_sum
FROM stg_transactions s LEFT JOIN dwh_fact_transactions f ON transaction_id = trans_id GROUP BY ALL"""

IGNORED_CORRECTIONS = f"""WITH {FIRST_STAGED_ROWS_CTE},
loaded AS (SELECT *, true AS given FROM dwh_fact_transactions UNION ALL SELECT *, false FROM new_facts)
SELECT trans_id, s.batch_date, f.batch_date AS loaded_batch_date,
    concat_ws(',',
        IF(s.trans_date IS DISTINCT FROM f.trans_date, 'trans_date', NULL),
        IF(s.card_num IS DISTINCT FROM f.card_num, 'card_num', NULL),
        IF(s.oper_type IS DISTINCT FROM f.oper_type, 'oper_type', NULL),
        IF(s.amt IS DISTINCT FROM f.amt, 'amt', NULL),
        IF(s.oper_result IS DISTINCT FROM f.oper_result, 'oper_result', NULL),
        IF(s.terminal IS DISTINCT FROM f.terminal, 'terminal', NULL)) AS changed_columns,
    f.amt AS loaded_amt, s.amt AS staged_amt
FROM offers s JOIN loaded f USING (trans_id) WHERE (given OR f.batch_date < s.batch_date) AND changed_columns != ''"""

BACKDATED_BLACKLIST_ENTRIES = f"""{WITH_RULES}
SELECT passport_num, entry_dt, listed_since AS earliest_dt, (entry_dt - listed_since)::int AS days_moved,
    (SELECT count(DISTINCT trans_id) FROM owned
     WHERE owned.passport = passport_num AND trans_date >= listed_since AND trans_date < entry_dt
    ) AS exposed_transactions
FROM dwh_fact_passport_blacklist JOIN listed ON passport = passport_num WHERE listed_since < entry_dt"""

LATE_ARRIVAL_PROFILE = """
SELECT *, transactions / sum(transactions) OVER (PARTITION BY batch_date) AS batch_share FROM (
    SELECT batch_date, (batch_date - trans_date::date)::int AS days_late, count(*) AS transactions,
        count(DISTINCT date_trunc('hour', trans_date) || card_num) AS card_hours
    FROM dwh_fact_transactions GROUP BY ALL
)"""

RUN_STEP_DURATIONS = """
WITH runs AS (
    SELECT *, 1 + (SELECT count(*) FROM run_log e
        WHERE e.id < l.id AND (e.status = 'failed' OR e.process_name = 'build_fraud_report')) AS run_no
    FROM run_log l
)
SELECT id, run_no, process_name, status,
    (epoch_us(end_time) - epoch_us(coalesce(lag(end_time) OVER (run ORDER BY id), start_time))) / 1e6 AS own_seconds,
    CASE WHEN arg_max(status, id) OVER run = 'failed' THEN 'failed'
        WHEN arg_max(process_name, id) OVER run = 'build_fraud_report' THEN 'success'
        ELSE 'unfinished' END AS run_status
FROM runs WINDOW run AS (PARTITION BY run_no)"""
