"""Reference DuckDB SQL for the output of the load jobs, applying one snapshot at a time.

The tests compare the Spark results against these queries.
"""

from cardwarden.rules.sql import OWNERS_CTE, RULES_CTE, STANDARD_SPAN_CTE, WITH_RULES
from cardwarden.terminals.sql import (
    COLUMNS_WITH_END_AS_TEXT,
    OPEN_END_LITERAL,
    SAME_ATTRIBUTES,
    SNAPSHOTS_CTE,
)

FIRST_STAGED_ROWS_CTE = """
offers AS (
    SELECT DISTINCT transaction_id AS trans_id, transaction_date AS trans_date, card_num, oper_type, amount AS amt,
        oper_result, terminal, batch_date
    FROM stg_transactions WHERE transaction_id NOT NULL
),
first_offers AS (
    SELECT DISTINCT ON (trans_id) *
    FROM (FROM offers QUALIFY count(*) OVER (PARTITION BY trans_id, batch_date) = 1) ORDER BY batch_date
),
new_facts AS (FROM first_offers ANTI JOIN dwh_fact_transactions USING (trans_id))"""

_NEW_PASSPORTS_CTE = """
new_passports AS (
    SELECT DISTINCT ON (passport) * FROM (
        FROM (SELECT DISTINCT * FROM stg_passport_blacklist WHERE passport NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY passport, batch_date) = 1
    ) ANTI JOIN dwh_fact_passport_blacklist ON passport = passport_num
    ORDER BY batch_date
)"""

_NEW_VERSION = f"""b.day_no, b.terminal_id, b.terminal_type, b.terminal_city, b.terminal_address, b.run_time, {OPEN_END_LITERAL},
    0::smallint"""

# `states` holds the full history after each applied snapshot. An empty history is a single row with a null id.
_STATES_CTE = f"""
states AS (
    FROM (SELECT 0::bigint AS applied) LEFT JOIN dwh_dim_terminals_hist ON true
    UNION ALL (
        SELECT days.day_no, a.terminal_id, a.terminal_type, a.terminal_city, a.terminal_address, effective_from,
            IF(effective_to = {OPEN_END_LITERAL} AND (b.day_no IS NULL OR NOT {SAME_ATTRIBUTES}),
                days.run_time - INTERVAL 1 SECOND, effective_to),
            IF(effective_to = {OPEN_END_LITERAL} AND b.day_no IS NULL, 1, deleted_flg)::smallint
        FROM states a JOIN days ON days.day_no = applied + 1
        LEFT JOIN snapshots b ON b.day_no = days.day_no AND b.terminal_id = a.terminal_id
        UNION ALL
        SELECT {_NEW_VERSION} FROM snapshots b
        ANTI JOIN states a ON a.terminal_id = b.terminal_id AND effective_to = {OPEN_END_LITERAL} AND {SAME_ATTRIBUTES}
        WHERE b.day_no IN (SELECT applied + 1 FROM states)
    )
)"""

_IMMEDIATE_CLOSE_STATES_CTE = f"""
states AS (
    FROM (SELECT 0::bigint AS applied) LEFT JOIN dwh_dim_terminals_hist ON true
    UNION ALL (
        SELECT days.day_no, a.terminal_id, a.terminal_type, a.terminal_city, a.terminal_address, effective_from,
            IF(effective_to = {OPEN_END_LITERAL}
                    OR b.day_no NOT NULL AND bool_or(effective_to = {OPEN_END_LITERAL}) OVER (PARTITION BY a.terminal_id),
                days.run_time - INTERVAL 1 SECOND, effective_to),
            IF(effective_to = {OPEN_END_LITERAL} AND b.day_no IS NULL, 1, deleted_flg)::smallint
        FROM states a JOIN days ON days.day_no = applied + 1
        LEFT JOIN snapshots b ON b.day_no = days.day_no AND b.terminal_id = a.terminal_id
        UNION ALL
        SELECT DISTINCT {_NEW_VERSION} FROM snapshots b LEFT JOIN states a ON a.terminal_id = b.terminal_id
        WHERE b.day_no IN (SELECT applied + 1 FROM states)
            AND (a.terminal_id IS NULL OR a.terminal_type != b.terminal_type OR a.terminal_city != b.terminal_city
                OR a.terminal_address != b.terminal_address)
    )
)"""

_STATE_AFTER = (
    "SELECT * EXCLUDE (applied) FROM states WHERE terminal_id NOT NULL AND applied ="
)
_LAST_STATE = f"({_STATE_AFTER} (SELECT count(*) FROM days))"

FRAUD_REPORT = f"""{WITH_RULES}
FROM rep_fraud UNION ALL FROM findings ANTI JOIN rep_fraud USING (passport, event_type)"""

# Deduplicate findings across runs: keep the earliest per passport and event type, plus all with a null passport.
FIRST_FINDINGS = """
FROM findings QUALIFY passport IS NULL OR report_dt = min(report_dt) OVER (PARTITION BY passport, event_type)"""

FRAUD_REPORT_BACKFILL = f"""
WITH runs AS (SELECT DISTINCT batch_date AS run FROM dwh_fact_transactions),
facts AS (FROM runs JOIN dwh_fact_transactions ON batch_date <= run),
versions AS (FROM runs JOIN dwh_dim_terminals_hist ON effective_from <= run + TIME '23:59:59'),
entries AS (FROM runs, stg_passport_blacklist),
{STANDARD_SPAN_CTE}, {RULES_CTE} {FIRST_FINDINGS}"""

STAGING_TO_FRAUD_REPORT = f"""
WITH RECURSIVE {FIRST_STAGED_ROWS_CTE}, {SNAPSHOTS_CTE}, {_STATES_CTE},
earlier AS (SELECT DATE '2024-02-21' AS run),
later AS (SELECT DATE '2024-02-28' AS run),
facts AS (
    FROM earlier, dwh_fact_transactions UNION ALL FROM later, dwh_fact_transactions UNION ALL FROM later, new_facts
),
versions AS (FROM earlier, dwh_dim_terminals_hist UNION ALL FROM later, {_LAST_STATE}),
entries AS (
    FROM earlier JOIN stg_passport_blacklist ON batch_date <= run UNION ALL FROM later, stg_passport_blacklist
),
{STANDARD_SPAN_CTE}, {RULES_CTE}
FROM ({FIRST_FINDINGS}) found ANTI JOIN rep_fraud USING (passport, event_type)
WHERE found.report_dt::date IN (FROM later)"""

LOAD_TRANSACTION_FACTS = (
    f"WITH {FIRST_STAGED_ROWS_CTE} FROM dwh_fact_transactions UNION ALL FROM new_facts"
)

QUARANTINED_TRANSACTIONS = f"""WITH {FIRST_STAGED_ROWS_CTE}
SELECT *, IF(transaction_id IS NULL, 'null_key', 'conflicting_key') AS reason FROM stg_transactions s
WHERE NOT EXISTS (FROM dwh_fact_transactions WHERE trans_id = transaction_id)
    AND NOT EXISTS (FROM new_facts n WHERE trans_id = transaction_id AND n.batch_date <= s.batch_date)"""

LOAD_BLACKLIST_FACTS = f"""WITH {_NEW_PASSPORTS_CTE}
FROM dwh_fact_passport_blacklist UNION ALL SELECT passport, entry_date FROM new_passports"""

LOAD_MASTER_DATA = f"WITH {OWNERS_CTE} FROM owners"

TERMINAL_HISTORY_MERGE = f"""WITH RECURSIVE {SNAPSHOTS_CTE}, {_STATES_CTE}
SELECT {COLUMNS_WITH_END_AS_TEXT} FROM ({_STATE_AFTER} (SELECT least(count(*), 1) FROM days))"""

TERMINAL_HISTORY_REPLAY = f"WITH RECURSIVE {SNAPSHOTS_CTE}, {_STATES_CTE} SELECT {COLUMNS_WITH_END_AS_TEXT} FROM {_LAST_STATE}"

TERMINAL_HISTORY_AS_CODED = f"""WITH RECURSIVE {SNAPSHOTS_CTE}, {_IMMEDIATE_CLOSE_STATES_CTE}
SELECT {COLUMNS_WITH_END_AS_TEXT} FROM {_LAST_STATE}"""

LOAD_TO_WAREHOUSE = f"""
WITH RECURSIVE {FIRST_STAGED_ROWS_CTE}, {_NEW_PASSPORTS_CTE}, {SNAPSHOTS_CTE}, {_STATES_CTE},
steps AS (
    SELECT batch_date, a.applied IS NULL AS inserted, a.effective_to != b.effective_to AS closed,
        NOT EXISTS (FROM snapshots s WHERE s.day_no = b.applied AND s.terminal_id = b.terminal_id) AS absent
    FROM states b JOIN days ON day_no = b.applied AND b.terminal_id NOT NULL
    LEFT JOIN states a
        ON a.applied + 1 = b.applied AND a.terminal_id = b.terminal_id AND a.effective_from = b.effective_from
),
ledger AS (
    SELECT 'dwh_fact_transactions' AS table_name, batch_date, count(*) AS staged_rows,
        (SELECT count(*) FROM new_facts n WHERE n.batch_date = s.batch_date) AS inserted_rows,
        0::bigint AS closed_rows, 0::bigint AS deleted_rows, (SELECT count(*) FROM dwh_fact_transactions) AS opening
    FROM stg_transactions s GROUP BY batch_date
    UNION ALL
    SELECT 'dwh_fact_passport_blacklist', batch_date, count(*),
        (SELECT count(*) FROM new_passports n WHERE n.batch_date = s.batch_date),
        0, 0, (SELECT count(*) FROM dwh_fact_passport_blacklist)
    FROM stg_passport_blacklist s GROUP BY batch_date
    UNION ALL
    SELECT 'dwh_dim_terminals_hist', batch_date, count(*),
        (SELECT count(*) FROM steps n WHERE n.batch_date = s.batch_date AND inserted),
        (SELECT count(*) FROM steps n WHERE n.batch_date = s.batch_date AND closed),
        (SELECT count(*) FROM steps n WHERE n.batch_date = s.batch_date AND closed AND absent),
        (SELECT count(*) FROM dwh_dim_terminals_hist)
    FROM stg_terminals s GROUP BY batch_date
)
SELECT * EXCLUDE (opening),
    (opening + sum(inserted_rows) OVER (PARTITION BY table_name ORDER BY batch_date))::bigint AS total_rows
FROM ledger"""
