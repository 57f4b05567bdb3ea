"""Reference DuckDB SQL for the final output of each streaming job. The tests compare Spark's results against it."""

from cardwarden.plans.sql import FIRST_STAGED_ROWS_CTE
from cardwarden.rules.sql import (
    BLACKLISTED_TRANSACTIONS,
    EXPIRED_DOCUMENT_TRANSACTIONS,
    GUESSING_TRANSACTIONS,
    WITH_RULES,
)
from cardwarden.sources.sql import PARSED_LINES_CTE
from cardwarden.terminals.sql import (
    COLUMNS_WITH_END_AS_TEXT,
    OPEN_END_LITERAL,
    SNAPSHOTS_CTE,
)

STREAM_INGEST_FILES = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, batch_date, count(*) - count(reason) AS staged_rows, count(reason) AS rejected_lines,
    coalesce(sum(amount) FILTER (reason IS NULL), 0)::decimal(28,2) AS amount_sum
FROM parsed GROUP BY ALL"""

STREAM_LOAD_FACTS = f"WITH {FIRST_STAGED_ROWS_CTE} FROM first_offers"

STREAM_TERMINAL_HISTORY = f"""WITH {SNAPSHOTS_CTE},
islands AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY terminal_id, terminal_type, terminal_city, terminal_address ORDER BY day_no) AS island
    FROM snapshots
),
stays AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, island, min(run_time) AS effective_from,
        max(day_no) + 1 AS next_no
    FROM islands GROUP BY ALL
)
SELECT {COLUMNS_WITH_END_AS_TEXT} FROM (
    SELECT stays.* EXCLUDE (island, next_no), coalesce(days.run_time - INTERVAL 1 SECOND, {OPEN_END_LITERAL}) AS effective_to,
        (days.day_no NOT NULL AND s.day_no IS NULL)::smallint AS deleted_flg
    FROM stays LEFT JOIN days ON days.day_no = next_no
    LEFT JOIN snapshots s ON s.day_no = next_no AND s.terminal_id = stays.terminal_id
)"""

STREAM_EXPIRY_ALERTS = f"""
SELECT passport, document, count(*) AS hits, min(trans_date) AS first_hit, max(trans_date) AS last_hit
FROM ({EXPIRED_DOCUMENT_TRANSACTIONS}) GROUP BY ALL"""

STREAM_BLACKLIST_MATCHES = (
    f"SELECT * EXCLUDE (amt, oper_result) FROM ({BLACKLISTED_TRANSACTIONS})"
)

STREAM_MULTI_CITY_HOURS = f"{WITH_RULES} SELECT * EXCLUDE (run, cities) FROM city_hours"

STREAM_AMOUNT_GUESSING = GUESSING_TRANSACTIONS

STREAM_FRAUD_REPORT = f"{WITH_RULES} SELECT * EXCLUDE (report_dt) FROM findings"

STREAM_CARD_SESSIONS = """
WITH uses AS (FROM dwh_fact_transactions WHERE card_num NOT NULL AND trans_date NOT NULL),
starts AS (
    SELECT card_num, trans_date AS session_start FROM (SELECT DISTINCT card_num, trans_date FROM uses)
    QUALIFY count(*) OVER (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING) = 1
)
SELECT uses.card_num, session_start, max(trans_date) AS session_end, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::decimal(28,2) AS success_amount
FROM uses ASOF JOIN starts ON uses.card_num = starts.card_num AND trans_date >= session_start GROUP BY ALL"""

STREAM_TERMINAL_REJECT_RATES = """
SELECT terminal, time_bucket(INTERVAL 20 MINUTE, trans_date) - to_minutes(back) AS period_start,
    count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
    rejects / transactions AS reject_share
FROM (SELECT *, unnest([0, 20, 40]) AS back FROM dwh_fact_transactions)
WHERE terminal NOT NULL AND trans_date NOT NULL GROUP BY 1, 2 HAVING rejects >= 3"""
