"""Reference DuckDB SQL for the terminal queries. The tests compare the Spark results against it."""

from cardwarden.rules.sql import LOCATED_CTE

OPEN_END_LITERAL = "TIMESTAMP '2999-12-31 23:59:59'"
COLUMNS_WITH_END_AS_TEXT = (
    "* REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)"
)

SNAPSHOTS_CTE = """
days AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS day_no, batch_date + TIME '23:59:59' AS run_time
    FROM (SELECT DISTINCT batch_date FROM stg_terminals)
),
snapshots AS (
    SELECT DISTINCT ON (terminal_id, batch_date) * FROM stg_terminals JOIN days USING (batch_date)
    WHERE terminal_id NOT NULL
    ORDER BY terminal_type NULLS LAST, terminal_city NULLS LAST, terminal_address NULLS LAST
)"""

# Null-safe equality of the tracked attributes of rows `a` and `b`.
SAME_ATTRIBUTES = """(a.terminal_type IS NOT DISTINCT FROM b.terminal_type
    AND a.terminal_city IS NOT DISTINCT FROM b.terminal_city
    AND a.terminal_address IS NOT DISTINCT FROM b.terminal_address)"""

CURRENT_TERMINALS = f"SELECT * EXCLUDE (effective_to) FROM dwh_dim_terminals_hist WHERE effective_to = {OPEN_END_LITERAL}"

DELETED_TERMINALS = f"SELECT {COLUMNS_WITH_END_AS_TEXT} FROM dwh_dim_terminals_hist WHERE deleted_flg = 1"

CHANGED_TERMINALS = f"""
SELECT row_number() OVER (ORDER BY terminal_id, effective_from) AS row_no, {COLUMNS_WITH_END_AS_TEXT}
FROM (FROM dwh_dim_terminals_hist QUALIFY count(*) OVER (PARTITION BY terminal_id) > 1) ORDER BY row_no"""

TERMINAL_SNAPSHOT_CHANGES = f"""WITH {SNAPSHOTS_CTE}
SELECT days.batch_date, coalesce(a.terminal_id, b.terminal_id) AS terminal_id,
    CASE WHEN a.day_no IS NULL THEN 'added' WHEN b.day_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.terminal_type AS old_type, a.terminal_city AS old_city, a.terminal_address AS old_address,
    b.terminal_type AS new_type, b.terminal_city AS new_city, b.terminal_address AS new_address
FROM snapshots a FULL JOIN snapshots b ON a.terminal_id = b.terminal_id AND a.day_no + 1 = b.day_no
JOIN days ON days.day_no = coalesce(b.day_no, a.day_no + 1)
WHERE days.day_no > 1 AND (a.day_no IS NULL OR b.day_no IS NULL OR NOT {SAME_ATTRIBUTES})"""

MISSING_TERMINALS_STRICT = f"""WITH {SNAPSHOTS_CTE}
SELECT batch_date, terminal_id, max(effective_from) AS open_since FROM days, dwh_dim_terminals_hist
WHERE effective_to = {OPEN_END_LITERAL}
    AND terminal_id != ALL (SELECT s.terminal_id FROM stg_terminals s WHERE s.batch_date = days.batch_date)
GROUP BY ALL"""

_NEXT_VERSION_CTE = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY effective_from) AS n FROM dwh_dim_terminals_hist
),
with_next AS (
    SELECT a.*, b.effective_from AS next_from, b.n NOT NULL AND {SAME_ATTRIBUTES} AS same,
        a.deleted_flg IS NOT DISTINCT FROM 1 AS deleted
    FROM numbered a LEFT JOIN numbered b ON a.terminal_id = b.terminal_id AND a.n + 1 = b.n
)"""

TERMINAL_HISTORY_FAULTS = f"""{_NEXT_VERSION_CTE}
SELECT terminal_id, effective_from, fault FROM (
    SELECT *, 'inverted' AS fault FROM with_next WHERE effective_to < effective_from
    UNION ALL SELECT *, 'overlap' FROM with_next WHERE effective_to >= next_from
    UNION ALL SELECT *, 'gap' FROM with_next WHERE NOT deleted AND next_from > effective_to + INTERVAL 1 SECOND
    UNION ALL SELECT *, 'unchanged' FROM with_next WHERE NOT deleted AND same
    UNION ALL SELECT *, 'dangling' FROM with_next WHERE NOT deleted AND next_from IS NULL AND effective_to != {OPEN_END_LITERAL}
    UNION ALL SELECT *, 'open_deleted' FROM with_next WHERE deleted AND effective_to = {OPEN_END_LITERAL}
)"""

TERMINAL_HISTORY_REPAIR = f"""{_NEXT_VERSION_CTE},
cut AS (SELECT * REPLACE (least(effective_to, next_from - INTERVAL 1 SECOND) AS effective_to) FROM with_next),
run_ends AS (FROM cut WHERE NOT (same AND NOT deleted AND effective_to + INTERVAL 1 SECOND = next_from))
SELECT {COLUMNS_WITH_END_AS_TEXT} FROM (
    SELECT e.terminal_id, e.terminal_type, e.terminal_city, e.terminal_address,
        min(cut.effective_from) AS effective_from, e.effective_to, e.deleted_flg, count(*) AS versions_merged
    FROM cut ASOF JOIN run_ends e ON cut.terminal_id = e.terminal_id AND cut.n <= e.n
    GROUP BY e.terminal_id, e.terminal_type, e.terminal_city, e.terminal_address, e.effective_to, e.deleted_flg, e.n
)"""

TRANSACTIONS_AT_TERMINAL_VERSION = f"""WITH {LOCATED_CTE}
SELECT trans_id, trans_date, terminal,
    CASE WHEN terminal_id NOT NULL THEN 'matched'
        WHEN terminal IN (SELECT terminal_id FROM dwh_dim_terminals_hist) THEN 'no_version'
        ELSE 'unknown_terminal' END AS match_status,
    terminal_type, terminal_city, terminal_address, effective_from
FROM located"""

INACTIVE_TERMINAL_USAGE = f"""WITH {LOCATED_CTE},
unplaced AS (
    FROM located WHERE terminal_id IS NULL AND trans_date NOT NULL
        AND terminal IN (SELECT terminal_id FROM dwh_dim_terminals_hist)
)
SELECT terminal,
    CASE WHEN v.terminal_id IS NULL THEN 'not_yet_opened' WHEN v.deleted_flg = 1 THEN 'deleted'
        ELSE 'ended' END AS state,
    count(*) AS transactions, count(DISTINCT card_num) AS card_count,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::decimal(28,2) AS success_amount,
    min(trans_date) AS first_seen, max(trans_date) AS last_seen
FROM unplaced ASOF LEFT JOIN dwh_dim_terminals_hist v ON v.terminal_id = terminal AND trans_date >= v.effective_from
GROUP BY ALL"""
