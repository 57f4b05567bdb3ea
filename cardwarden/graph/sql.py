"""Brute-force DuckDB reference implementations of the link queries, used in tests to verify the Spark results."""

from cardwarden.rules.sql import OWNERS_CTE

_LINKS_CTE = """
clients AS (
    SELECT client_id,
        bool_or(EXISTS (FROM dwh_fact_passport_blacklist b WHERE b.passport_num = c.passport_num)) AS listed
    FROM cardholders c WHERE client_id NOT NULL GROUP BY ALL
),
held AS (
    SELECT client_id, 1 AS kind, passport_num AS value FROM cardholders
    UNION SELECT client_id, 2, phone FROM cardholders
    UNION SELECT client, 3, account FROM accounts SEMI JOIN clients ON client = client_id
),
links AS (
    SELECT DISTINCT a.client_id, b.client_id AS other FROM held a JOIN held b USING (kind, value)
    WHERE value != '' AND a.client_id != b.client_id
)"""

LINKED_CLIENT_GROUPS = f"""WITH RECURSIVE {_LINKS_CTE},
reach AS (
    SELECT client_id AS origin, client_id FROM clients
    UNION SELECT origin, other FROM reach JOIN links USING (client_id)
)
SELECT origin AS client_id, min(client_id) AS group_id, count(*) AS group_size,
    count(*) FILTER (listed) AS blacklisted_members
FROM reach JOIN clients USING (client_id) GROUP BY origin"""

BLACKLIST_LINK_DISTANCE = f"""WITH RECURSIVE {_LINKS_CTE},
reach AS (
    SELECT client_id AS origin, client_id FROM clients WHERE listed
    UNION SELECT origin, other FROM reach JOIN links USING (client_id)
),
walks AS (
    SELECT origin, origin AS client_id, 0 AS hops, count(*) AS longest FROM reach GROUP BY origin
    UNION SELECT origin, other, hops + 1, longest FROM walks JOIN links USING (client_id) WHERE hops < longest
)
SELECT DISTINCT ON (client_id) client_id, hops, origin AS nearest_source FROM walks ORDER BY hops, origin"""

TERMINAL_RISK_PROPAGATION = f"""WITH RECURSIVE {OWNERS_CTE},
visits AS (
    SELECT DISTINCT card_num, terminal,
        EXISTS (FROM owners o JOIN rep_fraud USING (passport) WHERE o.card_num = f.card_num) AS flagged
    FROM dwh_fact_transactions f WHERE card_num NOT NULL AND terminal NOT NULL
),
arcs AS (
    SELECT 'c' || card_num AS node, 't' || terminal AS neighbour,
        IF(flagged, 1 / (SELECT count(DISTINCT card_num) FROM visits WHERE flagged), 0) AS base
    FROM visits
    UNION ALL SELECT 't' || terminal, 'c' || card_num, 0 FROM visits
),
scores AS (
    SELECT 0 AS step, node, count(*) AS degree, base AS score FROM arcs GROUP BY ALL
    UNION ALL
    SELECT step + 1, arcs.node, count(*), 0.15::double * base + 0.85::double * sum(score / degree)
    FROM arcs JOIN scores ON scores.node = neighbour WHERE step < 10 GROUP BY step, arcs.node, base
)
SELECT terminal, count(*) AS card_count, count(*) FILTER (flagged) AS flagged_cards, score
FROM visits JOIN scores ON node = 't' || terminal AND step = 10 GROUP BY ALL"""
