"""DuckDB reference SQL for the file ingestion and export queries. Tests compare the Spark results against it."""

from cardwarden.tables import BANK_TABLES

_FILES_CTE = r"""
named AS (
    SELECT *, regexp_extract(file_path,
        '(?:^|/)(transactions_\d{8}\.txt|terminals_\d{8}\.xlsx|passport_blacklist_\d{8}\.xlsx)$', 1) AS feed_name
    FROM inbox_files
),
files AS (
    SELECT *, regexp_extract(feed_name, '\d+') AS date_token, try_strptime(date_token, '%d%m%Y')::date AS batch_date
    FROM named
),
readiness AS (
    SELECT date_token, batch_date, count(*) FILTER (feed_name ^@ 'transactions') AS transaction_files,
        count(*) FILTER (feed_name ^@ 'terminals') AS terminal_files,
        count(*) FILTER (feed_name ^@ 'passport') AS blacklist_files,
        sum(octet_length(file_bytes))::bigint AS total_bytes,
        batch_date NOT NULL AND transaction_files * terminal_files * blacklist_files > 0 AS complete
    FROM files WHERE feed_name != '' GROUP BY date_token, batch_date
)"""

_LINES_CTE = rf"""{_FILES_CTE},
texts AS (
    SELECT file_path, batch_date, regexp_split_to_array(ltrim(decode(file_bytes), chr(65279)), '\r?\n') AS pieces
    FROM files WHERE feed_name ^@ 'transactions' AND batch_date NOT NULL
),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS record_no,
        [IF(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(raw_line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM (SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS raw_line FROM texts)
    WHERE raw_line != ''
)"""

PARSED_LINES_CTE = rf"""{_LINES_CTE},
picked AS (
    SELECT file_path, l.line_no, l.batch_date, l.raw_line, len(l.fields) = len(h.fields) AS whole,
        nullif(l.fields[list_position(h.fields, 'transaction_id')], '') AS transaction_id,
        nullif(l.fields[list_position(h.fields, 'transaction_date')], '') AS time_text,
        nullif(l.fields[list_position(h.fields, 'amount')], '') AS amount_text,
        nullif(l.fields[list_position(h.fields, 'card_num')], '') AS card_num,
        nullif(l.fields[list_position(h.fields, 'oper_type')], '') AS oper_type,
        nullif(l.fields[list_position(h.fields, 'oper_result')], '') AS oper_result,
        nullif(l.fields[list_position(h.fields, 'terminal')], '') AS terminal
    FROM lines l JOIN lines h USING (file_path) WHERE h.record_no = 1 AND l.record_no > 1
),
parsed AS (
    SELECT *, try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS transaction_date,
        try_cast(replace(amount_text, ',', '.') AS decimal(18,2)) AS amount,
        CASE WHEN NOT whole THEN 'field_count'
            WHEN strftime(transaction_date, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time_text THEN 'bad_timestamp'
            WHEN NOT regexp_full_match(amount_text, '-?\d{{1,16}}([,.]\d\d?)?') THEN 'bad_amount' END AS reason
    FROM picked
)"""

BATCH_READINESS = f"WITH {_FILES_CTE} FROM readiness"

READ_TRANSACTION_FILES = f"""WITH {PARSED_LINES_CTE}
SELECT transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, batch_date, file_path
FROM parsed WHERE reason IS NULL"""

TRANSACTION_FILE_REJECTS = f"""WITH {PARSED_LINES_CTE}
SELECT file_path, line_no, batch_date, reason, raw_line FROM parsed WHERE reason NOT NULL"""

CONVERT_TRANSACTION_FILES = f"""WITH {_LINES_CTE}
SELECT file_path[:-4] || 'csv' AS csv_path, record_no AS line_no,
    array_to_string([IF(regexp_matches(f, '[,"]'), '"' || replace(f, '"', '""') || '"', f) FOR f IN fields], ',')
        AS csv_line
FROM lines"""

ARCHIVE_CONSUMED_FILES = rf"""WITH {_FILES_CTE}
SELECT file_path, coalesce(complete, false) AS archived,
    IF(archived, 'archive/' || regexp_replace(file_path, '(\.\w+)$', strftime(batch_date, '_%Y%m%d_235959') || '\1'),
        'inbox/' || file_path) AS final_path,
    octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM files LEFT JOIN readiness USING (date_token, batch_date)"""

EXPORT_STAGING_TO_DATABASE = """
FROM stg_transactions
WHERE greatest(0, len(transaction_id), len(card_num), len(oper_type), len(oper_result), len(terminal)) <= 128"""

CREATE_WAREHOUSE_TABLES = "\nUNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{column}' AS column_name, {column_no} AS column_no, count(*) AS row_count, "
    f"count(*) - count({column}) AS null_count FROM {table.name}"
    for table in BANK_TABLES
    for column_no, column in enumerate(
        (column_def.split()[0] for column_def in table.ddl.split(", ")), start=1
    )
)
