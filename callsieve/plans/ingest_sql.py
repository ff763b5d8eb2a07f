"""DuckDB reference SQL defining the expected results of the ``ingest`` queries."""

from callsieve.plans.shared_sql import (
    CALL_FIELDS,
    ELEMENTS,
    ENRICHED_SELECT_LIST,
    FILE_RECORDS,
    FILES,
    RECORDS_WITH_CALL_ID,
    MESSAGES,
    enrich_sql,
)

DROP_BLANK_MESSAGES = f"""
SELECT message_id, octet_length(payload) AS payload_bytes FROM {MESSAGES} WHERE outcome <> 'blank'"""

DECODE_MESSAGES = f"SELECT message_id, outcome, reason, {CALL_FIELDS} FROM {MESSAGES}"

INGEST_STAMP = (
    "SELECT message_id, CAST(received_at AS DATE) AS ingest_date FROM call_messages"
)

QUARANTINE_MESSAGES = f"""
SELECT message_id, reason, octet_length(payload) AS payload_bytes FROM {MESSAGES} WHERE outcome = 'rejected'"""

ARCHIVE_TOPIC = (
    "SELECT message_id, received_at, md5(payload) AS payload_md5 FROM call_messages"
)

STREAM_BACKLOG_IN_ORDER = f"""
SELECT (row_number() OVER (ORDER BY received_at, message_id) - 1) // (SELECT count(*) // 4 + 1 FROM call_messages) + 1
    AS batch_no, message_id, received_at, call_id
FROM {RECORDS_WITH_CALL_ID}"""

INGEST_CALL_STREAM = f"""
SELECT message_id, CAST(received_at AS DATE) AS ingest_date, {CALL_FIELDS} FROM {MESSAGES} WHERE outcome = 'accepted'"""

STREAM_INGEST_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) FILTER (outcome = 'accepted') AS n_accepted,
    count(*) FILTER (outcome = 'blank') AS n_blank, count(*) FILTER (outcome = 'rejected') AS n_rejected,
    CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS n_bytes
FROM {MESSAGES} GROUP BY ALL"""

AUDIT_LANDING_FILES = f"""
SELECT file_name,
    CASE WHEN ingest_date IS NULL THEN 'foreign' WHEN elements IS NULL THEN 'broken' ELSE 'ok' END AS status,
    ingest_date, len(elements) AS n_elements, CASE WHEN elements IS NOT NULL THEN coalesce(bad, 0) END AS n_bad
FROM {FILES}
LEFT JOIN (SELECT file_name, count(*) AS bad FROM {ELEMENTS} WHERE is_bad GROUP BY ALL) USING (file_name)"""

# This query does not define precedence for duplicate JSON keys; a test against a naive traversal covers that.
DISCOVER_LANDING_SCHEMA = f"""
WITH RECURSIVE found(ingest_date, file_name, path, doc) AS (
    SELECT ingest_date, file_name, '$', unnest(elements) FROM {FILES}
    UNION ALL
    SELECT ingest_date, file_name,
        found.path || CASE WHEN json_type(doc) = 'ARRAY' THEN '[]' ELSE '.' || inside.key END, inside.value
    FROM found, json_each(doc) inside WHERE json_type(doc) IN ('ARRAY', 'OBJECT')
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(doc, '-?[0-9]+') THEN 'integer' WHEN json_type(doc) = 'DOUBLE' THEN 'number'
        WHEN json_type(doc) = 'VARCHAR' THEN 'string' ELSE lower(coalesce(json_type(doc), 'NULL')) END AS kind
    FROM found)
SELECT ingest_date, path, kind AS json_type, count(*) AS n_values, count(DISTINCT file_name) AS n_files,
    min(ingest_date) OVER (PARTITION BY path, kind) AS first_date
FROM typed GROUP BY ingest_date, path, kind"""

SCAN_LANDING_DAYS = (
    f"SELECT ingest_date, file_name, element_no, {CALL_FIELDS} FROM {FILE_RECORDS}"
)

LOAD_DAILY_CALLS = f"""
SELECT ingest_date, {ENRICHED_SELECT_LIST} FROM {enrich_sql(FILE_RECORDS, "file_name, element_no", "ingest_date, source_no")}"""

COMPACT_LANDING_FILES = f"""
SELECT ingest_date, count(DISTINCT file_name) AS n_files, count(*) AS n_records, count(DISTINCT call_id) AS n_call_ids,
    CAST(coalesce(sum(call_duration), 0) AS BIGINT) AS total_duration
FROM {FILE_RECORDS} GROUP BY ALL"""

STREAM_LANDING_FILES = (
    f"SELECT file_name, element_no, {CALL_FIELDS} FROM {FILE_RECORDS}"
)

_RECORDS_WITH_LOAD_NO = f"(SELECT *, CASE WHEN file_name[18:] < '12' THEN 1 ELSE 2 END AS load_no FROM {FILE_RECORDS})"

LOAD_WAREHOUSE_CALLS = " UNION ALL ".join(f"""
SELECT file_name, element_no, load_no, ingest_date, {ENRICHED_SELECT_LIST}
FROM {enrich_sql(f"(FROM {_RECORDS_WITH_LOAD_NO} WHERE load_no <= {load_no})", "file_name, element_no", "ingest_date, source_no")}
WHERE load_no = {load_no}""" for load_no in (1, 2))
