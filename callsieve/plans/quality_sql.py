"""DuckDB reference SQL defining the expected results of the ``quality`` queries."""

from callsieve.plans.shared_sql import (
    CALL_FIELDS,
    HAS_ALL_FEATURES,
    NEW_CALLS,
    PAST_CALLS,
    ENRICHED_RAW_ROWS,
    enrich_sql,
    first_deliveries,
)

_LATENESS = "CAST(floor(epoch(ingested_at)) AS BIGINT) - start_second"

VALIDATE_CALLS = f"""
SELECT call_id, ingested_at, rule, count(*) AS n_rows
FROM (
    SELECT call_id, ingested_at, unnest([
        CASE WHEN call_duration IS NULL OR start_time IS NULL OR '' IN (call_id, coalesce(source_no, ''),
            coalesce(destination_number, ''), coalesce(source_location, '')) THEN 'missing_field' END,
        CASE WHEN call_duration < 1 THEN 'bad_duration' END,
        CASE WHEN {_LATENESS} < 0 THEN 'starts_after_ingest' END,
        CASE WHEN {_LATENESS} > 1000000 THEN 'too_late' END]) AS rule
    FROM {ENRICHED_RAW_ROWS})
WHERE rule IS NOT NULL GROUP BY ALL"""

PROFILE_CALL_COLUMNS = " UNION ALL ".join(f"""
SELECT ingest_date, '{field}' AS column_name, count(*) AS n_rows, count(*) - count({field}) AS n_null,
    count(DISTINCT {field}) AS n_distinct, max(uses) AS top_count
FROM (
    SELECT *, CAST(ingested_at AS DATE) AS ingest_date,
        count({field}) OVER (PARTITION BY ingest_date, {field}) AS uses
    FROM raw_calls)
GROUP BY ingest_date""" for field in CALL_FIELDS.split(", "))

REDELIVERY_CONFLICTS = " UNION ALL ".join(
    f"""
SELECT call_id, '{field}' AS field, max(ingested_at) AS last_seen_at FROM raw_calls
GROUP BY call_id HAVING count(DISTINCT [{field}]) > 1"""
    for field in CALL_FIELDS.split(", ")
)

ARRIVAL_LATENESS = f"""
SELECT ingest_date, count(*) AS n_calls, count(*) FILTER (start_date < ingest_date) AS n_earlier_day,
    min(late) FILTER (place * 100 >= n * 50) AS p50_seconds, min(late) FILTER (place * 100 >= n * 95) AS p95_seconds,
    min(late) FILTER (place * 100 >= n * 99) AS p99_seconds, max(late) AS max_seconds
FROM (
    SELECT CAST(ingested_at AS DATE) AS ingest_date, CAST(start_text[:10] AS DATE) AS start_date, {_LATENESS} AS late,
        row_number() OVER (PARTITION BY ingest_date ORDER BY late) AS place,
        count(*) OVER (PARTITION BY ingest_date) AS n
    FROM {PAST_CALLS} WHERE start_second IS NOT NULL)
GROUP BY ALL"""

DAILY_SCOPE_MISSES = f"""
SELECT call_id, ingest_date, previous_call_id, previous_ingest_date
FROM (
    SELECT call_id, is_repeated, CAST(ingested_at AS DATE) AS ingest_date,
        lag(call_id) OVER by_caller AS previous_call_id,
        lag(CAST(ingested_at AS DATE)) OVER by_caller AS previous_ingest_date
    FROM {PAST_CALLS} WINDOW by_caller AS (PARTITION BY source_no ORDER BY start_second NULLS FIRST, call_id)) whole
JOIN {enrich_sql(first_deliveries("raw_calls"), scope="source_no, CAST(ingested_at AS DATE)")} daily USING (call_id)
WHERE whole.is_repeated = 'yes' AND daily.is_repeated = 'no'"""

FEATURE_DRIFT = f"""
SELECT * EXCLUDE (difference), sum(difference) OVER (PARTITION BY feature) / 2 AS drift
FROM (
    SELECT feature, bucket, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
        abs(n_old / nullif(sum(n_old) OVER (PARTITION BY feature), 0)
            - n_new / nullif(sum(n_new) OVER (PARTITION BY feature), 0)) AS difference
    FROM (
        SELECT is_new, unnest(['duration', 'hour', 'repeated', 'odd']) AS feature,
            unnest([call_duration_category, CAST(hour_of_day AS VARCHAR), CAST(is_repeated_numeric AS VARCHAR),
                CAST(is_odd_hour_numeric AS VARCHAR)]) AS bucket
        FROM (SELECT *, false AS is_new FROM {PAST_CALLS} UNION ALL SELECT *, true FROM {NEW_CALLS}) WHERE {HAS_ALL_FEATURES})
    GROUP BY feature, bucket)"""
