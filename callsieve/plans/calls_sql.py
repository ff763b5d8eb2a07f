"""DuckDB reference SQL defining the expected results of the ``calls`` queries."""

from callsieve.plans.shared_sql import (
    ENRICHED_SELECT_LIST,
    PAST_AND_UNSEEN_CALLS,
    PAST_CALLS,
    ENRICHED_RAW_ROWS,
    enrich_sql,
    first_deliveries,
)

ENRICH_CALLS = f"SELECT {ENRICHED_SELECT_LIST} FROM {ENRICHED_RAW_ROWS}"

FORMAT_START_TIME = f"SELECT call_id, start_text AS start_time FROM {ENRICHED_RAW_ROWS}"

DURATION_CATEGORY = (
    f"SELECT call_id, call_duration, call_duration_category FROM {ENRICHED_RAW_ROWS}"
)

AREA_CODE = f"SELECT call_id, source_no, source_area_code FROM {ENRICHED_RAW_ROWS}"

LOCAL_HOUR = f"SELECT call_id, start_second, hour_of_day FROM {ENRICHED_RAW_ROWS}"

ODD_HOUR_FLAG = f"SELECT call_id, hour_of_day, is_odd_hour FROM {ENRICHED_RAW_ROWS}"

REPEAT_FLAG = f"SELECT call_id, ingested_at, is_repeated FROM {ENRICHED_RAW_ROWS}"

APPEND_CALLS = f"{ENRICH_CALLS} UNION ALL SELECT {ENRICHED_SELECT_LIST} FROM {enrich_sql('new_calls', 'ingested_at')}"

PREVIOUS_CALL_GAPS = f"""
SELECT call_id, start_second,
    CASE WHEN time_diff IS NOT NULL
        THEN lag(call_id) OVER (PARTITION BY source_no ORDER BY start_second NULLS FIRST, call_id)
    END AS previous_call_id,
    time_diff
FROM {PAST_CALLS}"""

COUNT_BY_CALL_ID = """
SELECT call_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_deliveries FROM raw_calls GROUP BY ALL"""

DUPLICATE_ID_FLAG = """
SELECT call_id, source_no, ingested_at,
    CASE WHEN count(*) OVER (PARTITION BY call_id) > 1 THEN 'yes' ELSE 'no' END AS is_duplicate
FROM raw_calls"""

NUMBER_CALLS = """
SELECT row_number() OVER (ORDER BY call_id, ingested_at) AS row_index, call_id, ingested_at FROM raw_calls"""

PREVIEW_CALLS = f"""
SELECT CAST(row_number() OVER (ORDER BY call_id, ingested_at, is_repeated) AS INTEGER) AS row_index,
    call_id, source_no, call_duration, is_repeated, hour_of_day
FROM {ENRICHED_RAW_ROWS} QUALIFY row_index <= 20"""

APPEND_CALLS_ONCE = f"""
SELECT * FROM {first_deliveries("raw_calls")}
UNION ALL SELECT * FROM {first_deliveries("new_calls")} WHERE call_id NOT IN (SELECT call_id FROM raw_calls)"""

MERGE_LATE_CALLS = f"""
SELECT call_id, CASE WHEN merged.is_new THEN 'insert' ELSE 'update' END AS action, merged.is_repeated
FROM {PAST_AND_UNSEEN_CALLS} merged LEFT JOIN {PAST_CALLS} past USING (call_id)
WHERE merged.is_repeated IS DISTINCT FROM past.is_repeated"""

EXPIRE_OLD_CALLS = """
WITH stored AS (FROM raw_calls UNION ALL FROM new_calls),
dated AS (
    SELECT make_timestamp(TRY_CAST(trunc(start_time) AS BIGINT) * 1000000) AS started_at,
        CAST(coalesce(started_at, ingested_at) AS DATE) AS call_date,
        call_duration, (SELECT CAST(max(ingested_at) AS DATE) FROM stored) - call_date > 14 AS expired
    FROM stored)
SELECT call_date, count(*) FILTER (expired) AS n_expired,
    CAST(coalesce(sum(call_duration) FILTER (expired), 0) AS BIGINT) AS expired_duration,
    count(*) FILTER (NOT expired) AS n_kept,
    CAST(coalesce(sum(call_duration) FILTER (NOT expired), 0) AS BIGINT) AS kept_duration
FROM dated GROUP BY ALL"""
