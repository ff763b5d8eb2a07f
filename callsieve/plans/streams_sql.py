"""DuckDB reference queries for the expected final tables of the ``streams`` jobs."""

from callsieve.plans.shared_sql import (
    RECORDS_WITH_CALL_ID,
    NEW_CALLS,
    PAST_AND_UNSEEN_CALLS,
    PAST_CALLS,
    PREDICTION_SELECT_LIST,
    ENRICHED_RAW_ROWS,
    TRAINING_CALLS,
    TRAINING_ROWS,
    enrich_sql,
    first_deliveries,
    is_repeat_of,
    with_neighbours,
)

_TOTAL_DURATION = "CAST(coalesce(sum(call_duration), 0) AS BIGINT) AS total_duration"

STREAM_DEDUPE_CALLS = f"SELECT * FROM {first_deliveries('raw_calls')}"

STREAM_REPEAT_FLAG = f"SELECT call_id, source_no, is_repeated FROM {PAST_CALLS}"

STREAM_SCORE_CALLS = f"SELECT call_id, is_repeated, scam_flag FROM {with_neighbours(NEW_CALLS, TRAINING_CALLS)}"

STREAM_TOPIC_TO_PREDICTIONS = (
    f"SELECT {PREDICTION_SELECT_LIST} FROM "
    + with_neighbours(
        enrich_sql(first_deliveries(RECORDS_WITH_CALL_ID, "received_at, message_id")),
        TRAINING_ROWS,
    )
)

STREAM_SCORE_WITH_REFRESH = "SELECT call_id, model_date, scam_flag FROM " + with_neighbours(
    f"(SELECT *, CAST(ingested_at AS DATE) AS model_date FROM {NEW_CALLS})",
    f"(SELECT * FROM {TRAINING_CALLS}, (SELECT DISTINCT model_date FROM asked) WHERE labelled_at < model_date)",
    by="model_date",
)

STREAM_HOURLY_TRAFFIC = f"""
SELECT start_second - start_second % 3600 AS hour_start, call_duration_category, count(*) AS n_rows, {_TOTAL_DURATION}
FROM {ENRICHED_RAW_ROWS} WHERE floor(epoch(ingested_at)) - start_second <= 1000000 GROUP BY ALL"""

STREAM_BURST_ALERTS = f"""
SELECT source_no, start_second - start_second % 1800 - back AS window_start, count(*) AS n_calls
FROM {PAST_CALLS}, range(0, 7200, 1800) steps(back) WHERE source_no IS NOT NULL AND start_second IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5"""

STREAM_CALLER_TOTALS = f"""
SELECT source_no, count(*) AS n_calls, {_TOTAL_DURATION}, count(*) FILTER (is_odd_hour = 'yes') AS n_odd_hour,
    last(call_id ORDER BY start_second, call_id) FILTER (start_second IS NOT NULL) AS last_call_id,
    max(start_second) AS last_second
FROM {PAST_CALLS} WHERE source_no IS NOT NULL GROUP BY ALL"""

STREAM_LABEL_JOIN = f"""
SELECT calls.call_id, source_no, scam_flag, (epoch_us(labelled_at) - epoch_us(ingested_at)) // 1000000 AS wait_seconds
FROM {first_deliveries("raw_calls")} calls LEFT JOIN call_labels
    ON calls.call_id = call_labels.call_id AND labelled_at BETWEEN ingested_at AND ingested_at + INTERVAL 7 DAY"""

_CALLS_FLAGGED_ON_ARRIVAL = f"""(
    SELECT * EXCLUDE (is_repeated, is_repeated_numeric),
        CAST(EXISTS (FROM kept k WHERE {is_repeat_of("c", "k")} AND (k.received_at < c.received_at
            OR k.received_at = c.received_at AND k.message_id < c.message_id)) AS INTEGER) AS is_repeated_numeric
    FROM kept c)"""

STREAM_SCAM_ALERTS = f"""
WITH kept AS MATERIALIZED {enrich_sql(first_deliveries(RECORDS_WITH_CALL_ID, "received_at, message_id"))}
SELECT call_id, message_id, source_no, destination_number,
    CASE WHEN is_repeated_numeric = 1 THEN 'yes' ELSE 'no' END AS is_repeated, scam_votes
FROM {with_neighbours(_CALLS_FLAGGED_ON_ARRIVAL, TRAINING_ROWS)} WHERE scam_votes >= 3"""

_INITIAL_AND_FINAL_PREDICTIONS = with_neighbours(
    f"""(SELECT *, true AS at_last FROM {PAST_AND_UNSEEN_CALLS}
    UNION ALL BY NAME SELECT *, false AS at_last FROM {PAST_CALLS})""",
    TRAINING_CALLS,
)

BACKFILL_THEN_STREAM = f"""
SELECT call_id, CASE WHEN bool_or(is_new) THEN 'stream' ELSE 'history' END AS origin,
    max(is_repeated) FILTER (at_last) AS is_repeated, max(scam_flag) FILTER (at_last) AS scam_flag,
    max(scam_flag) FILTER (NOT at_last) AS backfill_flag
FROM {_INITIAL_AND_FINAL_PREDICTIONS} GROUP BY call_id"""
