"""DuckDB reference SQL defining the expected results of the ``scoring`` queries."""

from callsieve.plans.shared_sql import (
    HAS_ALL_FEATURES,
    SYNTHETIC_LABEL,
    FEATURES,
    FILE_RECORDS,
    RECORDS_WITH_CALL_ID,
    NEW_CALLS,
    PAST_AND_UNSEEN_CALLS,
    PAST_CALLS,
    PREDICTION_SELECT_LIST,
    ENRICHED_RAW_ROWS,
    TRAINING_CALLS,
    TRAINING_ROWS,
    deviations,
    enrich_sql,
    squared_distance,
    with_neighbours,
)

_SCORED_NEW_CALLS = with_neighbours(NEW_CALLS, TRAINING_CALLS)
_AREA_NUMBER = "TRY_CAST(source_area_code AS INTEGER) AS area_number"

SCORE_CALLS = f"SELECT {PREDICTION_SELECT_LIST} FROM {with_neighbours(ENRICHED_RAW_ROWS, TRAINING_ROWS)}"

_SYNTHETIC_TRAINING_ROWS = f"(SELECT *, {SYNTHETIC_LABEL} AS scam_flag FROM asked WHERE {HAS_ALL_FEATURES} AND call_id IS NOT NULL)"


def _message_pipeline_sql(condition: str) -> str:
    return with_neighbours(
        enrich_sql(f"(FROM {RECORDS_WITH_CALL_ID} WHERE {condition})", "message_id"),
        _SYNTHETIC_TRAINING_ROWS,
    )


def _file_pipeline_sql(condition: str) -> str:
    enriched = enrich_sql(
        f"(FROM {FILE_RECORDS} WHERE {condition})",
        "file_name, element_no",
        "ingest_date, source_no",
    )
    return f"""(
    SELECT * REPLACE (CASE WHEN len(nearest) = 5 THEN scam_flag END AS scam_flag),
        CASE WHEN {HAS_ALL_FEATURES} THEN {SYNTHETIC_LABEL} END AS label
    FROM {with_neighbours(enriched, _SYNTHETIC_TRAINING_ROWS)})"""


MESSAGES_TO_PREDICTIONS = (
    f"SELECT message_id, {PREDICTION_SELECT_LIST} FROM {_message_pipeline_sql('true')}"
)

CHAIN_RERUN_REVISIONS = f"""
SELECT message_id, late.call_id,
    CASE WHEN early.is_repeated <> late.is_repeated THEN 'late_call' ELSE 'model' END AS cause,
    early.scam_flag AS old_flag, late.scam_flag AS new_flag
FROM {_message_pipeline_sql("received_at <= (SELECT max(received_at) - INTERVAL 7 DAY FROM call_messages)")} early
JOIN {_message_pipeline_sql("true")} late USING (message_id)
WHERE cause = 'late_call' OR old_flag <> new_flag"""

UPDATE_MODEL_AND_PREDICTIONS = f"""
SELECT file_name, element_no, late.call_id, late.is_repeated, late.label, late.scam_flag,
    early.is_repeated AS first_repeated, early.scam_flag AS first_flag
FROM {_file_pipeline_sql("true")} late
LEFT JOIN {_file_pipeline_sql("md5(file_name)[1] NOT IN ('0', '1', '2', '3')")} early USING (file_name, element_no)"""

_TRAINING_BY_DAY = f"""(
    SELECT days.ingest_date, call_id, {", ".join(FEATURES)}, {SYNTHETIC_LABEL} AS scam_flag
    FROM (SELECT DISTINCT ingest_date FROM loaded) days JOIN loaded ON loaded.ingest_date <= days.ingest_date
    WHERE {HAS_ALL_FEATURES} AND call_id IS NOT NULL)"""

DAILY_LOAD_TRAIN_SCORE = f"""
WITH loaded AS MATERIALIZED {enrich_sql(FILE_RECORDS, "file_name, element_no", "ingest_date, source_no")}
SELECT ingest_date, {PREDICTION_SELECT_LIST.removesuffix(", scam_flag")}, coalesce(n, 0) AS n_train,
    CASE WHEN n >= 5 THEN scam_flag END AS scam_flag
FROM {with_neighbours("loaded", _TRAINING_BY_DAY, by="ingest_date")}
LEFT JOIN (SELECT ingest_date, count(*) AS n FROM {_TRAINING_BY_DAY} GROUP BY ALL) USING (ingest_date)"""

SCORE_UNSCORED_CALLS = "SELECT call_id, is_repeated, scam_flag FROM " + with_neighbours(
    f"(SELECT * FROM {PAST_AND_UNSEEN_CALLS} WHERE is_new)", TRAINING_CALLS
)

_EARLY_LABELS = f"""(SELECT * FROM {TRAINING_CALLS}
    WHERE labelled_at <= (SELECT max(ingested_at) - INTERVAL 7 DAY FROM raw_calls))"""

RETRAIN_PREDICTION_CHANGES = f"""
SELECT call_id, early.scam_flag AS old_flag, late.scam_flag AS new_flag
FROM {with_neighbours(PAST_CALLS, _EARLY_LABELS)} early
JOIN {with_neighbours(PAST_CALLS, TRAINING_CALLS)} late USING (call_id)
WHERE early.scam_flag <> late.scam_flag"""

KNN_VOTE = f"SELECT DISTINCT {', '.join(FEATURES)}, scam_votes, scam_flag FROM {_SCORED_NEW_CALLS} WHERE {HAS_ALL_FEATURES}"

KNN_PREDICT = f"SELECT call_id, scam_votes, scam_flag FROM {_SCORED_NEW_CALLS}"

KNN_NEIGHBOURS = f"""
SELECT call_id, CAST(place AS INTEGER) AS neighbour_rank, n.id AS neighbour_id,
    sqrt(n.d) AS distance, n.flag AS neighbour_flag
FROM (SELECT call_id, unnest(nearest) AS n, generate_subscripts(nearest, 1) AS place FROM {_SCORED_NEW_CALLS})"""

KNN_WITH_AREA_CODE = "SELECT call_id, scam_votes, scam_flag FROM " + with_neighbours(
    f"(SELECT *, {_AREA_NUMBER} FROM {NEW_CALLS})",
    f"(SELECT *, {_AREA_NUMBER} FROM {TRAINING_CALLS} WHERE source_area_code <> '')",
    [*FEATURES, "area_number"],
)

KNN_WITH_LOCATION = f"""
SELECT call_id, scam_votes, scam_flag FROM {with_neighbours(NEW_CALLS, TRAINING_CALLS, by_town=True)}"""

# Materialize the standard deviations: recomputing a parallel sum could round differently and shift the radius boundary.
NEIGHBOURHOOD_SCAM_RATE = f"""
WITH training AS MATERIALIZED (SELECT * FROM {TRAINING_CALLS}),
scale AS MATERIALIZED (SELECT {deviations()} FROM training),
pairs AS NOT MATERIALIZED (
    SELECT q.call_id, t.scam_flag, {squared_distance()} AS d
    FROM (SELECT * FROM {NEW_CALLS} WHERE {HAS_ALL_FEATURES}) q, training t, scale s)
SELECT call_id, count(*) AS n_neighbours, avg(scam_flag) AS scam_rate
FROM pairs JOIN (SELECT call_id, min(d, 5)[5] AS radius FROM pairs GROUP BY call_id) USING (call_id)
WHERE d <= radius GROUP BY ALL"""

MOST_UNUSUAL_CALLS = f"""
SELECT CAST(row_number() OVER (ORDER BY nearest[6].d DESC, call_id) AS INTEGER) AS outlier_rank,
    call_id, sqrt(nearest[6].d) AS distance
FROM {with_neighbours(f"(SELECT * FROM {PAST_CALLS} WHERE {HAS_ALL_FEATURES})", "(SELECT *, 0 AS scam_flag FROM asked)", k=6)}
WHERE len(nearest) = 6 QUALIFY outlier_rank <= 100"""
