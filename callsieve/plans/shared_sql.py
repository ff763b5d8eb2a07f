"""DuckDB SQL fragments that the ``_sql`` modules use to define each query's expected result.

These reference implementations use full windows and brute-force neighbour searches, and share
no logic with the Spark jobs. They only scale to test-sized tables and are only run by tests.
"""

from collections.abc import Sequence

FEATURES = (
    "call_duration",
    "hour_of_day",
    "is_repeated_numeric",
    "is_odd_hour_numeric",
)
CALL_FIELDS = (
    "call_id, source_no, destination_number, call_duration, start_time, source_location"
)
ENRICHED_SELECT_LIST = """call_id, source_no, destination_number, call_duration, start_text AS start_time, source_location,
    call_duration_category, source_area_code, is_repeated, hour_of_day, is_odd_hour"""
PREDICTION_SELECT_LIST = """call_id, call_duration, source_location, source_no, call_duration_category, is_repeated,
    hour_of_day, is_odd_hour, scam_flag"""
HAS_ALL_FEATURES = "call_duration IS NOT NULL AND start_second IS NOT NULL"
LABEL_COUNTS = "count(*) AS n_calls, count(scam_flag) AS n_labelled, count(*) FILTER (scam_flag = 1) AS n_scam"


def first_deliveries(table: str, order_by: str = "ingested_at") -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY {order_by}) = 1)"


def enrich_sql(
    relation: str, tie_breakers: str = "call_id", scope: str = "source_no"
) -> str:
    """Return a subquery that adds all derived columns to ``relation``."""
    return f"""(
    SELECT *, CAST(is_repeated = 'yes' AS INTEGER) AS is_repeated_numeric,
        CAST(is_odd_hour = 'yes' AS INTEGER) AS is_odd_hour_numeric
    FROM (
        SELECT *,
            strftime(make_timestamp(start_second * 1000000), '%Y-%m-%d %H:%M:%S') AS start_text,
            CASE WHEN call_duration <= 300 THEN 'Short' WHEN call_duration <= 600 THEN 'Medium'
                WHEN call_duration <= 1200 THEN 'Long' ELSE 'Very Long' END AS call_duration_category,
            regexp_extract(source_no, '[0-9]{{3}}') AS source_area_code,
            start_second - lag(start_second) OVER by_caller AS time_diff,
            CASE WHEN time_diff <= 7200 THEN 'yes' ELSE 'no' END AS is_repeated,
            CAST(hour(local_time) AS INTEGER) AS hour_of_day,
            CASE WHEN hour(local_time) IN (2, 3, 4) THEN 'yes' ELSE 'no' END AS is_odd_hour
        FROM (
            SELECT *, TRY_CAST(trunc(start_time) AS BIGINT) AS start_second,
                timezone('Europe/Berlin', to_timestamp(start_second)) AS local_time
            FROM {relation})
        WINDOW by_caller AS (
            PARTITION BY {scope} ORDER BY start_second NULLS FIRST, call_id NULLS FIRST, {tie_breakers})))"""


def is_repeat_of(call_alias: str, prior_alias: str) -> str:
    """Return a predicate that is true when row ``call_alias`` is a repeat call of row ``prior_alias``."""
    return f"""{prior_alias}.source_no IS NOT DISTINCT FROM {call_alias}.source_no
    AND {call_alias}.start_second - {prior_alias}.start_second BETWEEN 0 AND 7200
    AND ({prior_alias}.start_second < {call_alias}.start_second OR {prior_alias}.call_id < {call_alias}.call_id)"""


def seeded_hash(salt: str) -> str:
    return f"CAST('0x' || substr(md5('{salt}:42:' || call_id), 1, 8) AS BIGINT)"


SCAM_PROBABILITY = """CAST(CASE is_odd_hour || '/' || is_repeated
    WHEN 'yes/yes' THEN 0.9 WHEN 'yes/no' THEN 0.5 WHEN 'no/yes' THEN 0.3 ELSE 0.15 END AS DOUBLE)"""
SYNTHETIC_LABEL = (
    f"CAST({seeded_hash('label')} / 4294967296 < {SCAM_PROBABILITY} AS INTEGER)"
)

ENRICHED_RAW_ROWS = enrich_sql("raw_calls", "ingested_at")
PAST_CALLS = enrich_sql(first_deliveries("raw_calls"))
NEW_CALLS = enrich_sql(first_deliveries("new_calls"))
LABELLED_PAST_CALLS = (
    f"(SELECT * FROM {PAST_CALLS} LEFT JOIN call_labels USING (call_id))"
)
TRAINING_CALLS = f"(SELECT * FROM {PAST_CALLS} JOIN call_labels USING (call_id) WHERE {HAS_ALL_FEATURES})"
TRAINING_ROWS = f"(SELECT * FROM {ENRICHED_RAW_ROWS} JOIN call_labels USING (call_id) WHERE {HAS_ALL_FEATURES})"
TEST_CALLS = f"""(SELECT * EXCLUDE (scam_flag), scam_flag AS label FROM {NEW_CALLS} JOIN call_labels USING (call_id)
    WHERE {HAS_ALL_FEATURES} AND call_id NOT IN (SELECT call_id FROM raw_calls))"""
PAST_AND_UNSEEN_CALLS = enrich_sql(
    f"""(SELECT *, false AS is_new FROM {first_deliveries("raw_calls")} UNION ALL
    SELECT *, true FROM {first_deliveries("new_calls")} WHERE call_id NOT IN (SELECT call_id FROM raw_calls))"""
)


def squared_distance(features: Sequence[str] = FEATURES) -> str:
    """Return SQL for the squared distance between rows ``q`` and ``t``, scaled by the standard deviations in ``s``."""
    scaled_diffs = [
        f"coalesce((CAST(q.{f} AS DOUBLE) - t.{f}) / nullif(s.{f}, 0), 0)"
        for f in features
    ]
    return " + ".join(f"{diff} * {diff}" for diff in scaled_diffs)


def deviations(features: Sequence[str] = FEATURES) -> str:
    return ", ".join(f"coalesce(stddev_samp({f}), 0) AS {f}" for f in features)


def with_neighbours(
    query_calls: str,
    training_calls: str,
    features: Sequence[str] = FEATURES,
    k: int = 5,
    by: str | None = None,
    by_town: bool = False,
) -> str:
    """Return a subquery that adds the k nearest neighbours, scam vote count and prediction to ``query_calls``.

    ``nearest`` holds the neighbours as structs of d, id and flag. If ``by`` is set, each value of
    that column uses its own training rows and scaling.
    """
    key_cols = [
        *features,
        *([by] if by else []),
        *(["source_location"] if by_town else []),
    ]
    penalty = (
        " + CAST(q.source_location IS DISTINCT FROM t.source_location AS INTEGER)"
        if by_town
        else ""
    )
    return f"""(
    WITH asked AS MATERIALIZED (SELECT * FROM {query_calls}),
    known AS MATERIALIZED (SELECT * FROM {training_calls}),
    answers AS (
        SELECT {", ".join(f"q.{name}" for name in key_cols)},
            min({{'d': {squared_distance(features)}{penalty}, 'id': t.call_id, 'flag': t.scam_flag}}, {k}) AS nearest
        FROM (SELECT DISTINCT {", ".join(key_cols)} FROM asked
                WHERE {" AND ".join(f"{f} IS NOT NULL" for f in features)}) q,
            known t, (SELECT {f"{by}, " if by else ""}{deviations(features)} FROM known GROUP BY ALL) s
        {f"WHERE t.{by} = q.{by} AND s.{by} = q.{by}" if by else ""}
        GROUP BY ALL)
    SELECT c.*, nearest, CAST(list_sum([n.flag FOR n IN nearest]) AS INTEGER) AS scam_votes,
        CAST(scam_votes * 2 > {k} AS INTEGER) AS scam_flag
    FROM asked c LEFT JOIN answers a ON {" AND ".join(f"c.{name} IS NOT DISTINCT FROM a.{name}" for name in key_cols)})"""


def confusion_matrix_aggs(is_flagged: str = "scam_flag = 1") -> str:
    return f"""count(*) FILTER (({is_flagged}) AND label = 1) AS tp, count(*) FILTER (({is_flagged}) AND label = 0) AS fp,
    count(*) FILTER (NOT ({is_flagged}) AND label = 1) AS fn, count(*) FILTER (NOT ({is_flagged}) AND label = 0) AS tn"""


def divide_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def classification_report(predictions: str) -> str:
    """Return a classification report subquery that compares the predicted ``scam_flag`` with ``label``."""
    true_positives = "count(*) FILTER (label = class AND scam_flag = class)"
    support = "CAST(coalesce(sum(n), 0) AS BIGINT)"
    return f"""(
    WITH predicted AS MATERIALIZED (SELECT label, scam_flag FROM {predictions}),
    classes AS (
        SELECT class, {divide_or_zero(true_positives, "count(*) FILTER (scam_flag = class)")} AS p,
            {divide_or_zero(true_positives, "count(*) FILTER (label = class)")} AS r,
            {divide_or_zero("2 * p * r", "p + r")} AS f, count(*) FILTER (label = class) AS n
        FROM predicted, (SELECT label AS class FROM predicted UNION SELECT scam_flag FROM predicted)
        GROUP BY class)
    SELECT CAST(class AS VARCHAR) AS label, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
    UNION ALL SELECT 'accuracy', NULL, NULL, {divide_or_zero("count(*) FILTER (label = scam_flag)", "count(*)")}, count(*)
    FROM predicted
    UNION ALL SELECT 'macro avg', {", ".join(divide_or_zero(f"sum({metric})", "count(*)") for metric in "prf")}, {support}
    FROM classes
    UNION ALL SELECT 'weighted avg', {", ".join(divide_or_zero(f"sum({metric} * n)", "sum(n)") for metric in "prf")}, {support}
    FROM classes)"""


_HAS_TYPE_MISMATCH = """(coalesce(json_type(doc, '$.call_duration'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
    OR coalesce(json_type(doc, '$.start_time'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    OR len([kind FOR kind IN json_type(doc, ['$.call_id', '$.source_no', '$.destination_number', '$.source_location'])
        IF kind NOT IN ('NULL', 'VARCHAR')]) > 0)"""

_RECORD_SELECT_LIST = """record ->> 'call_id' AS call_id, record ->> 'source_no' AS source_no,
    record ->> 'destination_number' AS destination_number, CAST(record ->> 'call_duration' AS BIGINT) AS call_duration,
    CAST(record ->> 'start_time' AS DOUBLE) AS start_time, record ->> 'source_location' AS source_location"""

MESSAGES = rf"""(
    SELECT message_id, received_at, payload, nullif(fault, 'blank') AS reason,
        CASE WHEN fault IS NULL THEN 'accepted' WHEN fault = 'blank' THEN 'blank' ELSE 'rejected' END AS outcome,
        {_RECORD_SELECT_LIST}
    FROM (
        SELECT *, CASE WHEN payload IS NULL THEN 'null_payload' WHEN text IS NULL THEN 'bad_utf8'
                WHEN regexp_full_match(text, '[\pZ\t-\r\x85]*') THEN 'blank' WHEN doc IS NULL THEN 'bad_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' WHEN {_HAS_TYPE_MISMATCH} THEN 'wrong_type' END AS fault,
            CASE WHEN fault IS NULL THEN doc END AS record
        FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc
            FROM (SELECT *, try(decode(payload)) AS text FROM call_messages))))"""

RECORDS_WITH_CALL_ID = (
    f"(SELECT * FROM {MESSAGES} WHERE outcome = 'accepted' AND call_id IS NOT NULL)"
)

FILES = """(
    SELECT file_name,
        TRY_CAST(regexp_extract(file_name, '^calls_([0-9]{4}-[0-9]{2}-[0-9]{2})_', 1) AS DATE) AS ingest_date,
        CASE WHEN ingest_date IS NOT NULL AND json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS elements
    FROM (SELECT file_name, CASE WHEN json_valid(body) THEN body END AS doc FROM landing_files))"""

ELEMENTS = f"""(
    SELECT ingest_date, file_name, CAST(element_no AS INTEGER) AS element_no, record IS NULL AS is_bad, {_RECORD_SELECT_LIST}
    FROM (
        SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND NOT {_HAS_TYPE_MISMATCH} THEN doc END AS record
        FROM (SELECT ingest_date, file_name, unnest(elements) AS doc, generate_subscripts(elements, 1) AS element_no
            FROM {FILES})))"""

FILE_RECORDS = f"(SELECT * EXCLUDE (is_bad) FROM {ELEMENTS} WHERE NOT is_bad)"
