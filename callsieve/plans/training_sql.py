"""DuckDB reference queries for the expected results of the ``training`` queries."""

from callsieve.plans.shared_sql import (
    HAS_ALL_FEATURES,
    SYNTHETIC_LABEL,
    FEATURES,
    LABELLED_PAST_CALLS,
    NEW_CALLS,
    PAST_AND_UNSEEN_CALLS,
    PAST_CALLS,
    ENRICHED_RAW_ROWS,
    SCAM_PROBABILITY,
    TRAINING_CALLS,
    classification_report,
    deviations,
    seeded_hash,
    is_repeat_of,
    divide_or_zero,
    with_neighbours,
)

_FEATURE_SELECT_LIST = ", ".join(FEATURES)
_PAST_STDDEVS = f"(SELECT count(*) AS n_calls, {deviations()} FROM {PAST_CALLS} WHERE {HAS_ALL_FEATURES})"
_UNNEST_FEATURE_NAMES = f"unnest({list(FEATURES)}) AS feature"

SCAM_DRAW = f"""
SELECT call_id, is_repeated, is_odd_hour, {SCAM_PROBABILITY} AS scam_chance, {SYNTHETIC_LABEL} = 1 AS is_scam FROM {ENRICHED_RAW_ROWS}"""

DRAW_SCAM_LABELS = f"SELECT call_id, {SCAM_PROBABILITY} AS scam_chance, {SYNTHETIC_LABEL} AS scam_flag FROM {PAST_CALLS}"

TRAIN_TEST_SPLIT = f"""
SELECT call_id, ingested_at, CASE WHEN {seeded_hash("split")} / 4294967296 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM raw_calls"""

ENCODE_FLAGS = f"SELECT call_id, is_repeated, is_odd_hour, is_repeated_numeric, is_odd_hour_numeric FROM {PAST_CALLS}"

ASSEMBLE_FEATURES = f"""
SELECT call_id, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)} FROM {PAST_CALLS} WHERE {HAS_ALL_FEATURES}"""

FEATURE_STDDEV = f"SELECT {_UNNEST_FEATURE_NAMES}, n_calls, unnest([{_FEATURE_SELECT_LIST}]) AS stddev FROM {_PAST_STDDEVS}"

_SCALED_FEATURES = ", ".join(
    f"CASE WHEN usable THEN {divide_or_zero(f'q.{feature}', f's.{feature}')} END AS scaled_{suffix}"
    for feature, suffix in zip(FEATURES, ("duration", "hour", "repeated", "odd"))
)

SCALE_FEATURES = f"""
SELECT call_id, {_SCALED_FEATURES} FROM (SELECT *, {HAS_ALL_FEATURES} AS usable FROM {NEW_CALLS}) q, {_PAST_STDDEVS} s"""

BUILD_KNN_MODEL = f"""
SELECT call_id, {_FEATURE_SELECT_LIST}, scam_flag FROM {TRAINING_CALLS}
QUALIFY row_number() OVER (PARTITION BY {_FEATURE_SELECT_LIST} ORDER BY call_id) <= 5"""

UPDATE_KNN_MODEL = f"""
SELECT call_id, {_FEATURE_SELECT_LIST}, scam_flag FROM {PAST_AND_UNSEEN_CALLS} JOIN call_labels USING (call_id) WHERE {HAS_ALL_FEATURES}
QUALIFY row_number() OVER (PARTITION BY {_FEATURE_SELECT_LIST} ORDER BY call_id) <= 5"""

MODEL_ROUNDTRIP = f"""
SELECT {_UNNEST_FEATURE_NAMES}, 5 AS k, n_calls, unnest([{_FEATURE_SELECT_LIST}]) AS stddev
FROM (SELECT count(*) AS n_calls, {deviations()} FROM {TRAINING_CALLS})"""

TRAIN_AND_EVALUATE = "SELECT * FROM " + classification_report(
    with_neighbours(
        f"(SELECT *, {SYNTHETIC_LABEL} AS label FROM {ENRICHED_RAW_ROWS} WHERE {HAS_ALL_FEATURES})",
        "(SELECT *, label AS scam_flag FROM asked)",
    )
)

_PRIOR_CALLS_BY_CALLER = (
    "FROM calls k WHERE k.source_no = c.source_no AND k.ingested_at < c.ingested_at"
)

POINT_IN_TIME_FEATURES = f"""
WITH calls AS MATERIALIZED {LABELLED_PAST_CALLS}
SELECT call_id, (SELECT count(*) {_PRIOR_CALLS_BY_CALLER}) AS caller_calls,
    (SELECT count(*) {_PRIOR_CALLS_BY_CALLER} AND k.labelled_at < c.ingested_at) AS caller_labelled,
    (SELECT count(*) {_PRIOR_CALLS_BY_CALLER} AND k.labelled_at < c.ingested_at AND k.scam_flag = 1) AS caller_scams,
    (SELECT count(*) FROM calls k WHERE k.destination_number = c.destination_number AND k.scam_flag = 1
        AND k.ingested_at < c.ingested_at AND k.labelled_at < c.ingested_at) AS destination_scams,
    CASE WHEN EXISTS (FROM calls k WHERE k.ingested_at < c.ingested_at AND {is_repeat_of("c", "k")})
        THEN 'yes' ELSE 'no' END AS repeated_on_arrival,
    scam_flag
FROM calls c"""
