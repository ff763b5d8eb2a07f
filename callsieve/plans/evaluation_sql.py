"""DuckDB reference SQL defining the expected results of the ``evaluation`` queries."""

from callsieve.plans.shared_sql import (
    FEATURES,
    TEST_CALLS,
    TRAINING_CALLS,
    classification_report,
    confusion_matrix_aggs,
    seeded_hash,
    divide_or_zero,
    with_neighbours,
)

_TEST_PREDICTIONS = with_neighbours(TEST_CALLS, TRAINING_CALLS)
_TEST_COLUMNS = "* EXCLUDE (scam_flag), scam_flag AS label"

CLASS_METRICS = f"SELECT * FROM {classification_report(_TEST_PREDICTIONS)} WHERE label IN ('0', '1')"

SUMMARY_METRICS = f"SELECT * FROM {classification_report(_TEST_PREDICTIONS)} WHERE label NOT IN ('0', '1')"

HOLDOUT_REPORT = "SELECT * FROM " + classification_report(
    with_neighbours(
        f"(SELECT {_TEST_COLUMNS} FROM {TRAINING_CALLS} WHERE {seeded_hash('split')} / 4294967296 >= 0.8)",
        f"(SELECT * FROM {TRAINING_CALLS} WHERE {seeded_hash('split')} / 4294967296 < 0.8)",
    )
)

_FOLD_PREDICTIONS = with_neighbours(
    f"(SELECT {_TEST_COLUMNS}, {seeded_hash('fold')} % 5 AS fold FROM {TRAINING_CALLS})",
    f"(SELECT * FROM {TRAINING_CALLS}, range(5) folds(fold) WHERE {seeded_hash('fold')} % 5 <> fold)",
    k=15,
    by="fold",
)

CROSS_VALIDATE_K = f"""
SELECT k, CAST(fold AS INTEGER) AS fold, {confusion_matrix_aggs("list_sum([n.flag FOR n IN nearest[:k]]) * 2 > k")}
FROM {_FOLD_PREDICTIONS}, (VALUES (1), (3), (5), (9), (15)) choices(k) GROUP BY ALL"""

VOTE_THRESHOLD_CURVE = f"""
SELECT *, {divide_or_zero("tp", "tp + fp")} AS "precision", {divide_or_zero("tp", "tp + fn")} AS recall
FROM (
    SELECT min_votes, {confusion_matrix_aggs("scam_votes >= min_votes")}
    FROM (VALUES (1), (2), (3), (4), (5)) choices(min_votes) LEFT JOIN {_TEST_PREDICTIONS} ON true GROUP BY ALL)"""

VOTE_CALIBRATION = f"""
SELECT scam_votes, count(label) AS n_calls, count(*) FILTER (label = 1) AS n_scam, avg(label) AS scam_rate
FROM (VALUES (0), (1), (2), (3), (4), (5)) choices(scam_votes) LEFT JOIN {_TEST_PREDICTIONS} USING (scam_votes) GROUP BY ALL"""

FEATURE_ABLATION = " UNION ALL ".join(
    f"""
SELECT '{name}' AS left_out, {confusion_matrix_aggs()}
FROM {with_neighbours(TEST_CALLS, TRAINING_CALLS, [feature for feature in FEATURES if feature != excluded_feature])}"""
    for name, excluded_feature in zip(
        ("none", "duration", "hour", "repeated", "odd"), (None, *FEATURES)
    )
)

WEEKLY_BACKTEST = f"""
WITH usable AS MATERIALIZED (
    SELECT *, CAST(date_trunc('week', ingested_at) AS DATE) AS week_start FROM {TRAINING_CALLS}),
history AS MATERIALIZED (
    SELECT usable.* EXCLUDE (week_start), weeks.week_start FROM usable, (SELECT DISTINCT week_start FROM usable) weeks
    WHERE ingested_at < weeks.week_start AND labelled_at < weeks.week_start)
SELECT week_start, n_train, {confusion_matrix_aggs()}
FROM {with_neighbours(f"(SELECT {_TEST_COLUMNS} FROM usable)", "history", by="week_start")}
JOIN (SELECT week_start, count(*) AS n_train FROM history GROUP BY ALL) USING (week_start)
WHERE n_train >= 5 GROUP BY ALL"""

ERRORS_BY_SEGMENT = f"""
SELECT dimension, segment, {confusion_matrix_aggs()}
FROM (
    SELECT label, scam_flag, unnest(['hour', 'repeated', 'area']) AS dimension,
        unnest([CAST(hour_of_day AS VARCHAR), is_repeated, coalesce(source_area_code, '')]) AS segment
    FROM {_TEST_PREDICTIONS})
GROUP BY ALL"""

COMPARE_WITH_FLAG_RULES = f"""
SELECT rule, count(*) FILTER (scam_flag = label AND guess = label) AS both_right,
    count(*) FILTER (scam_flag = label AND guess <> label) AS only_model_right,
    count(*) FILTER (scam_flag <> label AND guess = label) AS only_rule_right,
    count(*) FILTER (scam_flag <> label AND guess <> label) AS both_wrong
FROM (
    SELECT rule, label, scam_flag,
        CASE rule WHEN 'never' THEN 0 WHEN 'odd' THEN is_odd_hour_numeric WHEN 'repeated' THEN is_repeated_numeric
            WHEN 'both' THEN is_odd_hour_numeric & is_repeated_numeric
            ELSE is_odd_hour_numeric | is_repeated_numeric END AS guess
    FROM (VALUES ('never'), ('odd'), ('repeated'), ('both'), ('either')) rules(rule) LEFT JOIN {_TEST_PREDICTIONS} ON true)
GROUP BY ALL"""
