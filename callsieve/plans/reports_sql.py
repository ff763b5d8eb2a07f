"""DuckDB reference SQL defining the expected results of the ``reports`` queries."""

from callsieve.plans.shared_sql import (
    LABEL_COUNTS,
    LABELLED_PAST_CALLS,
    PAST_CALLS,
    TRAINING_CALLS,
    divide_or_zero,
    with_neighbours,
)

_SCORED_PAST_CALLS = f"""(SELECT *, coalesce(lower(trim(source_location, ' ')), '') AS town
    FROM {with_neighbours(PAST_CALLS, TRAINING_CALLS)})"""
_PREDICTION_COUNTS = "count(*) AS n_calls, count(scam_flag) AS n_scored, count(*) FILTER (scam_flag = 1) AS n_flagged"
_SCAM_RATE = "n_scam / nullif(n_labelled, 0) AS scam_rate"

DASHBOARD_VIEWS = f"""
SELECT "view", segment, {_PREDICTION_COUNTS}, n_flagged / nullif(n_scored, 0) AS flagged_share,
    avg(call_duration) AS avg_duration, avg(call_duration) FILTER (scam_flag = 1) AS avg_flagged_duration
FROM (
    SELECT scam_flag, call_duration,
        unnest(['overall', 'duration_category', 'hour_of_day', 'is_repeated', 'is_odd_hour',
            'area_code', 'town', 'top_caller']) AS "view",
        unnest(['all', call_duration_category, coalesce(CAST(hour_of_day AS VARCHAR), ''), is_repeated, is_odd_hour,
            coalesce(source_area_code, ''), town, source_no]) AS segment
    FROM {_SCORED_PAST_CALLS})
WHERE segment IS NOT NULL GROUP BY "view", segment
QUALIFY "view" <> 'top_caller'
    OR (n_flagged > 0 AND row_number() OVER (PARTITION BY "view" ORDER BY n_flagged DESC, segment) <= 100)"""

PREDICTED_SCAMS_BY_LOCATION = (
    f"SELECT town, {_PREDICTION_COUNTS} FROM {_SCORED_PAST_CALLS} GROUP BY ALL"
)

SCAM_RATE_CUBE = f"""
SELECT coalesce(category, 'all') AS call_duration_category, coalesce(repeated, 'all') AS is_repeated,
    coalesce(odd, 'all') AS is_odd_hour, {LABEL_COUNTS}, {_SCAM_RATE}
FROM (SELECT call_duration_category AS category, is_repeated AS repeated, is_odd_hour AS odd, scam_flag
    FROM {LABELLED_PAST_CALLS})
GROUP BY CUBE (category, repeated, odd) HAVING n_calls > 0"""

WEEKDAY_HOUR_HEATMAP = f"""
SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour_of_day,
    count(call_id) AS n_calls, count(scam_flag) AS n_labelled,
    count(*) FILTER (scam_flag = 1) AS n_scam, {_SCAM_RATE}
FROM (SELECT * FROM range(1, 8) days(d), range(24) hours(h))
LEFT JOIN {LABELLED_PAST_CALLS} ON isodow(local_time) = d AND hour(local_time) = h GROUP BY d, h"""

DAILY_SCAM_TREND = f"""
SELECT *, sum(n_scam) OVER last_week / nullif(sum(n_labelled) OVER last_week, 0) AS scam_rate_7d
FROM (
    SELECT CAST(local_time AS DATE) AS call_date, {LABEL_COUNTS}, count(DISTINCT source_no) AS n_callers
    FROM {LABELLED_PAST_CALLS} WHERE start_second IS NOT NULL GROUP BY ALL)
WINDOW last_week AS (ORDER BY call_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

_TRUE_POSITIVES = "count(*) FILTER (time_diff <= window_seconds AND scam_flag = 1)"

REPEAT_WINDOW_SWEEP = f"""
SELECT window_seconds, count(*) FILTER (time_diff <= window_seconds) AS n_repeated,
    {divide_or_zero(_TRUE_POSITIVES, "count(scam_flag) FILTER (time_diff <= window_seconds)")} AS "precision",
    {divide_or_zero(_TRUE_POSITIVES, "count(*) FILTER (scam_flag = 1)")} AS recall
FROM (VALUES (60), (300), (900), (3600), (7200), (21600), (86400)) limits(window_seconds)
LEFT JOIN {LABELLED_PAST_CALLS} ON true GROUP BY window_seconds"""
