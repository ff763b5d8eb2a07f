"""DuckDB reference SQL defining the expected results of the ``callers`` queries."""

from callsieve.plans.shared_sql import (
    LABEL_COUNTS,
    LABELLED_PAST_CALLS,
    PAST_CALLS,
    divide_or_zero,
)

TOP_CALLERS_PER_AREA = f"""
SELECT source_area_code,
    CAST(row_number() OVER (PARTITION BY source_area_code ORDER BY n_scam DESC, source_no) AS INTEGER) AS caller_rank,
    source_no, n_calls, n_labelled, n_scam
FROM (SELECT source_area_code, source_no, {LABEL_COUNTS} FROM {LABELLED_PAST_CALLS}
    WHERE source_area_code <> '' GROUP BY ALL)
WHERE n_scam > 0 QUALIFY caller_rank <= 10"""

CALLER_PROFILES = f"""
SELECT source_no, count(*) AS n_calls, count(DISTINCT destination_number) AS n_destinations,
    count(DISTINCT source_location) AS n_locations, avg(call_duration) AS avg_duration,
    min(start_second) AS first_second, max(start_second) AS last_second,
    count(*) FILTER (is_repeated = 'yes') AS n_repeated, count(*) FILTER (is_odd_hour = 'yes') AS n_odd_hour
FROM {PAST_CALLS} WHERE source_no IS NOT NULL GROUP BY ALL"""

CALLER_SPELLINGS = f"""
SELECT phone_number, phone_number[:3] AS area_code, CAST(sum(uses) AS BIGINT) AS n_calls, count(*) AS n_spellings,
    first(source_no ORDER BY uses DESC, source_no) AS usual_spelling
FROM (
    SELECT *, CASE WHEN digits LIKE '001__________' THEN digits[4:] WHEN digits LIKE '1__________' THEN digits[2:]
        ELSE digits END AS phone_number
    FROM (
        SELECT source_no, count(*) AS uses, regexp_replace(split_part(source_no, 'x', 1), '[^0-9]', '', 'g') AS digits
        FROM {PAST_CALLS} GROUP BY source_no))
WHERE length(phone_number) = 10 GROUP BY phone_number"""

REPEAT_CHAINS = f"""
SELECT first(call_id ORDER BY start_second, call_id) AS first_call_id, source_no, min(start_second) AS first_second,
    max(start_second) AS last_second, count(*) AS n_calls, count(DISTINCT destination_number) AS n_destinations,
    CAST(coalesce(sum(call_duration), 0) AS BIGINT) AS total_duration
FROM (
    SELECT *, sum(1 - is_repeated_numeric) OVER (PARTITION BY source_no ORDER BY start_second, call_id) AS chain
    FROM {PAST_CALLS} WHERE start_second IS NOT NULL)
GROUP BY source_no, chain HAVING count(*) > 1"""

FIND_REDIALS = f"""
WITH calls AS MATERIALIZED (SELECT * FROM {PAST_CALLS})
SELECT again.call_id, original.call_id AS original_call_id, again.start_second - original.start_second AS gap_seconds
FROM calls again JOIN calls original USING (source_no, destination_number)
WHERE again.start_second - original.start_second BETWEEN 30 AND 300
    AND abs(CAST(again.call_duration AS HUGEINT) - original.call_duration) <= 10
QUALIFY row_number() OVER (PARTITION BY again.call_id ORDER BY original.start_second DESC, original.call_id) = 1"""

CALLER_VELOCITY = f"""
SELECT call_id, count(*) OVER recent AS n_calls, count(DISTINCT destination_number) OVER recent AS n_destinations,
    CAST(coalesce(sum(call_duration) OVER recent, 0) AS BIGINT) AS total_duration
FROM {PAST_CALLS} WHERE source_no IS NOT NULL AND start_second IS NOT NULL
WINDOW recent AS (PARTITION BY source_no ORDER BY start_second RANGE BETWEEN 7200 PRECEDING AND CURRENT ROW)"""

OVERLAPPING_CALLS = f"""
WITH calls AS MATERIALIZED (SELECT * FROM {PAST_CALLS} WHERE call_duration > 0 AND start_second IS NOT NULL)
SELECT later.call_id, source_no, count(*) AS n_running
FROM calls later JOIN calls earlier USING (source_no)
WHERE (earlier.start_second, earlier.call_id) < (later.start_second, later.call_id)
    AND later.start_second - earlier.start_second < earlier.call_duration
GROUP BY ALL"""

LINKED_SCAM_CALLERS = f"""
WITH RECURSIVE dialled AS MATERIALIZED (
    SELECT DISTINCT source_no, destination_number FROM {LABELLED_PAST_CALLS}
    WHERE scam_flag = 1 AND source_no <> '' AND destination_number <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.source_no AS a, b.source_no AS b
    FROM dialled a JOIN dialled b USING (destination_number)),
reached(source_no, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT b, origin FROM reached JOIN links ON a = source_no WHERE origin < b)
SELECT source_no, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY source_no"""

CALLER_TOWN_HOPS = f"""
SELECT call_id, source_no, town, lag(town) OVER by_caller AS previous_town,
    start_second - lag(start_second) OVER by_caller AS time_diff
FROM (SELECT call_id, source_no, start_second, lower(trim(source_location, ' ')) AS town FROM {PAST_CALLS})
WHERE source_no <> '' AND town <> '' AND start_second IS NOT NULL
WINDOW by_caller AS (PARTITION BY source_no ORDER BY start_second, call_id)
QUALIFY town <> previous_town AND time_diff <= 3600"""

TARGETED_DESTINATIONS = f"""
SELECT destination_number, {LABEL_COUNTS}, count(DISTINCT source_no) FILTER (scam_flag = 1) AS n_scam_callers
FROM {LABELLED_PAST_CALLS} WHERE destination_number <> '' GROUP BY ALL HAVING n_scam > 0"""

BLOCKLIST_BACKTEST = f"""
WITH calls AS MATERIALIZED (SELECT * FROM {LABELLED_PAST_CALLS}),
struck AS (
    SELECT calls.scam_flag, count(verdicts.call_id) AS known
    FROM calls LEFT JOIN calls verdicts ON calls.source_no = verdicts.source_no AND verdicts.source_no <> ''
        AND verdicts.scam_flag = 1 AND floor(epoch(verdicts.labelled_at)) < calls.start_second
    GROUP BY calls.call_id, calls.scam_flag)
SELECT strikes, count(*) FILTER (known >= strikes) AS n_stopped,
    count(*) FILTER (known >= strikes AND scam_flag = 1) AS n_scam_stopped,
    count(*) FILTER (known >= strikes AND scam_flag = 0) AS n_honest_stopped,
    {divide_or_zero("n_scam_stopped", "count(*) FILTER (scam_flag = 1)")} AS scam_share_stopped
FROM (VALUES (1), (2), (3), (5), (10)) choices(strikes) LEFT JOIN struck ON true GROUP BY strikes"""
