"""Caller behaviour over time.

Every function expects one row per call, as returned by ``select_distinct_calls``. Windows run only over
aggregates whose row count is bounded by the time range they cover, never over a caller's individual calls.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.calls import phone_number, town
from callsieve.functions.ratios import total
from callsieve.functions.times import DAY, HOUR, period_index
from callsieve.operators.enrich import with_area_code
from callsieve.operators.joins import lookup, salted_join
from callsieve.operators.labels import label_count_aggs
from callsieve.operators.ordered import with_running_total
from callsieve.operators.repeats import (
    SLOT_KEY,
    slot_index,
    with_previous_call,
    with_slot,
)
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.scratch import materialize


def profile_callers(flagged_calls: DataFrame) -> DataFrame:
    """Aggregate call statistics for each non-null caller.

    Includes call count, distinct destinations and locations, mean duration, first and last start
    time, and counts of repeat and odd-hour calls.
    """
    return (
        flagged_calls.filter(F.col("source_no").isNotNull())
        .groupBy("source_no")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("destination_number").alias("n_destinations"),
            F.count_distinct("source_location").alias("n_locations"),
            F.avg("call_duration").alias("avg_duration"),
            F.min("start_second").alias("first_second"),
            F.max("start_second").alias("last_second"),
            F.count_if(F.col("is_repeated") == "yes").alias("n_repeated"),
            F.count_if(F.col("is_odd_hour") == "yes").alias("n_odd_hour"),
        )
    )


def rank_scam_callers(
    labelled_calls: DataFrame, top_n: int = 10, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` callers by scam call count in each area code."""
    callers = with_area_code(
        labelled_calls.groupBy("source_no").agg(*label_count_aggs()), rules
    )
    rank_window = Window.partitionBy("source_area_code").orderBy(
        F.desc("n_scam"), "source_no"
    )
    return (
        callers.filter((F.col("source_area_code") != "") & (F.col("n_scam") > 0))
        .withColumn("caller_rank", F.row_number().over(rank_window))
        .filter(F.col("caller_rank") <= top_n)
        .select(
            "source_area_code",
            "caller_rank",
            "source_no",
            "n_calls",
            "n_labelled",
            "n_scam",
        )
    )


def group_number_formats(calls: DataFrame) -> DataFrame:
    """Return the call count, number of raw formats and most common format for each normalized ten-digit number."""
    format_counts = calls.groupBy("source_no").agg(F.count("*").alias("uses"))
    return (
        format_counts.withColumn("phone_number", phone_number(F.col("source_no")))
        .filter(F.col("phone_number").isNotNull())
        .groupBy("phone_number")
        .agg(
            F.substring("phone_number", 1, 3).alias("area_code"),
            F.sum("uses").alias("n_calls"),
            F.count("*").alias("n_spellings"),
            F.min_by("source_no", F.struct(-F.col("uses"), "source_no")).alias(
                "usual_spelling"
            ),
        )
    )


def sessionize_repeat_calls(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per session: two or more calls by a caller, each within the repeat limit of the previous one.

    A session cannot break inside a time slot, so boundaries are detected on per-slot aggregates and
    individual calls are only joined back to be aggregated.
    """
    slotted_calls = with_slot(materialize(calls), rules)
    caller_window = Window.partitionBy("caller").orderBy("slot")
    continues_session = (
        F.col("earliest") - F.lag("latest").over(caller_window) <= rules.repeat_seconds
    )
    session_slots = (
        slotted_calls.groupBy(*SLOT_KEY)
        .agg(
            F.min("start_second").alias("earliest"),
            F.max("start_second").alias("latest"),
            F.count("*").alias("size"),
        )
        .withColumn("breaks", F.when(continues_session, 0).otherwise(1))
        .withColumn("chain", F.sum("breaks").over(caller_window))
        .withColumn("size", F.sum("size").over(Window.partitionBy("caller", "chain")))
        .filter("size > 1")
        .select(*SLOT_KEY, "chain")
    )
    sessions = (
        lookup(slotted_calls, session_slots, SLOT_KEY, "inner")
        .groupBy("source_no", "chain")
        .agg(
            F.min_by("call_id", F.struct("start_second", "call_id")).alias(
                "first_call_id"
            ),
            F.min("start_second").alias("first_second"),
            F.max("start_second").alias("last_second"),
            F.count("*").alias("n_calls"),
            F.count_distinct("destination_number").alias("n_destinations"),
            total("call_duration").alias("total_duration"),
        )
    )
    return sessions.select("first_call_id", "source_no", *sessions.columns[3:])


def _build_lookback_intervals(calls: DataFrame, rules: EnrichmentRules) -> DataFrame:
    """Return the ``[enters, leaves)`` intervals during which each call and destination is in the lookback window."""
    start_second = F.col("start_second")
    lookback_seconds = rules.repeat_seconds + 1
    call_intervals = calls.select(
        "source_no",
        start_second.alias("enters"),
        (start_second + lookback_seconds).alias("leaves"),
        F.lit(1).alias("n_calls"),
        F.col("call_duration").alias("total_duration"),
    )
    # A destination's calls in one slot form a contiguous interval. Clip it where the next begins to avoid double counting.
    next_interval_start = F.lead("enters").over(
        Window.partitionBy("source_no", "destination_number").orderBy("enters")
    )
    destination_intervals = (
        calls.filter(F.col("destination_number").isNotNull())
        .groupBy("source_no", "destination_number", slot_index(start_second, rules))
        .agg(
            F.min(start_second).alias("enters"),
            (F.max(start_second) + lookback_seconds).alias("leaves"),
        )
        .select(
            "source_no",
            "enters",
            F.least("leaves", next_interval_start).alias("leaves"),
        )
        .withColumn("n_destinations", F.lit(1))
    )
    return call_intervals.unionByName(destination_intervals, allowMissingColumns=True)


def measure_velocity(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """For each call, compute its caller's call count, distinct destinations and total duration in the lookback window.

    The window spans the repeat limit and includes all calls in the same second. Each call and
    destination is in the window for an interval. Aggregating interval starts and ends into per-second
    deltas turns all three metrics into running sums, each partition covering little more than a day of
    seconds. Durations are summed as decimals, so ``total_duration`` is null only if the result itself
    overflows 64 bits.
    """
    valid_calls = materialize(calls.dropna(subset=["source_no", "start_second"]))
    metric_columns = ("n_calls", "n_destinations", "total_duration")
    interval_start = F.col("enters")
    interval_end = F.col("leaves")
    sign = F.col("sign")
    deltas = (
        _build_lookback_intervals(valid_calls, rules)
        .withColumn("total_duration", F.col("total_duration").cast("decimal(20, 0)"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    period_index(interval_start, DAY),
                    period_index(interval_end - 1, DAY),
                )
            ),
        )
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .groupBy(
            "source_no",
            "day",
            F.when(sign == 1, interval_start)
            .otherwise(interval_end)
            .alias("start_second"),
        )
        .agg(
            *[total(F.col(name) * sign).alias(name) for name in metric_columns],
            F.bool_or(F.col("n_calls") * sign == 1).alias("call_began"),
        )
    )
    cumulative_window = Window.partitionBy("source_no", "day").orderBy("start_second")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_columns}
    )
    running_totals = running_totals.withColumn(
        "total_duration", F.col("total_duration").try_cast("long")
    )
    totals_at_call_start = running_totals.filter(
        F.col("call_began") & (period_index(F.col("start_second"), DAY) == F.col("day"))
    )
    return salted_join(
        valid_calls, totals_at_call_start, ["source_no", "start_second"], "inner"
    ).select("call_id", *metric_columns)


def count_overlaps(calls: DataFrame) -> DataFrame:
    """Return calls that started while earlier calls by the same caller were active, with the count of those calls.

    Uses a sweep line: starts count +1 and ends -1, ordered by caller and time. Each caller's events
    sum to zero, so a single global running total is also correct per caller.
    """
    start_second = F.col("start_second")
    duration = F.col("call_duration")
    is_start = F.col("step") == 1
    # If the end time overflows, use the duration itself, which is large enough that the call never ends.
    end_second = F.coalesce(F.try_add(start_second, duration), duration)
    events = (
        calls.dropna(subset=["source_no", "start_second"])
        .filter(duration > 0)
        .withColumn("step", F.explode(F.lit([1, -1])))
        .withColumns(
            {
                "second": F.when(is_start, start_second).otherwise(end_second),
                "call_id": F.when(is_start, F.col("call_id")),
            }
        )
    )
    sort_columns = ["source_no", "second", "step", "call_id"]
    running_totals = with_running_total(
        events.select(sort_columns), sort_columns, F.col("step"), "running"
    )
    n_overlapping = F.col("running") - 1
    return running_totals.filter(is_start & (n_overlapping > 0)).select(
        "call_id", "source_no", n_overlapping.alias("n_running")
    )


def find_location_changes(calls: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Return calls from a different town than the caller's previous call, at most ``within_seconds`` earlier.

    Calls with no number, start time or town are ignored. Town comparison ignores case and surrounding spaces.
    """
    calls_with_town = calls.select(
        "call_id",
        "source_no",
        "start_second",
        town(F.col("source_location")).alias("town"),
    )
    valid_calls = calls_with_town.filter(
        (F.col("source_no") != "")
        & (F.col("town") != "")
        & F.col("start_second").isNotNull()
    )
    is_location_change = (F.col("town") != F.col("previous.town")) & (
        F.col("time_diff") <= within_seconds
    )
    return (
        with_previous_call(valid_calls, ["town"])
        .filter(is_location_change)
        .select(
            "call_id",
            "source_no",
            "town",
            F.col("previous.town").alias("previous_town"),
            "time_diff",
        )
    )
