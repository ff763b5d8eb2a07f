"""Detect repeat calls: calls whose caller started another call shortly before.

A naive ``lag`` partitioned by caller puts a hot caller's entire history into one task. Instead, time
is bucketed into slots the length of the repeat threshold, so a predecessor within the threshold is in
the call's own slot or the previous one. Each call's start time is replicated to the next slot, and
``lag`` runs over a window partitioned by caller and slot. Hot callers for which even a single slot
would overload a task are handled with aggregates, which Spark partially aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.calls import to_yes_no
from callsieve.functions.times import period_index
from callsieve.operators.joins import find_hot_keys, null_safe_key
from callsieve.operators.ordered import with_previous_row
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.scratch import materialize

# Key that groups one caller's calls in one slot.
SLOT_KEY = ["caller", "slot"]


def slot_index(start_second: Column, rules: EnrichmentRules = DEFAULT_RULES) -> Column:
    """Return the slot of a start time. Calls in one slot are within the repeat threshold; calls two slots apart are not."""
    return period_index(start_second, rules.repeat_seconds + 1)


def flag_repeats(
    calls: DataFrame,
    tie_breakers: Sequence[str] = (),
    scope: Sequence[str] = (),
    rules: EnrichmentRules = DEFAULT_RULES,
    stored_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_repeated``: yes if an earlier row from the same caller started within the repeat threshold.

    Rows are ordered by ``start_second``, ``call_id`` and ``tie_breakers``. Callers are matched on the
    exact ``source_no``, with nulls treated as one caller. A row with a null start time is neither a
    repeat nor a predecessor.

    Args:
        tie_breakers: Columns that uniquely identify a row. Omit if call ids are unique.
        scope: Additional columns on which a row and its predecessor must match.
        stored_like: Materialized rows with roughly the same callers and start times, sampled for hot
            callers instead of ``calls`` when ``calls`` is expensive to compute.
    """
    caller_hash = F.xxhash64("source_no")
    start_second = F.col("start_second")
    sample_source_df = (calls if stored_like is None else stored_like).filter(
        start_second.isNotNull()
    )
    hot_keys_df = find_hot_keys(
        sample_source_df, caller_hash, within=slot_index(start_second, rules)
    )
    if hot_keys_df is None:
        return _flag_repeats_with_windows(calls, tie_breakers, scope, rules)
    calls = calls if stored_like is None else materialize(calls)
    regular_df, skewed_df = (
        calls.join(F.broadcast(hot_keys_df), caller_hash == F.col("hot_key"), how)
        for how in ("anti", "semi")
    )
    flagged_df = _flag_repeats_with_windows(regular_df, tie_breakers, scope, rules)
    return flagged_df.unionByName(
        _flag_repeats_with_aggregates(skewed_df, tie_breakers, scope, rules)
    )


def _flag_repeats_with_windows(
    calls: DataFrame,
    tie_breakers: Sequence[str],
    scope: Sequence[str],
    rules: EnrichmentRules,
) -> DataFrame:
    start_second = F.col("start_second")
    is_replica = F.col("slots_ahead") == 1
    # Rows with a null start time need no co-location, so spread them by hash to avoid skew.
    slot = F.coalesce(
        slot_index(start_second, rules) + F.col("slots_ahead"),
        F.xxhash64("call_id", *tie_breakers),
    )
    replicated_cols = {*scope, "source_no", "start_second"}
    replicated_df = calls.withColumn(
        "slots_ahead",
        F.explode(F.when(start_second.isNull(), F.lit([0])).otherwise(F.lit([0, 1]))),
    )
    slotted_df = replicated_df.select(
        *[
            (
                name
                if name in replicated_cols
                else F.when(~is_replica, F.col(name)).alias(name)
            )
            for name in calls.columns
        ],
        "slots_ahead",
        slot.alias("window_slot"),
    )
    slot_window = Window.partitionBy(*scope, "source_no", "window_slot").orderBy(
        start_second, "call_id", *tie_breakers
    )
    is_repeated = (
        start_second - F.lag(start_second).over(slot_window) <= rules.repeat_seconds
    )
    return (
        slotted_df.withColumn("is_repeated", to_yes_no(is_repeated))
        .filter(~is_replica)
        .select(*calls.columns, "is_repeated")
    )


def _flag_repeats_with_aggregates(
    calls: DataFrame,
    tie_breakers: Sequence[str],
    scope: Sequence[str],
    rules: EnrichmentRules,
) -> DataFrame:
    """Flag all but the first call in each slot, and the first too if the previous slot's last call is within the threshold."""
    start_second = F.col("start_second")
    id_cols = list(tie_breakers) or ["call_id"]
    slot = slot_index(start_second, rules)
    # Emit each row twice: as a candidate first call of its own slot, and as a candidate predecessor for the next slot.
    candidates_df = calls.filter(start_second.isNotNull()).select(
        *scope,
        "source_no",
        "start_second",
        "call_id",
        *tie_breakers,
        F.posexplode(F.array(slot, slot + 1)),
    )
    is_own_slot = F.col("pos") == 0
    slots_df = candidates_df.groupBy(*scope, "source_no", "col").agg(
        F.min(
            F.when(is_own_slot, F.struct("start_second", "call_id", *tie_breakers))
        ).alias("first"),
        F.max(F.when(~is_own_slot, start_second)).alias("latest_before"),
    )
    no_recent_call = F.coalesce(
        F.col("first.start_second") - F.col("latest_before") > rules.repeat_seconds,
        F.lit(True),
    )
    non_repeats_df = slots_df.filter(
        F.col("first").isNotNull() & no_recent_call
    ).select(
        *[F.col("first")[name].alias(name) for name in id_cols],
        F.lit(True).alias("opens"),
    )
    is_repeated = start_second.isNotNull() & F.col("opens").isNull()
    return calls.join(non_repeats_df, id_cols, "left").select(
        *calls.columns, to_yes_no(is_repeated).alias("is_repeated")
    )


def flag_repeats_on_arrival(
    calls: DataFrame, arrival: Column, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add a point-in-time ``is_repeated`` that considers only calls with an earlier ``arrival``.

    A call is a repeat if the earliest arrival among its predecessors within the threshold is before its
    own. That minimum is computed within the call's start second, and then over per-second aggregates,
    of which each slot has few. Call ids must be unique.
    """
    start_second = F.col("start_second")
    slot_length = rules.repeat_seconds + 1
    arrived_at = F.col("arrival")
    keyed_df = calls.withColumns(
        {"arrival": arrival, "caller": null_safe_key(F.col("source_no"))}
    )
    per_second_df = (
        keyed_df.filter(start_second.isNotNull())
        .groupBy("caller", start_second)
        .agg(F.min(arrived_at).alias("arrival"))
    )
    is_replica = F.col("slots_ahead") == 1
    slot_window = Window.partitionBy(
        "caller", slot_index(start_second, rules) + F.col("slots_ahead")
    )
    # The lookback covers seconds at a lower offset in the same slot and at a higher offset in the previous slot.
    offset = F.pmod(start_second, F.lit(slot_length))
    lower_window, higher_window = (
        slot_window.orderBy(sort_key).rangeBetween(Window.unboundedPreceding, -1)
        for sort_key in (offset, -offset)
    )
    earliest_arrival = F.least(
        F.min(F.when(~is_replica, arrived_at)).over(lower_window),
        F.min(F.when(is_replica, arrived_at)).over(higher_window),
    )
    replicated_df = per_second_df.withColumn("slots_ahead", F.explode(F.lit([0, 1])))
    lookback_df = (
        replicated_df.withColumn("earliest", earliest_arrival)
        .filter(~is_replica)
        .select("caller", start_second, "earliest")
    )
    same_second_window = (
        Window.partitionBy("caller", start_second)
        .orderBy("call_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_repeated = (
        F.least("earliest", F.min(arrived_at).over(same_second_window)) < arrived_at
    )
    with_start_df = keyed_df.filter(start_second.isNotNull()).join(
        lookback_df, ["caller", "start_second"]
    )
    null_start_df = calls.filter(start_second.isNull()).withColumn(
        "is_repeated", F.lit("no")
    )
    return with_start_df.select(
        *calls.columns, to_yes_no(is_repeated).alias("is_repeated")
    ).unionByName(null_start_df)


def with_previous_call(calls: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add the caller's immediately preceding call, with no lookback limit. Call ids must be unique.

    ``previous`` is a struct of that call's ``call_id``, ``start_second`` and ``columns``; ``time_diff`` is
    the seconds between the two start times. Both are null for a caller's first call or a null start time.
    """
    order_cols = ["start_second", "call_id"]
    with_previous_df = with_previous_row(
        calls, ["source_no"], order_cols, [*order_cols, *columns]
    )
    gap_seconds = F.col("start_second") - F.col("previous.start_second")
    return with_previous_df.withColumns(
        {
            "previous": F.when(gap_seconds.isNotNull(), F.col("previous")),
            "time_diff": gap_seconds,
        }
    )


def with_slot(calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES) -> DataFrame:
    """Add the ``SLOT_KEY`` columns, dropping calls with a null start time."""
    key_exprs = {
        "caller": null_safe_key(F.col("source_no")),
        "slot": slot_index(F.col("start_second"), rules),
    }
    return calls.filter(F.col("start_second").isNotNull()).withColumns(key_exprs)


def get_lookback_slots(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct (caller, slot) keys needed to flag ``calls``: each call's own slot and the previous one."""
    slot = F.explode(F.array(F.col("slot") - 1, F.col("slot")))
    return with_slot(calls, rules).select("caller", slot.alias("slot")).distinct()
