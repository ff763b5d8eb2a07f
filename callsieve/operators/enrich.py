"""Enrich raw calls with duration category, area code, repeat flag, local hour and odd-hour flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.calls import (
    area_code,
    duration_category,
    is_odd_hour,
    to_yes_no,
)
from callsieve.functions.times import local_hour, format_utc
from callsieve.operators.deliveries import select_distinct_calls, with_start_second
from callsieve.operators.repeats import (
    SLOT_KEY,
    flag_repeats,
    get_lookback_slots,
    with_slot,
)
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.inputs import with_position
from callsieve.sources.scratch import materialize


def with_duration_category(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``call_duration_category``."""
    return calls.withColumn(
        "call_duration_category", duration_category(F.col("call_duration"), rules)
    )


def with_area_code(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``source_area_code``."""
    return calls.withColumn("source_area_code", area_code(F.col("source_no"), rules))


def with_local_hour(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``hour_of_day`` and ``is_odd_hour``. A call with a null start time gets a null hour and is not flagged."""
    with_hour_df = calls.withColumn(
        "hour_of_day", local_hour(F.col("start_second"), rules.zone)
    )
    return with_hour_df.withColumn(
        "is_odd_hour", to_yes_no(is_odd_hour(F.col("hour_of_day"), rules))
    )


def format_start_time_utc(calls: DataFrame) -> DataFrame:
    """Replace ``start_time`` with ``start_second`` formatted as a UTC string."""
    return calls.withColumn("start_time", format_utc(F.col("start_second")))


def describe_calls(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Apply all row-level enrichments. Requires the ``start_second`` column."""
    return with_local_hour(
        with_area_code(
            with_duration_category(format_start_time_utc(calls), rules), rules
        ),
        rules,
    )


def enrich(
    raw_df: DataFrame,
    tie_breakers: Sequence[str] | None = None,
    scope: Sequence[str] = (),
    rules: EnrichmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich every row, including duplicates. Other columns pass through and ``start_second`` is added.

    Args:
        tie_breakers: Columns that uniquely identify a row and order rows with the same call id and
            start second. Empty if call ids are unique. If None, the rows are first materialized to
            scratch storage and ordered by their position there.
        scope: Columns that partition repeat detection, such as the ingest date.
    """
    if tie_breakers is None:
        return enrich(
            with_position(materialize(raw_df)), ["position"], scope, rules
        ).drop("position")
    return describe_calls(
        flag_repeats(with_start_second(raw_df), tie_breakers, scope, rules), rules
    )


def build_flagged_calls(
    deliveries: DataFrame, *columns: str, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per call with its caller, start second, ``columns``, local hour, and repeat and odd-hour flags."""
    calls = select_distinct_calls(
        deliveries, *dict.fromkeys(["source_no", "start_second", *columns])
    )
    return with_local_hour(
        flag_repeats(calls, rules=rules, stored_like=with_start_second(deliveries)),
        rules,
    )


def build_preview(
    df: DataFrame,
    tie_breakers: Sequence[str],
    limit: int = 20,
    rules: EnrichmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first ``limit`` rows by call id and ``tie_breakers``, with ``row_index``, local hour and flags.

    The flags match a full-table run, but are computed only over the previewed rows' lookback slots.
    """
    order_cols = ["call_id", *tie_breakers]
    preview_df = materialize(df.orderBy(*order_cols).limit(limit))
    # The broadcasts and the unpartitioned window below handle at most ``2 * limit`` rows.
    lookback_df = with_slot(df, rules).join(
        F.broadcast(get_lookback_slots(preview_df, rules)), SLOT_KEY, "left_semi"
    )
    flagged_lookback_df = flag_repeats(
        lookback_df, tie_breakers, rules=rules, stored_like=df
    )
    flags_df = flagged_lookback_df.join(
        F.broadcast(preview_df), order_cols, "left_semi"
    ).select(*order_cols, "is_repeated")
    flagged_df = preview_df.join(flags_df, order_cols, "left").fillna(
        "no", ["is_repeated"]
    )
    return with_local_hour(flagged_df, rules).withColumn(
        "row_index", F.row_number().over(Window.orderBy(*order_cols))
    )
