"""Queries that analyse caller behaviour."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import callers, campaigns, redials
from callsieve.operators.deliveries import select_distinct_calls
from callsieve.operators.enrich import build_flagged_calls
from callsieve.plans.shared import load_labelled_calls
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import materialize


def _read_dialled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("source_no", "destination_number", "start_second", "call_duration")
    return select_distinct_calls(InputReader(spark, data_dir).raw_calls(), *columns)


def top_callers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten numbers with the most scam calls in each area code, as candidates for blocking."""
    return callers.rank_scam_callers(
        load_labelled_calls(InputReader(spark, data_dir), "source_no")
    )


def caller_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each caller's call volume, distinct destinations, duration, repeats and odd-hour calls."""
    calls = build_flagged_calls(
        InputReader(spark, data_dir).raw_calls(),
        "destination_number",
        "source_location",
        "call_duration",
    )
    return callers.profile_callers(calls)


def caller_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw caller strings by normalised number, showing which numbers exact-match repeat detection splits."""
    return callers.group_number_formats(
        select_distinct_calls(InputReader(spark, data_dir).raw_calls(), "source_no")
    )


def repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize calls into chains of consecutive repeats, returning one row per chain."""
    return callers.sessionize_repeat_calls(_read_dialled_calls(spark, data_dir))


def find_redials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls redialled within minutes and link each redial to its original call."""
    return redials.link_redials(_read_dialled_calls(spark, data_dir))


def caller_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the caller's activity over a trailing two-hour window for each call."""
    return callers.measure_velocity(_read_dialled_calls(spark, data_dir))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls that overlap earlier calls from the same number, a sign of an autodialler or spoofing."""
    calls = select_distinct_calls(
        InputReader(spark, data_dir).raw_calls(),
        "source_no",
        "start_second",
        "call_duration",
    )
    return callers.count_overlaps(calls)


def linked_scam_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scam callers into connected components by shared destination, to detect multi-number campaigns."""
    calls = load_labelled_calls(
        InputReader(spark, data_dir), "source_no", "destination_number"
    )
    return campaigns.group_by_shared_targets(calls.filter("scam_flag = 1"))


def caller_town_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls whose town differs from that of the caller's previous call within an hour, a sign of spoofing."""
    calls = select_distinct_calls(
        InputReader(spark, data_dir).raw_calls(),
        "source_no",
        "start_second",
        "source_location",
    )
    return callers.find_location_changes(calls)


def targeted_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destinations of scam calls with their distinct scam caller counts, to decide whom to warn."""
    return campaigns.count_targets(
        load_labelled_calls(
            InputReader(spark, data_dir), "source_no", "destination_number"
        )
    )


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scam and legitimate calls that blocking after 1, 2, 3, 5 or 10 scam labels would have stopped."""
    calls = load_labelled_calls(
        InputReader(spark, data_dir), "source_no", "start_second"
    )
    return campaigns.backtest_blocking(materialize(calls.drop("call_id")))
