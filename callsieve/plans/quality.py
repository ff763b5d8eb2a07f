"""Data quality queries for the call feed."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.jobs.loading import divide_by_validity
from callsieve.operators import quality
from callsieve.operators.deliveries import (
    find_conflicting_deliveries,
    select_distinct_calls,
)
from callsieve.operators.features import build_call_features
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import scratch_path
from callsieve.sources.tables import Table


def validate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into valid and quarantine tables and return the rule violation counts."""
    base_dir = scratch_path(spark)
    quarantine = Table(spark, f"{base_dir}/quarantine")
    divide_by_validity(
        InputReader(spark, data_dir).raw_calls(),
        Table(spark, f"{base_dir}/valid"),
        quarantine,
    )
    return quality.count_rule_violations(quarantine.read())


def profile_call_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values per call field and ingest date, to detect missing or repeated values."""
    return quality.profile_fields(InputReader(spark, data_dir).raw_calls())


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that differ between deliveries of a call, which deduplication would otherwise hide."""
    return find_conflicting_deliveries(InputReader(spark, data_dir).raw_calls())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay between call start and ingestion for each ingest date."""
    calls = select_distinct_calls(
        InputReader(spark, data_dir).raw_calls(), "ingested_at", "start_second"
    )
    return quality.summarise_lateness(calls)


def daily_scope_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat calls that the daily load misses because the previous call has a different ingest date."""
    calls = select_distinct_calls(
        InputReader(spark, data_dir).raw_calls(),
        "source_no",
        "start_second",
        "ingested_at",
    )
    return quality.find_cross_day_repeats(calls)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature distribution drift between historical and new calls."""
    inputs = InputReader(spark, data_dir)
    return quality.compute_feature_drift(
        build_call_features(inputs.raw_calls()), build_call_features(inputs.new_calls())
    )
