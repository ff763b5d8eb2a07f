"""Queries that enrich, inspect and maintain the calls table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs import loading, merging
from callsieve.jobs.retention import RetentionJob
from callsieve.operators import deliveries, enrich, repeats
from callsieve.operators.ordered import with_row_index
from callsieve.plans.shared import calls_table
from callsieve.sources.inputs import DELIVERY_ORDER, InputReader, with_position
from callsieve.sources.scratch import scratch_path
from callsieve.sources.tables import ConnectorTable, Table


def _read_calls_with_start_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.with_start_second(
        with_position(InputReader(spark, data_dir).raw_calls())
    )


def enrich_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calls table from all raw calls in one batch, so that repeats are detected across ingest dates."""
    return calls_table(InputReader(spark, data_dir)).read()


def format_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw call's start time as a UTC string."""
    return enrich.format_start_time_utc(
        _read_calls_with_start_second(spark, data_dir)
    ).select("call_id", "start_time")


def duration_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw call's duration and duration category."""
    categorised_calls = enrich.with_duration_category(
        InputReader(spark, data_dir).raw_calls()
    )
    return categorised_calls.select(
        "call_id", "call_duration", "call_duration_category"
    )


def area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw call's source number and area code."""
    return enrich.with_area_code(InputReader(spark, data_dir).raw_calls()).select(
        "call_id", "source_no", "source_area_code"
    )


def local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw call's start time in epoch seconds and its hour of day in Berlin time."""
    return enrich.with_local_hour(
        _read_calls_with_start_second(spark, data_dir)
    ).select("call_id", "start_second", "hour_of_day")


def odd_hour_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw calls that started between 02:00 and 05:00 Berlin time."""
    return enrich.with_local_hour(
        _read_calls_with_start_second(spark, data_dir)
    ).select("call_id", "hour_of_day", "is_odd_hour")


def repeat_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw rows that follow another from the same caller within two hours; duplicates count as repeats."""
    flagged_calls = repeats.flag_repeats(
        _read_calls_with_start_second(spark, data_dir), DELIVERY_ORDER
    )
    return flagged_calls.select("call_id", "ingested_at", "is_repeated")


def append_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the past and new calls as separate batches, append them through a connector and read the table back."""
    inputs = InputReader(spark, data_dir)
    table = ConnectorTable(spark, "orc", {"path": scratch_path(spark)})
    for batch in (inputs.raw_calls(), inputs.new_calls()):
        table.append(loading.enriched_deliveries(batch))
    return table.read()


def previous_call_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its caller's previous call and the seconds between their start times."""
    calls = deliveries.select_distinct_calls(
        InputReader(spark, data_dir).raw_calls(), "source_no", "start_second"
    )
    calls_with_previous = repeats.with_previous_call(calls)
    return calls_with_previous.select(
        "call_id",
        "start_second",
        F.col("previous.call_id").alias("previous_call_id"),
        "time_diff",
    )


def count_by_call_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct deliveries per call id."""
    return deliveries.count_deliveries(InputReader(spark, data_dir).raw_calls())


def duplicate_id_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw rows whose call id occurs more than once."""
    raw_calls = (
        InputReader(spark, data_dir)
        .raw_calls()
        .select("call_id", "source_no", "ingested_at")
    )
    return deliveries.flag_duplicate_ids(raw_calls)


def number_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw row a 1-based index, ordered by call id and ingest time."""
    sort_cols = ["call_id", "ingested_at"]
    return with_row_index(
        InputReader(spark, data_dir).raw_calls().select(sort_cols), sort_cols
    ).select("row_index", *sort_cols)


def preview_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty raw rows with the lowest call ids, with flags computed against the full table."""
    raw_calls = _read_calls_with_start_second(spark, data_dir).select(
        "call_id", "source_no", "call_duration", "start_second", *DELIVERY_ORDER
    )
    preview = enrich.build_preview(raw_calls, DELIVERY_ORDER)
    return preview.select(
        "row_index",
        "call_id",
        "source_no",
        "call_duration",
        "is_repeated",
        "hour_of_day",
    )


def append_calls_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the past calls, append only the new calls that are not already stored, and return the table."""
    inputs = InputReader(spark, data_dir)
    table = Table(spark, scratch_path(spark))
    loading.append_missing(inputs.raw_calls(), table)
    loading.append_missing(inputs.new_calls(), table)
    return table.read()


def merge_late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new calls into an enriched table of past calls and return the inserts and updates."""
    inputs = InputReader(spark, data_dir)
    table = merging.FlaggedCalls(spark, scratch_path(spark))
    merging.merge_calls(inputs.raw_calls(), table)
    return merging.merge_calls(inputs.new_calls(), table).select(
        "call_id", "action", "is_repeated"
    )


def expire_old_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rows older than two weeks into daily totals and return the expired and retained counts.

    The retention job runs twice, with new calls appended during the first run.
    """
    inputs = InputReader(spark, data_dir)
    base_path = scratch_path(spark)
    table = Table(spark, f"{base_path}/calls")
    table.append(inputs.raw_calls(), "past")
    retention_job = RetentionJob(table, base_path)
    retention_job.begin()
    table.append(inputs.new_calls(), "new")
    retention_job.finish()
    retention_job.run()
    return retention_job.counts()
