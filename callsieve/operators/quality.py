"""Data quality checks on the feed: rule violations, missing values, late arrivals and feature drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.calls import duration_category
from callsieve.functions.ratios import total
from callsieve.functions.times import (
    DAY,
    to_epoch_seconds,
    period_index,
    to_whole_seconds,
)
from callsieve.operators.features import FEATURE_NAMES, filter_complete_calls
from callsieve.operators.repeats import flag_repeats, with_previous_call
from callsieve.rules import DEFAULT_RULES, MAX_LATENESS_SECONDS, EnrichmentRules
from callsieve.schemas import CALL_FIELDS

# Exact quantiles count values in bins of this width, which bounds the size of each window partition.
_QUANTILE_BIN_WIDTH = 2**16


def ingest_date() -> Column:
    """Return the UTC date on which a delivery was ingested."""
    return F.col("ingested_at").cast("date").alias("ingest_date")


def lateness_seconds() -> Column:
    """Return the whole seconds between a raw call's start time and its ingestion."""
    return to_epoch_seconds(F.col("ingested_at")) - to_whole_seconds(
        F.col("start_time")
    )


def with_rule_violations(
    deliveries: DataFrame, max_lateness: int = MAX_LATENESS_SECONDS
) -> DataFrame:
    """Add ``broken_rules``, an array that is empty for a valid row. A null value violates only ``missing_field``.

    Lateness falls back to the raw numeric value, so an out-of-range start time, such as one in
    milliseconds, violates a rule. A NaN start time counts as missing.
    """
    start_time = F.nanvl("start_time", F.lit(None))
    lateness = to_epoch_seconds(F.col("ingested_at")) - F.coalesce(
        to_whole_seconds(start_time), start_time
    )
    null_checks = [start_time.isNull(), *[F.col(name).isNull() for name in CALL_FIELDS]]
    empty_checks = [
        F.col(name) == "" for name, dtype in CALL_FIELDS.items() if dtype == "string"
    ]
    rules = {
        "missing_field": F.greatest(*null_checks, *empty_checks),
        "bad_duration": F.col("call_duration") < 1,
        "starts_after_ingest": lateness < 0,
        "too_late": lateness > max_lateness,
    }
    violations = [F.when(is_violated, name) for name, is_violated in rules.items()]
    return deliveries.withColumn("broken_rules", F.array_compact(F.array(*violations)))


def count_rule_violations(checked_df: DataFrame) -> DataFrame:
    """Return one row per delivery and violated rule, with its row count including duplicates."""
    violations_df = checked_df.select(
        "call_id", "ingested_at", F.explode("broken_rules").alias("rule")
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        F.count("*").alias("n_rows")
    )


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Profile each call field per ingest date: row, null, exact distinct and most-frequent-value counts."""
    string_df = deliveries.select(
        ingest_date(), *[F.col(name).cast("string") for name in CALL_FIELDS]
    )
    unpivoted_df = string_df.unpivot(
        "ingest_date", list(CALL_FIELDS), "column_name", "value"
    )
    has_value = F.col("value").isNotNull()
    frequency = F.col("uses")
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .agg(F.count("*").alias("uses"))
        .groupBy("ingest_date", "column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            total(F.when(~has_value, frequency)).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.max(F.when(has_value, frequency).otherwise(0)).alias("top_count"),
        )
    )


def summarise_lateness(
    calls: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Summarise each ingest date: call count, calls started on an earlier day, and exact percentile and max lateness.

    Calls are counted per lateness value, and the counts are accumulated within and across bins, so a
    day's calls are never sorted in a single task.
    """
    start_second = F.col("start_second")
    started_earlier_day = period_index(start_second, DAY) < F.unix_date(ingest_date())
    histogram_df = (
        calls.filter(start_second.isNotNull())
        .groupBy(
            ingest_date(),
            (to_epoch_seconds(F.col("ingested_at")) - start_second).alias("late"),
        )
        .agg(
            F.count("*").alias("n"), F.count_if(started_earlier_day).alias("n_earlier")
        )
        .withColumn("bin", period_index(F.col("late"), _QUANTILE_BIN_WIDTH))
    )
    day_window = Window.partitionBy("ingest_date")
    bins_df = (
        histogram_df.groupBy("ingest_date", "bin")
        .agg(F.sum("n").alias("in_bin"))
        .withColumn(
            "below_bin",
            F.sum("in_bin").over(day_window.orderBy("bin")) - F.col("in_bin"),
        )
        .withColumn("in_day", F.sum("in_bin").over(day_window))
    )
    cumulative_count = F.col("below_bin") + F.sum("n").over(
        Window.partitionBy("ingest_date", "bin").orderBy("late")
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("at_most") * 100 >= F.col("in_day") * percentile, F.col("late")
            )
        ).alias(f"p{percentile}_seconds")
        for percentile in percentiles
    ]
    return (
        histogram_df.join(bins_df, ["ingest_date", "bin"])
        .withColumn("at_most", cumulative_count)
        .groupBy("ingest_date")
        .agg(
            F.sum("n").alias("n_calls"),
            F.sum("n_earlier").alias("n_earlier_day"),
            *percentile_aggs,
            F.max("late").alias("max_seconds"),
        )
    )


def find_cross_day_repeats(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Find the repeat calls that are missed when each ingest date is loaded in isolation."""
    dated_df = calls.select("call_id", "source_no", "start_second", ingest_date())
    with_previous_df = with_previous_call(
        flag_repeats(dated_df, scope=["ingest_date"], rules=rules), ["ingest_date"]
    )
    return with_previous_df.filter(
        (F.col("is_repeated") == "no") & (F.col("time_diff") <= rules.repeat_seconds)
    ).select(
        "call_id",
        "ingest_date",
        F.col("previous.call_id").alias("previous_call_id"),
        F.col("previous.ingest_date").alias("previous_ingest_date"),
    )


def compute_feature_drift(
    old_df: DataFrame, new_df: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Count complete calls per feature and bucket in both tables; ``drift`` is the feature's total variation distance."""
    buckets = {
        name: F.col(feature).cast("string") for feature, name in FEATURE_NAMES.items()
    }
    buckets["duration"] = duration_category(F.col("call_duration"), rules)

    def count_by_bucket(calls: DataFrame, count_col: str) -> DataFrame:
        return (
            filter_complete_calls(calls)
            .withColumns(buckets)
            .groupBy(*buckets)
            .agg(F.count("*").alias(count_col))
        )

    feature_window = Window.partitionBy("feature")
    old_share, new_share = (
        F.try_divide(count_col, F.sum(count_col).over(feature_window))
        for count_col in ("n_old", "n_new")
    )
    return (
        count_by_bucket(old_df, "n_old")
        .unionByName(count_by_bucket(new_df, "n_new"), allowMissingColumns=True)
        .unpivot(["n_old", "n_new"], list(buckets), "feature", "bucket")
        .groupBy("feature", "bucket")
        .agg(total("n_old").alias("n_old"), total("n_new").alias("n_new"))
        .withColumn("drift", F.abs(old_share - new_share))
        .withColumn("drift", F.sum("drift").over(feature_window) / 2)
    )
