"""Approximate aggregations using sketches whose size is independent of the number of calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.calls import area_code
from callsieve.operators.quality import ingest_date
from callsieve.rules import DEFAULT_RULES, EnrichmentRules

# Each theta sketch retains the 2 ** 14 lowest hashes: 128 KiB, for a standard error of 0.8%.
_CALLER_SKETCH_BITS = 14

# The relative rank error of the duration quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# Per-partition frequent-items sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def sketch_callers(deliveries: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable theta sketch of non-null callers for each ingest date."""
    # Sketches skip empty strings, so the number is hashed first.
    caller_hash = F.when(F.col("source_no").isNotNull(), F.xxhash64("source_no"))
    return deliveries.groupBy(ingest_date()).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(caller_hash, _CALLER_SKETCH_BITS).alias("callers"),
    )


def estimate_callers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct callers from the output of ``sketch_callers``."""
    sketch_union = F.theta_union_agg("callers", _CALLER_SKETCH_BITS)
    # Unpartitioned windows are safe here: the input has only one row per day.
    date_window = Window.orderBy(F.unix_date("ingest_date"))
    frame_starts = {
        "callers_day": 0,
        "callers_7d": -6,
        "callers_to_date": Window.unboundedPreceding,
    }
    estimates = {
        name: F.theta_sketch_estimate(
            sketch_union.over(date_window.rangeBetween(start, 0))
        )
        for name, start in frame_starts.items()
    }
    return daily_sketches.withColumns(estimates).select(
        "ingest_date", "n_rows", *estimates
    )


def estimate_duration_quantiles(
    calls: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rules: EnrichmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Count rows with a duration and estimate duration quantiles per area code.

    Quantiles are observed durations, not interpolated values. Callers without an area code are
    grouped under an empty string.
    """
    quantiles = F.percentile_approx(
        "call_duration",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        calls.filter(F.col("call_duration").isNotNull())
        .groupBy(
            F.coalesce(area_code(F.col("source_no"), rules), F.lit("")).alias(
                "source_area_code"
            )
        )
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": F.col("quantiles")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def estimate_frequent_callers(calls: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the heavy hitters among non-null callers, with their estimated row counts in ``est_rows``.

    The result includes every caller with at least ``min_share`` of the rows and none with less than
    half that share. A frequent-items sketch with n counters has an error of at most 3.5 / n of the
    rows. The sketch is sized to keep this below a quarter of ``min_share``, and estimates are
    filtered at three quarters of ``min_share``.
    """
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = (
        calls.filter(F.col("source_no").isNotNull())
        .groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(source_no, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    # Group by a constant key so that tasks without a sketch emit no rows; merging their empty state would fail.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(F.sum("n_rows").alias("n_rows"), top_items.alias("top"))
        .select("n_rows", F.inline("top"))
        .filter(F.col("count") >= F.col("n_rows") * min_share * 0.75)
        .select(F.col("item").alias("source_no"), F.col("count").alias("est_rows"))
    )
