"""Summary reports over labelled and scored calls. Each report reduces the calls in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.calls import area_code, town
from callsieve.functions.ratios import divide_or_zero, total
from callsieve.functions.times import local_date, local_hour
from callsieve.operators.labels import label_count_aggs
from callsieve.operators.metrics import aggregate_and_unpivot
from callsieve.rules import DEFAULT_RULES, EnrichmentRules

_LABEL_COUNT_COLUMNS = ("n_calls", "n_labelled", "n_scam")


def _scam_rate() -> Column:
    return F.try_divide("n_scam", "n_labelled")


def _sum_label_counts() -> list[Column]:
    return [total(name).alias(name) for name in _LABEL_COUNT_COLUMNS]


def scam_rate_subtotals(
    labelled_calls: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the scam rate over a cube of non-null string ``dimensions``; ``all`` marks a subtotal."""
    base_counts = labelled_calls.groupBy(*dimensions).agg(*label_count_aggs())
    subtotals = base_counts.cube(*dimensions).agg(*_sum_label_counts())
    return subtotals.fillna("all", list(dimensions)).withColumn(
        "scam_rate", _scam_rate()
    )


def scam_rate_by_week_hour(
    labelled_calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute call counts and the scam rate for each of the 168 local hours of the week; weekday 1 is Monday."""
    start_second = F.col("start_second")
    hour_of_week = F.weekday(local_date(start_second, rules.zone)) * 24 + local_hour(
        start_second, rules.zone
    )
    hourly_counts = (
        labelled_calls.filter(start_second.isNotNull())
        .groupBy(hour_of_week.alias("id"))
        .agg(*label_count_aggs())
    )
    all_hours = labelled_calls.sparkSession.range(7 * 24, numPartitions=1)
    return (
        hourly_counts.unionByName(all_hours, allowMissingColumns=True)
        .groupBy(
            F.expr("int(id DIV 24 + 1) AS weekday"),
            F.expr("int(id % 24) AS hour_of_day"),
        )
        .agg(*_sum_label_counts())
        .withColumn("scam_rate", _scam_rate())
    )


def scam_rate_by_day(
    labelled_calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Count calls, labels and callers per local call date, with a rolling scam rate over seven calendar days."""
    daily_counts = (
        labelled_calls.filter(F.col("start_second").isNotNull())
        .groupBy(local_date(F.col("start_second"), rules.zone).alias("call_date"))
        .agg(*label_count_aggs(), F.count_distinct("source_no").alias("n_callers"))
    )
    # An unpartitioned window is safe here: the input has only one row per day.
    window_7d = Window.orderBy(F.unix_date("call_date")).rangeBetween(-6, 0)
    n_scam_7d = F.sum("n_scam").over(window_7d)
    n_labelled_7d = F.sum("n_labelled").over(window_7d)
    return daily_counts.withColumn(
        "scam_rate_7d", F.try_divide(n_scam_7d, n_labelled_7d)
    )


def sweep_repeat_limits(
    labelled_calls: DataFrame,
    limits: Sequence[int] = (60, 300, 900, 3600, 7200, 21600, 86400),
) -> DataFrame:
    """Compute precision and recall of ``time_diff <= limit`` as a scam predictor, for each limit in seconds."""
    is_scam = F.col("scam_flag") == 1

    def build_metric_aggs(limit: int) -> list[Column]:
        is_repeated = F.col("time_diff") <= limit
        true_positives = F.count_if(is_repeated & is_scam)
        return [
            F.count_if(is_repeated).alias("n_repeated"),
            divide_or_zero(
                true_positives, F.count_if(is_repeated & is_scam.isNotNull())
            ).alias("precision"),
            divide_or_zero(true_positives, F.count_if(is_scam)).alias("recall"),
        ]

    return aggregate_and_unpivot(
        labelled_calls,
        "window_seconds",
        {limit: build_metric_aggs(limit) for limit in limits},
    )


def _prediction_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("n_calls"),
        F.count("scam_flag").alias("n_scored"),
        F.count_if(F.col("scam_flag") == 1).alias("n_flagged"),
    ]


def predictions_by_town(scored_calls: DataFrame) -> DataFrame:
    """Count calls, scored calls and predicted scams per town, ignoring case and leading or trailing spaces."""
    location_counts = scored_calls.groupBy("source_location").agg(
        *_prediction_count_aggs()
    )
    sum_aggs = [F.sum(name).alias(name) for name in location_counts.columns[1:]]
    return location_counts.groupBy(town(F.col("source_location")).alias("town")).agg(
        *sum_aggs
    )


def build_dashboard_rows(
    predictions: DataFrame,
    top_n_callers: int = 100,
    rules: EnrichmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the predictions table into all dashboard views, as rows of ``view``, ``segment`` and metrics.

    The views are the overall totals, the calls by duration category, hour, repeat flag, odd-hour
    flag, area code and town, and the ``top_n_callers`` numbers with the most predicted scams. Null
    segment values are replaced with an empty string.
    """
    segments = {
        "overall": F.lit("all"),
        "duration_category": F.col("call_duration_category"),
        "hour_of_day": F.col("hour_of_day").cast("string"),
        "is_repeated": F.col("is_repeated"),
        "is_odd_hour": F.col("is_odd_hour"),
        "area_code": area_code(F.col("source_no"), rules),
        "town": town(F.col("source_location")),
    }
    is_flagged = F.col("scam_flag") == 1
    metric_aggs = [
        *_prediction_count_aggs(),
        F.try_divide(F.count_if(is_flagged), F.count("scam_flag")).alias(
            "flagged_share"
        ),
        F.avg("call_duration").alias("avg_duration"),
        F.avg(F.when(is_flagged, F.col("call_duration"))).alias("avg_flagged_duration"),
    ]
    breakdowns = (
        predictions.withColumns(
            {view: F.coalesce(value, F.lit("")) for view, value in segments.items()}
        )
        .unpivot(["scam_flag", "call_duration"], list(segments), "view", "segment")
        .groupBy("view", "segment")
        .agg(*metric_aggs)
    )
    top_flagged_callers = (
        predictions.filter(F.col("source_no").isNotNull())
        .groupBy(F.lit("top_caller").alias("view"), F.col("source_no").alias("segment"))
        .agg(*metric_aggs)
        .filter("n_flagged > 0")
        .orderBy(F.desc("n_flagged"), "segment")
        .limit(top_n_callers)
    )
    return breakdowns.unionByName(top_flagged_callers)
