"""Point-in-time caller and destination features, computed as of each call's arrival to avoid data leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.ratios import total
from callsieve.functions.times import to_epoch_seconds, period_index
from callsieve.operators.repeats import flag_repeats_on_arrival
from callsieve.rules import DEFAULT_RULES, EnrichmentRules

_COUNT_COLUMNS = (
    "caller_calls",
    "caller_labelled",
    "caller_scams",
    "destination_scams",
)
_BUCKET_SECONDS = 60


def sum_prior_events(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    measure_cols: Sequence[str],
) -> DataFrame:
    """Replace each of ``measure_cols`` with its sum over events with the same key and a strictly earlier ``time_col``.

    Running sums are computed within one-minute buckets and then across bucket totals, so a hot key's
    events are not all sent to one task.
    """
    bucket_key = [*key_cols, "stretch"]
    events = events.withColumn(
        "stretch", period_index(to_epoch_seconds(F.col(time_col)), _BUCKET_SECONDS)
    )
    prior_buckets_window = (
        Window.partitionBy(*key_cols)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = events.groupBy(*bucket_key).agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )
    offsets_df = totals_df.select(
        *bucket_key,
        *[
            F.sum(name).over(prior_buckets_window).alias(f"{name}_carried")
            for name in measure_cols
        ],
    )
    running_window = Window.partitionBy(*bucket_key).orderBy(time_col)
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)

    def prior_sum(name: str) -> Column:
        return (
            F.coalesce(f"{name}_carried", F.lit(0))
            + F.sum(name).over(running_window)
            - F.sum(name).over(ties_window)
        )

    summed_df = events.join(offsets_df, bucket_key).withColumns(
        {name: prior_sum(name) for name in measure_cols}
    )
    return summed_df.select(*events.columns).drop("stretch")


def build_point_in_time_features(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each call's caller counts (calls, labels, scams), destination scam count and repeat flag as of arrival.

    A call is visible strictly after its ``ingested_at``, and its label strictly after both
    ``ingested_at`` and ``labelled_at``. A null phone number has no history. ``scam_flag`` is the
    call's own label, regardless of when it was assigned.

    Args:
        calls: Materialized calls with unique ids, both phone numbers, ``start_second``, ``ingested_at`` and labels.
    """

    def build_event(
        number_col: str, event_time: Column, call_id: Column, **counts: Column
    ) -> Column:
        fields = {
            "role": F.lit(number_col),
            "number": F.col(number_col),
            "time": event_time,
            "call_id": call_id,
        }
        fields |= dict.fromkeys(_COUNT_COLUMNS, F.lit(0)) | counts
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    ingested_at = F.col("ingested_at")
    call_id = F.col("call_id")
    null_id = F.lit(None).cast("string")
    scam_flag = F.col("scam_flag")
    label_available_at = F.when(
        scam_flag.isNotNull(), F.greatest(ingested_at, "labelled_at")
    )
    event_array = F.array(
        build_event("source_no", ingested_at, call_id, caller_calls=F.lit(1)),
        build_event("destination_number", ingested_at, call_id),
        build_event(
            "source_no",
            label_available_at,
            null_id,
            caller_labelled=F.lit(1),
            caller_scams=scam_flag,
        ),
        build_event(
            "destination_number",
            F.when(scam_flag == 1, label_available_at),
            null_id,
            destination_scams=scam_flag,
        ),
    )
    events = calls.select(F.inline(event_array)).dropna(subset=["number", "time"])
    prior_counts_df = sum_prior_events(
        events, ["role", "number"], "time", _COUNT_COLUMNS
    ).filter(call_id.isNotNull())
    flagged_df = flag_repeats_on_arrival(
        calls.select("call_id", "source_no", "start_second", ingested_at, scam_flag),
        ingested_at,
        rules,
    )
    return (
        prior_counts_df.select("call_id", *_COUNT_COLUMNS)
        .unionByName(
            flagged_df.select("call_id", "is_repeated", scam_flag),
            allowMissingColumns=True,
        )
        .groupBy("call_id")
        .agg(
            *[total(name).alias(name) for name in _COUNT_COLUMNS],
            F.max("is_repeated").alias("repeated_on_arrival"),
            F.max(scam_flag).alias("scam_flag"),
        )
    )
