"""Reporting queries for labelled and scored calls."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.jobs.scoring import select_training_rows, with_predictions
from callsieve.models.knn import KnnModel
from callsieve.operators import reports
from callsieve.operators.enrich import build_flagged_calls, with_duration_category
from callsieve.operators.labels import with_labels
from callsieve.operators.repeats import with_previous_call
from callsieve.plans.shared import load_labelled_calls
from callsieve.schemas import PREDICTION_COLUMNS
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import materialize, scratch_path
from callsieve.sources.tables import Table


def _score_past_calls(inputs: InputReader) -> DataFrame:
    """Score the deduplicated historical calls with a model trained on the labelled subset."""
    calls = with_duration_category(
        build_flagged_calls(inputs.raw_calls(), "call_duration", "source_location")
    )
    materialized = materialize(
        with_labels(calls, inputs.labels()).select(*PREDICTION_COLUMNS)
    )
    return with_predictions(
        materialized.drop("scam_flag"),
        KnnModel.fit_stored(select_training_rows(materialized)),
    )


def _published(rows: DataFrame) -> DataFrame:
    table = Table(rows.sparkSession, scratch_path(rows.sparkSession))
    table.replace(rows)
    return table.read()


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the historical calls and refresh the single table that backs all dashboard views."""
    return _published(
        reports.build_dashboard_rows(_score_past_calls(InputReader(spark, data_dir)))
    )


def predicted_scams_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the historical calls and refresh the table of predicted scams per town."""
    return _published(
        reports.predictions_by_town(_score_past_calls(InputReader(spark, data_dir)))
    )


def scam_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the labelled scam rate by duration category, repeat flag and odd-hour flag, with all subtotals."""
    inputs = InputReader(spark, data_dir)
    calls = with_labels(
        with_duration_category(
            build_flagged_calls(inputs.raw_calls(), "call_duration")
        ),
        inputs.labels(),
    )
    return reports.scam_rate_subtotals(
        calls, ["call_duration_category", "is_repeated", "is_odd_hour"]
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call counts and the labelled scam rate by local weekday and hour."""
    return reports.scam_rate_by_week_hour(
        load_labelled_calls(InputReader(spark, data_dir), "start_second")
    )


def daily_scam_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and labelled scams by call date, with a trailing seven-day scam rate."""
    return reports.scam_rate_by_day(
        load_labelled_calls(InputReader(spark, data_dir), "source_no", "start_second")
    )


def repeat_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scam precision and recall for repeat windows from one minute to one day (the default is two hours)."""
    calls = load_labelled_calls(
        InputReader(spark, data_dir), "source_no", "start_second"
    )
    return reports.sweep_repeat_limits(with_previous_call(calls.drop("labelled_at")))
