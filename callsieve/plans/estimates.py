"""Queries for sketch-based estimates and models other than the k-NN classifier. These have no exact SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.models.clusters import CallClusters
from callsieve.models.logistic import LogisticModel
from callsieve.models.risk import RiskModel
from callsieve.operators import sketches
from callsieve.operators.features import build_call_features
from callsieve.operators.labels import with_labels
from callsieve.plans.shared import (
    materialize_features,
    load_training_calls,
    load_unseen_calls,
)
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import scratch_path
from callsieve.sources.tables import DailyTable


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per ingest date and use them to estimate daily, weekly and cumulative distinct callers."""
    sketch_table = DailyTable(spark, scratch_path(spark))
    sketch_table.write_days(
        sketches.sketch_callers(InputReader(spark, data_dir).raw_calls())
    )
    return sketches.estimate_callers(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of call duration in each area code."""
    return sketches.estimate_duration_quantiles(
        InputReader(spark, data_dir).raw_calls()
    )


def approx_heavy_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers that account for at least 0.2% of calls, using a sketch instead of exact per-caller counts."""
    return sketches.estimate_frequent_callers(InputReader(spark, data_dir).raw_calls())


def cluster_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model that assigns the past calls to eight clusters by their scaled features."""
    calls = materialize_features(InputReader(spark, data_dir).raw_calls())
    model_path = scratch_path(spark)
    CallClusters.fit(calls).save(spark, model_path)
    return (
        CallClusters.load(spark, model_path).assign(calls).select("call_id", "cluster")
    )


def logistic_scam_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new call's scam probability with a saved logistic regression on the four k-NN features."""
    inputs = InputReader(spark, data_dir)
    model_path = scratch_path(spark)
    LogisticModel.fit(load_training_calls(inputs)).save(spark, model_path)
    predictions = LogisticModel.load(spark, model_path).predict(
        build_call_features(inputs.new_calls())
    )
    return predictions.select("call_id", "scam_probability")


def learned_scam_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unseen new call's scam probability with a saved model that also uses caller history."""
    inputs = InputReader(spark, data_dir)
    model_path = scratch_path(spark)
    RiskModel.fit(
        with_labels(build_call_features(inputs.raw_calls()), inputs.labels())
    ).save(model_path)
    return (
        RiskModel.load(spark, model_path)
        .predict(load_unseen_calls(inputs))
        .select("call_id", "scam_probability")
    )
