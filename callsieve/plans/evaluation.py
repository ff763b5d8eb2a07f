"""Evaluation and error analysis queries for the k-NN classifier."""

from pyspark.sql import DataFrame, SparkSession

from callsieve.models import evaluation
from callsieve.operators import metrics
from callsieve.plans.shared import (
    train_model,
    load_training_calls,
    load_unseen_test_calls,
)
from callsieve.sources.inputs import InputReader


def _evaluate_on_new_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputReader(spark, data_dir)
    return evaluation.confusion_counts(
        train_model(inputs), load_unseen_test_calls(inputs)
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 on the labelled new calls."""
    return metrics.class_metrics(_evaluate_on_new_calls(spark, data_dir))


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and class-averaged metrics on the labelled new calls."""
    return metrics.summary_metrics(_evaluate_on_new_calls(spark, data_dir))


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled calls and return a classification report for the held-out 20%."""
    return evaluation.evaluate_holdout(
        load_training_calls(InputReader(spark, data_dir))
    )


def cross_validate_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation confusion counts for k = 1, 3, 5, 9 and 15."""
    return evaluation.cross_validate(load_training_calls(InputReader(spark, data_dir)))


def vote_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the labelled new calls at each vote threshold."""
    inputs = InputReader(spark, data_dir)
    return evaluation.threshold_curve(
        train_model(inputs), load_unseen_test_calls(inputs)
    )


def vote_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scam rate of labelled new calls with 0 to 5 scam votes, to calibrate votes as probabilities."""
    inputs = InputReader(spark, data_dir)
    return evaluation.calibrate_votes(
        train_model(inputs), load_unseen_test_calls(inputs)
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts on the labelled new calls with each feature left out in turn."""
    inputs = InputReader(spark, data_dir)
    return evaluation.ablate_features(
        train_model(inputs), load_unseen_test_calls(inputs)
    )


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for each week, training only on labels available before that week."""
    return evaluation.backtest_weeks(
        load_training_calls(InputReader(spark, data_dir), "ingested_at", "labelled_at")
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts on the labelled new calls by hour, repeat flag and area code."""
    inputs = InputReader(spark, data_dir)
    return evaluation.confusion_by_segment(
        train_model(inputs), load_unseen_test_calls(inputs)
    )


def compare_with_flag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier, call by call, with baseline rules on the repeat and odd-hour flags."""
    inputs = InputReader(spark, data_dir)
    return evaluation.compare_with_rules(
        train_model(inputs), load_unseen_test_calls(inputs)
    )
