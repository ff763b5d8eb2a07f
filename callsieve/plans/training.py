"""Label generation, feature engineering and KNN classifier training."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs import loading, scoring
from callsieve.jobs.merging import FlaggedCalls, merge_calls
from callsieve.models.knn import DEFAULT_K, KnnModel
from callsieve.models.scaling import FeatureScaling, feature_deviations
from callsieve.models.summary import TrainingSummary
from callsieve.operators import features, history, labels
from callsieve.operators.enrich import build_flagged_calls
from callsieve.plans.shared import (
    calls_table,
    load_labelled_calls,
    train_and_save_model,
)
from callsieve.schemas import FEATURES
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import materialize, scratch_path
from callsieve.sources.tables import Table


def scam_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags, scam probability and sampled outcome for each row of the calls table, including duplicates."""
    outcomes_df = labels.sample_scam_outcomes(
        loading.enriched_deliveries(InputReader(spark, data_dir).raw_calls())
    )
    return outcomes_df.select(
        "call_id", "is_repeated", "is_odd_hour", "scam_chance", "is_scam"
    )


def draw_scam_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic label per call, with a scam probability based on its two flags."""
    labelled_df = labels.generate_synthetic_labels(
        build_flagged_calls(InputReader(spark, data_dir).raw_calls())
    )
    return labelled_df.select("call_id", "scam_chance", "scam_flag")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows as an 80/20 train/test split and return each row's assignment."""
    split_table = Table(spark, scratch_path(spark), partition_by="split")
    loading.store_split(InputReader(spark, data_dir).raw_calls(), split_table)
    return split_table.read().select("call_id", "ingested_at", "split")


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's repeat and odd-hour flags in both string and numeric form."""
    encoded_df = features.encode_flags(
        build_flagged_calls(InputReader(spark, data_dir).raw_calls())
    )
    return encoded_df.select(
        "call_id",
        "is_repeated",
        "is_odd_hour",
        "is_repeated_numeric",
        "is_odd_hour_numeric",
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLlib feature vector of each call with no missing features, as one column per element."""
    vectors_df = features.assemble_features(
        features.build_call_features(InputReader(spark, data_dir).raw_calls())
    )
    feature_array = vector_to_array("features")
    return vectors_df.select(
        "call_id",
        *[feature_array[index].alias(name) for index, name in enumerate(FEATURES)]
    )


def feature_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each feature over the past calls."""
    return feature_deviations(
        features.build_call_features(InputReader(spark, data_dir).raw_calls())
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the past calls, then reload it and apply it to the new calls."""
    inputs = InputReader(spark, data_dir)
    scaler_path = scratch_path(spark)
    FeatureScaling.fit(features.build_call_features(inputs.raw_calls())).save(
        spark, scaler_path
    )
    scaled_df = FeatureScaling.load(spark, scaler_path).transform(
        features.build_call_features(inputs.new_calls())
    )
    return scaled_df.select(
        "call_id", "scaled_duration", "scaled_hour", "scaled_repeated", "scaled_odd"
    )


def build_knn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the KNN model on labelled calls, then reload it and return its retained training rows."""
    return KnnModel.load(
        spark, train_and_save_model(InputReader(spark, data_dir))
    ).voters


def update_knn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the KNN model with new calls and return its retained training rows.

    Past calls whose repeat flag is corrected by a new call are retracted and re-added.
    """
    inputs = InputReader(spark, data_dir)
    calls = FlaggedCalls(spark, scratch_path(spark))

    def build_training_rows(df: DataFrame) -> DataFrame:
        return materialize(
            scoring.select_training_rows(
                labels.with_labels(df, inputs.labels(), "inner")
            )
        )

    summary = TrainingSummary.of(
        build_training_rows(merge_calls(inputs.raw_calls(), calls)), DEFAULT_K
    ).stored()
    changes_df = merge_calls(inputs.new_calls(), calls)
    retracted_df = changes_df.filter("action = 'update'").withColumn(
        "is_repeated", F.lit("no")
    )
    summary = summary.revised(
        build_training_rows(changes_df),
        build_training_rows(retracted_df),
        lambda: build_training_rows(calls.read()),
    )
    return summary.voters()


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KNN model's k and scaling parameters after a save/load round trip."""
    model = KnnModel.load(spark, train_and_save_model(InputReader(spark, data_dir)))
    rows = [
        (name, model.k, model.scaling.n_calls, stddev)
        for name, stddev in model.scaling.deviations.items()
    ]
    return spark.createDataFrame(
        rows, "feature string, k int, n_calls bigint, stddev double"
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate labels for the calls table, fit and save the classifier, and evaluate it on the training set."""
    return scoring.train_and_report(
        calls_table(InputReader(spark, data_dir)), scratch_path(spark)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a leakage-free training table of caller and destination features as of each call's ingest time."""
    calls_df = load_labelled_calls(
        InputReader(spark, data_dir),
        "source_no",
        "destination_number",
        "start_second",
        "ingested_at",
    )
    table = Table(spark, scratch_path(spark))
    table.replace(history.build_point_in_time_features(materialize(calls_df)))
    return table.read()
