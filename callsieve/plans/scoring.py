"""Scoring queries for the k-nearest neighbours (KNN) classifier and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs import merging, scoring
from callsieve.jobs.chain import TopicPipeline
from callsieve.jobs.daily import DailyPipeline
from callsieve.jobs.file_chain import FilePipeline
from callsieve.models import density
from callsieve.models.knn import KnnModel
from callsieve.models.location_knn import LocationKnnModel
from callsieve.operators.features import (
    build_call_features,
    filter_complete_calls,
    encode_flags,
    has_all_features,
    build_labelled_features,
    with_area_number,
)
from callsieve.operators.labels import generate_synthetic_labels, with_labels
from callsieve.plans.shared import (
    create_backlog_topic,
    calls_table,
    train_model,
    train_model_from_table,
    train_and_save_model,
    materialize_features,
    load_training_calls,
)
from callsieve.schemas import FEATURES
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import materialize, scratch_path
from callsieve.sources.tables import KeyedTable, Table
from callsieve.sources.topics import FolderTopic
from callsieve.streaming.replay import state_partitions

_NEIGHBOUR_LIST = ("call_id", "neighbour_rank", "neighbour_id", "distance")
_VOTES = ("call_id", "scam_votes", "scam_flag")


def score_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calls table, train on its labelled rows, score all its rows and return the predictions table."""
    inputs = InputReader(spark, data_dir)
    calls = calls_table(inputs)
    predictions = Table(spark, scratch_path(spark))
    scoring.score(calls, train_model_from_table(calls, inputs), predictions)
    return predictions.read()


def messages_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from topic messages to the predictions table, using synthetic labels."""
    pipeline = TopicPipeline(
        spark, create_backlog_topic(InputReader(spark, data_dir)), scratch_path(spark)
    )
    pipeline.run(state_partitions(spark, pipeline.topic.read().count()))
    return pipeline.predictions.read()


def chain_rerun_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline as of a week before the last message, rerun it on all messages and return revised predictions.

    ``cause`` is ``late_call`` if the call's ``is_repeated`` flag was corrected, and ``model`` otherwise.
    """
    messages = InputReader(spark, data_dir).messages()
    topic = FolderTopic(spark, scratch_path(spark))
    pipeline = TopicPipeline(spark, topic, scratch_path(spark))
    is_early = (
        F.timestamp_add("DAY", F.lit(7), "received_at")
        <= messages.agg(F.max("received_at")).scalar()
    )
    for batch_filter in (is_early, ~is_early):
        topic.table.append(messages.filter(batch_filter))
        pipeline.run(state_partitions(spark, topic.read().count()))
    first_run, second_run = (
        pipeline.predictions.versions().filter(F.col("version") == version)
        for version in (0, 1)
    )
    previous = first_run.selectExpr(
        "message_id", "is_repeated AS was_repeated", "scam_flag AS old_flag"
    )
    cause = (
        F.when(F.col("is_repeated") != F.col("was_repeated"), "late_call")
        .otherwise("model")
        .alias("cause")
    )
    new_flag = F.col("scam_flag").alias("new_flag")
    return second_run.join(previous, "message_id").select(
        "message_id", "call_id", cause, "old_flag", new_flag
    )


def update_model_and_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on about three quarters of the landing files, then rerun it on all of them.

    Returns every stored call as of the second run, with its values from the first run in
    ``first_repeated`` and ``first_flag``.
    """
    files = InputReader(spark, data_dir).landing_files()
    pipeline = FilePipeline(spark, scratch_path(spark))
    join_keys = pipeline.calls.key
    pipeline.run(files.filter(F.md5("file_name") >= "4"))
    first_run = pipeline.predictions.read().selectExpr(
        *join_keys, "is_repeated AS first_repeated", "scam_flag AS first_flag"
    )
    pipeline.run(files)
    label = F.when(has_all_features(), F.col("scam_flag")).alias("label")
    calls = generate_synthetic_labels(encode_flags(pipeline.calls.read())).select(
        *join_keys, "call_id", "is_repeated", label
    )
    return calls.join(
        pipeline.predictions.read().select(*join_keys, "scam_flag"), join_keys
    ).join(first_run, join_keys, "left")


def daily_load_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ingest date, load its files, update the model and score that day's calls."""
    pipeline = DailyPipeline(spark, scratch_path(spark))
    pipeline.run(InputReader(spark, data_dir).landing_files())
    return pipeline.predictions.read()


def score_unscored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the historical calls, then append and return predictions for only the new calls not yet scored."""
    inputs = InputReader(spark, data_dir)
    model_path = train_and_save_model(inputs)
    predictions = merging.FlaggedCalls(spark, scratch_path(spark))
    merging.score_unscored(inputs.raw_calls(), model_path, predictions)
    new_predictions = merging.score_unscored(
        inputs.new_calls(), model_path, predictions
    )
    return new_predictions.select("call_id", "is_repeated", "scam_flag")


def retrain_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with labels as of a week before the last delivery, retrain on all labels and return changed predictions."""
    inputs = InputReader(spark, data_dir)
    base_dir = scratch_path(spark)
    model_path = f"{base_dir}/model"
    predictions = KeyedTable(spark, f"{base_dir}/predictions", ["call_id"])
    columns = ["call_id", "call_duration", "hour_of_day", "is_repeated", "is_odd_hour"]
    calls = with_labels(
        filter_complete_calls(build_call_features(inputs.raw_calls())), inputs.labels()
    )
    calls = materialize(
        calls.select(*dict.fromkeys([*columns, *FEATURES, "scam_flag", "labelled_at"]))
    )
    labelled = calls.filter(F.col("scam_flag").isNotNull())
    max_ingested_at = inputs.raw_calls().agg(F.max("ingested_at")).scalar()

    KnnModel.fit_stored(
        labelled.filter(
            F.timestamp_add("DAY", F.lit(7), "labelled_at") <= max_ingested_at
        )
    ).save(model_path)
    predictions.replace(
        scoring.with_predictions(
            calls.select(columns), KnnModel.load(spark, model_path)
        )
    )
    KnnModel.fit_stored(labelled).save(model_path)
    return scoring.rescore(predictions, model_path)


def knn_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scam vote count and majority class for each distinct feature vector in the new calls."""
    inputs = InputReader(spark, data_dir)
    model = train_model(inputs)
    return model.votes(model.points_of(build_call_features(inputs.new_calls())))


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scam vote count and prediction for each new call; both are null if a feature is missing."""
    inputs = InputReader(spark, data_dir)
    return (
        train_model(inputs)
        .predict(materialize_features(inputs.new_calls()))
        .select(*_VOTES)
    )


def knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest labelled neighbours of each new call, with distances and labels."""
    inputs = InputReader(spark, data_dir)
    return (
        train_model(inputs)
        .explain(materialize_features(inputs.new_calls()))
        .select(*_NEIGHBOUR_LIST, "neighbour_flag")
    )


def approx_knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest labelled neighbours of each new call.

    The distance to the fifth is at most 1.2 times the distance to the exact fifth-nearest neighbour.
    """
    inputs = InputReader(spark, data_dir)
    return (
        train_model(inputs)
        .explain(materialize_features(inputs.new_calls()), slack=1.2)
        .select(*_NEIGHBOUR_LIST)
    )


def knn_with_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new calls with the caller's area code as a fifth feature."""
    inputs = InputReader(spark, data_dir)
    features = [*FEATURES, "area_number"]
    model = KnnModel.fit(
        with_area_number(build_labelled_features(inputs.raw_calls(), inputs.labels())),
        features,
    )
    calls = materialize(
        with_area_number(build_call_features(inputs.new_calls())).select(
            "call_id", *features
        )
    )
    return model.predict(calls).select(*_VOTES)


def knn_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new calls with a model that adds a distance penalty for calls from a different town."""
    inputs = InputReader(spark, data_dir)
    model = LocationKnnModel.fit(
        build_labelled_features(inputs.raw_calls(), inputs.labels(), "source_location")
    )
    return model.predict(
        materialize_features(inputs.new_calls(), "source_location")
    ).select(*_VOTES)


def neighbourhood_scam_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new call, compute the scam rate of all labelled calls within its fifth-nearest-neighbour distance."""
    inputs = InputReader(spark, data_dir)
    calls_with_rate = density.with_neighbourhood_rate(
        materialize_features(inputs.new_calls()), load_training_calls(inputs)
    )
    return calls_with_rate.select("call_id", "n_neighbours", "scam_rate")


def most_unusual_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 historical outliers by neighbour distance, for which predictions are least reliable."""
    return density.find_top_outliers(
        materialize_features(InputReader(spark, data_dir).raw_calls())
    )
