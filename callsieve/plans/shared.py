"""Input preparation helpers shared by multiple queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.functions.times import to_epoch_seconds
from callsieve.jobs.loading import build_calls_table
from callsieve.jobs.scoring import train
from callsieve.models.knn import KnnModel
from callsieve.operators.deliveries import select_distinct_calls, anti_join_on_key
from callsieve.operators.features import (
    build_call_features,
    filter_complete_calls,
    build_labelled_features,
)
from callsieve.operators.labels import with_labels
from callsieve.schemas import FEATURES
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import materialize, scratch_path
from callsieve.sources.tables import Table
from callsieve.sources.topics import FolderTopic
from callsieve.streaming.replay import Replay


def load_labelled_calls(inputs: InputReader, *columns: str) -> DataFrame:
    """Return one row per historical call with its ID, ``columns`` and label (null if unlabelled)."""
    return with_labels(
        select_distinct_calls(inputs.raw_calls(), *columns), inputs.labels()
    )


def load_training_calls(inputs: InputReader, *columns: str) -> DataFrame:
    """Materialize the ID, features, label and ``columns`` of labelled historical calls with no missing features."""
    source_columns = [name for name in columns if name != "labelled_at"]
    calls = build_labelled_features(
        inputs.raw_calls(), inputs.labels(), *source_columns
    )
    return materialize(calls.select("call_id", *FEATURES, "scam_flag", *columns))


def train_model(inputs: InputReader) -> KnnModel:
    """Train a KNN classifier on the deduplicated, labelled historical calls."""
    return KnnModel.fit_stored(load_training_calls(inputs))


def train_and_save_model(inputs: InputReader) -> str:
    """Train the same model as ``train_model``, save it and return its path."""
    path = scratch_path(inputs.spark)
    KnnModel.fit_to_save(load_training_calls(inputs)).save(path)
    return path


def materialize_features(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Materialize one row per call with its ID, features and ``columns``."""
    return materialize(
        build_call_features(deliveries, *columns).select("call_id", *FEATURES, *columns)
    )


def load_unseen_calls(inputs: InputReader) -> DataFrame:
    """Return the features of the new calls, excluding redeliveries of historical calls."""
    return anti_join_on_key(
        build_call_features(inputs.new_calls()),
        inputs.raw_calls().select("call_id").distinct(),
    )


def load_unseen_test_calls(inputs: InputReader) -> DataFrame:
    """Return the calls from ``load_unseen_calls`` that are labelled and have no missing features."""
    return filter_complete_calls(
        with_labels(load_unseen_calls(inputs), inputs.labels(), "inner")
    )


def calls_table(inputs: InputReader) -> Table:
    """Build the enriched calls table from all historical deliveries, including duplicates."""
    calls = Table(inputs.spark, scratch_path(inputs.spark))
    build_calls_table(inputs.raw_calls(), calls)
    return calls


def train_model_from_table(calls: Table, inputs: InputReader) -> str:
    """Train a classifier on the labelled rows of an enriched table and return the saved model's path."""
    path = scratch_path(inputs.spark)
    train(calls, path, inputs.labels())
    return path


def replay_by_time(df: DataFrame, timestamp_col: str = "ingested_at") -> Replay:
    """Create a replay of ``df`` ordered by ``timestamp_col``."""
    return Replay(
        df, to_epoch_seconds(F.col(timestamp_col)), scratch_path(df.sparkSession)
    )


def replay_topic(inputs: InputReader) -> Replay:
    """Create a replay of the archived messages in topic order, which differs from arrival time order."""
    return Replay(inputs.messages(), F.col("message_id"), scratch_path(inputs.spark))


def create_backlog_topic(inputs: InputReader) -> FolderTopic:
    """Create a topic preloaded with all archived messages, in arbitrary order."""
    topic = FolderTopic(inputs.spark, scratch_path(inputs.spark))
    topic.table.append(inputs.messages())
    return topic
