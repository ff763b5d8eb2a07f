"""Streaming jobs run on replays of the stored tables, most with a restart halfway. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs.merging import FlaggedCalls
from callsieve.plans.shared import (
    create_backlog_topic,
    calls_table,
    train_model_from_table,
    replay_by_time,
    replay_topic,
    train_and_save_model,
    load_training_calls,
)
from callsieve.schemas import MESSAGE_SCHEMA, PREDICTION_SCHEMA, PREDICTION_COLUMNS
from callsieve.sources.inputs import InputReader
from callsieve.sources.scratch import materialize, scratch_path
from callsieve.sources.tables import KeyedTable, Table
from callsieve.sources.topics import FolderTopic
from callsieve.streaming import alerts, monitors, scoring
from callsieve.streaming.deliveries import store_first_deliveries
from callsieve.streaming.flagging import flag_stream
from callsieve.streaming.replay import run_replays, state_partitions


def stream_dedupe_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calls, keeping the first delivery regardless of how late duplicates arrive."""
    replay = replay_by_time(InputReader(spark, data_dir).raw_calls())
    work_dir = scratch_path(spark)
    calls = Table(spark, f"{work_dir}/calls")
    run_replays(
        store_first_deliveries(replay.stream(), calls, f"{work_dir}/checkpoint"), replay
    )
    return calls.read()


def stream_repeat_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeat calls, updating flags as late calls arrive so that the final result matches a batch run."""
    replay = replay_by_time(InputReader(spark, data_dir).raw_calls())
    work_dir = scratch_path(spark)
    flagged_calls = FlaggedCalls(spark, f"{work_dir}/flagged")
    run_replays(
        flag_stream(replay.stream(), flagged_calls, f"{work_dir}/checkpoint"), replay
    )
    return flagged_calls.read().select("call_id", "source_no", "is_repeated")


def stream_score_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new calls with a saved model as they arrive."""
    inputs = InputReader(spark, data_dir)
    work_dir = scratch_path(spark)
    replay = replay_by_time(inputs.new_calls())
    predictions = FlaggedCalls(spark, f"{work_dir}/predictions")
    run_replays(
        scoring.score_stream(
            replay.stream(),
            train_and_save_model(inputs),
            predictions,
            f"{work_dir}/checkpoint",
        ),
        replay,
    )
    return predictions.read().select("call_id", "is_repeated", "scam_flag")


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for past calls, then stream new calls, which may update the backfilled predictions."""
    inputs = InputReader(spark, data_dir)
    work_dir = scratch_path(spark)
    model_path = train_and_save_model(inputs)
    predictions = FlaggedCalls(spark, f"{work_dir}/predictions")
    scoring.backfill(
        inputs.raw_calls(), model_path, predictions, f"{work_dir}/checkpoint"
    )
    backfill_df = materialize(
        predictions.read().selectExpr(
            "call_id", "'history' AS origin", "scam_flag AS backfill_flag"
        )
    )
    replay = replay_by_time(inputs.new_calls())
    run_replays(
        scoring.score_stream(
            replay.stream(), model_path, predictions, f"{work_dir}/checkpoint"
        ),
        replay,
    )
    origin = F.coalesce("origin", F.lit("stream")).alias("origin")
    joined_df = predictions.read().join(backfill_df, "call_id", "left")
    return joined_df.select(
        "call_id", origin, "is_repeated", "scam_flag", "backfill_flag"
    )


def stream_topic_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time job end to end: validate, enrich and score the topic's calls with a saved model."""
    inputs = InputReader(spark, data_dir)
    work_dir = scratch_path(spark)
    topic = replay_topic(inputs)
    predictions = FlaggedCalls(spark, f"{work_dir}/predictions")
    run_replays(
        scoring.score_topic(
            topic.stream(),
            train_model_from_table(calls_table(inputs), inputs),
            predictions,
            work_dir,
        ),
        topic,
    )
    if not predictions.exists():
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return predictions.read().select(*PREDICTION_COLUMNS)


def stream_scam_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scam alerts for the full topic backlog, scoring each call once with the data available on arrival."""
    inputs = InputReader(spark, data_dir)
    work_dir = scratch_path(spark)
    model_path = train_model_from_table(calls_table(inputs), inputs)
    alerts_topic = FolderTopic(spark, f"{work_dir}/alerts")
    job = alerts.alert_on_scams(
        create_backlog_topic(inputs).read_stream(), model_path, alerts_topic, work_dir
    )
    job.catch_up(state_partitions(spark, inputs.messages().count()))
    return alerts.read_alerts(
        alerts_topic.read()
        if alerts_topic.table.exists()
        else spark.createDataFrame([], MESSAGE_SCHEMA)
    )


def stream_score_with_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new calls with a model that is retrained for each ingest date."""
    inputs = InputReader(spark, data_dir)
    work_dir = scratch_path(spark)
    training_df = load_training_calls(inputs, "labelled_at")
    replay = replay_by_time(inputs.new_calls())
    predictions = FlaggedCalls(spark, f"{work_dir}/predictions")
    models = scoring.DailyModels(spark, lambda: training_df, f"{work_dir}/models")
    run_replays(
        scoring.score_stream_daily(
            replay.stream(), models, predictions, f"{work_dir}/checkpoint"
        ),
        replay,
    )
    return predictions.read().select("call_id", "model_date", "scam_flag")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count and total duration by call hour and duration category, dropping rows that arrive too late."""
    replay = replay_by_time(InputReader(spark, data_dir).raw_calls())
    work_dir = scratch_path(spark)
    traffic_table = KeyedTable(spark, f"{work_dir}/hours", monitors.TRAFFIC_KEY)
    run_replays(
        monitors.count_traffic(replay.stream(), traffic_table, work_dir), replay
    )
    return traffic_table.read()


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for callers that place five or more calls within a sliding two-hour window."""
    replay = replay_by_time(InputReader(spark, data_dir).raw_calls())
    work_dir = scratch_path(spark)
    alerts_table = KeyedTable(spark, f"{work_dir}/alerts", monitors.ALERT_KEY)
    run_replays(
        monitors.alert_on_bursts(replay.stream(), alerts_table, work_dir), replay
    )
    return alerts_table.read()


def stream_caller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals and the latest call for each caller."""
    replay = replay_by_time(InputReader(spark, data_dir).raw_calls())
    work_dir = scratch_path(spark)
    totals_table = KeyedTable(spark, f"{work_dir}/totals", monitors.CALLER_KEY)
    run_replays(monitors.total_callers(replay.stream(), totals_table, work_dir), replay)
    return totals_table.read()


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each call to its label, if one arrives within a week."""
    inputs = InputReader(spark, data_dir)
    work_dir = scratch_path(spark)
    call_replay = replay_by_time(inputs.raw_calls())
    label_replay = replay_by_time(inputs.labels(), "labelled_at")
    matched_table = KeyedTable(spark, f"{work_dir}/matched", monitors.CALL_KEY)
    run_replays(
        monitors.match_labels(
            call_replay.stream(), label_replay.stream(), matched_table, work_dir
        ),
        call_replay,
        label_replay,
    )
    return matched_table.read()
