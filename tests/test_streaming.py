import datetime
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from callsieve import schemas
from callsieve.functions.times import DAY, WEEK, to_epoch_seconds
from callsieve.jobs.merging import FlaggedCalls
from callsieve.plans import streams_sql
from callsieve.sources.inputs import InputReader
from callsieve.sources.landed import LandedMessages
from callsieve.sources.tables import Table
from callsieve.sources.topics import FolderTopic
from callsieve.streaming import scoring
from callsieve.streaming.deliveries import store_first_deliveries
from callsieve.streaming.flagging import flag_stream
from callsieve.streaming.ingest import ingest_messages
from callsieve.streaming.replay import Replay, run_replays
from tests.compare import assert_matches_sql
from tests.feeds import BatchFeed, save_repeat_model
from tests.rows import NOON, collect_by_id, call, make_delivery, message


def crash_after_next_write(table, monkeypatch):
    """Make the job fail after the next batch is written but before it is committed to the checkpoint."""
    original_write = table._write

    def write_then_fail(*args):
        original_write(*args)
        monkeypatch.undo()
        raise RuntimeError("power cut")

    monkeypatch.setattr(table, "_write", write_then_fail)


def test_repeat_flags_are_correct_when_records_arrive_in_reverse_order(
    spark, awkward_dir, tmp_path
):
    latest_first = -to_epoch_seconds(F.col("ingested_at"))
    feed = Replay(
        InputReader(spark, awkward_dir).raw_calls(),
        latest_first,
        tmp_path / "inbox",
        waves=4,
    )
    flagged_table = FlaggedCalls(spark, tmp_path / "flagged")
    run_replays(
        flag_stream(feed.stream(), flagged_table, str(tmp_path / "checkpoint")), feed
    )
    result_df = flagged_table.read().select("call_id", "source_no", "is_repeated")
    assert_matches_sql(result_df, streams_sql.STREAM_REPEAT_FLAG, awkward_dir)


def test_late_and_superseded_calls_update_flags_and_predictions(
    spark, tmp_path, monkeypatch
):
    save_repeat_model(spark, tmp_path / "model")
    topic = BatchFeed(spark, tmp_path / "topic", schemas.MESSAGE_SCHEMA)
    predictions_table = FlaggedCalls(spark, tmp_path / "predictions")

    def send_and_score(*messages):
        if messages:
            topic.send(*messages)
        scoring.score_topic(
            topic.stream(), tmp_path / "model", predictions_table, tmp_path
        ).catch_up()
        return collect_by_id(predictions_table.read(), "is_repeated", "scam_flag")

    assert send_and_score(
        message(1, call("b")), message(2, call(None)), message(3, "{")
    ) == {"b": ("no", 0)}

    crash_after_next_write(predictions_table, monkeypatch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        send_and_score(message(4, call("a", NOON - 7200)))
    assert send_and_score() == {"a": ("no", 0), "b": ("yes", 1)}
    assert len(predictions_table.commits.names()) == 2

    # The record for "a" with the earliest received timestamp arrives last and moves the call to another week.
    assert send_and_score(message(5, call("a", NOON - WEEK), received=NOON - 1)) == {
        "a": ("no", 0),
        "b": ("no", 0),
    }
    outside_window = message(6, call("c", NOON - 7201))
    duplicate = message(7, call("b", NOON - 7200), received=NOON + 1)
    assert send_and_score(outside_window, duplicate) == dict.fromkeys("abc", ("no", 0))
    rejected_df = LandedMessages(spark, tmp_path / "landing").rejects()
    assert dict(rejected_df.select("message_id", "reason").collect()) == {
        2: "no_call_id",
        3: "bad_json",
    }


def test_deduplication_state_survives_crash(spark, tmp_path, monkeypatch):
    feed = BatchFeed(spark, tmp_path / "inbox")
    calls_table = Table(spark, tmp_path / "calls")

    def run_job():
        store_first_deliveries(
            feed.stream(), calls_table, str(tmp_path / "checkpoint")
        ).catch_up()

    feed.send(
        make_delivery("a", ingested=NOON + 1, duration=2),
        make_delivery("a", duration=1),
        make_delivery("a", duration=1),
    )
    crash_after_next_write(calls_table, monkeypatch)
    with pytest.raises(StreamingQueryException):
        run_job()
    feed.send(
        make_delivery("a", ingested=NOON + 400 * DAY, duration=3),
        make_delivery("b", start=None, duration=4),
    )
    run_job()
    assert collect_by_id(calls_table.read(), "call_duration") == {"a": 1, "b": 4}


def test_deduplication_tolerates_clock_skew(spark, tmp_path):
    feed = BatchFeed(spark, tmp_path / "inbox")
    calls_table = Table(spark, tmp_path / "calls")
    job = store_first_deliveries(
        feed.stream(), calls_table, str(tmp_path / "checkpoint")
    )
    feed.send(make_delivery("a"))
    job.catch_up()
    # Replay the first batch with a far-future timestamp so that the next batch has an earlier one.
    offsets_file = tmp_path / "checkpoint/offsets/0"
    offsets_file.write_text(
        re.sub(
            r'"batchTimestampMs":\d+',
            '"batchTimestampMs":9999999999999',
            offsets_file.read_text(),
        )
    )
    for stale_file in ("offsets/.0.crc", "commits/0", "commits/.0.crc"):
        (tmp_path / "checkpoint" / stale_file).unlink(missing_ok=True)
    job.catch_up()
    feed.send(make_delivery("a"), make_delivery("b"))
    job.catch_up()
    assert collect_by_id(calls_table.read(), "call_duration").keys() == {"a", "b"}


def test_starting_job_leaves_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    feed = BatchFeed(spark, tmp_path / "inbox")
    calls_table = Table(spark, tmp_path / "calls")
    store_first_deliveries(
        feed.stream(), calls_table, str(tmp_path / "checkpoint")
    ).catch_up(state_partitions=3)
    assert spark.conf.getAll == original_conf
