"""Test that the daily jobs produce the same tables after failures, reruns and backlog catch-up."""

import datetime
import itertools
import json
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from callsieve import schemas
from callsieve.functions.times import DAY
from callsieve.jobs.retention import RetentionJob
from callsieve.jobs.warehouse import WarehouseLoader
from callsieve.operators.deliveries import with_start_second
from callsieve.operators.history import build_point_in_time_features
from callsieve.sources import topics
from callsieve.sources.landed import LandedMessages
from callsieve.sources.tables import ConnectorTable, Table
from callsieve.streaming.alerts import alert_on_scams, read_alerts
from tests.compare import assert_same_rows
from tests.feeds import fail, save_repeat_model
from tests.rows import (
    NOON,
    collect_by_id,
    call,
    make_delivery,
    make_df,
    message,
    to_utc_datetime,
)


def test_warehouse_load_recovers_from_partial_write(spark, tmp_path, monkeypatch):
    def make_landing_df(**files):
        rows = [
            (f"calls_2024-10-15_{name}", json.dumps(body))
            for name, body in files.items()
        ]
        return make_df(spark, rows, schemas.LANDING_FILE_SCHEMA)

    warehouse = ConnectorTable(spark, "orc", {"path": str(tmp_path / "warehouse")})
    loader = WarehouseLoader(warehouse, tmp_path)
    first_batch = [call("b"), 7, call("c", NOON + 9000)]
    original_append = warehouse.append
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(
            warehouse,
            "append",
            lambda df: fail(original_append(df.filter("call_id = 'b'"))),
        )
        loader.run(make_landing_df(first=first_batch))
    loader.run(make_landing_df(first=first_batch))
    for _ in range(2):
        loader.run(make_landing_df(later=[call("a", NOON - 1), call("d", NOON + 9001)]))
    expected = {
        "b": (1, 1, "no"),
        "c": (1, 3, "no"),
        "a": (3, 1, "no"),
        "d": (3, 2, "yes"),
    }
    assert (
        collect_by_id(warehouse.read(), "load_no", "element_no", "is_repeated")
        == expected
    )
    assert loader.quarantine.read().count() == 1


def test_retention_counts_each_row_once_across_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    calls_table = Table(spark, tmp_path / "calls")
    today = to_utc_datetime(NOON).date()
    history_df = make_df(
        spark,
        [
            make_delivery("old", NOON - 15 * DAY),
            make_delivery("edge", NOON - 14 * DAY),
            make_delivery("untimed", None),
        ],
    )
    calls_table.append(history_df, "past")
    retention = RetentionJob(calls_table, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(calls_table, "compact", fail)
        retention.run()
    calls_table.append(
        make_df(spark, [make_delivery("late", NOON - 15 * DAY, duration=None)])
    )
    assert retention.run() == []
    calls_table.append(history_df, "past")
    commits_before = calls_table.commits.names()
    retention.run()
    assert (
        calls_table.commits.names() == commits_before
        and len(list(tmp_path.glob("calls/*/*.parquet"))) == 1
    )
    expected = {15: (2, 60, 0, 0), 14: (0, 0, 1, 60), 0: (0, 0, 1, 60)}
    assert_same_rows(
        retention.counts().collect(),
        [
            (today - datetime.timedelta(days_ago), *row)
            for days_ago, row in expected.items()
        ],
    )


def test_point_in_time_features_use_only_strictly_earlier_data(spark):
    calls = [
        make_delivery("first", NOON, NOON),
        make_delivery("same time", NOON + 1, NOON),
        make_delivery("as the label comes", NOON + 7201, NOON + 100),
        make_delivery("late", NOON - 1, NOON + 100.5, to=None),
        make_delivery("other caller", NOON, NOON + 200, caller=None),
    ]
    labels_df = make_df(
        spark,
        [("first", 1, to_utc_datetime(NOON + 100)), ("late", 0, to_utc_datetime(NOON))],
        schemas.LABEL_SCHEMA,
    )
    features_df = build_point_in_time_features(
        with_start_second(make_df(spark, calls)).join(labels_df, "call_id", "left")
    )
    assert collect_by_id(features_df, *features_df.columns[1:]) == {
        "first": (0, 0, 0, 0, "no", 1),
        "same time": (0, 0, 0, 0, "no", None),
        "as the label comes": (2, 0, 0, 0, "yes", None),
        "late": (3, 1, 1, 0, "no", 0),
        "other caller": (0, 0, 0, 1, "no", None),
    }


def test_alerts_process_backlog_and_recover_from_failure(spark, tmp_path, monkeypatch):
    save_repeat_model(spark, tmp_path / "model")
    topic = topics.FolderTopic(spark, tmp_path / "topic", batch_bytes=1)
    alerts_topic = topics.FolderTopic(spark, tmp_path / "alerts")
    backlog = [
        [
            message(1, call("b")),
            message(2, call("c", NOON + 5)),
            message(3, call(None)),
        ],
        [
            message(4, call("a", NOON - 1)),
            message(5, call("b", NOON + 9)),
            message(6, call("d", NOON + 7205)),
        ],
    ]
    for batch in backlog:
        topic.table.append(make_df(spark, batch, schemas.MESSAGE_SCHEMA).coalesce(1))
    original_publish = alerts_topic.publish
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            alerts_topic, "publish", lambda alerts_df: fail(original_publish(alerts_df))
        )
        alert_on_scams(
            topic.read_stream(),
            tmp_path / "model",
            alerts_topic,
            tmp_path,
            batch_messages=2,
        ).catch_up(2)
    assert alerts_topic.read().count() == 1
    alert_on_scams(
        topic.read_stream(),
        tmp_path / "model",
        alerts_topic,
        tmp_path,
        batch_messages=2,
    ).catch_up(2)
    assert collect_by_id(
        read_alerts(alerts_topic.read()), "message_id", "is_repeated", "scam_votes"
    ) == {"c": (2, "yes", 5), "d": (6, "yes", 5)}
    assert [
        row.reason
        for row in LandedMessages(spark, tmp_path / "landing").rejects().collect()
    ] == ["no_call_id"]


class FakeConnector:
    """Test double for Spark's reader and writer that records the format, options and whether save() was called."""

    def __init__(self, records):
        self.records, self.asked = records, {}

    def format(self, name):
        return self.options(format=name)

    def options(self, **options):
        self.asked |= options
        return self

    def load(self):
        return self.records

    def save(self):
        self.asked["saved"] = True


def test_kafka_options_include_servers_topic_and_batch_limit(spark):
    records_df = spark.range(1).select(
        F.lit(1).alias("partition"),
        F.col("id").alias("offset"),
        F.now().alias("timestamp"),
    )
    reader = FakeConnector(records_df.withColumn("value", F.lit(b"{}")))
    writer = FakeConnector(None)
    topic = topics.open_topic(
        SimpleNamespace(readStream=reader), "kafka://one:9092,two:9092/calls"
    )
    assert topic.read_stream().select("message_id", "payload").collect() == [
        (2**48, b"{}")
    ]
    topic.publish(SimpleNamespace(select=lambda _: SimpleNamespace(write=writer)))
    common_options = {"format": "kafka", "kafka.bootstrap.servers": "one:9092,two:9092"}
    offset_options = {
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": str(topics.BATCH_MESSAGES),
    }
    assert reader.asked == {**common_options, **offset_options, "subscribe": "calls"}
    assert writer.asked == {**common_options, "topic": "calls", "saved": True}
