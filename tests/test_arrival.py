"""Test publishing to a topic and consuming a backlog in arrival order."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from callsieve import schemas
from callsieve.sources.tables import Table, open_table
from callsieve.sources.topics import FolderTopic
from callsieve.streaming.alerts import alert_on_scams, read_alerts
from callsieve.streaming.arrival import ArrivalQueue, store_in_order
from tests.feeds import CorruptedParquetFiles, fail, repeats, save_repeat_model
from tests.rows import NOON, collect_by_id, call, make_df, message


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    def publish(payload: bytes):
        FolderTopic(spark, tmp_path).publish(
            make_df(spark, [(payload,)] * len(payload), "payload binary")
        )

    FolderTopic(spark, tmp_path).table.append(
        make_df(spark, [message(77, "1")], schemas.MESSAGE_SCHEMA)
    )
    for payload in (b"22", b"", b"333"):
        with CorruptedParquetFiles(tmp_path):
            publish(payload)
    open_table(spark, tmp_path).compact()
    publish(b"4444")
    messages = dict(
        FolderTopic(spark, tmp_path).read().select("message_id", "payload").collect()
    )
    assert [len(messages[message_id]) for message_id in sorted(messages)] == [
        1,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        4,
    ]


@pytest.mark.parametrize(
    ("batch_bytes", "batch_messages"), [(1, 41), (6000, 70), (2**30, 1000)]
)
def test_unsorted_multi_file_backlog_is_processed_in_arrival_order(
    spark, tmp_path, batch_bytes, batch_messages
):
    rng = random.Random(4)
    calls = [
        call(
            f"c{rng.randrange(100)}",
            NOON + 1800 * rng.randrange(12),
            str(rng.randrange(15)),
        )
        for _ in range(120)
    ]
    arrivals = sorted(
        (NOON + rng.randrange(40), message_id) for message_id in range(120)
    )
    seen_calls, expected = {}, {}
    for _, message_id in arrivals:
        if (record := calls[message_id])["call_id"] not in seen_calls:
            if any(repeats(record, earlier) for earlier in seen_calls.values()):
                expected[record["call_id"]] = message_id
            seen_calls[record["call_id"]] = record

    save_repeat_model(spark, tmp_path / "model")
    topic = FolderTopic(spark, tmp_path / "topic", batch_bytes)
    alerts_topic = FolderTopic(spark, tmp_path / "alerts")
    backlog = [
        message(message_id, calls[message_id], received)
        for received, message_id in rng.sample(arrivals, 120)
    ]
    topic.table.append(make_df(spark, backlog, schemas.MESSAGE_SCHEMA, partitions=6))
    alert_on_scams(
        topic.read_stream(), tmp_path / "model", alerts_topic, tmp_path, batch_messages
    ).catch_up(2)
    assert (
        collect_by_id(read_alerts(alerts_topic.read()), "message_id") == expected
        and len(expected) > 20
    )
    assert len(alerts_topic.table.commits.names()) == -(-120 // batch_messages)


def test_batch_ranges_resume_after_failure_and_continue_with_live_messages(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, tmp_path / "topic")
    table = Table(spark, tmp_path / "calls")

    def send_messages(*ids):
        topic.table.append(
            make_df(
                spark,
                [message(i, call(str(i)), NOON - i) for i in ids],
                schemas.MESSAGE_SCHEMA,
            )
        )

    def create_job():
        return store_in_order(
            ArrivalQueue(topic.read_stream(), tmp_path, batch_messages=2), table
        )

    send_messages(1, 2, 3, 4, 5)
    failing_job = create_job()
    original_append = table.append
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(
            table,
            "append",
            lambda *args: (fail if table.last_number() else original_append)(*args),
        )
        failing_job.catch_up()
    queries = create_job().start("1 second")
    try:
        send_messages(0)
        deadline = time.monotonic() + 120
        while (
            table.last_number() < 4
            and time.monotonic() < deadline
            and all(query.isActive for query in queries)
        ):
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert collect_by_id(table.read(), "batch_no") == {
        "5": 1,
        "4": 1,
        "3": 2,
        "2": 2,
        "1": 3,
        "0": 4,
    }
