import json

import pytest

from callsieve import schemas
from callsieve.plans import ingest
from callsieve.sources.inputs import InputReader
from callsieve.sources.tables import Table
from callsieve.sources.topics import (
    FolderTopic,
    KafkaTopic,
    messages_from_kafka,
    open_topic,
)
from tests.compare import assert_same_rows
from tests.rows import message, to_utc_datetime

# Synthetic payloads, most of them deliberately malformed, grouped by expected parsing outcome.
PAYLOADS = {
    "accepted": [
        "{}",
        ' \r\n{"call_id":\n"a"}\t',
        '{"call_id": null, "call_duration": -0, "start_time": 17}',
        '{"start_time": 1.7e9, "call_duration": 9223372036854775807}',
        '{"Call_ID": 1, "route": {"call_id": 2, "hop": 1, "hop": [2]}}',
        '{"call_id": 1, "call_id": "the last one counts"}',
        '{"\\u0063all_id": "escaped name", "_corrupt_record": "just a name"}',
    ],
    "blank": ["", "  ", "\t\r\n", "\u00a0\u3000\u0085\u2028"],
    "null_payload": [None],
    "bad_utf8": [b"\xff", b'{"call_id": "\xe9"}', b"\xed\xa0\x80", b"\xc0\x80"],
    "bad_json": [
        "heartbeat",
        '{"call_id": "a"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},1]",
        "{'call_id': 'a'}",
        '{"a": 1,}',
        '{"start_time": NaN}',
        '{"call_duration": 01}',
        '{"other": "raw\ttab"}',
        '{"other": "\\x"}',
        "{} // note",
        "\ufeff{}",
        "\u00a0{}",
        "\u200b",
        "\x00",
    ],
    "not_object": ["7", "null", "true", '"{}"', '""', "[]", '[{"call_id": "a"}]'],
    "wrong_type": [
        '{"call_duration": "1"}',
        '{"call_duration": 1.0}',
        '{"call_duration": 1e2}',
        '{"call_duration": true}',
        '{"call_duration": 9223372036854775808}',
        '{"start_time": "NaN"}',
        '{"start_time": "1"}',
        '{"source_no": 4155550100}',
        '{"call_id": ["a"]}',
        '{"source_location": {"a": 1, "a": 2}}',
        '{"destination_number": false}',
    ],
}


@pytest.mark.parametrize("query", [ingest.publish_calls, ingest.encode_messages])
def test_published_messages_match_source_rows(spark, awkward_dir, query):
    rows = query(spark, awkward_dir).collect()
    records = [json.loads(row.message) for row in rows]
    assert all(list(record) == list(schemas.CALL_FIELDS) for record in records)
    if query is ingest.publish_calls:
        assert [row.call_id for row in rows] == [
            record["call_id"] for record in records
        ]
    expected = (
        InputReader(spark, awkward_dir)
        .raw_calls()
        .select(*schemas.CALL_FIELDS)
        .collect()
    )
    assert_same_rows([record.values() for record in records], expected)


def test_kafka_message_ids_are_unique_across_partitions(spark):
    kafka_df = spark.range(2).selectExpr(
        "int(id) AS partition",
        "7L AS offset",
        "timestamp_micros(1710037800000001) AS timestamp",
        "X'7B7D' AS value",
    )
    received_at = to_utc_datetime(1710037800).replace(microsecond=1)
    assert_same_rows(
        messages_from_kafka(kafka_df).collect(),
        [(7, received_at, b"{}"), (2**48 + 7, received_at, b"{}")],
    )


def test_open_topic_parses_kafka_uris_and_paths(spark, tmp_path):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/calls")
    assert isinstance(topic, KafkaTopic) and topic.name == "calls"
    assert topic.options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092"
    }
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one.example:9092")
