"""Ingestion queries for topic messages and landing files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs import loading
from callsieve.jobs.warehouse import WarehouseLoader
from callsieve.operators import landing, messages
from callsieve.operators.discovery import discover_schema
from callsieve.plans.shared import create_backlog_topic, replay_topic
from callsieve.schemas import CALL_FIELDS, ENRICHED_COLUMNS, MESSAGE_SCHEMA
from callsieve.sources.inputs import InputReader
from callsieve.sources.landed import LandedFiles, LandedMessages
from callsieve.sources.scratch import scratch_path
from callsieve.sources.tables import ConnectorTable, DailyTable, KeyedTable, Table
from callsieve.sources.topics import BATCH_MESSAGES, FolderTopic
from callsieve.streaming import ingest, monitors
from callsieve.streaming.arrival import ArrivalQueue, store_in_order
from callsieve.streaming.replay import Replay, run_replays
from callsieve.streaming.runner import write_stream_to_files


def _payload_bytes() -> Column:
    return F.octet_length("payload").cast("long").alias("payload_bytes")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each raw call and return its message payload as a string."""
    encoded = messages.encode_messages(InputReader(spark, data_dir).raw_calls())
    return encoded.select(F.col("payload").cast("string").alias("message"))


def publish_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw call to a topic and return the messages read back from it."""
    topic = FolderTopic(spark, scratch_path(spark))
    topic.publish(messages.encode_messages(InputReader(spark, data_dir).raw_calls()))
    text = F.col("payload").cast("string")
    return topic.read().select(
        F.from_json(text, "call_id string")["call_id"].alias("call_id"),
        text.alias("message"),
    )


def drop_blank_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank messages and return the ID and payload size of the rest."""
    non_blank = messages.drop_blank_messages(InputReader(spark, data_dir).messages())
    return non_blank.select("message_id", _payload_bytes())


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message and return its outcome, plus the call fields if it was accepted."""
    decoded = messages.decode_messages(InputReader(spark, data_dir).messages())
    return decoded.select("message_id", "outcome", "reason", *CALL_FIELDS)


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest date partition of each message."""
    return messages.stamp_ingest(InputReader(spark, data_dir).messages()).select(
        "message_id", "ingest_date"
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages and return the rejection reason and payload size of each."""
    quarantine = Table(spark, scratch_path(spark))
    loading.quarantine_rejects(InputReader(spark, data_dir).messages(), quarantine)
    return quarantine.read().select("message_id", "reason", _payload_bytes())


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to a raw archive and return each message's ID, arrival time and checksum."""
    topic = replay_topic(InputReader(spark, data_dir))
    base_dir = scratch_path(spark)
    run_replays(
        write_stream_to_files(
            topic.stream(), f"{base_dir}/archive", f"{base_dir}/checkpoint"
        ),
        topic,
    )
    archive = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{base_dir}/archive")
    return archive.select(
        "message_id", "received_at", F.md5("payload").alias("payload_md5")
    )


def stream_backlog_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic backlog in arrival order and return each call's batch number.

    The batch size is capped at about a quarter of the backlog.
    """
    inputs = InputReader(spark, data_dir)
    base_dir = scratch_path(spark)
    batch_size = min(inputs.messages().count() // 4 + 1, BATCH_MESSAGES)
    calls = Table(spark, f"{base_dir}/calls")
    store_in_order(
        ArrivalQueue(create_backlog_topic(inputs).read_stream(), base_dir, batch_size),
        calls,
    ).catch_up()
    return calls.read().select("batch_no", "message_id", "received_at", "call_id")


def ingest_call_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic to JSON files partitioned by ingest date, across a restart, and return the landed records."""
    topic = replay_topic(InputReader(spark, data_dir))
    base_dir = scratch_path(spark)
    landed = LandedMessages(spark, f"{base_dir}/landing")
    run_replays(
        ingest.ingest_messages(topic.stream(), landed, f"{base_dir}/checkpoint"), topic
    )
    return landed.records().drop("received_at")


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and count accepted, blank and rejected messages per hour."""
    topic = replay_topic(InputReader(spark, data_dir))
    base_dir = scratch_path(spark)
    hourly_counts = KeyedTable(spark, f"{base_dir}/hours", monitors.HEALTH_KEY)
    run_replays(monitors.watch_topic(topic.stream(), hourly_counts, base_dir), topic)
    return hourly_counts.read()


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unrecognized or malformed landing files and count the invalid elements in the rest."""
    return landing.audit_files(InputReader(spark, data_dir).landing_files())


def discover_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON paths and types observed in each day's landing files, with the date each was first seen."""
    return discover_schema(InputReader(spark, data_dir).landing_files())


def scan_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing files into raw call records, taking the ingest date from the file name."""
    return landing.good_records(
        landing.parse_files(InputReader(spark, data_dir).landing_files())
    )


def load_daily_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files for every ingest date into the calls table and return the table."""
    base_dir = scratch_path(spark)
    calls = DailyTable(spark, f"{base_dir}/calls")
    loading.load_days(
        InputReader(spark, data_dir).landing_files(),
        calls,
        DailyTable(spark, f"{base_dir}/quarantine"),
    )
    return calls.read().select("ingest_date", *ENRICHED_COLUMNS)


def load_warehouse_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse table incrementally in two overlapping runs and return the table.

    The first run sees each day's files from before noon. The second sees those from 06:00 onwards,
    simulating a folder where new files have arrived and some old ones have been removed.
    """
    files = InputReader(spark, data_dir).landing_files()
    base_dir = scratch_path(spark)
    warehouse = ConnectorTable(spark, "parquet", {"path": f"{base_dir}/warehouse"})
    file_time = F.substr("file_name", F.lit(len("calls_yyyy-MM-dd_") + 1))
    for file_filter in (file_time < "12", file_time >= "06"):
        WarehouseLoader(warehouse, base_dir).run(files.filter(file_filter))
    return warehouse.read()


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing files into a few large files per day and return control totals for the output."""
    records = DailyTable(spark, scratch_path(spark))
    loading.compact_days(InputReader(spark, data_dir).landing_files(), records)
    return landing.reconcile_days(records.read())


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files as they arrive, in arbitrary order, and return the stored records."""
    base_dir = scratch_path(spark)
    files = Replay(
        InputReader(spark, data_dir).landing_files(),
        F.hash("file_name"),
        f"{base_dir}/inbox",
    )
    landed = LandedFiles(spark, f"{base_dir}/records")
    run_replays(
        ingest.ingest_files(files.stream(), landed, f"{base_dir}/checkpoint"), files
    )
    return landed.records().drop("ingest_date")
