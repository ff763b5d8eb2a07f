"""The call topic, backed by either Kafka or a directory of Parquet files.

Both backends publish a ``payload`` column and return ``message_id, received_at, payload`` on read.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callsieve import schemas
from callsieve.functions.times import instant_to_utc
from callsieve.sources.folders import HadoopFolder
from callsieve.sources.tables import Table

# A Kafka message id packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48

_LAST_ID_FILE = "_last_id"

# Default limits on the approximate micro-batch size when a stream processes a backlog.
BATCH_MESSAGES = 20_000_000
BATCH_BYTES = 4 * 2**30


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        instant_to_utc(F.col("timestamp")).alias("received_at"),
        F.col("value").alias("payload"),
    )


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``payload`` as one message without a key."""
        values_df = messages.select(F.col("payload").alias("value"))
        values_df.write.format("kafka").options(**self.options, topic=self.name).save()

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        return messages_from_kafka(
            self.spark.read.format("kafka")
            .options(**self.options, subscribe=self.name)
            .load()
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream. Without an existing checkpoint, it starts at the latest offset by default."""
        defaults = {
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(BATCH_MESSAGES),
        }
        options = {**defaults, **self.options, "subscribe": self.name}
        return messages_from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )


class _MessageLog(Table):
    """A message table that records the highest message id so far with every commit."""

    def last_id(self) -> int:
        """Return the highest message id, or -1. Scans the data only if another table type wrote the last commit."""
        if not (live_commits := self.commits.live()):
            return -1
        if self.commits.folder.find(
            last_id_path := f"{live_commits[-1]}/{_LAST_ID_FILE}"
        ):
            return int(self.commits.folder.read_text(last_id_path))
        return self.read().agg(_max_message_id()).first().id

    def _store(
        self,
        rows: DataFrame,
        staging_dir: HadoopFolder,
        tokens: dict[str, int] | None = None,
    ) -> None:
        observation = Observation()
        super()._store(
            rows.observe(observation, _max_message_id()), staging_dir, tokens
        )
        staging_dir.write_text(
            _LAST_ID_FILE, str(max(observation.get["id"], self.last_id()))
        )


def _max_message_id() -> Column:
    return F.coalesce(F.max("message_id"), F.lit(-1)).alias("id")


class FolderTopic:
    """A topic stored as Parquet files, for backfills and for running without a broker."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES):
        self.table = _MessageLog(spark, path)
        self.batch_bytes = batch_bytes

    def publish(self, messages: DataFrame) -> None:
        """Append messages with the current timestamp and ids greater than all existing ones."""
        self.table.append(
            messages.select(
                (F.monotonically_increasing_id() + (self.table.last_id() + 1)).alias(
                    "message_id"
                ),
                instant_to_utc(F.current_timestamp()).alias("received_at"),
                "payload",
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def read_stream(self) -> DataFrame:
        """Read the topic as a file stream. Use ``streaming.arrival`` for jobs that need messages in order."""
        return self.table.read_stream(
            schemas.MESSAGE_SCHEMA, maxBytesPerTrigger=self.batch_bytes
        )


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for a ``kafka://<servers>/<name>`` URI, or a ``FolderTopic`` for any other path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    bootstrap_servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(f"expected kafka://<servers>/<topic>, not {uri}")
    return KafkaTopic(spark, bootstrap_servers, name)
