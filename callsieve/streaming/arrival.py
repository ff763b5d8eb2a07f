"""Read a topic in arrival order, in batches of bounded size.

Sources split a backlog by file or by partition offset, and neither preserves arrival order. This is
harmless for jobs that update their output, but a job that scores each call once must not see messages
out of order. The backlog is therefore landed in source order first. Once the source has caught up, it
is sorted and sent downstream, one (``received_at``, ``message_id``) range at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callsieve.operators.ordered import with_row_index
from callsieve.schemas import CALL_SCHEMA
from callsieve.sources.landed import LandedMessages
from callsieve.sources.scratch import materialize_measured, scratch_path, scratch_scope
from callsieve.sources.tables import Table, batch_token
from callsieve.sources.topics import BATCH_MESSAGES
from callsieve.streaming.ingest import ingest_messages
from callsieve.streaming.relay import StagingTable
from callsieve.streaming.runner import (
    DEFAULT_INTERVAL,
    StreamJob,
    for_each_batch,
    write_stream_to_table,
)

ARRIVAL_ORDER = ("received_at", "message_id")

_RECORD = f"message_id bigint, received_at timestamp_ntz, {CALL_SCHEMA}"

# How often a running consumer polls for the next range.
_POLL_INTERVAL = "250 milliseconds"


class ArrivalQueue:
    """A queue of a topic's calls that have a call id, in arrival order, at most ``batch_messages`` per batch.

    All data is stored under ``home``; ``landing`` also holds the quarantined messages. A late message
    that reaches the topic after newer ones were sent downstream comes first in the next range.
    """

    def __init__(
        self, topic_stream: DataFrame, home: str, batch_messages: int = BATCH_MESSAGES
    ):
        if batch_messages < 1:
            raise ValueError("a batch must hold at least one message")
        self.spark = topic_stream.sparkSession
        self.home = home
        self.batch_messages = batch_messages
        self.landing = LandedMessages(self.spark, f"{home}/landing")
        self._land = ingest_messages(
            topic_stream, self.landing, f"{home}/landing_checkpoint", require_id=True
        )
        self._ranges = StagingTable(self.spark, f"{home}/ranges")

    def stream(self) -> DataFrame:
        """Stream the calls with their ``message_id`` and ``received_at``. Supports a single consumer query."""
        return self._ranges.read_stream(_RECORD)

    def feeding(self, consumer: StreamJob) -> "OrderedJob":
        """Return a job that runs this queue together with the consumer of its ``stream``."""
        return OrderedJob(self.spark, self, consumer)

    def hand_on(self, consumer: StreamingQuery) -> None:
        """Land all available messages and block until the running consumer has processed them.

        On restart, ranges that were already sent are skipped. If ``batch_messages`` has changed,
        the interrupted backlog is resent from the beginning.
        """

        def send_in_ranges(backlog_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                for range_index, range_df in enumerate(
                    self._cut(backlog_df.drop("ingest_date"))
                ):
                    self._ranges.send(
                        range_df,
                        batch_token(
                            f"by{self.batch_messages}", (batch_id << 32) + range_index
                        ),
                    )
                    consumer.processAllAvailable()

        consumer.processAllAvailable()
        self._land.catch_up()
        backlog_stream = self.landing.records(streaming=True)
        for_each_batch(
            backlog_stream, f"{self.home}/ranges_checkpoint", send_in_ranges
        ).catch_up()

    def _cut(self, backlog_df: DataFrame) -> Iterator[DataFrame]:
        """Split a backlog into ordered ranges with one distributed sort. Each range can be read independently."""
        backlog_df, metrics = materialize_measured(
            backlog_df, self.spark, size=F.count("*")
        )
        n_ranges = -(-metrics["size"] // self.batch_messages)
        if n_ranges == 1:
            yield backlog_df
        elif n_ranges:
            path = scratch_path(self.spark)
            range_index = F.expr(f"(row_index - 1) DIV {self.batch_messages}")
            indexed_df = with_row_index(backlog_df, ARRIVAL_ORDER).select(
                *backlog_df.columns, range_index.alias("part")
            )
            indexed_df.write.partitionBy("part").parquet(path)
            yield from (
                self.spark.read.schema(_RECORD).parquet(f"{path}/part={part}")
                for part in range(n_ranges)
            )


@dataclass(frozen=True)
class OrderedJob:
    """A queue and its consumer, run like a ``StreamJob``. The consumer keeps running so that its state stays loaded."""

    spark: SparkSession
    queue: ArrivalQueue
    consumer: StreamJob

    def start(
        self, interval: str = DEFAULT_INTERVAL, state_partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Run until stopped, polling the topic every ``interval``."""
        (consumer_query,) = self.consumer.start(_POLL_INTERVAL, state_partitions)
        rate_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        trigger_job = for_each_batch(
            rate_stream,
            f"{self.queue.home}/clock_checkpoint",
            lambda *_: self.queue.hand_on(consumer_query),
        )
        return [*trigger_job.start(interval), consumer_query]

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available messages and stop."""
        with self.consumer.running(state_partitions) as (consumer_query,):
            self.queue.hand_on(consumer_query)


def store_in_order(queue: ArrivalQueue, table: Table) -> OrderedJob:
    """Append a queue's batches to a table with a 1-based ``batch_no``, so that other jobs can replay them."""
    if not table.exists():
        table.append(
            queue.spark.createDataFrame([], f"{_RECORD}, batch_no bigint").limit(0)
        )

    def append_batch(batch_df: DataFrame, token: str) -> None:
        table.append(
            batch_df.withColumn(
                "batch_no", F.lit(table.last_number() + 1).cast("long")
            ),
            token,
        )

    return queue.feeding(
        write_stream_to_table(
            queue.stream(), table, f"{queue.home}/checkpoint", append_batch
        )
    )
