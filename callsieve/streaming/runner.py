"""Start streaming queries and write their micro-batches to tables exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callsieve.sources.compaction import DEFAULT_POLICY, CompactionPolicy, Compactor
from callsieve.sources.scratch import scratch_scope
from callsieve.sources.tables import KeyedTable, Table, batch_token

DEFAULT_INTERVAL = "10 seconds"

# Each task sorts all of a batch's rows for its state partition, and a call produces up to three entries.
ROWS_PER_STATE_PARTITION = 250_000

# State grows with the number of calls, so it must be kept on disk rather than on the executor heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition has its own write buffers, and an executor hosts many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

_session_conf_lock = threading.Lock()


@contextmanager
def _temporary_streaming_conf(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily set the configs that a query copies at startup. Existing state store configs take precedence."""
    with _session_conf_lock:
        overrides = {
            name: value
            for name, value in _STATE_ON_DISK.items()
            if spark.conf.get(name, None) is None
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamQuery:
    """A streaming query that has not been started yet.

    Attributes:
        feeds_itself: Whether the query reads its own output. Spark's ``availableNow`` trigger snapshots
            the input at startup, so such a query catches up by running until there is no new data.
        compactor: The compactor of the query's output table.
        n_history: The number of historical rows that the first batch still has to load into state.
    """

    writer: DataStreamWriter
    feeds_itself: bool = False
    compactor: Compactor | None = None
    n_history: int = 0


@dataclass(frozen=True)
class StreamJob:
    """One or more streaming queries, where a later query may read the output of an earlier one.

    ``state_partitions`` is fixed by the job's first run. It defaults to the session's shuffle partitions
    or the number that the job's history needs, whichever is larger.
    """

    spark: SparkSession
    queries: tuple[StreamQuery, ...]

    @property
    def n_history(self) -> int:
        """The number of historical rows that seed the job's state."""
        return sum(query.n_history for query in self.queries)

    def then(self, other: StreamJob) -> StreamJob:
        """Return a job with this job's queries followed by those of ``other``."""
        return StreamJob(self.spark, self.queries + other.queries)

    def start(
        self, interval: str = DEFAULT_INTERVAL, state_partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering a batch every ``interval`` until they are stopped."""
        return self._start(state_partitions, processingTime=interval)

    @contextmanager
    def running(
        self, state_partitions: int | None = None, **trigger
    ) -> Iterator[list[StreamingQuery]]:
        """Run the queries within a ``with`` block, by default triggering a batch as soon as there is input."""
        active_queries = self._start(
            state_partitions, **(trigger or {"processingTime": "0 seconds"})
        )
        try:
            yield active_queries
        finally:
            for query, active_query in zip(self.queries, active_queries):
                active_query.stop()
                if query.compactor:
                    query.compactor.wait()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        for query in self.queries:
            single_query_job = StreamJob(self.spark, (query,))
            if query.feeds_itself:
                with single_query_job.running(state_partitions) as (active_query,):
                    active_query.processAllAvailable()
            else:
                with single_query_job.running(state_partitions, availableNow=True) as (
                    active_query,
                ):
                    active_query.awaitTermination()

    def _start(self, state_partitions: int | None, **trigger) -> list[StreamingQuery]:
        history_partitions = self.n_history // ROWS_PER_STATE_PARTITION
        if not state_partitions and history_partitions > int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        ):
            state_partitions = history_partitions
        with _temporary_streaming_conf(self.spark, state_partitions):
            return [query.writer.trigger(**trigger).start() for query in self.queries]


def write_stream_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> StreamJob:
    """Append a stream to a directory with Spark's file sink, whose log hides uncommitted batches from readers."""
    writer = stream.writeStream.format(format).options(
        **(options or {}), path=path, checkpointLocation=checkpoint
    )
    return StreamJob(
        stream.sparkSession, (StreamQuery(writer.partitionBy(*partition_by)),)
    )


def for_each_batch(
    stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]
) -> StreamJob:
    """Call ``batch_fn`` with each micro-batch and its id. An interrupted batch is replayed."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_fn
    )
    return StreamJob(stream.sparkSession, (StreamQuery(writer),))


def write_stream_to_table(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    write: Callable[[DataFrame, str], None],
    compaction: CompactionPolicy | None = DEFAULT_POLICY,
    feeds_itself: bool = False,
    n_history: int = 0,
) -> StreamJob:
    """Call ``write`` with each batch of new or changed rows and an idempotency token.

    ``write`` must commit to ``table`` at most once, using that token. The table is compacted as batches
    accumulate. Superseded files are deleted only from keyed tables, since another stream may be reading
    the appends to a plain one.
    """
    compactor = compaction and Compactor(
        table, compaction, free_storage=isinstance(table, KeyedTable)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        token = batch_token(query_id, batch_id)
        if table.commits.has(token):
            # The rows are already committed, but the batch must be re-executed to update its state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(table.spark):
            write(batch, token)
        if compactor:
            compactor.after_write()

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return StreamJob(
        table.spark, (StreamQuery(writer, feeds_itself, compactor, n_history),)
    )


def upsert_aggregate(
    aggregate: DataFrame, table: KeyedTable, checkpoint: str
) -> StreamJob:
    """Keep a table in sync with a streaming aggregate, upserting only the keys that each batch touches."""
    return write_stream_to_table(aggregate, table, checkpoint, table.upsert)
