"""Replay a stored table as a stream, to backfill or test a streaming job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.sources.tables import Table
from callsieve.streaming.runner import ROWS_PER_STATE_PARTITION, StreamJob

_ROWS_PER_WAVE = 200_000_000


class Replay:
    """Writes rows unchanged to an inbox directory in waves: equal-width ranges of the numeric ``order_col``.

    ``waves`` is the minimum number of waves; more are used if the table is too large for that few batches.
    """

    def __init__(
        self, rows: DataFrame, order_col: Column, inbox_path: str, waves: int = 2
    ):
        self.rows = rows
        self.order = order_col
        self.inbox = Table(rows.sparkSession, inbox_path)
        self.n_rows, lower, upper = rows.agg(
            F.count("*"), F.min(order_col), F.max(order_col)
        ).first()
        self.waves = max(waves, self.n_rows // _ROWS_PER_WAVE + 1)
        progress = (
            F.lit(0)
            if lower == upper
            else (order_col.cast("double") - lower) / (upper - lower)
        )
        self._wave = F.floor(progress * self.waves)

    def stream(self) -> DataFrame:
        """Return the inbox as a streaming source for the job."""
        return self.inbox.read_stream(self.rows.schema)

    def deliver(self, wave: int) -> None:
        """Append the wave with this zero-based index to the inbox, unless it was already written."""
        in_wave = (
            F.least(F.coalesce(self._wave, F.lit(0)), F.lit(self.waves - 1)) == wave
        )
        self.inbox.append(self.rows.filter(in_wave), f"wave.{wave}")


def state_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of state partitions needed by a job that will process ``n_rows`` rows."""
    return max(
        n_rows // ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )


def run_replays(job: StreamJob, *replays: Replay) -> None:
    """Deliver the waves in order. For each, the job resumes from its checkpoint and stops once caught up."""
    num_partitions = state_partitions(
        job.spark, job.n_history + sum(replay.n_rows for replay in replays)
    )
    for wave in range(max(replay.waves for replay in replays)):
        for replay in replays:
            replay.deliver(wave)
        job.catch_up(num_partitions)
