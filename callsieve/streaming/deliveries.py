"""Deduplicate calls on an at-least-once stream, no matter how late the duplicates arrive.

The state store keeps a running row count per call id, and each batch includes these counts alongside
its rows. An id is new if and only if its row count in the batch equals its running count. This needs
no watermark and stores no full rows in state. Unlike ``dropDuplicates``, it controls which row of a
batch is kept, and it pre-aggregates duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.sources.tables import Table
from callsieve.streaming.runner import StreamJob, write_stream_to_table


def with_running_id_counts(stream: DataFrame) -> DataFrame:
    """Add one running-count row per call id to each batch of the stream. Requires update output mode.

    Count rows set only ``call_id`` and ``so_far``, the id's row count up to and including this batch.
    """
    id_counts = (
        stream.filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(F.count("*").alias("so_far"))
    )
    return stream.unionByName(id_counts, allowMissingColumns=True)


def deduplicate_deliveries(
    batch_df: DataFrame, order_by: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """Return the first row by ``order_by`` for each call id not seen in an earlier batch.

    ``batch_df`` must be a batch from ``with_running_id_counts``. Rows with a null id are dropped.
    """
    columns = [name for name in batch_df.columns if name != "so_far"]
    is_data_row = F.col("so_far").isNull()
    row_struct = F.struct(*[name for name in columns if name != "call_id"])
    return (
        batch_df.filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(
            F.min_by(row_struct, F.when(is_data_row, F.struct(*order_by))).alias(
                "leading"
            ),
            (F.count_if(is_data_row) == F.max("so_far")).alias("is_new"),
        )
        .filter("is_new")
        .select("call_id", "leading.*")
        .select(*columns)
    )


def store_first_deliveries(
    stream: DataFrame, table: Table, checkpoint: str
) -> StreamJob:
    """Append one row per call id: the earliest ingested row from the first batch that contains the id."""

    def append_new_calls(batch_df: DataFrame, token: str) -> None:
        table.append(deduplicate_deliveries(batch_df), token)

    return write_stream_to_table(
        with_running_id_counts(stream), table, checkpoint, append_new_calls
    )
