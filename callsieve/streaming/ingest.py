"""Publish calls to a topic, and ingest topic messages and landing files.

Valid and rejected records share one file sink, partitioned by ``outcome``. The input is therefore
parsed only once, and a batch's valid and quarantined rows are committed atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.operators import landing, messages
from callsieve.schemas import ACCEPTED, BLANK, REJECTED
from callsieve.sources.landed import LandedFiles, LandedMessages
from callsieve.sources.topics import Topic
from callsieve.streaming.runner import StreamJob, for_each_batch, write_stream_to_files


def publish_stream(calls: DataFrame, topic: Topic, checkpoint: str) -> StreamJob:
    """Publish a stream of calls with at-least-once delivery: an interrupted batch is resent."""
    return for_each_batch(
        messages.encode_messages(calls),
        checkpoint,
        lambda batch_df, _: topic.publish(batch_df),
    )


def _land(
    df: DataFrame, target: LandedMessages | LandedFiles, checkpoint: str
) -> StreamJob:
    return write_stream_to_files(
        df,
        target.folder.path,
        checkpoint,
        target.format,
        target.partition_by,
        target.options,
    )


def ingest_messages(
    topic_stream: DataFrame,
    target: LandedMessages,
    checkpoint: str,
    require_id: bool = False,
) -> StreamJob:
    """Ingest messages partitioned by arrival date, dropping blank ones and quarantining invalid ones.

    With ``require_id``, records without a call id are also quarantined.
    """
    decoded_df = messages.decode_messages(topic_stream)
    if require_id:
        decoded_df = messages.require_call_id(decoded_df)
    output_df = (
        messages.stamp_ingest(decoded_df)
        .filter(F.col("outcome") != BLANK)
        .withColumn("payload", F.when(F.col("outcome") == REJECTED, F.col("payload")))
    )
    return _land(output_df, target, checkpoint)


def ingest_files(
    file_stream: DataFrame, target: LandedFiles, checkpoint: str
) -> StreamJob:
    """Parse each landing file on the stream and append its records to ``target`` exactly once."""
    outcome = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED)
    return _land(
        landing.parse_files(file_stream).withColumn("outcome", outcome),
        target,
        checkpoint,
    )
