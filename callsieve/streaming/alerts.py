"""Topic-to-topic job that scores each call once on arrival and publishes an alert for every predicted scam."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.functions.calls import to_yes_no
from callsieve.models.answers import CachedModel
from callsieve.operators.deliveries import with_start_second
from callsieve.operators.enrich import with_local_hour
from callsieve.operators.features import encode_flags
from callsieve.operators.repeats import flag_repeats_on_arrival
from callsieve.operators.slots import SlotIndexer
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.scratch import materialize
from callsieve.sources.topics import BATCH_MESSAGES, Topic
from callsieve.streaming.arrival import ARRIVAL_ORDER, ArrivalQueue, OrderedJob
from callsieve.streaming.memory import CallStateStore, BatchState
from callsieve.streaming.runner import write_stream_to_table

ALERT_FIELDS = {
    "call_id": "string",
    "message_id": "bigint",
    "source_no": "string",
    "destination_number": "string",
    "is_repeated": "string",
    "scam_votes": "int",
}

_SCORING_FIELDS = (
    "call_id",
    "message_id",
    "source_no",
    "destination_number",
    "call_duration",
    "start_second",
)


def _flag_batch(batch_state: BatchState, slot_indexer: SlotIndexer) -> DataFrame:
    """Flag repeat calls in a batch, comparing against earlier arrivals in this and all previous batches."""
    calls = slot_indexer.with_stored_predecessor(
        batch_state.arrivals, batch_state.entries, "follows_stored"
    )
    flagged_df = flag_repeats_on_arrival(calls, F.col("arrival"), slot_indexer.rules)
    flagged_df = flagged_df.withColumn(
        "is_repeated",
        to_yes_no(F.col("follows_stored") | (F.col("is_repeated") == "yes")),
    )
    return materialize(encode_flags(with_local_hour(flagged_df, slot_indexer.rules)))


def alert_on_scams(
    topic_stream: DataFrame,
    model_path: str,
    alert_topic: Topic,
    work_dir: str,
    batch_messages: int = BATCH_MESSAGES,
    rules: EnrichmentRules = DEFAULT_RULES,
) -> OrderedJob:
    """Publish a JSON alert for each call the saved model classifies as a scam, using the data available on arrival.

    Only a call's first message is scored, and alerts are never updated. A backlog is processed in arrival
    order, ``batch_messages`` at a time, so alerts do not depend on the topic's file or partition layout.
    Messages that are invalid or have no call id are quarantined under ``<work_dir>/landing``. State is
    committed last, so an interrupted batch is rescored with the same results and may resend its alerts.
    """
    model = CachedModel(topic_stream.sparkSession, model_path, work_dir)
    queue = ArrivalQueue(topic_stream, work_dir, batch_messages)
    slot_indexer = SlotIndexer(rules)
    checkpoint = f"{work_dir}/checkpoint"
    calls = with_start_second(queue.stream()).select(
        *_SCORING_FIELDS, F.struct(*ARRIVAL_ORDER).alias("arrival")
    )
    state_store = CallStateStore(calls, slot_indexer, checkpoint, replaces=False)

    def score_batch(batch_df: DataFrame, token: str) -> None:
        batch_state = state_store.recall(batch_df)
        if batch_state.n_arrivals:
            scams_df = model.predict(_flag_batch(batch_state, slot_indexer)).filter(
                "scam_flag = 1"
            )
            alert_json = F.to_json(
                F.struct(*ALERT_FIELDS), {"ignoreNullFields": "false"}
            )
            alert_topic.publish(
                scams_df.select(alert_json.cast("binary").alias("payload"))
            )
            state_store.note(
                batch_state.arrivals,
                slot_indexer.admit(
                    batch_state.arrivals.drop("arrival"), batch_state.entries
                ).entries,
                token,
            )

    scoring_job = write_stream_to_table(
        state_store.stream(),
        state_store.notes,
        checkpoint,
        score_batch,
        compaction=None,
        feeds_itself=True,
    )
    return queue.feeding(scoring_job)


def read_alerts(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate the messages from an alert topic."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ALERT_FIELDS.items()
    )
    parsed_df = messages.select(
        F.from_json(F.col("payload").cast("string"), schema).alias("alert")
    )
    return parsed_df.select("alert.*").distinct()
