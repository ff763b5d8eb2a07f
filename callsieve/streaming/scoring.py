"""Score calls as they arrive, and rescore them when a late call changes their repeat flag.

Each batch reads its callers' history from the state store and reuses earlier predictions from the
prediction cache, so its cost scales with the size of the batch rather than that of the history.
"""

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs.merging import FlaggedCalls
from callsieve.models.answers import PredictionCache, AutoReloadingModel, CachedModel
from callsieve.models.knn import KnnModel
from callsieve.models.store import count_versions
from callsieve.operators.deliveries import select_distinct_calls, with_start_second
from callsieve.operators.enrich import with_duration_category, with_local_hour
from callsieve.operators.features import encode_flags
from callsieve.operators.repeats import flag_repeats
from callsieve.rules import EnrichmentRules
from callsieve.sources.landed import LandedMessages
from callsieve.sources.scratch import materialize, scratch_scope
from callsieve.sources.topics import BATCH_BYTES
from callsieve.streaming.arrival import ARRIVAL_ORDER
from callsieve.streaming.flagging import Step, upsert_flagged_calls
from callsieve.streaming.ingest import ingest_messages
from callsieve.streaming.runner import StreamJob

_SCORING_FIELDS = ("call_duration", "source_location", "source_no", "start_second")


def _predict_flagged_calls(
    flagged: DataFrame, predict: Step, rules: EnrichmentRules
) -> DataFrame:
    enriched = materialize(
        with_local_hour(
            with_duration_category(flagged.drop("was_repeated"), rules), rules
        )
    )
    return predict(encode_flags(enriched)).drop(
        "is_repeated_numeric", "is_odd_hour_numeric", "scam_votes"
    )


def _build_scoring_job(
    records: DataFrame,
    order_by: Sequence[str],
    table: FlaggedCalls,
    checkpoint: str,
    predict: Step,
    *extra_cols: str,
) -> StreamJob:
    calls = with_start_second(records).select(
        "call_id", *_SCORING_FIELDS, *extra_cols, F.struct(*order_by).alias("arrival")
    )
    return upsert_flagged_calls(
        calls,
        table,
        checkpoint,
        lambda flagged: _predict_flagged_calls(flagged, predict, table.rules),
    )


def _open_model(
    spark: SparkSession, model_path: str, checkpoint: str, follow_model: bool
) -> CachedModel:
    return (AutoReloadingModel if follow_model else CachedModel)(
        spark, model_path, checkpoint
    )


def backfill(
    history: DataFrame,
    model_path: str,
    predictions: FlaggedCalls,
    checkpoint: str,
    follow_model: bool = False,
) -> None:
    """Populate a new predictions table from historical deliveries, in one batch job and a single write.

    A stream started later with the same checkpoint seeds its state from these calls and reuses their
    cached predictions. This is a no-op if the table already exists.
    """
    if predictions.exists():
        return
    model = _open_model(predictions.spark, model_path, checkpoint, follow_model)
    rules = predictions.rules
    with scratch_scope(predictions.spark):
        calls = select_distinct_calls(history, *_SCORING_FIELDS)
        flagged = flag_repeats(
            calls, rules=rules, stored_like=with_start_second(history)
        )
        predictions.upsert(
            predictions.placed(_predict_flagged_calls(flagged, model.predict, rules))
        )


def score_stream(
    deliveries: DataFrame,
    model_path: str,
    predictions: FlaggedCalls,
    checkpoint: str,
    history: DataFrame | None = None,
    follow_model: bool = False,
) -> StreamJob:
    """Maintain one prediction per call, using the latest model at the time the job is built.

    With ``history``, the table is first populated by ``backfill``. A historical call is never
    replaced by a redelivery, but its prediction is updated if a late call makes it a repeat.

    With ``follow_model``, a retrained model is picked up at the next batch, without a restart. Each row
    then records the ``model_version`` that last scored it; existing rows are rescored only if their flag changes.
    """
    if history is not None:
        backfill(history, model_path, predictions, checkpoint, follow_model)
    model = _open_model(predictions.spark, model_path, checkpoint, follow_model)
    return _build_scoring_job(
        deliveries, ["ingested_at"], predictions, checkpoint, model.predict
    )


def score_topic(
    topic_stream: DataFrame,
    model_path: str,
    predictions: FlaggedCalls,
    base_dir: str,
    history: DataFrame | None = None,
    prepare: bool = False,
    follow_model: bool = False,
) -> StreamJob:
    """Ingest a topic into ``<base_dir>/landing`` and score it, quarantining messages that are not calls with an id.

    Records are deduplicated by call id, keeping the earliest received even if the topic delivers it out of order.
    See ``score_stream`` for ``history`` and ``follow_model``. With ``prepare``, the prediction cache is
    warmed with all common feature vectors before the first batch.
    """
    checkpoint = f"{base_dir}/checkpoint"
    if history is not None:
        backfill(history, model_path, predictions, checkpoint, follow_model)
    model = _open_model(predictions.spark, model_path, checkpoint, follow_model)
    if prepare:
        model.prepare(predictions.rules)
    landing = LandedMessages(predictions.spark, f"{base_dir}/landing")
    ingest_job = ingest_messages(
        topic_stream, landing, f"{base_dir}/landing_checkpoint", require_id=True
    )
    records = landing.records(streaming=True, maxBytesPerTrigger=BATCH_BYTES)
    return ingest_job.then(
        _build_scoring_job(
            records, ARRIVAL_ORDER, predictions, checkpoint, model.predict
        )
    )


class DailyModels:
    """One saved model per day under ``path``, each fitted on the labels available before that day.

    ``load_training_data`` returns the current stored table of labelled, complete calls with ``labelled_at``.
    Daily models are immutable, so they all share one prediction cache.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_training_data: Callable[[], DataFrame],
        path: str,
    ):
        self.spark = spark
        self.training = load_training_data
        self.path = path
        self.answers = PredictionCache(spark, f"{path}/answers")

    def for_day(self, day: datetime.date) -> KnnModel:
        """Load the model for ``day``, fitting and saving it first if it does not exist yet."""
        path = f"{self.path}/{day.isoformat()}"
        if not count_versions(self.spark, path):
            KnnModel.fit_to_save(
                self.training().filter(F.col("labelled_at").cast("date") < day)
            ).save(path)
        return KnnModel.load(self.spark, path)

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``model_date``, the call's ingestion date, and the ``scam_flag`` predicted by that day's model."""
        ingest_date = F.col("ingested_at").cast("date")
        dated_calls = calls.withColumns(
            {"model_date": ingest_date, "day": F.unix_date(ingest_date)}
        )
        days = dated_calls.select("day", "model_date").distinct().collect()
        if not days:
            return dated_calls.drop("day").withColumn(
                "scam_flag", F.lit(None).cast("int")
            )
        model_family = KnnModel.family(
            {epoch_day: self.for_day(date) for epoch_day, date in days}, "day"
        )
        return self.answers.predict(dated_calls, model_family).drop("day")


def score_stream_daily(
    deliveries: DataFrame,
    models: DailyModels,
    predictions: FlaggedCalls,
    checkpoint: str,
) -> StreamJob:
    """Maintain one prediction per call, using the model for its ingestion date even when it is rescored later."""
    return _build_scoring_job(
        deliveries,
        ["ingested_at"],
        predictions,
        checkpoint,
        models.predict,
        "ingested_at",
    )
