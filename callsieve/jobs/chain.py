"""Scheduled pipeline that ingests, enriches, trains and scores in a single run."""

from functools import partial

from pyspark.sql import SparkSession

from callsieve.jobs.merging import FlaggedCalls
from callsieve.jobs.upkeep import ModelMaintenanceJob
from callsieve.models.knn import InsufficientCallsError
from callsieve.operators.deliveries import with_start_second
from callsieve.operators.enrich import describe_calls
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.schemas import CALL_FIELDS
from callsieve.sources.landed import LandedMessages
from callsieve.sources.tables import Table
from callsieve.sources.topics import BATCH_BYTES, Topic
from callsieve.streaming.flagging import upsert_flagged_calls
from callsieve.streaming.ingest import ingest_messages


class TopicPipeline:
    """Incremental pipeline from topic messages to predictions, with all tables stored under ``home``.

    Each run lands and enriches only the messages received since the previous run. Earlier calls are
    not reread: caller history is in the state store, and the model retracts a call's old contribution
    when its flag is corrected. Only new or changed calls and predictions are written.
    A rerun skips work completed by an interrupted run, and an error in any stage aborts the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        home: str,
        rules: EnrichmentRules = DEFAULT_RULES,
    ):
        self.topic = topic
        self.home = home
        self.rules = rules
        self.landing = LandedMessages(spark, f"{home}/landing")
        self.calls = FlaggedCalls(
            spark, f"{home}/calls", rules, tie_breakers=["message_id"]
        )
        self.upkeep = ModelMaintenanceJob(self.calls, home)
        self.model_path = self.upkeep.model_path
        self.report = Table(spark, f"{home}/report")
        self.predictions = self.upkeep.predictions

    def run(self, state_partitions: int | None = None) -> None:
        """Run every stage that has unprocessed data. ``state_partitions`` is passed to the enrichment stream."""
        self.ingest()
        self.enrich(state_partitions)
        self.train()
        self.upkeep.score()
        self.upkeep.compact()

    def ingest(self) -> None:
        """Land the messages received since the last run, quarantining those without a call ID."""
        ingest_messages(
            self.topic.read_stream(),
            self.landing,
            f"{self.home}/checkpoint",
            require_id=True,
        ).catch_up()

    def enrich(self, state_partitions: int | None = None) -> None:
        """Merge newly landed records into the calls table and correct the affected repeat flags."""
        records_df = self.landing.records(
            streaming=True, maxBytesPerTrigger=BATCH_BYTES
        )
        calls_df = with_start_second(
            records_df.select("message_id", *CALL_FIELDS)
        ).drop("start_time")
        enrich_fn = partial(describe_calls, rules=self.rules)
        job = upsert_flagged_calls(
            calls_df,
            self.calls,
            f"{self.home}/enrich_checkpoint",
            enrich_fn,
            compaction=None,
        )
        job.catch_up(state_partitions)

    def train(self) -> None:
        """Update the model using synthetic labels and save its report."""
        if not (self.calls.exists() and self.upkeep.train()):
            raise InsufficientCallsError(
                f"{self.upkeep.k} neighbours need at least {self.upkeep.k} training calls"
            )
        if not self.report.commits.has(token := self.upkeep.token()):
            self.report.replace(self.upkeep.report(), token)
