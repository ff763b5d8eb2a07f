"""Incremental daily pipeline: load one day's files, update the model and score that day's calls."""

import datetime
import itertools
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs.loading import Days, load_days, quarantine_late_files
from callsieve.jobs.scoring import select_training_rows, with_predictions
from callsieve.models.knn import DEFAULT_K, KnnModel, keep_lowest_ids
from callsieve.models.scaling import FeatureScaling
from callsieve.models.store import load_model, save_model, count_versions
from callsieve.operators.labels import generate_synthetic_labels
from callsieve.operators.landing import list_files
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.schemas import FEATURES, PREDICTION_COLUMNS
from callsieve.sources.scratch import materialize, scratch_scope
from callsieve.sources.tables import DailyTable

DAILY_PREDICTION_COLUMNS = (
    "ingest_date",
    *list(PREDICTION_COLUMNS)[:-1],
    "n_train",
    "scam_flag",
)

# Days per backfill batch. Each day has its own model, but the batch shares one nearest-neighbour search.
_DAYS_PER_PASS = 31

_log = logging.getLogger(__name__)


class LateFileError(ValueError):
    """Raised in strict mode when a file arrives for a closed day."""


class DailyPipeline:
    """Maintains the calls, quarantine and predictions tables and the model under ``home``.

    Each day is scored by a model trained with synthetic labels on all calls up to and including that
    day. The saved neighbour candidates and scaling statistics summarize earlier days, so their calls are
    not reread. Saving the model commits a day: if a run stops before that, the day is reprocessed idempotently.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        k: int = DEFAULT_K,
        rules: EnrichmentRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.calls = DailyTable(spark, f"{home}/calls")
        self.quarantine = DailyTable(spark, f"{home}/quarantine")
        self.predictions = DailyTable(spark, f"{home}/predictions")
        self.model_path = f"{home}/model"
        self.k = k
        self.rules = rules

    def last_day(self) -> datetime.date:
        """Return the last fully processed day, or ``date.min`` if there is none."""
        return (
            self._saved(-1)[0]
            if count_versions(self.spark, self.model_path)
            else datetime.date.min
        )

    def run(
        self, files_df: DataFrame, days: Days = None, strict: bool = False
    ) -> list[datetime.date]:
        """Process the given ingest days (default: all with files) and return those that were pending.

        The latest day stays open: if more files arrive for it, it is reprocessed with all its files.
        Processing a later day closes it, after which its rows are immutable. A late file for a
        closed day is quarantined in full, with a warning or, if ``strict``, an error. A skipped
        day cannot be backfilled.
        """
        last_completed_day = self.last_day()
        loaded_days = self.calls.days()
        available_days = [
            day
            for (day,) in list_files(files_df, days)
            .select("ingest_date")
            .distinct()
            .collect()
        ]
        closed_days = sorted(day for day in available_days if day < last_completed_day)
        if skipped_days := [day for day in closed_days if day not in loaded_days]:
            raise ValueError(
                f"days must be run in order, but {skipped_days[0]} comes after {last_completed_day}"
            )
        if closed_days and (
            n_late := quarantine_late_files(
                files_df, self.calls, self.quarantine, closed_days
            )
        ):
            message = f"{n_late} files came for days before {last_completed_day}, which are closed; see {self.quarantine.path}"
            if strict:
                raise LateFileError(message)
            _log.warning(message)
        load_days(
            files_df,
            self.calls,
            self.quarantine,
            [day for day in available_days if day >= last_completed_day],
            rules=self.rules,
        )
        pending_days = [day for day in self.calls.days() if day > last_completed_day]
        if (
            last_completed_day in loaded_days
            and self._saved(-1)[1]
            != self._count_files([last_completed_day])[last_completed_day]
        ):
            pending_days.insert(0, last_completed_day)
        for batch_days in itertools.batched(pending_days, _DAYS_PER_PASS):
            with scratch_scope(self.spark):
                self._train_and_score(batch_days)
        if not self.predictions.exists():
            self._store(
                self.calls.read().withColumn("n_train", F.lit(0).cast("long")), None
            )
        return pending_days

    def _saved(self, version: int) -> tuple[datetime.date, int]:
        """Return a saved model's last training day and that day's file count at training time."""
        parameters = load_model(self.spark, self.model_path, version)[0]
        return (
            datetime.date.fromisoformat(parameters["last_day"]),
            parameters["n_files"],
        )

    def _count_files(self, days: Sequence[datetime.date]) -> dict[datetime.date, int]:
        source_files_df = self.calls.sources().filter(
            F.col("ingest_date").isin(list(days))
        )
        return dict(source_files_df.groupBy("ingest_date").count().collect())

    def _model_before(self, day: datetime.date) -> KnnModel | None:
        for version in reversed(range(count_versions(self.spark, self.model_path))):
            if self._saved(version)[0] < day:
                return KnnModel.load(self.spark, self.model_path, version)
        return None

    def _train_and_score(self, days: tuple[datetime.date, ...]) -> None:
        day_index_col = F.array_position(F.lit(list(days)), F.col("ingest_date")).cast(
            "int"
        )
        calls_df = (
            self.calls.read()
            .filter(F.col("ingest_date").isin(list(days)))
            .withColumn("day", day_index_col)
        )
        training_df = materialize(
            select_training_rows(generate_synthetic_labels(calls_df), "day")
        )
        previous_model = self._model_before(days[0])

        scaling = previous_model.scaling if previous_model else FeatureScaling.empty()
        cumulative_scalings = {}
        daily_scalings = FeatureScaling.fit_each(training_df, "day")
        for day_index in range(1, len(days) + 1):
            scaling = cumulative_scalings[day_index] = scaling.plus(
                daily_scalings.get(day_index, FeatureScaling.empty())
            )
        if previous_model:
            training_df = training_df.unionByName(
                previous_model.voters.withColumn("day", F.lit(1))
            )
        group_columns = ["day", *FEATURES]
        applicable_days = F.explode(F.sequence("day", F.lit(len(days))))
        candidates_df = keep_lowest_ids(training_df, group_columns, self.k).withColumn(
            "day", applicable_days
        )
        neighbours_df = materialize(
            keep_lowest_ids(candidates_df, group_columns, self.k)
        )

        n_train = F.element_at(
            F.lit([stats.n_calls for stats in cumulative_scalings.values()]).cast(
                "array<long>"
            ),
            F.col("day"),
        )
        eligible_scalings = {
            day_index: stats
            for day_index, stats in cumulative_scalings.items()
            if stats.n_calls >= self.k
        }
        self._store(
            calls_df.withColumn("n_train", n_train),
            (
                KnnModel(neighbours_df, eligible_scalings, self.k, "day")
                if eligible_scalings
                else None
            ),
        )
        # Also save the second-to-last day's model so that the last day can be reprocessed.
        file_counts = self._count_files(days[-2:])
        for day_index, date in list(enumerate(days, 1))[-2:]:
            state = {
                "scaling": asdict(cumulative_scalings[day_index]),
                "last_day": date.isoformat(),
                "n_files": file_counts[date],
            }
            day_neighbours_df = neighbours_df.filter(F.col("day") == day_index).drop(
                "day"
            )
            save_model(
                self.spark, self.model_path, {"k": self.k, **state}, day_neighbours_df
            )

    def _store(self, calls_df: DataFrame, model: KnnModel | None) -> None:
        scored_df = (
            with_predictions(calls_df, model)
            if model
            else calls_df.withColumn("scam_flag", F.lit(None).cast("int"))
        )
        self.predictions.write_days(scored_df.select(*DAILY_PREDICTION_COLUMNS))
