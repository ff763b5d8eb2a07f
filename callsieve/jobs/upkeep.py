"""Incrementally maintain a model and its predictions as the calls table receives inserts and corrections.

Both are updated from the table's commits instead of a full scan. The model adds new calls and retracts
the previous version of corrected ones. Each distinct feature point is then scored once, and predictions
are written only for new calls, corrected calls and calls at a point whose prediction has changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.jobs.scoring import select_training_rows
from callsieve.models.knn import DEFAULT_K, KnnModel
from callsieve.models.store import load_model, save_model, count_versions
from callsieve.models.summary import TrainingSummary
from callsieve.operators.features import filter_complete_calls, encode_flags
from callsieve.operators.joins import LookupTable, lookup
from callsieve.operators.labels import generate_synthetic_labels
from callsieve.operators.metrics import classification_report, confusion_matrix_aggs
from callsieve.schemas import FEATURES, PREDICTION_COLUMNS
from callsieve.sources.compaction import Compactor
from callsieve.sources.scratch import materialize, scratch_scope
from callsieve.sources.tables import (
    CommitLog,
    KeyedTable,
    Table,
    batch_token,
    number_of,
)

_POINT_COLUMNS = list(FEATURES)

# Corrections never change these features, so they are the same in every version of a row.
_IMMUTABLE_FEATURES = ["call_duration", "hour_of_day"]


def _commit_token(commit_number: int) -> str:
    return batch_token("calls", commit_number)


def _build_training_rows(calls: DataFrame) -> DataFrame:
    return select_training_rows(generate_synthetic_labels(calls))


class ModelMaintenanceJob:
    """Maintains a model trained on synthetic labels, and one prediction per row of ``calls``, under ``home``.

    ``calls`` holds enriched rows that are never deleted. An update changes only ``is_repeated`` and
    stores the previous value in ``was_repeated``. Each step checkpoints the last ``calls`` commit it
    processed, so it can safely be interrupted, retried or skipped.
    """

    def __init__(self, calls: KeyedTable, home: str, k: int = DEFAULT_K):
        self.spark = calls.spark
        self.calls = calls
        self.home = home
        self.k = k
        self.model_path = f"{home}/model"
        self.predictions = KeyedTable(self.spark, f"{home}/predictions", calls.key)
        self._summary_path = f"{home}/summary"

    def token(self) -> str:
        """Return the idempotency token for outputs derived from the current version of the calls table."""
        return _commit_token(self.calls.last_number())

    def train(self) -> KnnModel | None:
        """Update and return the saved model, or return None if there are fewer than k training calls."""
        if not CommitLog(self.spark, self.model_path).has(self.token()):
            with scratch_scope(self.spark):
                self._revise_summary()
            if not (model := self._summary()[0].model()):
                return None
            model.save(self.model_path, self.token())
        return KnnModel.load(self.spark, self.model_path)

    def report(self) -> DataFrame:
        """Return the current model's classification report on the training set, using the summary instead of the calls."""
        scored_points = self._current_answers().join(
            self._summary()[0].points, _POINT_COLUMNS
        )
        return classification_report(
            scored_points.agg(*confusion_matrix_aggs(F.col("scam_flag") == 1))
        )

    def score(self) -> None:
        """Upsert predictions that are new or affected by a model update or a corrected flag."""
        if self.predictions.commits.has(self.token()):
            return
        last_scored_commit = self._scored_through()
        columns = [*self.calls.key, *PREDICTION_COLUMNS]
        with scratch_scope(self.spark):
            point_predictions = self._current_answers()
            changed_calls = self._changes_after(last_scored_commit)
            updates_df = lookup(
                encode_flags(changed_calls), point_predictions, _POINT_COLUMNS
            ).select(*columns)
            if last_scored_commit >= 0:
                comparison_df = (
                    self._answers(last_scored_commit)
                    .read()
                    .withColumnRenamed("scam_flag", "before")
                    .join(point_predictions, _POINT_COLUMNS)
                )
                changed_points = LookupTable(
                    comparison_df.filter("NOT scam_flag <=> before").drop("before")
                )
                if changed_points.row_count:
                    rescored_df = self._stored_at(changed_points).join(
                        changed_calls, self.calls.key, "anti"
                    )
                    updates_df = updates_df.unionByName(rescored_df.select(*columns))
            self.predictions.upsert(updates_df, self.token())

    def compact(self) -> None:
        """Compact both tables if due. Call only after ``score``, which needs the individual commits."""
        for compactor in (Compactor(self.calls), Compactor(self.predictions)):
            compactor.after_write()
            compactor.wait()

    def _summary(self) -> tuple[TrainingSummary | None, int]:
        """Load the latest training summary for this k, along with the last ``calls`` commit it includes."""
        if count_versions(self.spark, self._summary_path):
            parameters, points = load_model(self.spark, self._summary_path)
            if parameters["k"] == self.k:
                return TrainingSummary(points, self.k), parameters["through"]
        return None, -1

    def _revise_summary(self) -> None:
        (summary, summary_commit), last_commit = (
            self._summary(),
            self.calls.last_number(),
        )
        if summary_commit == last_commit:
            return
        # Rebuild from scratch if compaction has merged unprocessed commits with those already in the summary.
        if summary is None or number_of(self.calls.commits.live()[0]) > summary_commit:
            summary = TrainingSummary.of(
                materialize(_build_training_rows(self.calls.read())), self.k
            )
        else:
            changed_calls = self._changes_after(summary_commit)
            previous_versions = changed_calls.dropna(
                subset=["was_repeated"]
            ).withColumn("is_repeated", F.col("was_repeated"))
            summary = summary.revised(
                _build_training_rows(changed_calls),
                _build_training_rows(previous_versions),
                lambda: _build_training_rows(self.calls.read()),
            )
        save_model(
            self.spark,
            self._summary_path,
            {"k": self.k, "through": last_commit},
            summary.points,
        )

    def _changes_after(self, commit_number: int) -> DataFrame:
        """Return the latest version of rows written after a commit, with their flag as of that commit in ``was_repeated``."""
        versions = (
            self.calls.versions()
            .filter(F.col("version") > commit_number)
            .drop("withdrawn")
        )
        if self.calls.last_number() == commit_number + 1:
            return versions.drop("version")
        row_struct = F.struct(*versions.drop("version", "was_repeated").columns)
        aggs = F.max_by(row_struct, "version").alias("row"), F.min_by(
            "was_repeated", "version"
        ).alias("was_repeated")
        return materialize(
            versions.groupBy(*self.calls.key).agg(*aggs).select("row.*", "was_repeated")
        )

    def _scored_through(self) -> int:
        if not self.predictions.exists():
            return -1
        return max(
            self.predictions.commits.tokens_through(
                self.predictions.last_number()
            ).values()
        )

    def _answers(self, commit_number: int) -> Table:
        return Table(self.spark, f"{self.home}/answers/{commit_number}")

    def _current_answers(self) -> DataFrame:
        """Return the current model's ``scam_flag`` for every feature point seen so far. This is the run's only k-NN search."""
        table = self._answers(self.calls.last_number())
        if not table.exists():
            model = self.train()
            last_scored_commit = self._scored_through()
            with scratch_scope(self.spark):
                points = filter_complete_calls(
                    encode_flags(self._changes_after(last_scored_commit))
                ).select(*_POINT_COLUMNS)
                if last_scored_commit >= 0:
                    points = points.unionByName(
                        self._answers(last_scored_commit).read().select(*_POINT_COLUMNS)
                    )
                points = points.distinct()
                scored_points = (
                    model.votes(points)
                    if model
                    else points.withColumn("scam_flag", F.lit(None).cast("int"))
                )
                table.append(scored_points.select(*_POINT_COLUMNS, "scam_flag"))
        return table.read()

    def _stored_at(self, changed_points: LookupTable) -> DataFrame:
        """Return the current rows at ``changed_points`` with their new predictions, pre-filtering the scan with a semi join."""
        candidates_df = lookup(
            self.predictions.versions(),
            changed_points.table.select(*_IMMUTABLE_FEATURES).distinct(),
            _IMMUTABLE_FEATURES,
            "semi",
        )
        return changed_points.attach(
            encode_flags(self.predictions.newest(candidates_df)).drop("scam_flag"),
            _POINT_COLUMNS,
            "inner",
        )
