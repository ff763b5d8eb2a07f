"""The k-nearest-neighbour scam classifier.

Distance is Euclidean over scaled features, with ties broken by the lower call id. As a result, only
the k lowest ids at each feature point can ever vote, and calls with identical features get the same
prediction. The model stores only those reference rows (``voters``) and searches each distinct point
once. The only steps that scale with call volume are a pre-aggregated pass to deduplicate the points
and the join of predictions back to the calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsieve.models.scaling import FeatureScaling
from callsieve.models.search import DistanceMetric, find_neighbour_candidates
from callsieve.models.store import load_model, save_model
from callsieve.operators.features import filter_complete_calls
from callsieve.operators.joins import lookup
from callsieve.schemas import FEATURES
from callsieve.sources.scratch import materialize

DEFAULT_K = 5


class InsufficientCallsError(ValueError):
    """Raised when there are not enough usable calls to fit or evaluate a model."""


def require_min_calls(scaling: FeatureScaling, k: int) -> None:
    """Raise ``InsufficientCallsError`` if the scaling was fitted on fewer than k calls."""
    if scaling.n_calls < k:
        raise InsufficientCallsError(
            f"{k} neighbours need at least {k} training calls, but there are {scaling.n_calls}"
        )


def keep_lowest_ids(
    training: DataFrame, point_cols: Sequence[str], k: int
) -> DataFrame:
    """Keep the rows with the k lowest call ids per point. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*point_cols).orderBy("call_id"))
    return (
        training.withColumn("place", row_number)
        .filter(F.col("place") <= k)
        .drop("place")
    )


def rank_neighbours(pairs: DataFrame, point_cols: Sequence[str], k: int) -> DataFrame:
    """Add ``neighbour_rank`` to the output of ``find_neighbour_candidates`` and keep the k nearest per point."""
    distance_window = Window.partitionBy(*point_cols).orderBy(
        "squared_distance", "neighbour.call_id"
    )
    return pairs.withColumn(
        "neighbour_rank", F.row_number().over(distance_window)
    ).filter(F.col("neighbour_rank") <= k)


def majority_vote(votes: Column, k: int) -> Column:
    """Return 1 if more than half of the k votes are scam votes, otherwise 0."""
    return (votes * 2 > k).cast("int")


def count_votes(ranked: DataFrame, point_cols: Sequence[str], k: int) -> DataFrame:
    """Aggregate the output of ``rank_neighbours`` into ``scam_votes`` and the majority ``scam_flag`` per point."""
    votes = ranked.groupBy(*point_cols).agg(
        F.sum("neighbour.scam_flag").cast("int").alias("scam_votes")
    )
    return votes.withColumn("scam_flag", majority_vote(F.col("scam_votes"), k))


@dataclass(frozen=True)
class KnnModel:
    """A fitted classifier, or a family of classifiers that are searched together in one pass.

    In a family, ``by`` names the integer column holding the model id of each reference row or call,
    and ``scaling`` maps each model id to its scaling.
    """

    voters: DataFrame
    scaling: FeatureScaling | Mapping[int, FeatureScaling]
    k: int = DEFAULT_K
    by: str | None = None

    @classmethod
    def fit(
        cls, training: DataFrame, features: Sequence[str] = FEATURES, k: int = DEFAULT_K
    ) -> KnnModel:
        """Fit on the rows that have a ``scam_flag`` and all features. Duplicate rows are counted separately."""
        labelled_calls = materialize(
            filter_complete_calls(training, [*features, "scam_flag"]).select(
                "call_id", *features, "scam_flag"
            )
        )
        return cls.fit_stored(labelled_calls, features, k)

    @classmethod
    def fit_stored(
        cls,
        labelled_calls: DataFrame,
        features: Sequence[str] = FEATURES,
        k: int = DEFAULT_K,
    ) -> KnnModel:
        """Like ``fit``, for labelled, complete rows that are cheap to scan twice."""
        model = cls.fit_to_save(labelled_calls, features, k)
        return replace(model, voters=materialize(model.voters))

    @classmethod
    def fit_to_save(
        cls,
        labelled_calls: DataFrame,
        features: Sequence[str] = FEATURES,
        k: int = DEFAULT_K,
    ) -> KnnModel:
        """Like ``fit_stored``, but ``voters`` stays lazy until ``save`` writes it."""
        scaling = FeatureScaling.fit(labelled_calls, features)
        require_min_calls(scaling, k)
        return cls(
            keep_lowest_ids(
                labelled_calls.select("call_id", *features, "scam_flag"), features, k
            ),
            scaling,
            k,
        )

    @classmethod
    def fit_family(
        cls,
        labelled_calls: DataFrame,
        by: str,
        model_ids: Iterable[int],
        trains_on: Callable[[int, int], bool],
        k: int = DEFAULT_K,
    ) -> KnnModel:
        """Fit multiple models on overlapping training sets with no more scans than a single model needs.

        Args:
            labelled_calls: Materialized, labelled, complete calls, grouped into cohorts by the low-cardinality column ``by``.
            model_ids: Ids of the models to fit. Models with fewer than k training calls are skipped.
            trains_on: Predicate on ``(model_id, cohort)`` that is true if the model trains on the cohort.
        """
        cohort_scalings = FeatureScaling.fit_each(labelled_calls, by)
        cohorts_by_model = {
            model_id: [
                cohort for cohort in cohort_scalings if trains_on(model_id, cohort)
            ]
            for model_id in model_ids
        }
        scalings = {
            model_id: FeatureScaling.pooled(
                [cohort_scalings[cohort] for cohort in cohorts]
            )
            for model_id, cohorts in cohorts_by_model.items()
            if sum(cohort_scalings[cohort].n_calls for cohort in cohorts) >= k
        }
        model_id_exprs = [
            F.when(F.col(by).isin(cohorts_by_model[model_id]), model_id)
            for model_id in scalings
        ]
        candidates = keep_lowest_ids(
            labelled_calls.select("call_id", *FEATURES, "scam_flag", by),
            [by, *FEATURES],
            k,
        )
        exploded = candidates.withColumn(
            by, F.explode(F.array_compact(F.array(*model_id_exprs).cast("array<int>")))
        )
        return cls(
            materialize(keep_lowest_ids(exploded, [by, *FEATURES], k)), scalings, k, by
        )

    @classmethod
    def family(cls, models: Mapping[int, KnnModel], by: str) -> KnnModel:
        """Combine models with the same features and k into a family."""
        voters = [
            model.voters.withColumn(by, F.lit(model_id))
            for model_id, model in models.items()
        ]
        scalings = {model_id: model.scaling for model_id, model in models.items()}
        (k,) = {model.k for model in models.values()}
        return cls(reduce(DataFrame.unionByName, voters), scalings, k, by)

    def without(self, feature: str) -> KnnModel:
        """Return a single model equivalent to refitting on the same calls with ``feature`` ignored."""
        zeroed_voters = self.voters.withColumn(
            feature, F.lit(0).cast(self.voters.schema[feature].dataType)
        )
        return KnnModel(
            keep_lowest_ids(zeroed_voters, self.point, self.k),
            self.scaling.without(feature),
            self.k,
        )

    def save(self, path: str, token: str | None = None) -> None:
        """Save a single model (not a family) as a new version at ``path``."""
        save_model(
            self.voters.sparkSession,
            path,
            {"k": self.k, "scaling": asdict(self.scaling)},
            self.voters,
            token,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int = -1) -> KnnModel:
        """Load a saved model. ``version`` is zero-based and defaults to the latest."""
        parameters, voters = load_model(spark, path, version)
        return cls(voters, FeatureScaling(**parameters["scaling"]), parameters["k"])

    @property
    def point(self) -> list[str]:
        """The key columns that determine a prediction: the features, plus ``by`` for a family."""
        if self.by is None:
            return self.scaling.features
        return [self.by, *next(iter(self.scaling.values())).features]

    def points_of(self, calls: DataFrame) -> DataFrame:
        """Return the distinct feature points of the complete calls."""
        return filter_complete_calls(calls, self.point).select(*self.point).distinct()

    def nearest(self, points: DataFrame, slack: float = 1.0) -> DataFrame:
        """Return k rows per point with ``neighbour_rank``, ``neighbour`` and ``squared_distance``.

        ``points`` must be distinct, complete rows; extra columns are passed through. A ``slack`` above 1
        makes the search approximate: the k-th neighbour may be farther than the true one by up to that factor.
        """
        if self.by:
            points = points.filter(F.col(self.by).isin(list(self.scaling)))
        pairs = find_neighbour_candidates(
            points,
            self.voters,
            DistanceMetric(self.scaling, self.by),
            self.k,
            slack=slack,
        )
        return rank_neighbours(pairs, points.columns, self.k)

    def votes(self, points: DataFrame) -> DataFrame:
        """Add ``scam_votes`` and the predicted ``scam_flag`` to distinct, complete rows."""
        return count_votes(self.nearest(points), points.columns, self.k)

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``scam_votes`` and ``scam_flag`` to every call; both are null if a feature is missing.

        Existing columns with those names are replaced. ``calls`` is scanned twice, so pass a materialized table.
        """
        calls = calls.drop("scam_votes", "scam_flag")
        return lookup(calls, self.votes(self.points_of(calls)), self.point)

    def explain(self, calls: DataFrame, slack: float = 1.0) -> DataFrame:
        """Return k rows per complete call, with each neighbour's rank, id, distance and label."""
        neighbour = F.struct(
            "neighbour_rank",
            F.col("neighbour.call_id").alias("neighbour_id"),
            F.sqrt("squared_distance").alias("distance"),
            F.col("neighbour.scam_flag").alias("neighbour_flag"),
        )
        ranked = self.nearest(self.points_of(calls), slack)
        neighbours_by_point = ranked.groupBy(*self.point).agg(
            F.collect_list(neighbour).alias("neighbours")
        )
        return lookup(calls, neighbours_by_point, self.point, "inner").select(
            *calls.columns, F.inline("neighbours")
        )
