"""A k-nearest-neighbour classifier that prefers neighbours from the caller's town.

A ``source_location`` mismatch adds a fixed penalty to the squared distance. It is enough to search
the k nearest calls in the same town and the k nearest globally, because a call from another town is
outranked by every call with a smaller unpenalised distance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.models.knn import (
    DEFAULT_K,
    KnnModel,
    count_votes,
    keep_lowest_ids,
    rank_neighbours,
    require_min_calls,
)
from callsieve.models.scaling import FeatureScaling
from callsieve.models.search import DistanceMetric, find_neighbour_candidates
from callsieve.operators.features import filter_complete_calls
from callsieve.operators.joins import lookup, null_safe_key
from callsieve.schemas import FEATURES
from callsieve.sources.scratch import materialize

_TOWN_POINT_COLUMNS = ("town_key", *FEATURES)


def _with_town_key(calls: DataFrame) -> DataFrame:
    return calls.withColumn("town_key", null_safe_key(F.col("source_location")))


@dataclass(frozen=True)
class LocationKnnModel:
    """A global k-NN model whose reference rows carry a town key, plus the reference rows for each town."""

    anywhere: KnnModel
    town_voters: DataFrame
    penalty: float

    @classmethod
    def fit(
        cls, training: DataFrame, k: int = DEFAULT_K, penalty: float = 1.0
    ) -> LocationKnnModel:
        """Fit on the rows that have a ``scam_flag`` and all features; ``source_location`` may be null."""
        labelled_calls = filter_complete_calls(
            _with_town_key(training), [*FEATURES, "scam_flag"]
        )
        labelled_calls = materialize(
            labelled_calls.select("call_id", *FEATURES, "scam_flag", "town_key")
        )
        scaling = FeatureScaling.fit(labelled_calls)
        require_min_calls(scaling, k)
        town_voters = materialize(
            keep_lowest_ids(labelled_calls, _TOWN_POINT_COLUMNS, k)
        )
        global_model = KnnModel(
            materialize(keep_lowest_ids(town_voters, FEATURES, k)), scaling, k
        )
        return cls(global_model, town_voters, penalty)

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``scam_votes`` and ``scam_flag`` to a materialized table; both are null if a feature is missing."""
        k = self.anywhere.k
        metric = DistanceMetric(self.anywhere.scaling)
        calls = _with_town_key(calls.drop("scam_votes", "scam_flag"))
        town_points = (
            filter_complete_calls(calls).select(*_TOWN_POINT_COLUMNS).distinct()
        )
        points = lookup(town_points, self._nearest_anywhere(calls), FEATURES, "inner")

        same_town_pairs = find_neighbour_candidates(
            points.drop("anywhere"),
            self.town_voters,
            metric,
            k,
            same=["town_key"],
            limit="farthest",
        )
        cross_town_pairs = points.select(
            *_TOWN_POINT_COLUMNS, F.inline("anywhere")
        ).filter("neighbour.town_key != town_key")
        neighbour = F.struct("neighbour.call_id", "neighbour.scam_flag").alias(
            "neighbour"
        )
        pair_cols = [*_TOWN_POINT_COLUMNS, neighbour, "squared_distance"]
        ranked = rank_neighbours(
            same_town_pairs.select(pair_cols).unionByName(
                cross_town_pairs.select(pair_cols)
            ),
            _TOWN_POINT_COLUMNS,
            k,
        )
        return lookup(
            calls, count_votes(ranked, _TOWN_POINT_COLUMNS, k), _TOWN_POINT_COLUMNS
        ).drop("town_key")

    def _nearest_anywhere(self, calls: DataFrame) -> DataFrame:
        """Return each point's k global nearest neighbours, all penalised, and their maximum squared distance."""
        nearest = self.anywhere.nearest(self.anywhere.points_of(calls))
        penalised = nearest.withColumn(
            "squared_distance", F.col("squared_distance") + self.penalty
        )
        return penalised.groupBy(*FEATURES).agg(
            F.collect_list(F.struct("neighbour", "squared_distance")).alias("anywhere"),
            F.max("squared_distance").alias("farthest"),
        )
