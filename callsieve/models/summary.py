"""An incrementally maintained summary of the training calls that supports inserts and deletes.

For each feature point it stores call counts per label, which give the exact scaling, and a
``reserve``: the point's lowest call ids, the first k of which are the k-NN voters. When a corrected
flag moves a voter to another point, the next id in the reserve replaces it. The reserve is always a
prefix of the point's sorted ids, so the model is identical to a full refit. The summary's size scales
with the number of points, not the number of calls.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.models.knn import KnnModel, keep_lowest_ids
from callsieve.models.scaling import FeatureScaling
from callsieve.operators.joins import lookup
from callsieve.operators.metrics import count_labels
from callsieve.schemas import FEATURES
from callsieve.sources.scratch import materialize, materialize_measured

# Each point's reserve holds up to k times this many call ids.
RESERVE_PER_VOTER = 6

_POINT_COLUMNS = list(FEATURES)
_TRAINING_COLUMNS = [*FEATURES, "call_id", "scam_flag"]
_N_CALLS_SQL = "n_scam + n_honest"


def _with_reserves(label_counts: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    lowest_ids_by_point = keep_lowest_ids(
        candidates, _POINT_COLUMNS, k * RESERVE_PER_VOTER
    ).groupBy(*_POINT_COLUMNS)
    reserves = lowest_ids_by_point.agg(
        F.sort_array(F.collect_list(F.struct("call_id", "scam_flag"))).alias("reserve")
    )
    return label_counts.join(reserves, _POINT_COLUMNS, "left").withColumn(
        "reserve", F.coalesce("reserve", F.array())
    )


@dataclass(frozen=True)
class TrainingSummary:
    """Training aggregates for a k-NN classifier. ``points`` has the features, ``n_scam``, ``n_honest`` and ``reserve``."""

    points: DataFrame
    k: int

    @classmethod
    def of(cls, training_calls: DataFrame, k: int) -> TrainingSummary:
        """Build a summary from materialized, labelled, complete calls. Duplicate rows are counted individually."""
        return cls(
            _with_reserves(
                count_labels(training_calls, _POINT_COLUMNS),
                training_calls.select(*_TRAINING_COLUMNS),
                k,
            ),
            k,
        )

    def stored(self) -> TrainingSummary:
        """Return this summary materialized to scratch storage."""
        return TrainingSummary(materialize(self.points), self.k)

    def revised(
        self,
        added: DataFrame,
        removed: DataFrame,
        load_all_calls: Callable[[], DataFrame],
    ) -> TrainingSummary:
        """Apply added and removed calls and return a materialized summary.

        Args:
            removed: Calls to delete. They must already be counted in this summary.
            load_all_calls: Returns all current training calls. It is called only if a point loses
                nearly its whole reserve in one update, and the scan is filtered to the affected points.
        """
        negated_counts = count_labels(removed, _POINT_COLUMNS).selectExpr(
            *_POINT_COLUMNS, "-n_scam AS n_scam", "-n_honest AS n_honest"
        )
        combined_counts = (
            self.points.drop("reserve")
            .unionByName(count_labels(added, _POINT_COLUMNS))
            .unionByName(negated_counts)
        )
        label_counts = combined_counts.groupBy(*_POINT_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in ("n_scam", "n_honest")]
        )

        # Exclude new calls past the last id of a truncated reserve, because their rank is unknown.
        truncated_points = self.points.filter(f"size(reserve) < {_N_CALLS_SQL}")
        max_reserve_ids = truncated_points.selectExpr(
            *_POINT_COLUMNS, "element_at(reserve, -1).call_id AS horizon"
        )
        new_candidates = (
            lookup(added, max_reserve_ids, _POINT_COLUMNS)
            .filter("call_id <= coalesce(horizon, call_id)")
            .select(*_TRAINING_COLUMNS)
        )
        retained_candidates = self.points.select(
            *_POINT_COLUMNS, F.inline("reserve")
        ).exceptAll(removed.select(*_TRAINING_COLUMNS))
        points = _with_reserves(
            label_counts.filter(f"{_N_CALLS_SQL} > 0"),
            retained_candidates.unionByName(new_candidates),
            self.k,
        )

        needs_refill = F.expr(f"size(reserve) < least({self.k}, {_N_CALLS_SQL})")
        points, metrics = materialize_measured(points, short=F.count_if(needs_refill))
        if not metrics["short"]:
            return TrainingSummary(points, self.k)
        depleted_points = points.filter(needs_refill).drop("reserve")
        refill_calls = lookup(
            load_all_calls().select(*_TRAINING_COLUMNS),
            depleted_points.select(*_POINT_COLUMNS),
            _POINT_COLUMNS,
            "semi",
        )
        return TrainingSummary(
            points.filter(~needs_refill).unionByName(
                _with_reserves(depleted_points, refill_calls, self.k)
            ),
            self.k,
        )

    def scaling(self) -> FeatureScaling:
        """Compute the feature scaling from exact integer sums, so it is bit-identical for any update order."""

        def build_moments_sql(feature: str) -> str:
            # Split each value into two 32-bit halves so that the sums of squares cannot overflow.
            high, low = (
                f"CAST({half} AS DECIMAL(10))"
                for half in (f"{feature} DIV {2**32}", f"{feature} % {2**32}")
            )
            factors = [
                high,
                low,
                f"{high} * {high}",
                f"{high} * {low}",
                f"{low} * {low}",
            ]
            sums = ", ".join(
                f"sum(CAST({_N_CALLS_SQL} AS DECIMAL(18)) * {factor})"
                for factor in factors
            )
            return f"struct(min({feature}), max({feature}), array({sums})) AS {feature}"

        stats = self.points.selectExpr(
            f"sum({_N_CALLS_SQL}) AS n_calls", *map(build_moments_sql, FEATURES)
        ).first()
        if not (n := stats.n_calls):
            return FeatureScaling.empty()
        means = {}
        stddevs = {}
        min_values = {}
        max_values = {}
        for feature in FEATURES:
            min_values[feature], max_values[feature], sums = stats[feature]
            high, low, high_high, high_low, low_low = map(int, sums)
            total = (high << 32) + low
            sum_of_squares = (high_high << 64) + (high_low << 33) + low_low
            means[feature] = total / n
            stddevs[feature] = math.sqrt(
                Fraction(n * sum_of_squares - total**2, n * (n - 1) or 1)
            )
        return FeatureScaling(n, means, stddevs, min_values, max_values)

    def voters(self) -> DataFrame:
        """Return the id, features and label of the k calls with the lowest ids at each point."""
        voters = self.points.select(
            *_POINT_COLUMNS, F.inline(F.slice("reserve", 1, self.k))
        )
        return voters.select("call_id", *_POINT_COLUMNS, "scam_flag")

    def model(self) -> KnnModel | None:
        """Build the k-NN classifier, or return None if there are fewer than k calls."""
        scaling = self.scaling()
        return (
            KnnModel(self.voters(), scaling, self.k)
            if scaling.n_calls >= self.k
            else None
        )
