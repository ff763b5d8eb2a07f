"""Deterministic k-means clustering of calls on scaled features.

MLlib's k-means is randomly initialised and its result depends on the partitioning. This implementation
starts from the groups formed by the two flags and splits the cluster with the largest error until there
are enough. No step can increase the squared error, and all sums are exact, so every run gives the same clusters.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callsieve.models.scaling import FeatureScaling
from callsieve.models.store import load_model, save_model
from callsieve.operators.features import filter_complete_calls
from callsieve.schemas import FEATURES
from callsieve.sources.scratch import materialize

Centroid = dict[str, float]


def _cluster_aggregates() -> list[Column]:
    """Return the aggregates over weighted points needed for a cluster's centroid, variance and range."""

    def build_feature_struct(template: str) -> str:
        return (
            "struct("
            + ", ".join(f"{template.format(f)} AS {f}" for f in FEATURES)
            + ")"
        )

    # To avoid overflow, split each 64-bit value into 32-bit halves and sum its square as three partial products.
    high = "CAST(shiftright(bigint({0}), 32) AS DECIMAL(10, 0))"
    low = "CAST(bigint({0}) & 4294967295 AS DECIMAL(10, 0))"
    partial_sums = ", ".join(
        f"sum({a} * {b} * n_calls)" for a, b in ((high, high), (high, low), (low, low))
    )
    return [
        F.sum("n_calls").alias("n_calls"),
        F.expr(
            build_feature_struct("sum(CAST({0} AS DECIMAL(38, 0)) * n_calls)")
        ).alias("sums"),
        F.expr(build_feature_struct(f"array({partial_sums})")).alias("squares"),
        F.expr(build_feature_struct("min({0})")).alias("lowest"),
        F.expr(build_feature_struct("max({0})")).alias("highest"),
    ]


def _compute_centroid(cluster: Row) -> Centroid:
    return {f: int(cluster.sums[f]) / cluster.n_calls for f in FEATURES}


def _variance(cluster: Row, feature: str) -> float:
    high, cross, low = map(int, cluster.squares[feature])
    n = cluster.n_calls
    total = int(cluster.sums[feature])
    sum_of_squares = (high << 64) + (cross << 33) + low
    return (n * sum_of_squares - total**2) / n**2


def _propose_split_centroid(
    clusters: list[Row], scaling: FeatureScaling
) -> Centroid | None:
    """Pick the cluster and feature with the largest squared error, and offset that centroid by one standard deviation."""
    candidates = [
        (cluster, f)
        for cluster in clusters
        for f in FEATURES
        if cluster.lowest[f] < cluster.highest[f]
    ]
    if not candidates:
        return None
    cluster, f = max(
        candidates,
        key=lambda pair: pair[0].n_calls
        * _variance(*pair)
        / scaling.deviations[pair[1]] ** 2,
    )
    centroid = _compute_centroid(cluster)
    longer_tail_direction = cluster.highest[f] + cluster.lowest[f] - 2 * centroid[f]
    return {
        **centroid,
        f: centroid[f]
        + math.copysign(math.sqrt(_variance(cluster, f)), longer_tail_direction),
    }


@dataclass(frozen=True)
class CallClusters:
    """Cluster centroids in unscaled feature units, and the scaling used to compute distances to them."""

    scaling: FeatureScaling
    means: list[Centroid]

    @classmethod
    def fit(
        cls, calls: DataFrame, num_clusters: int = 8, tolerance: float = 0.005
    ) -> CallClusters:
        """Fit on a materialised table until another iteration would reassign at most ``tolerance`` of the calls.

        The model has fewer than ``num_clusters`` clusters only if there are fewer distinct feature points.
        """
        if num_clusters < 4:
            raise ValueError("the two flags alone already form four clusters")
        scaling = FeatureScaling.fit(calls).rounded()
        points_df = materialize(
            filter_complete_calls(calls)
            .groupBy(*FEATURES)
            .agg(F.count("*").alias("n_calls"))
        )
        initial_assignment = F.col("is_repeated_numeric") * 2 + F.col(
            "is_odd_hour_numeric"
        )
        clusters = sorted(
            points_df.groupBy(initial_assignment.alias("cluster"))
            .agg(*_cluster_aggregates())
            .collect()
        )
        model = cls(scaling, [])
        assignment = initial_assignment
        aggregates = _cluster_aggregates()
        while clusters:
            new_centroid = (
                _propose_split_centroid(clusters, scaling)
                if len(clusters) < num_clusters
                else None
            )
            next_model = cls(
                scaling,
                [_compute_centroid(cluster) for cluster in clusters]
                + ([new_centroid] if new_centroid else []),
            )
            next_assignment = next_model.nearest()
            n_reassigned = F.sum(
                F.when(F.col("cluster") != assignment, F.col("n_calls")).otherwise(0)
            ).alias("moved")
            grouped = points_df.withColumn("cluster", next_assignment).groupBy(
                "cluster"
            )
            clusters = sorted(grouped.agg(*aggregates, n_reassigned).collect())
            converged = (
                sum(cluster.moved for cluster in clusters)
                <= tolerance * scaling.n_calls
            )
            if (
                converged
                and not new_centroid
                and len(model.means) == len(next_model.means)
            ):
                break
            model, assignment = next_model, next_assignment
        return model

    def nearest(self) -> Column:
        """Return the index of the nearest centroid. Ties go to the lower index."""
        if not self.means:
            return F.lit(None).cast("int")
        stddevs = {f: stddev for f, stddev in self.scaling.deviations.items() if stddev}
        distance_sql = (
            " + ".join(
                f"pow(({f} - mean.{f}) / {stddev!r}D, 2)"
                for f, stddev in stddevs.items()
            )
            or "0"
        )
        # In a single array the centroids are data rather than code, so fit iterations reuse the generated code.
        centroids_sql = ", ".join(
            f"struct({', '.join(f'{centroid[f]!r}D AS {f}' for f in centroid)})"
            for centroid in self.means
        )
        candidates_sql = f"transform(array({centroids_sql}), (mean, number) -> struct({distance_sql} AS distance, number))"
        return F.expr(f"array_min({candidates_sql}).number")

    def assign(self, calls: DataFrame) -> DataFrame:
        """Return the calls that have all features, with a ``cluster`` column added."""
        return filter_complete_calls(calls).withColumn("cluster", self.nearest())

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CallClusters:
        parameters, _ = load_model(spark, path)
        return cls(FeatureScaling(**parameters["scaling"]), parameters["means"])
