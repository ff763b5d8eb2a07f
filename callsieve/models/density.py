"""Neighbourhood scam rates and k-distance outliers. Both metrics are independent of tie-breaking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsieve.models.knn import DEFAULT_K, require_min_calls
from callsieve.models.scaling import FeatureScaling
from callsieve.models.search import DistanceMetric, find_neighbour_candidates
from callsieve.operators.features import filter_complete_calls
from callsieve.operators.joins import lookup
from callsieve.schemas import FEATURES


def _find_neighbourhoods(
    points: DataFrame, weighted_points: DataFrame, scaling: FeatureScaling, k: int
) -> DataFrame:
    """Pair each query point with all weighted points within the distance of its k-th nearest call."""
    pairs = find_neighbour_candidates(
        points, weighted_points, DistanceMetric(scaling), k
    )
    distance_window = Window.partitionBy(*FEATURES).orderBy("squared_distance")
    has_k_calls = F.sum("neighbour.n_calls").over(distance_window) >= k
    radius = F.min(F.when(F.col("enough"), F.col("squared_distance"))).over(
        Window.partitionBy(*FEATURES)
    )
    return (
        pairs.withColumn("enough", has_k_calls)
        .withColumn("radius", radius)
        .filter("squared_distance <= radius")
    )


def with_neighbourhood_rate(
    calls: DataFrame, training: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the complete calls with ``n_neighbours`` and ``scam_rate`` over their k nearest training calls.

    All calls tied with the k-th nearest are included. ``training`` must contain labelled, complete
    calls. Both inputs are scanned twice, so pass materialized tables.
    """
    scaling = FeatureScaling.fit(training)
    require_min_calls(scaling, k)
    weighted_points = training.groupBy(*FEATURES).agg(
        F.count("*").alias("n_calls"), F.sum("scam_flag").alias("n_scam")
    )
    rates = (
        _find_neighbourhoods(
            filter_complete_calls(calls).select(*FEATURES).distinct(),
            weighted_points,
            scaling,
            k,
        )
        .groupBy(*FEATURES)
        .agg(
            F.sum("neighbour.n_calls").alias("n_neighbours"),
            F.sum("neighbour.n_scam").alias("n_scam"),
        )
        .select(
            *FEATURES,
            "n_neighbours",
            (F.col("n_scam") / F.col("n_neighbours")).alias("scam_rate")
        )
    )
    return lookup(calls, rates, FEATURES, "inner")


def find_top_outliers(
    calls: DataFrame, top_n: int = 100, k: int = DEFAULT_K
) -> DataFrame:
    """Return the ``top_n`` calls with the largest distance to their k-th nearest other call.

    ``calls`` should be materialized. The result has ``outlier_rank``, ``call_id`` and ``distance``,
    and is empty unless there are more than k complete calls.
    """
    calls = filter_complete_calls(calls)
    scaling = FeatureScaling.fit(calls)
    if scaling.n_calls <= k:
        return calls.sparkSession.createDataFrame(
            [], "outlier_rank int, call_id string, distance double"
        )
    weighted_points = calls.groupBy(*FEATURES).agg(F.count("*").alias("n_calls"))
    # Each call matches itself at distance 0, so search for k + 1 neighbours to get k others.
    neighbourhoods = _find_neighbourhoods(
        weighted_points.select(*FEATURES), weighted_points, scaling, k + 1
    ).groupBy(*FEATURES)
    distances = neighbourhoods.agg(F.sqrt(F.max("radius")).alias("distance"))
    sort_cols = [F.desc("distance"), "call_id"]
    outliers = (
        lookup(calls, distances, FEATURES, "inner").orderBy(*sort_cols).limit(top_n)
    )
    return outliers.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("outlier_rank"),
        "call_id",
        "distance",
    )
