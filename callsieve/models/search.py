"""Exact nearest-neighbour search using window functions instead of a cross join.

Features are integers. The first, the *axis*, may take any value; the others have small ranges,
and each combination of their values defines a partition called a *lane*. Within a lane, distance
depends only on the axis, so a query point's nearest rows are adjacent to it in sort order. A single
window over the union of the training rows and the query points finds them.

1. Compute an upper bound on each point's k-th neighbour distance from k rows in its own lane.
2. Probe the lanes within that bound and keep the rows that fall inside it. An index of non-empty
   lanes prunes the empty ones, which can be very numerous for an outlier.

With dense training data, the second step probes only the point's own lane. When there are many
sparse lanes, a few intermediate passes with increasing radii tighten the bound first.

Both inputs must be deduplicated: distinct query points, and at most k training rows per point. A
lane then holds only a few rows per distinct axis value, however many calls share that value. If the
axis has enough distinct values for a lane to overload a task, it is range-partitioned into *bands*,
which are probed like lanes.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.models.scaling import FeatureScaling
from callsieve.operators.joins import LookupTable, counted_lookup

# Above this lane count, bounds are first tightened by probing the lanes within these scaled radii.
_MANY_LANES = 500
_WIDENING_RADII = (0.1, 0.4)

# Pad the search radius so that floating-point error cannot exclude a lane on its boundary.
_EDGE = 1 + 1e-9

# Approximate maximum number of training rows per window partition.
_BAND_ROWS = 500_000

# The lane index is keyed by buckets of 32 values (column ``stretch``) of the widest lane feature.
_STRETCH_BITS = 5

_UNBOUNDED = "double('Infinity')"


class DistanceMetric:
    """Build SQL for scaled Euclidean distance, using a single scaling or one per value of the column ``by``."""

    def __init__(
        self,
        scalings: FeatureScaling | Mapping[int, FeatureScaling],
        by: str | None = None,
    ):
        scalings_by_key = scalings if by else {None: scalings}

        def build_scaling_sql(value: Callable[[FeatureScaling], str]) -> str:
            sql_by_key = {
                key: value(scaling) for key, scaling in scalings_by_key.items()
            }
            if len(set(sql_by_key.values())) == 1:
                return next(iter(sql_by_key.values()))
            return f"CASE {by} {' '.join(f'WHEN {key} THEN {sql}' for key, sql in sql_by_key.items())} END"

        self.keys = [by] if by else []
        self.features = next(iter(scalings_by_key.values())).features
        self.axis, *self.lane_features = self.features
        self.lowest = {
            f: build_scaling_sql(lambda s, f=f: f"{s.lowest[f]}L")
            for f in self.features
        }
        self.highest = {
            f: build_scaling_sql(lambda s, f=f: f"{s.highest[f]}L")
            for f in self.features
        }
        self.unit = {
            f: build_scaling_sql(lambda s, f=f: f"{s.deviations[f] or 1.0!r}D")
            for f in self.features
        }
        # Ignore zero-variance features by replacing each point's value with the training constant.
        self.position = {
            f: build_scaling_sql(
                lambda s, f=f: f if s.lowest[f] < s.highest[f] else f"{s.lowest[f]}L"
            )
            for f in self.features
        }
        widths = {
            f: max(s.highest[f] - s.lowest[f] + 1 for s in scalings_by_key.values())
            for f in self.lane_features
        }
        n_lanes = math.prod(widths.values())
        self.narrowest_first = sorted(widths, key=widths.get)
        self.most_lanes = n_lanes * len(scalings_by_key)
        self.radii = _WIDENING_RADII if n_lanes > _MANY_LANES else ()
        self.axis_values = max(
            s.highest[self.axis] - s.lowest[self.axis] + 1
            for s in scalings_by_key.values()
        )

    def term(self, feature: str, value: str) -> str:
        """Return SQL for one feature's contribution to the squared distance.

        Subtracting before scaling ensures that equal differences tie exactly.
        """
        return f"pow((double({value}) - {self.position[feature]}) / {self.unit[feature]}, 2)"

    def squared_distance(self, neighbour: str) -> str:
        """Return SQL for the squared distance from the query point to a training row in the probed lane."""
        lane_terms = [self.term(f, f"lane_{f}") for f in self.lane_features]
        return " + ".join(
            [self.term(self.axis, f"{neighbour}.{self.axis}"), *lane_terms]
        )

    def own_lane(self, points: DataFrame) -> DataFrame:
        """Add lane key columns derived from each point's own features."""
        return points.selectExpr(
            "*", *[f"{self.position[f]} AS lane_{f}" for f in self.lane_features]
        )

    def lanes_within(
        self,
        points: DataFrame,
        squared_radius: str,
        join_lane_index: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return one row per point and non-empty lane within the radius, with the remaining axis radius as ``reach``.

        The narrower lane features are exploded by value, the widest only by bucket.
        ``join_lane_index`` joins those buckets to their lanes that contain a training row.
        """
        remaining_sq_radius = f"{squared_radius} * {_EDGE!r}D"
        for f in self.narrowest_first:
            position = self.position[f]
            feature_radius = (
                f"sqrt(greatest({remaining_sq_radius}, 0)) * {self.unit[f]}"
            )
            range_start = f"ceil(greatest({position} - {feature_radius}, {self.lowest[f]})) AS lanes_from"
            range_end = f"floor(least({position} + {feature_radius}, {self.highest[f]})) AS lanes_to"
            points = points.selectExpr("*", range_start, range_end)
            if f != self.narrowest_first[-1]:
                points = points.selectExpr(
                    "*", f"{_explode_range_sql('lanes_from', 'lanes_to')} AS lane_{f}"
                )
            else:
                buckets = points.selectExpr(
                    "*",
                    f"{_explode_range_sql(_lane_bucket_sql('lanes_from'), _lane_bucket_sql('lanes_to'))} AS stretch",
                )
                points = join_lane_index(buckets).filter(
                    f"lane_{f} BETWEEN lanes_from AND lanes_to"
                )
            points = points.drop("lanes_from", "lanes_to", "stretch")
            remaining_sq_radius = f"{remaining_sq_radius} - {self.term(f, f'lane_{f}')}"
        return points.selectExpr(
            "*",
            f"sqrt(greatest({remaining_sq_radius}, 0)) * {self.unit[self.axis]} AS reach",
        )


def _lane_bucket_sql(lane: str) -> str:
    return f"shiftright(bigint({lane}), {_STRETCH_BITS})"


def _explode_range_sql(first: str, last: str) -> str:
    return f"explode(if(lanes_from <= lanes_to, sequence({first}, {last}), array()))"


def _compute_band_boundaries(
    training: DataFrame, metric: DistanceMetric, keys: Sequence[str], k: int
) -> list[float]:
    """Return axis quantiles that split the training rows into even bands, or none if every lane fits in one band."""
    if metric.axis_values * k <= _BAND_ROWS:
        return []
    max_lane_rows = (
        training.groupBy(*keys, *metric.lane_features)
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    n_bands = max_lane_rows // _BAND_ROWS + 1
    probabilities = [i / n_bands for i in range(1, n_bands)]
    return (
        sorted(set(training.approxQuantile(metric.axis, probabilities, 0.1 / n_bands)))
        if probabilities
        else []
    )


class _LaneIndex:
    """Training rows partitioned by lane, for finding the rows adjacent to a query point in axis order."""

    def __init__(
        self, training: DataFrame, metric: DistanceMetric, same: Sequence[str], k: int
    ):
        keys = [*metric.keys, *same]
        self.cuts = _compute_band_boundaries(training, metric, keys, k)
        extra_columns = [
            name for name in training.columns if name not in (*keys, *metric.features)
        ]
        self.rows = training.selectExpr(
            *keys,
            *[f"{f} AS lane_{f}" for f in metric.lane_features],
            f"{metric.axis} AS along",
            f"{self._band_of(metric.axis)} AS band",
            f"struct({', '.join([metric.axis, *extra_columns])}) AS neighbour",
        )
        partition_columns = [
            *keys,
            *[f"lane_{f}" for f in metric.lane_features],
            *["band"] * bool(self.cuts),
        ]
        self.lane = (
            f"PARTITION BY {', '.join(partition_columns)}" if partition_columns else ""
        )
        self.space = metric
        self.keys = keys
        self.k = k

    @cached_property
    def _join_with_index(self) -> Callable[[DataFrame], DataFrame]:
        *narrow_columns, widest_column = [
            f"lane_{f}" for f in self.space.narrowest_first
        ]
        index = (
            self.rows.select(*self.keys, *narrow_columns, widest_column)
            .distinct()
            .withColumn("stretch", F.expr(_lane_bucket_sql(widest_column)))
        )
        join_keys = [*self.keys, *narrow_columns, "stretch"]
        if self.keys == self.space.keys:
            return partial(
                counted_lookup,
                table=index,
                n_rows=self.space.most_lanes,
                on=join_keys,
                how="inner",
            )
        return partial(LookupTable(index).attach, on=join_keys, how="inner")

    def within(self, points: DataFrame, squared_radius: str) -> DataFrame:
        """Return one row per point and non-empty lane within the radius."""
        return self.space.lanes_within(
            points, squared_radius, lambda buckets: self._join_with_index(buckets)
        )

    def _band_of(self, value: str) -> str:
        boundaries_sql = ", ".join(f"{boundary!r}D" for boundary in self.cuts)
        return (
            f"size(filter(array({boundaries_sql}), cut -> cut <= {value}))"
            if boundaries_sql
            else "0"
        )

    def _with(self, probes: DataFrame, axis_radius: str = "0D") -> DataFrame:
        """Union the training rows with the probes, replicating each probe to every band within ``axis_radius``."""
        axis_position = self.space.position[self.space.axis]
        first_band, last_band = (
            self._band_of(f"{axis_position} {sign} {axis_radius}") for sign in "-+"
        )
        band_sql = f"explode(sequence({first_band}, {last_band}))" if self.cuts else "0"
        banded_probes = probes.selectExpr(
            "*", f"{axis_position} AS along", f"{band_sql} AS band"
        ).drop("reach")
        return banded_probes.unionByName(self.rows, allowMissingColumns=True)

    def bound_in_own_lane(self, points: DataFrame, limit: str) -> DataFrame:
        """Add ``bound``, an upper bound on the k-th squared distance, capped at ``limit``.

        It is the smallest squared distance that covers k preceding rows, k following rows, or half on each side.
        """

        def offset_distance_sql(window_function: str, offset: int) -> str:
            axis_value = f"{window_function}(neighbour.{self.space.axis}, {offset}) IGNORE NULLS OVER ({self.lane} ORDER BY along)"
            return (
                f"coalesce({self.space.term(self.space.axis, axis_value)}, {_UNBOUNDED})"
                if offset
                else "0"
            )

        splits = {(self.k, 0), (self.k // 2, self.k - self.k // 2), (0, self.k)}
        candidate_bounds = [
            f"greatest({offset_distance_sql('lag', n_preceding)}, {offset_distance_sql('lead', n_following)})"
            for n_preceding, n_following in sorted(splits)
        ]
        bound_sql = f"least({', '.join(candidate_bounds)}, {limit}) AS bound"
        bounded_points = self._with(self.space.own_lane(points)).selectExpr(
            *points.columns, "neighbour", bound_sql
        )
        return bounded_points.filter("neighbour IS NULL").drop("neighbour")

    def visit(self, points: DataFrame, squared_radius: str) -> DataFrame:
        """Return the rows of ``within`` with ``around``, the training rows adjacent to the point in that lane.

        Training rows with equal features are sorted ascending by their extra columns. So k following rows
        suffice, but k - 1 additional preceding rows are needed to include the lowest ones at the farthest point.
        """
        rows_before_sql = f"count(neighbour) OVER ({self.lane} ORDER BY along, neighbour ROWS UNBOUNDED PRECEDING)"
        neighbour_frame = f"ORDER BY rows_before RANGE BETWEEN {2 * self.k - 2} PRECEDING AND {self.k} FOLLOWING"
        return (
            self._with(self.within(points, squared_radius), "reach")
            .selectExpr("*", f"{rows_before_sql} AS rows_before")
            .selectExpr(
                "*",
                f"collect_list(neighbour) OVER ({self.lane} {neighbour_frame}) AS around",
            )
            .filter("neighbour IS NULL")
            .drop("neighbour")
        )

    def tighten(self, bounded_points: DataFrame, squared_radius: str) -> DataFrame:
        """Lower ``bound`` to the k-th squared distance among the lanes within the radius."""
        nearest_sql = f"slice(sort_array(transform(around, r -> {self.space.squared_distance('r')})), 1, {self.k})"
        kth_distance = F.expr(
            f"get(sort_array(flatten(collect_list(nearest))), {self.k - 1})"
        )
        probes = self.visit(bounded_points, squared_radius).selectExpr(
            *bounded_points.columns, f"{nearest_sql} AS nearest"
        )
        # Union the input back in to keep points whose lanes within the radius are all empty.
        kth_distances = (
            probes.unionByName(bounded_points, allowMissingColumns=True)
            .groupBy(*bounded_points.columns)
            .agg(kth_distance.alias("kth"))
        )
        return kth_distances.withColumn("bound", F.least("bound", "kth")).drop("kth")


def find_neighbour_candidates(
    points: DataFrame,
    training: DataFrame,
    metric: DistanceMetric,
    k: int,
    same: Sequence[str] = (),
    limit: str = _UNBOUNDED,
    slack: float = 1.0,
) -> DataFrame:
    """Pair each query point with a small set of candidate training rows that includes its k nearest.

    The first row of every training point tied with the k-th nearest row is also included.

    Args:
        points: Distinct rows with all features. Other columns pass through.
        training: Features and extra columns, the first of which breaks ties between equal points.
        same: Columns on which a point and its neighbours must match.
        limit: Column of ``points`` with the maximum squared distance to a neighbour.
        slack: Approximation factor. Above 1, skips lanes that could only reduce the k-th distance
            by less than this factor.

    Returns:
        The columns of ``points``, ``neighbour`` (a struct of the axis and the extra columns) and
        ``squared_distance``.
    """
    lane_index = _LaneIndex(training, metric, same, k)
    bounded_points = lane_index.bound_in_own_lane(points, limit)
    searched_sq_radius = 0.0
    for radius in metric.radii:
        # A bound within the radius already searched is final, so that point probes only its own lane.
        bounded_points = lane_index.tighten(
            bounded_points,
            f"if(bound > {searched_sq_radius!r}D, least(bound, {radius**2!r}D), 0)",
        )
        searched_sq_radius = radius**2
    return (
        lane_index.visit(
            bounded_points,
            f"greatest(bound / {slack**2!r}D, least(bound, {searched_sq_radius!r}D))",
        )
        .selectExpr("*", "explode(around) AS neighbour")
        .selectExpr(
            *bounded_points.columns,
            "neighbour",
            f"{metric.squared_distance('neighbour')} AS squared_distance",
        )
        .filter("squared_distance <= bound")
        .drop("bound")
    )
