"""Feature scaling: divide each feature by its sample standard deviation, without centring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callsieve.models.store import load_model, save_model
from callsieve.operators.features import (
    FEATURE_NAMES,
    filter_complete_calls,
    has_all_features,
)
from callsieve.schemas import FEATURES

# SQL aggregate template for each per-feature field of ``FeatureScaling``.
_STATISTIC_SQL = {
    "means": "avg({})",
    "deviations": "coalesce(stddev_samp({}), 0)",
    "lowest": "min({})",
    "highest": "max({})",
}


def _feature_aggregates(features: Sequence[str]) -> list[Column]:
    fields = {
        name: ", ".join(f"{template.format(f)} AS {f}" for f in features)
        for name, template in _STATISTIC_SQL.items()
    }
    return [
        F.count("*").alias("n_calls"),
        *[F.expr(f"struct({sql}) AS {name}") for name, sql in fields.items()],
    ]


def feature_deviations(
    calls: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per feature with its standard deviation over the complete calls (0 for fewer than two calls)."""
    stddevs = (
        filter_complete_calls(calls, features)
        .agg(*_feature_aggregates(features))
        .select("n_calls", "deviations.*")
    )
    return stddevs.unpivot("n_calls", list(features), "feature", "stddev").select(
        "feature", "n_calls", "stddev"
    )


@dataclass(frozen=True)
class FeatureScaling:
    """Per-feature statistics of the training calls: mean, standard deviation, minimum and maximum."""

    n_calls: int
    means: dict[str, float]
    deviations: dict[str, float]
    lowest: dict[str, int]
    highest: dict[str, int]

    @classmethod
    def fit(
        cls, calls: DataFrame, features: Sequence[str] = FEATURES
    ) -> FeatureScaling:
        """Compute statistics over the calls that have all features. Only the aggregates are collected to the driver."""
        return cls._of(
            filter_complete_calls(calls, features)
            .agg(*_feature_aggregates(features))
            .first()
        )

    @classmethod
    def fit_each(
        cls, calls: DataFrame, by: str, features: Sequence[str] = FEATURES
    ) -> dict[int, FeatureScaling]:
        """Fit one scaling per value of ``by``, a low-cardinality column such as a fold or a week."""
        rows = (
            filter_complete_calls(calls, features)
            .groupBy(by)
            .agg(*_feature_aggregates(features))
            .collect()
        )
        return {row[by]: cls._of(row) for row in rows}

    @classmethod
    def _of(cls, row: Row) -> FeatureScaling:
        return cls(row.n_calls, **{name: row[name].asDict() for name in _STATISTIC_SQL})

    @classmethod
    def pooled(cls, scalings: Sequence[FeatureScaling]) -> FeatureScaling:
        """Merge scalings fitted on disjoint, non-empty sets of calls into the scaling of their union."""
        n_calls = sum(scaling.n_calls for scaling in scalings)
        features = scalings[0].features
        min_values = {
            f: min(scaling.lowest[f] for scaling in scalings) for f in features
        }
        max_values = {
            f: max(scaling.highest[f] for scaling in scalings) for f in features
        }
        means = {
            f: math.fsum(scaling.n_calls * scaling.means[f] for scaling in scalings)
            / n_calls
            for f in features
        }

        def combined_stddev(f: str) -> float:
            ss_within = math.fsum(
                (scaling.n_calls - 1) * scaling.deviations[f] ** 2
                for scaling in scalings
            )
            ss_between = math.fsum(
                scaling.n_calls * (scaling.means[f] - means[f]) ** 2
                for scaling in scalings
            )
            return (
                math.sqrt((ss_within + ss_between) / (n_calls - 1))
                if min_values[f] < max_values[f]
                else 0.0
            )

        return cls(
            n_calls,
            means,
            {f: combined_stddev(f) for f in features},
            min_values,
            max_values,
        )

    @classmethod
    def empty(cls, features: Sequence[str] = FEATURES) -> FeatureScaling:
        """Return the scaling for an empty dataset, with all statistics set to 0."""
        return cls(0, **{name: dict.fromkeys(features, 0) for name in _STATISTIC_SQL})

    def plus(self, other: FeatureScaling) -> FeatureScaling:
        """Merge this scaling with another. Either may be empty."""
        if self.n_calls and other.n_calls:
            return FeatureScaling.pooled([self, other])
        return self if self.n_calls else other

    def rounded(self, digits: int = 9) -> FeatureScaling:
        """Round standard deviations to ``digits`` significant digits to remove noise from task summation order."""
        return replace(
            self,
            deviations={
                f: float(f"{value:.{digits}g}") for f, value in self.deviations.items()
            },
        )

    def only(self, features: Sequence[str]) -> FeatureScaling:
        """Return a copy restricted to the given features."""
        return replace(
            self,
            **{
                name: {f: getattr(self, name)[f] for f in features}
                for name in _STATISTIC_SQL
            },
        )

    def without(self, feature: str) -> FeatureScaling:
        """Return a copy that treats ``feature`` as a constant 0."""
        return replace(
            self,
            **{name: {**getattr(self, name), feature: 0} for name in _STATISTIC_SQL},
        )

    @property
    def features(self) -> list[str]:
        return list(self.deviations)

    def scaled(self, feature: str) -> Column:
        """Return the scaled feature column, or 0 if the feature was constant in training."""
        stddev = self.deviations[feature]
        return F.col(feature) / stddev if stddev else F.lit(0.0)

    def transform(self, calls: DataFrame) -> DataFrame:
        """Add a ``scaled_`` column per feature. All of them are null if any feature is missing."""
        is_complete = has_all_features(self.features)
        scaled_cols = {
            f"scaled_{FEATURE_NAMES.get(f, f)}": F.when(is_complete, self.scaled(f))
            for f in self.features
        }
        return calls.withColumns(scaled_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureScaling:
        return cls(**load_model(spark, path)[0])
