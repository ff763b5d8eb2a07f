"""Logistic regression on scaled features. The model has only a few parameters, so scoring needs no join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.models.knn import InsufficientCallsError
from callsieve.models.scaling import FeatureScaling
from callsieve.models.store import load_model, save_model
from callsieve.operators.features import has_all_features
from callsieve.schemas import FEATURES
from callsieve.sources.scratch import materialize

# Floating-point sums across tasks vary slightly between runs, so round weights well above that noise.
_WEIGHT_DIGITS = 10

# Newton's method converges quadratically near the minimum, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-7


def _loss_and_derivatives(
    points: DataFrame, input_cols: Sequence[str], weights: np.ndarray
) -> tuple:
    """Compute the total log loss, gradient and Hessian over count-weighted points in a single aggregation."""
    log_odds_sql = " + ".join(
        f"{weight!r}D * {name}" for weight, name in zip(weights.tolist(), input_cols)
    )
    gradient_sql = ", ".join(
        f"sum(n_calls * (chance - scam_flag) * {name})" for name in input_cols
    )
    products = [f"{a} * {b}" for i, a in enumerate(input_cols) for b in input_cols[i:]]
    hessian_sql = ", ".join(
        f"sum(n_calls * chance * (1 - chance) * {product})" for product in products
    )
    loss, gradient, upper_triangle = (
        points.selectExpr("*", f"{log_odds_sql} AS z", "1 / (1 + exp(-z)) AS chance")
        .selectExpr(
            "sum(n_calls * (greatest(z, 0) + log1p(exp(-abs(z))) - scam_flag * z))",
            f"array({gradient_sql})",
            f"array({hessian_sql})",
        )
        .first()
    )
    hessian = np.zeros((len(input_cols), len(input_cols)))
    hessian[np.triu_indices(len(input_cols))] = upper_triangle
    return loss, np.array(gradient), hessian + np.triu(hessian, 1).T


def _minimise_loss(
    points: DataFrame,
    input_cols: Sequence[str],
    l2_penalties: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Run Newton's method, halving any step that increases the loss. Takes about six passes over the points."""
    weights = initial_weights
    step = np.zeros_like(initial_weights)
    best_loss = np.inf
    while True:
        trial_weights = weights - step
        loss, gradient, hessian = _loss_and_derivatives(
            points, input_cols, trial_weights
        )
        loss += l2_penalties @ trial_weights**2
        if loss > best_loss * (1 + 1e-12):
            step = step / 2
            continue
        weights, best_loss = trial_weights, loss
        step = np.linalg.solve(
            hessian + np.diag(2 * l2_penalties),
            gradient + 2 * l2_penalties * trial_weights,
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights - step


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: the feature scaling, intercept and weights of the scaled features."""

    scaling: FeatureScaling
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled_calls: DataFrame,
        features: Sequence[str] = FEATURES,
        penalty: float = 0.005,
    ) -> LogisticModel:
        """Minimise the mean log loss plus ``penalty`` times the squared weights; the intercept is not regularised.

        ``labelled_calls`` must be a materialized table of labelled, complete calls. It is pre-aggregated
        by feature point and label, so each optimiser iteration scans only the counts.
        """
        scaling = FeatureScaling.fit(labelled_calls, [*features, "scam_flag"]).rounded(
            12
        )
        if not scaling.deviations["scam_flag"]:
            raise InsufficientCallsError(
                "the training calls must include both a scam and an honest call"
            )
        point_counts = labelled_calls.groupBy(*features, "scam_flag").agg(
            F.count("*").alias("n_calls")
        )
        points = materialize(
            point_counts.withColumns(
                {"one": F.lit(1.0), **{f: scaling.scaled(f) for f in features}}
            )
        )
        l2_penalties = np.array([0.0] + [penalty * scaling.n_calls] * len(features))
        scam_rate = scaling.means["scam_flag"]
        initial_weights = np.array(
            [np.log(scam_rate / (1 - scam_rate))] + [0.0] * len(features)
        )
        intercept, *weights = (
            _minimise_loss(points, ["one", *features], l2_penalties, initial_weights)
            .round(_WEIGHT_DIGITS)
            .tolist()
        )
        return cls(scaling.only(features), intercept, dict(zip(features, weights)))

    def probability(self) -> Column:
        """Return the predicted scam probability, or null if a feature is missing."""
        log_odds = sum(
            (self.scaling.scaled(f) * weight for f, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return F.when(
            has_all_features(self.scaling.features), 1 / (1 + F.exp(-log_odds))
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add the ``scam_probability`` column."""
        return calls.withColumn("scam_probability", self.probability())

    @classmethod
    def from_parameters(cls, parameters: dict) -> LogisticModel:
        return cls(
            FeatureScaling(**parameters["scaling"]),
            parameters["intercept"],
            parameters["weights"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_model(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls.from_parameters(load_model(spark, path)[0])
