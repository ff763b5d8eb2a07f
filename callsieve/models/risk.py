"""Scam probability model that combines call features with the caller's history.

The k-NN classifier uses only per-call features. Numbers that scammed before tend to do so again, so
this model adds the caller's call volume and the outcomes of their labelled calls. Each training
call's own label is excluded from that history (leave-one-out) to prevent target leakage.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.models.knn import InsufficientCallsError
from callsieve.models.logistic import LogisticModel
from callsieve.models.scaling import FeatureScaling
from callsieve.models.store import load_model, save_model
from callsieve.operators.joins import lookup
from callsieve.operators.labels import label_count_aggs
from callsieve.sources.scratch import materialize

# Pseudo-count used to smooth each caller's scam rate towards the overall rate.
_PRIOR_CALLS = 4
_RIDGE_PENALTY = 0.001


def _with_caller(calls: DataFrame) -> DataFrame:
    return calls.withColumn("caller", F.coalesce("source_no", F.lit("")))


def _build_risk_features(
    overall_rate: float, own_label: Column | None = None
) -> dict[str, Column]:
    """Build the feature columns, discretised to small integers so training calls aggregate to few distinct points."""
    n_calls, n_labelled, n_scam = (
        F.coalesce(name, F.lit(0)) for name in ("n_calls", "n_labelled", "n_scam")
    )
    if own_label is not None:
        n_calls = n_calls - 1
        n_labelled = n_labelled - 1
        n_scam = n_scam - own_label
    odds = (n_scam + _PRIOR_CALLS * overall_rate) / (
        n_labelled - n_scam + _PRIOR_CALLS * (1 - overall_rate)
    )
    duration = F.col("call_duration")
    feature_exprs = {
        "repeated": F.col("is_repeated_numeric"),
        "odd_hour": F.col("is_odd_hour_numeric"),
        "repeated_at_odd_hour": F.col("is_repeated_numeric")
        * F.col("is_odd_hour_numeric"),
        "under_a_minute": F.coalesce(duration < 60, F.lit(False)),
        "under_two_minutes": F.coalesce(duration < 120, F.lit(False)),
        "caller_volume": F.round(F.log1p(n_calls)),
        "caller_odds": F.round(F.log(odds) * 5),
    }
    return {name: expr.cast("int") for name, expr in feature_exprs.items()}


@dataclass(frozen=True)
class RiskModel:
    """Historical counts of calls, labels and scams per caller, and a logistic regression that uses them."""

    records: DataFrame
    overall_rate: float
    regression: LogisticModel

    @classmethod
    def fit(cls, calls: DataFrame) -> RiskModel:
        """Fit on historical calls with a caller, duration, numeric flags and, where labelled, ``scam_flag``."""
        columns = [
            "caller",
            "call_duration",
            "is_repeated_numeric",
            "is_odd_hour_numeric",
            "scam_flag",
        ]
        history = materialize(_with_caller(calls).select(*columns))
        caller_stats = history.groupBy("caller").agg(*label_count_aggs())
        _, n_labelled, n_scam = history.agg(*label_count_aggs()).first()
        if not n_labelled:
            raise InsufficientCallsError("no call has a label")
        overall_rate = (n_scam + 0.5) / (n_labelled + 1)
        if n_scam in (0, n_labelled):
            intercept_only_model = LogisticModel(
                FeatureScaling(n_labelled, {}, {}, {}, {}),
                math.log(overall_rate / (1 - overall_rate)),
                {},
            )
            return cls(caller_stats, overall_rate, intercept_only_model)
        feature_exprs = _build_risk_features(overall_rate, own_label=F.col("scam_flag"))
        enriched = lookup(
            history.filter(F.col("scam_flag").isNotNull()), caller_stats, ["caller"]
        ).withColumns(feature_exprs)
        training = materialize(enriched.select(*feature_exprs, "scam_flag"))
        return cls(
            caller_stats,
            overall_rate,
            LogisticModel.fit(training, list(feature_exprs), _RIDGE_PENALTY),
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add a non-null ``scam_probability`` to calls that were not in the training data."""
        enriched = lookup(_with_caller(calls), self.records, ["caller"]).withColumns(
            _build_risk_features(self.overall_rate)
        )
        return self.regression.predict(enriched).select(
            *calls.columns, "scam_probability"
        )

    def save(self, path: str) -> None:
        parameters = {
            "overall_rate": self.overall_rate,
            "regression": asdict(self.regression),
        }
        save_model(self.records.sparkSession, path, parameters, self.records)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        parameters, caller_stats = load_model(spark, path)
        return cls(
            caller_stats,
            parameters["overall_rate"],
            LogisticModel.from_parameters(parameters["regression"]),
        )
