"""Evaluation of the k-nearest-neighbour classifier.

Test calls are aggregated by feature point before the search, so predictions are never joined back
to individual calls. Experiments with multiple models search all of them in one pass. Arguments
named ``labelled_calls`` must be materialized tables of labelled, complete calls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.functions.calls import area_code, to_yes_no
from callsieve.functions.ratios import total
from callsieve.functions.times import week_start
from callsieve.models.knn import (
    DEFAULT_K,
    KnnModel,
    InsufficientCallsError,
    majority_vote,
)
from callsieve.operators.features import FEATURE_NAMES
from callsieve.operators.joins import lookup
from callsieve.operators.labels import with_fold, with_split
from callsieve.operators.metrics import (
    classification_report,
    confusion_matrix_aggs,
    aggregate_and_unpivot,
    precision_and_recall,
    count_labels,
)
from callsieve.schemas import FEATURES
from callsieve.sources.scratch import materialize


def _flagged() -> Column:
    return F.col("scam_flag") == 1


def _score_test_set(model: KnnModel, test: DataFrame) -> DataFrame:
    """Count test labels per feature point and add the model's votes and prediction."""
    return model.votes(count_labels(test, model.point))


def confusion_counts(model: KnnModel, test: DataFrame) -> DataFrame:
    """Return one row of ``tp``, ``fp``, ``fn`` and ``tn`` for labelled, complete calls."""
    return _score_test_set(model, test).agg(*confusion_matrix_aggs(_flagged()))


def evaluate(model: KnnModel, test: DataFrame) -> DataFrame:
    """Return the classification report for labelled, complete calls."""
    return classification_report(confusion_counts(model, test))


def evaluate_holdout(
    labelled_calls: DataFrame, train_share: float = 0.8, k: int = DEFAULT_K
) -> DataFrame:
    """Fit the scaling and model on a deterministic training split and evaluate on the holdout set."""
    split_calls = with_split(labelled_calls, train_share)
    test = split_calls.filter("split = 'test'")
    if test.isEmpty():
        raise InsufficientCallsError("the split leaves no call to test on")
    return evaluate(
        KnnModel.fit_stored(split_calls.filter("split = 'train'"), k=k), test
    )


def cross_validate(
    labelled_calls: DataFrame,
    k_values: Sequence[int] = (1, 3, 5, 9, 15),
    n_folds: int = 5,
) -> DataFrame:
    """Return confusion counts per k and fold. One search with the largest k is reused for all smaller values."""
    calls_with_fold = with_fold(labelled_calls, n_folds)
    label_counts = materialize(count_labels(calls_with_fold, ["fold", *FEATURES]))
    test_folds = [fold for (fold,) in label_counts.select("fold").distinct().collect()]
    family = KnnModel.fit_family(
        calls_with_fold,
        "fold",
        test_folds,
        lambda test_fold, fold: test_fold != fold,
        max(k_values),
    )
    if not test_folds or len(family.scaling) < len(test_folds):
        raise InsufficientCallsError(
            f"every fold needs at least {max(k_values)} training calls"
        )

    def predict_at_k(k: int) -> Column:
        votes = F.sum(
            F.when(F.col("neighbour_rank") <= k, F.col("neighbour.scam_flag"))
        )
        return F.struct(F.lit(k).alias("k"), majority_vote(votes, k).alias("scam_flag"))

    predictions = (
        family.nearest(label_counts)
        .groupBy(*label_counts.columns)
        .agg(F.array(*map(predict_at_k, k_values)).alias("by_k"))
    )
    return (
        predictions.select("*", F.inline("by_k"))
        .groupBy("k", "fold")
        .agg(*confusion_matrix_aggs(_flagged()))
    )


def threshold_curve(model: KnnModel, test: DataFrame) -> DataFrame:
    """Return confusion counts, precision and recall for each vote threshold from 1 to k."""
    threshold_aggs = {
        min_votes: confusion_matrix_aggs(F.col("scam_votes") >= min_votes)
        for min_votes in range(1, model.k + 1)
    }
    return aggregate_and_unpivot(
        _score_test_set(model, test), "min_votes", threshold_aggs
    ).withColumns(precision_and_recall())


def calibrate_votes(model: KnnModel, test: DataFrame) -> DataFrame:
    """Return the number of test calls and the observed scam rate for each scam vote count."""

    def calibration_aggs(votes: int) -> list[Column]:
        n_scam, n_honest = (
            total(F.when(F.col("scam_votes") == votes, F.col(name)))
            for name in ("n_scam", "n_honest")
        )
        n_calls = n_scam + n_honest
        return [
            n_calls.alias("n_calls"),
            n_scam.alias("n_scam"),
            F.try_divide(n_scam, n_calls).alias("scam_rate"),
        ]

    return aggregate_and_unpivot(
        _score_test_set(model, test),
        "scam_votes",
        {votes: calibration_aggs(votes) for votes in range(model.k + 1)},
    )


def ablate_features(model: KnnModel, test: DataFrame) -> DataFrame:
    """Return confusion counts with all features, and with each feature excluded from the distance in turn."""
    variants = {
        "none": model,
        **{FEATURE_NAMES.get(f, f): model.without(f) for f in model.point},
    }
    family = KnnModel.family(dict(enumerate(variants.values())), "variant")
    label_counts = count_labels(test, model.point).withColumn(
        "variant", F.explode(F.lit(list(range(len(variants)))))
    )
    variant_aggs = {
        name: confusion_matrix_aggs(F.when(F.col("variant") == i, _flagged()))
        for i, name in enumerate(variants)
    }
    return aggregate_and_unpivot(family.votes(label_counts), "left_out", variant_aggs)


def backtest_weeks(labelled_calls: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return confusion counts per ingest week, training only on calls and labels available before that week.

    ``labelled_calls`` must have ``ingested_at`` and ``labelled_at``. Weeks with fewer than k training calls are skipped.
    """

    def with_week(timestamp: Column) -> DataFrame:
        return labelled_calls.withColumn(
            "week", F.unix_date(week_start(timestamp.cast("date")))
        )

    label_counts = materialize(
        count_labels(with_week(F.col("ingested_at")), ["week", *FEATURES])
    )
    weeks = [week for (week,) in label_counts.select("week").distinct().collect()]
    training = with_week(F.greatest("ingested_at", "labelled_at"))
    family = KnnModel.fit_family(
        training,
        "week",
        weeks,
        lambda test_week, available_week: available_week < test_week,
        k,
    )
    if not family.scaling:
        schema = "week_start date, n_train bigint, tp bigint, fp bigint, fn bigint, tn bigint"
        return labelled_calls.sparkSession.createDataFrame([], schema)
    n_train = F.coalesce(
        *[
            F.when(F.col("week") == week, scaling.n_calls)
            for week, scaling in family.scaling.items()
        ]
    )
    group_cols = [
        F.date_from_unix_date("week").alias("week_start"),
        n_train.cast("long").alias("n_train"),
    ]
    return (
        family.votes(label_counts)
        .groupBy(*group_cols)
        .agg(*confusion_matrix_aggs(_flagged()))
    )


def confusion_by_segment(model: KnnModel, test: DataFrame) -> DataFrame:
    """Return confusion counts by hour, by repeat flag and by the caller's area code."""
    test_with_area = test.withColumn(
        "area", F.coalesce(area_code(F.col("source_no")), F.lit(""))
    )
    label_counts = materialize(count_labels(test_with_area, [*model.point, "area"]))
    segments = lookup(
        label_counts, model.votes(model.points_of(label_counts)), model.point
    ).withColumns(
        {
            "hour": F.col("hour_of_day").cast("string"),
            "repeated": to_yes_no(F.col("is_repeated_numeric") == 1),
        }
    )
    dimensions = ["hour", "repeated", "area"]
    unpivoted = segments.unpivot(
        ["scam_flag", "n_scam", "n_honest"], dimensions, "dimension", "segment"
    )
    return unpivoted.groupBy("dimension", "segment").agg(
        *confusion_matrix_aggs(_flagged())
    )


def compare_with_rules(model: KnnModel, test: DataFrame) -> DataFrame:
    """Compare the model with baseline rules on the odd-hour and repeat flags.

    For each rule, count the calls classified correctly by both, only the model, only the rule, or neither.
    """
    is_odd_hour = F.col("is_odd_hour_numeric") == 1
    is_repeated = F.col("is_repeated_numeric") == 1
    rules = {
        "never": F.lit(False),
        "odd": is_odd_hour,
        "repeated": is_repeated,
        "both": is_odd_hour & is_repeated,
        "either": is_odd_hour | is_repeated,
    }
    n_model_correct = F.when(_flagged(), F.col("n_scam")).otherwise(F.col("n_honest"))
    n_model_incorrect = F.col("n_scam") + F.col("n_honest") - n_model_correct

    def comparison_aggs(rule: Column) -> list[Column]:
        predictions_match = rule == _flagged()
        return [
            total(F.when(predictions_match, n_model_correct)).alias("both_right"),
            total(F.when(~predictions_match, n_model_correct)).alias(
                "only_model_right"
            ),
            total(F.when(~predictions_match, n_model_incorrect)).alias(
                "only_rule_right"
            ),
            total(F.when(predictions_match, n_model_incorrect)).alias("both_wrong"),
        ]

    return aggregate_and_unpivot(
        _score_test_set(model, test),
        "rule",
        {name: comparison_aggs(rule) for name, rule in rules.items()},
    )
