"""Evaluation metrics for binary classification."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.functions.ratios import divide_or_zero, total

_METRIC_NAMES = ("precision", "recall", "f1")


def count_labels(calls: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count labelled calls per group as ``n_scam`` and ``n_honest``, so a model only has to process each group once."""
    is_scam = F.col("scam_flag") == 1
    return calls.groupBy(*group_cols).agg(
        F.count_if(is_scam).alias("n_scam"), F.count_if(~is_scam).alias("n_honest")
    )


def confusion_matrix_aggs(prediction: Column) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over label counts, ignoring rows with a null ``prediction``."""
    n_scam = F.col("n_scam")
    n_honest = F.col("n_honest")
    return [
        total(F.when(prediction, n_scam)).alias("tp"),
        total(F.when(prediction, n_honest)).alias("fp"),
        total(F.when(~prediction, n_scam)).alias("fn"),
        total(F.when(~prediction, n_honest)).alias("tn"),
    ]


def precision_and_recall() -> dict[str, Column]:
    """Return scam-class precision and recall from the ``confusion_matrix_aggs`` columns; 0 if the denominator is 0."""
    tp = F.col("tp")
    return {
        "precision": divide_or_zero(tp, tp + F.col("fp")),
        "recall": divide_or_zero(tp, tp + F.col("fn")),
    }


def aggregate_and_unpivot(
    df: DataFrame, key_col: str, aggregates: Mapping[int | str, Sequence[Column]]
) -> DataFrame:
    """Compute global ``aggregates`` in a single pass and return one row per key, even if the input is empty."""
    result_structs = [
        F.struct(F.lit(key).alias(key_col), *columns)
        for key, columns in aggregates.items()
    ]
    return df.agg(F.array(*result_structs).alias("results")).select(F.inline("results"))


def _build_class_metrics_row(
    label: str, hits: str, false_alarms: str, misses: str
) -> Column:
    n_correct = F.col(hits)
    n_predicted = F.col(hits) + F.col(false_alarms)
    n_actual = F.col(hits) + F.col(misses)
    row = F.struct(
        F.lit(label).alias("label"),
        divide_or_zero(n_correct, n_predicted).alias("precision"),
        divide_or_zero(n_correct, n_actual).alias("recall"),
        divide_or_zero(n_correct * 2, n_predicted + n_actual).alias("f1"),
        n_actual.alias("support"),
    )
    return F.when(n_predicted + n_actual > 0, row)


def _with_class_metrics(confusion_df: DataFrame) -> DataFrame:
    honest_row = _build_class_metrics_row(
        "0", hits="tn", false_alarms="fn", misses="fp"
    )
    scam_row = _build_class_metrics_row("1", hits="tp", false_alarms="fp", misses="fn")
    return confusion_df.withColumn(
        "classes", F.array_compact(F.array(honest_row, scam_row))
    )


def _build_summary_rows() -> Column:
    n_calls = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")

    def build_row(label: str, scores: Sequence[Column]) -> Column:
        aliased_scores = [
            score.alias(name) for name, score in zip(_METRIC_NAMES, scores)
        ]
        return F.struct(
            F.lit(label).alias("label"), *aliased_scores, n_calls.alias("support")
        )

    def average(metric: str, weighted: bool) -> Column:
        metric_sum = F.expr(
            f"aggregate(classes, 0D, (so_far, c) -> so_far + c.{metric} * {'c.support' if weighted else 1})"
        )
        return divide_or_zero(metric_sum, n_calls if weighted else F.size("classes"))

    null_score = F.lit(None).cast("double")
    return F.array(
        build_row(
            "accuracy",
            [
                null_score,
                null_score,
                divide_or_zero(F.col("tp") + F.col("tn"), n_calls),
            ],
        ),
        build_row(
            "macro avg", [average(metric, weighted=False) for metric in _METRIC_NAMES]
        ),
        build_row(
            "weighted avg", [average(metric, weighted=True) for metric in _METRIC_NAMES]
        ),
    )


def class_metrics(confusion_df: DataFrame) -> DataFrame:
    """Compute precision, recall, f1 and support per actual or predicted class from one ``confusion_matrix_aggs`` row."""
    return _with_class_metrics(confusion_df).select(F.inline("classes"))


def summary_metrics(confusion_df: DataFrame) -> DataFrame:
    """Compute accuracy (in the f1 column) and macro and support-weighted averages from one ``confusion_matrix_aggs`` row."""
    return _with_class_metrics(confusion_df).select(F.inline(_build_summary_rows()))


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Return the combined rows of ``class_metrics`` and ``summary_metrics``."""
    return _with_class_metrics(confusion_df).select(
        F.inline(F.concat("classes", _build_summary_rows()))
    )
