"""Train the classifier on a calls table and write its predictions to the predictions table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.models.evaluation import evaluate, evaluate_holdout
from callsieve.models.knn import DEFAULT_K, KnnModel
from callsieve.operators.features import filter_complete_calls, encode_flags
from callsieve.operators.joins import salted_join
from callsieve.operators.labels import generate_synthetic_labels
from callsieve.operators.reports import build_dashboard_rows
from callsieve.schemas import FEATURES, PREDICTION_COLUMNS
from callsieve.sources.scratch import materialize
from callsieve.sources.tables import ConnectorTable, KeyedTable, Table


def select_training_rows(labelled_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the id, features, label and ``extra_columns`` of enriched rows with no missing feature or label."""
    complete_df = filter_complete_calls(
        encode_flags(labelled_df), [*FEATURES, "scam_flag"]
    )
    return complete_df.select("call_id", *FEATURES, "scam_flag", *extra_columns)


def _materialize_training_rows(
    calls: Table | ConnectorTable, labels: DataFrame | None
) -> DataFrame:
    # A call can have any number of duplicates in the table, so salt the label join to avoid skew.
    labelled_df = (
        generate_synthetic_labels(calls.read())
        if labels is None
        else salted_join(calls.read(), labels, ["call_id"], "inner")
    )
    return materialize(select_training_rows(labelled_df))


def train(
    calls: Table | ConnectorTable,
    model_path: str,
    labels: DataFrame | None = None,
    k: int = DEFAULT_K,
    token: str | None = None,
) -> DataFrame:
    """Fit a model on an enriched calls table, save it and return the training rows.

    Synthetic labels are generated if ``labels`` is not given.
    """
    training_df = _materialize_training_rows(calls, labels)
    KnnModel.fit_to_save(training_df, k=k).save(model_path, token)
    return training_df


def train_and_report(
    calls: Table | ConnectorTable,
    model_path: str,
    labels: DataFrame | None = None,
    k: int = DEFAULT_K,
    token: str | None = None,
) -> DataFrame:
    """Run ``train`` and return the saved model's classification report on the training set.

    Each row can be its own neighbour, so the metrics are optimistic; ``report_on_holdout`` avoids this bias.
    """
    training_df = train(calls, model_path, labels, k, token)
    return evaluate(KnnModel.load(calls.spark, model_path), training_df)


def report_on_holdout(
    calls: Table | ConnectorTable, labels: DataFrame | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Return the classification report for an 80/20 train/holdout split. The model is not saved."""
    return evaluate_holdout(_materialize_training_rows(calls, labels), k=k)


def with_predictions(calls: DataFrame, model: KnnModel) -> DataFrame:
    """Add the predicted ``scam_flag`` to stored, enriched calls; null if the duration or start time is missing."""
    return model.predict(encode_flags(calls)).select(*calls.columns, "scam_flag")


def score(
    calls: Table | ConnectorTable, model_path: str, predictions: Table | ConnectorTable
) -> None:
    """Score every row of the calls table with the latest saved model and append the predictions.

    Not idempotent: each completed run appends all rows again. Use ``merging.score_unscored`` for one row per call.
    """
    model = KnnModel.load(calls.spark, model_path)
    predictions.append(
        with_predictions(calls.read(), model).select(*PREDICTION_COLUMNS)
    )


def rescore(predictions: KeyedTable, model_path: str) -> DataFrame:
    """Rescore stored predictions with the latest saved model and upsert only those that change.

    Returns ``call_id``, ``old_flag`` and ``new_flag`` for the changed calls.
    """
    stored_df = predictions.read()
    model = KnnModel.load(predictions.spark, model_path)
    rescored_df = with_predictions(
        stored_df.withColumnRenamed("scam_flag", "old_flag"), model
    )
    changed_df = materialize(
        rescored_df.filter(~F.col("scam_flag").eqNullSafe(F.col("old_flag")))
    )
    predictions.upsert(changed_df.select(*stored_df.columns))
    return changed_df.select(
        "call_id", "old_flag", F.col("scam_flag").alias("new_flag")
    )


def refresh_dashboard(predictions: Table | ConnectorTable, views: Table) -> None:
    """Atomically replace the table that backs all dashboard views, so readers never see a partial update."""
    views.replace(build_dashboard_rows(predictions.read()))
