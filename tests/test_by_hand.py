"""Test reports and model evaluation on small inputs with hand-computed expected results."""

import datetime

from callsieve import schemas
from callsieve.functions.times import DAY, WEEK
from callsieve.jobs.merging import FlaggedCalls
from callsieve.models import clusters, evaluation
from callsieve.models.knn import KnnModel
from callsieve.operators import callers, campaigns, reports
from callsieve.operators.deliveries import (
    find_conflicting_deliveries,
    with_start_second,
)
from callsieve.operators.labels import with_fold
from callsieve.sources.tables import Table
from callsieve.streaming.scoring import DailyModels, score_stream_daily
from tests.compare import assert_same_rows
from tests.rows import NOON, collect_by_id, make_delivery, make_df, to_utc_datetime

LABELLED_SCHEMA = f"{schemas.DELIVERY_SCHEMA}, scam_flag int, labelled_at timestamp_ntz"
POINTS_SCHEMA = f"""call_id string, {", ".join(f"{name} long" for name in schemas.FEATURES)}, scam_flag int,
    ingested_at timestamp_ntz, labelled_at timestamp_ntz"""


def make_labelled_df(spark, *rows):
    """Create a DataFrame of labelled calls from (delivery, label, label time in epoch seconds) tuples."""
    calls = [
        {
            **call,
            "scam_flag": label,
            "labelled_at": labelled_at and to_utc_datetime(labelled_at),
        }
        for call, label, labelled_at in rows
    ]
    return with_start_second(make_df(spark, calls, LABELLED_SCHEMA))


def points(spark, *groups):
    """Create a feature DataFrame from (duration, labels, epoch seconds) groups, with one call per label.

    The timestamp is used for both ingested_at and labelled_at.
    """
    rows = [
        (
            f"{group_index}-{call_index}",
            duration,
            12,
            0,
            0,
            label,
            to_utc_datetime(timestamp),
            to_utc_datetime(timestamp),
        )
        for group_index, (duration, labels, timestamp) in enumerate(groups)
        for call_index, label in enumerate(labels)
    ]
    return make_df(spark, rows, POINTS_SCHEMA)


def test_dashboard_views(spark):
    rows = [
        ("a", 100, " Northtown", "415-1", "Short", "yes", 3, "yes", 1),
        ("b", 300, "NORTHTOWN", "415-1", "Short", "no", 3, "yes", 0),
        ("c", None, None, None, "Very Long", "no", None, "no", None),
    ]
    views = reports.build_dashboard_rows(
        make_df(spark, rows, schemas.PREDICTION_SCHEMA)
    ).collect()
    views = {(row.view, row.segment): tuple(row[2:]) for row in views}
    scored_metrics = (2, 2, 1, 0.5, 200.0, 100.0)
    unscored_metrics = (1, 0, 0, None, None, None)
    assert views["overall", "all"] == (3, 2, 1, 0.5, 200.0, 100.0)
    assert (
        views["town", "northtown"]
        == views["area_code", "415"]
        == views["top_caller", "415-1"]
        == scored_metrics
    )
    assert (
        views["town", ""]
        == views["hour_of_day", ""]
        == views["duration_category", "Very Long"]
        == unscored_metrics
    )
    assert (
        views["is_repeated", "no"] == (2, 1, 0, 0.0, 300.0, None) and len(views) == 14
    )


def test_blocking_starts_strictly_after_label_time(spark):
    calls_df = make_labelled_df(
        spark,
        (make_delivery("first strike"), 1, NOON + 100),
        (make_delivery("in that second", NOON + 100), 1, NOON + 500),
        (make_delivery("honest", NOON + 101), 0, NOON + 900),
        (make_delivery("unlabelled", NOON + 501), None, None),
        (make_delivery("scam", NOON + 502), 1, NOON + 900),
        (make_delivery("other number", NOON + 999, caller="x"), 1, NOON + 1000),
    )
    expected = [(1, 3, 1, 1, 0.25), (2, 2, 1, 0, 0.25), (3, 0, 0, 0, 0.0)]
    assert_same_rows(
        campaigns.backtest_blocking(calls_df, (1, 2, 3)).collect(), expected
    )


def test_location_changes(spark):
    towns = {
        "a": (0, "North"),
        "b": (10, " NORTH "),
        "c": (20, None),
        "d": (3610, "South"),
        "e": (7211, "North"),
    }
    calls_df = with_start_second(
        make_df(
            spark,
            [
                make_delivery(call_id, NOON + offset, town=town)
                for call_id, (offset, town) in towns.items()
            ],
        )
    )
    assert callers.find_location_changes(calls_df).collect() == [
        ("d", "415-555-0100", "south", "north", 3600)
    ]


def test_targeted_destinations(spark):
    calls = [
        ("one", "victim", 1),
        ("one", "victim", 1),
        ("two", "victim", 1),
        ("three", "victim", 0),
    ]
    calls += [
        ("four", "victim", None),
        ("one", "safe", 0),
        ("one", "", 1),
        ("one", None, 1),
    ]
    rows = [
        (make_delivery(str(i), caller=caller, to=to), label, None)
        for i, (caller, to, label) in enumerate(calls)
    ]
    assert campaigns.count_targets(make_labelled_df(spark, *rows)).collect() == [
        ("victim", 5, 4, 3, 2)
    ]


def test_redelivery_conflicts(spark):
    rows = [
        make_delivery("a"),
        make_delivery("a", ingested=NOON + 5, duration=61, town=None),
    ]
    rows += [make_delivery("b"), make_delivery("b", ingested=NOON + 1)]
    expected = [
        ("a", "call_duration", to_utc_datetime(NOON + 5)),
        ("a", "source_location", to_utc_datetime(NOON + 5)),
    ]
    assert_same_rows(
        find_conflicting_deliveries(make_df(spark, rows)).collect(), expected
    )


def test_vote_calibration(spark):
    model = KnnModel.fit(
        points(spark, (10, [1, 1, 1, 1, 0], NOON), (1000, [0] * 5, NOON))
    )
    result_df = evaluation.calibrate_votes(
        model, points(spark, (11, [1, 1, 1, 0], NOON), (990, [0, 0], NOON))
    )
    assert_same_rows(
        result_df.collect(),
        [
            (0, 2, 0, 0.0),
            (4, 4, 3, 0.75),
            *[(votes, 0, 0, None) for votes in (1, 2, 3, 5)],
        ],
    )


def test_weekly_backtest_trains_only_on_prior_weeks(spark):
    labelled_df = points(
        spark,
        (10, [1] * 5, NOON),
        (900, [0] * 5, NOON + WEEK),
        (10, [1], NOON + WEEK),
        (900, [0, 1], NOON + 2 * WEEK),
    )
    expected = [
        (datetime.date(2024, 10, 21), 5, 1, 5, 0, 0),
        (datetime.date(2024, 10, 28), 11, 0, 0, 1, 1),
    ]
    assert_same_rows(evaluation.backtest_weeks(labelled_df).collect(), expected)


def test_cross_validation_excludes_call_from_its_own_neighbours(spark):
    labelled_df = points(
        spark, (10, [1] * 20, NOON), (900, [0] * 20, NOON), (12, [0], NOON)
    )
    folds = collect_by_id(with_fold(labelled_df, 2), "fold")
    scam_counts, legitimate_counts = (
        [
            sum(
                fold == fold_id
                for call_id, fold in folds.items()
                if call_id[0] == group
            )
            for fold_id in (0, 1)
        ]
        for group in "01"
    )
    expected = [
        (
            k,
            fold,
            scam_counts[fold],
            int(folds["2-0"] == fold),
            0,
            legitimate_counts[fold],
        )
        for k in (1, 3)
        for fold in (0, 1)
    ]
    assert_same_rows(
        evaluation.cross_validate(labelled_df, (1, 3), 2).collect(), expected
    )


def test_daily_scoring_uses_only_labels_from_prior_days(spark, tmp_path):
    labelled_df = points(spark, (500, [0] * 5, NOON - DAY), (60, [1] * 5, NOON))
    source_table = Table(spark, tmp_path / "inbox")
    predictions = FlaggedCalls(spark, tmp_path / "predictions")
    source_table.append(
        make_df(
            spark,
            [
                make_delivery("today"),
                make_delivery("tomorrow", ingested=NOON + DAY, caller="x"),
            ],
        )
    )
    models = DailyModels(spark, lambda: labelled_df, f"{tmp_path}/models")
    score_stream_daily(
        source_table.read_stream(schemas.DELIVERY_SCHEMA),
        models,
        predictions,
        f"{tmp_path}/checkpoint",
    ).catch_up(2)
    expected = {
        "today": (to_utc_datetime(NOON).date(), 0),
        "tomorrow": (to_utc_datetime(NOON + DAY).date(), 1),
    }
    assert collect_by_id(predictions.read(), "model_date", "scam_flag") == expected


def test_sums_of_extreme_durations_do_not_overflow(spark):
    max_duration = 2**63 - 1
    calls = [
        make_delivery("a", duration=max_duration),
        make_delivery("b", NOON + 1, duration=max_duration),
    ]
    calls.append(make_delivery("c", NOON + 7202, duration=5))
    velocity_df = callers.measure_velocity(with_start_second(make_df(spark, calls)))
    assert collect_by_id(velocity_df, "total_duration") == {
        "a": max_duration,
        "b": None,
        "c": 5,
    }
    weighted_df = points(
        spark, (max_duration, [0], NOON), (-max_duration, [0], NOON)
    ).selectExpr("*", "1000000000000L AS n_calls")
    assert clusters._variance(
        weighted_df.agg(*clusters._cluster_aggregates()).first(), "call_duration"
    ) == float(max_duration**2)
