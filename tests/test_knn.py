import math
import random
import statistics
from collections import defaultdict
from itertools import repeat

import pytest
from pyspark.ml.feature import StandardScaler

from callsieve.models import evaluation, search
from callsieve.models.density import find_top_outliers
from callsieve.models.knn import KnnModel, InsufficientCallsError
from callsieve.models.location_knn import LocationKnnModel
from callsieve.models.scaling import FeatureScaling
from callsieve.operators.features import assemble_features
from callsieve.operators.metrics import classification_report
from callsieve.plans import scoring, scoring_sql
from callsieve.schemas import FEATURES
from tests.compare import assert_same_rows, connect
from tests.rows import collect_by_id, make_df

CALLS_SCHEMA = """call_id string, call_duration bigint, hour_of_day int, is_repeated_numeric int, is_odd_hour_numeric int,
    area_number int, source_location string"""
TRAINING_SCHEMA = f"{CALLS_SCHEMA}, scam_flag int"


def point(
    call_id,
    duration,
    hour=12,
    repeated=0,
    area=415,
    location="Northtown",
    **extra_fields,
) -> dict:
    features = dict(zip(FEATURES, (duration, hour, repeated, int(2 <= hour <= 4))))
    return {
        "call_id": call_id,
        **features,
        "area_number": area,
        "source_location": location,
        **extra_fields,
    }


def random_points(rng, prefix, count, durations, hours) -> list[dict]:
    return [
        point(
            f"{prefix}{rng.randrange(10**6)}-{i}",
            rng.choice(durations),
            rng.choice(hours),
            int(rng.random() < 0.2),
            rng.choice([1, 415, 416, 420, 999, rng.randrange(1000)]),
            rng.choice([None, "", "Northtown", "Southtown", f"Hamlet {i}"]),
            scam_flag=rng.randint(0, 1),
        )
        for i in range(count)
    ]


def brute_force_neighbours(
    query, training, features=FEATURES, k=5, town_penalty=0
) -> list[tuple]:
    stddevs = {f: statistics.stdev(row[f] for row in training) for f in features}

    def squared_distance(row):
        diffs = [
            (query[f] - row[f]) / stddev for f, stddev in stddevs.items() if stddev
        ]
        return sum(diff * diff for diff in diffs) + town_penalty * (
            query["source_location"] != row["source_location"]
        )

    return sorted(
        (squared_distance(row), row["call_id"], row["scam_flag"]) for row in training
    )[:k]


DATASET_CASES = {
    "many ties": (400, [10, 20, 30, 40], [1, 2, 3], FEATURES, 5),
    "sparse lanes": (40, range(1, 1200), range(24), FEATURES, 5),
    "exactly k rows": (5, range(1, 1200), range(24), FEATURES, 5),
    "outliers": (300, [*range(1, 50), -7, 10**5], range(24), FEATURES, 9),
    "constant duration": (200, [42], range(6, 24), FEATURES, 5),
    "one neighbour": (200, range(1, 30), range(24), FEATURES, 1),
    "area code": (300, range(1, 1200), range(24), (*FEATURES, "area_number"), 5),
    "duration alone": (100, range(1, 40), [12], FEATURES[:1], 3),
    "many durations": (400, range(1, 10**6, 997), [2, 12], FEATURES, 5),
    "extreme durations": (
        200,
        [*range(-(2**63), 2**63, 2**56), 2**63 - 1024],
        [2, 12],
        FEATURES,
        5,
    ),
}
BANDED_CASES = ("many ties", "outliers", "many durations", "extreme durations")


@pytest.mark.parametrize(
    ("shape", "band_rows"),
    [*zip(DATASET_CASES, repeat(None)), *zip(BANDED_CASES, repeat(8))],
)
def test_neighbours_match_brute_force(spark, monkeypatch, shape, band_rows):
    if band_rows:
        monkeypatch.setattr(search, "_BAND_ROWS", band_rows)
    size, durations, hours, features, k = DATASET_CASES[shape]
    rng = random.Random(shape)
    training = random_points(rng, "t", size, durations, hours)
    queries = (
        random_points(rng, "q", 40, [*durations, 15, 25, 5000], range(24))
        + training[:10]
    )
    model = KnnModel.fit(
        make_df(spark, training, TRAINING_SCHEMA, partitions=3), features, k
    )
    result = model.explain(make_df(spark, queries, CALLS_SCHEMA))
    expected = [
        (query["call_id"], rank, neighbour_id, math.sqrt(squared_distance), label)
        for query in queries
        for rank, (squared_distance, neighbour_id, label) in enumerate(
            brute_force_neighbours(query, training, features, k), 1
        )
    ]
    assert_same_rows(result.select("call_id", *result.columns[-4:]).collect(), expected)


def test_outlier_query_probes_only_non_empty_lanes(spark):
    features = (*FEATURES, "area_number")
    training = random_points(random.Random(1), "t", 60, range(1, 1200), range(24))
    model = KnnModel.fit(make_df(spark, training, TRAINING_SCHEMA), features)
    lane_index = search._LaneIndex(
        model.voters, search.DistanceMetric(model.scaling), (), model.k
    )
    probes = lane_index.within(
        make_df(spark, [point("far", 10**7)], CALLS_SCHEMA), "double('Infinity')"
    )
    non_empty_lanes = {tuple(row[name] for name in features[1:]) for row in training}
    assert lane_index.space.most_lanes > 90_000
    assert_same_rows(
        probes.select([f"lane_{name}" for name in features[1:]]).collect(),
        non_empty_lanes,
    )


def test_location_knn_matches_brute_force(spark):
    rng = random.Random(2)
    training = random_points(rng, "t", 300, range(10, 200, 10), range(8))
    queries = random_points(rng, "q", 80, range(5, 400, 5), range(12))
    predicted = LocationKnnModel.fit(make_df(spark, training, TRAINING_SCHEMA)).predict(
        make_df(spark, queries, CALLS_SCHEMA)
    )
    expected = {
        q["call_id"]: sum(
            label for *_, label in brute_force_neighbours(q, training, town_penalty=1)
        )
        for q in queries
    }
    assert collect_by_id(predicted, "scam_votes") == expected


@pytest.fixture
def seven(spark):
    """Return seven valid calls (durations 10 to 70, the shortest three are scams) and two with a null feature or label."""
    rows = [point(f"t{i}", i * 10, scam_flag=int(i <= 3)) for i in range(1, 8)]
    return make_df(
        spark,
        [*rows, point("t0", None, scam_flag=1), point("t8", 35, scam_flag=None)],
        TRAINING_SCHEMA,
    )


def test_saved_model_predicts_all_rows_and_retains_older_versions(
    spark, seven, tmp_path
):
    KnnModel.fit(seven).save(tmp_path)
    KnnModel.fit(seven, k=7).save(tmp_path)
    # At duration 35, t1 and t6 are equidistant; the call_id tie-breaker selects t1.
    calls = make_df(
        spark,
        [
            point("a", 10),
            point("b", 35),
            point("b2", 35),
            point("c", 5000),
            point("d", None),
        ],
        CALLS_SCHEMA,
    )
    first, latest = (
        collect_by_id(
            KnnModel.load(spark, tmp_path, version).predict(calls), "scam_flag"
        )
        for version in (0, -1)
    )
    assert first == {"a": 1, "b": 1, "b2": 1, "c": 0, "d": None}
    assert latest == {"a": 0, "b": 0, "b2": 0, "c": 0, "d": None}


def test_model_keeps_k_rows_per_point_but_fits_scaling_on_all_rows(spark):
    training = [point(f"t{i:03}", 10 if i else 1000, scam_flag=0) for i in range(300)]
    model = KnnModel.fit(make_df(spark, training, TRAINING_SCHEMA, partitions=4))
    assert sorted(collect_by_id(model.voters, "scam_flag")) == [
        f"t{i:03}" for i in range(6)
    ]
    assert model.scaling.deviations["call_duration"] == pytest.approx(
        statistics.stdev([1000] + [10] * 299)
    )


def test_insufficient_calls_raise_error(seven):
    valid_calls = seven.dropna()
    for operation in (
        lambda: KnnModel.fit(seven.filter("call_id < 't5'")),
        lambda: evaluation.evaluate_holdout(valid_calls, train_share=1.0),
        lambda: evaluation.evaluate_holdout(valid_calls, train_share=0.0),
        lambda: evaluation.cross_validate(valid_calls),
    ):
        with pytest.raises(InsufficientCallsError):
            operation()
    assert find_top_outliers(valid_calls.filter("call_id < 't6'")).isEmpty()


def test_threshold_curve_has_zero_counts_for_empty_test_set(seven):
    curve = evaluation.threshold_curve(KnnModel.fit(seven), seven.limit(0))
    assert_same_rows(
        curve.collect(), [(votes, 0, 0, 0, 0, 0.0, 0.0) for votes in range(1, 6)]
    )


def test_scaling_does_not_centre_and_zeroes_constant_features(spark):
    calls = make_df(
        spark,
        [point("a", 1), point("b", 2), point("c", 3), point("d", None)],
        CALLS_SCHEMA,
    )
    scaled = collect_by_id(
        FeatureScaling.fit(calls).transform(calls), "scaled_duration", "scaled_hour"
    )
    assert scaled == {
        "a": (1.0, 0.0),
        "b": (2.0, 0.0),
        "c": (3.0, 0.0),
        "d": (None, None),
    }
    assert set(
        FeatureScaling.fit(calls.filter("call_id = 'a'")).deviations.values()
    ) == {0.0}


def test_scaling_matches_mllib_standard_scaler(spark):
    calls = make_df(
        spark,
        random_points(random.Random(6), "t", 50, range(1, 900), range(10, 20)),
        TRAINING_SCHEMA,
    )
    vectors = assemble_features(calls)
    scaler = StandardScaler(
        inputCol="features", outputCol="by_mllib", withMean=False
    ).fit(vectors)
    for row in FeatureScaling.fit(calls).transform(scaler.transform(vectors)).collect():
        assert list(row[-4:]) == pytest.approx(row.by_mllib.toArray())


def test_pooled_scaling_matches_global_fit(spark):
    calls = make_df(
        spark,
        random_points(random.Random(3), "t", 60, range(1, 900), range(10, 20)),
        TRAINING_SCHEMA,
    )
    pooled = FeatureScaling.pooled(
        list(FeatureScaling.fit_each(calls, "area_number").values())
    )
    expected = FeatureScaling.fit(calls)
    assert pooled.deviations == pytest.approx(expected.deviations)
    assert (pooled.n_calls, pooled.lowest, pooled.highest) == (
        expected.n_calls,
        expected.lowest,
        expected.highest,
    )


def test_classification_report(spark):
    def collect_report(*counts):
        return classification_report(
            make_df(spark, [counts], "tp long, fp long, fn long, tn long")
        ).collect()

    assert_same_rows(
        collect_report(1, 1, 2, 4),
        [
            ("0", 2 / 3, 0.8, 8 / 11, 5),
            ("1", 0.5, 1 / 3, 0.4, 3),
            ("accuracy", None, None, 0.625, 8),
            ("macro avg", 7 / 12, 17 / 30, 31 / 55, 8),
            ("weighted avg", 29 / 48, 0.625, 133 / 220, 8),
        ],
    )
    assert ("1", 0.0, 0.0, 0.0, 3) in collect_report(0, 0, 3, 5)
    assert [row.label for row in collect_report(0, 0, 0, 5)] == [
        "0",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]


def test_approximate_neighbours_are_distinct_and_within_distance_bound(
    spark, awkward_dir
):
    exact = connect(awkward_dir).sql(scoring_sql.KNN_NEIGHBOURS).fetchall()
    kth_distances = {
        call_id: distance for call_id, rank, _, distance, _ in exact if rank == 5
    }
    exact_distances = {
        (call_id, neighbour_id): distance
        for call_id, _, neighbour_id, distance, _ in exact
    }
    neighbours_by_call = defaultdict(list)
    for row in sorted(scoring.approx_knn_neighbours(spark, awkward_dir).collect()):
        neighbours_by_call[row.call_id].append(row)
        assert row.distance == pytest.approx(
            exact_distances.get((row.call_id, row.neighbour_id), row.distance)
        )
    assert neighbours_by_call.keys() == kth_distances.keys()
    for call_id, rows in neighbours_by_call.items():
        assert [row.neighbour_rank for row in rows] == [1, 2, 3, 4, 5] and len(
            {row.neighbour_id for row in rows}
        ) == 5
        assert [row.distance for row in rows] == sorted(row.distance for row in rows)
        assert rows[-1].distance <= 1.2 * kth_distances[call_id] + 1e-9
