import bisect
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from callsieve.models.clusters import CallClusters
from callsieve.models.knn import InsufficientCallsError
from callsieve.models.logistic import LogisticModel
from callsieve.models.risk import RiskModel
from callsieve.operators import sketches
from callsieve.plans import estimates, shared_sql
from callsieve.schemas import FEATURES
from callsieve.sources.inputs import InputReader
from tests.compare import connect
from tests.rows import collect_by_id, make_df

POINTS_SCHEMA = "call_id string, call_duration bigint, hour_of_day int, is_repeated_numeric int, is_odd_hour_numeric int"


def load_features(
    data_dir, relation: str, *extra_columns: str
) -> tuple[list[str], np.ndarray]:
    columns = ", ".join([*FEATURES, *extra_columns])
    rows = (
        connect(data_dir)
        .sql(
            f"SELECT call_id, {columns} FROM {relation} WHERE {shared_sql.HAS_ALL_FEATURES}"
        )
        .fetchall()
    )
    return [row[0] for row in rows], np.array([row[1:] for row in rows], dtype=float)


def test_approx_distinct_callers_is_exact_for_small_tables(spark, awkward_dir):
    rows = InputReader(spark, awkward_dir).raw_calls().collect()

    def count_callers(day, lookback_days):
        return len(
            {
                row.source_no
                for row in rows
                if 0 <= (day - row.ingested_at.date()).days <= lookback_days
            }
            - {None}
        )

    daily_counts = Counter(row.ingested_at.date() for row in rows)
    expected = [
        (
            day,
            count,
            count_callers(day, 0),
            count_callers(day, 6),
            count_callers(day, 10**5),
        )
        for day, count in daily_counts.items()
    ]
    assert sorted(
        map(tuple, estimates.approx_distinct_callers(spark, awkward_dir).collect())
    ) == sorted(expected)


def test_distinct_callers_above_sketch_size_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    calls = spark.range(300_000).selectExpr(
        "string(id % 200000) AS source_no",
        "timestampadd(DAY, id DIV 100000 * 4, TIMESTAMP_NTZ '2024-10-14') AS ingested_at",
    )

    def estimate(df):
        return [
            row[2:]
            for row in sorted(
                sketches.estimate_callers(sketches.sketch_callers(df)).collect()
            )
        ]

    baseline = estimate(calls.coalesce(1))
    assert np.array(baseline) == pytest.approx(
        np.array([[1, 1, 1], [1, 2, 2], [1, 2, 2]]) * 100_000, rel=0.05
    )
    assert estimate(calls.union(calls).repartition(5)) == baseline


def test_duration_quantiles_are_within_rank_error_bound(spark, data_root):
    durations = defaultdict(list)
    calls = connect(data_root / "sf0.1").sql(
        "SELECT source_no, call_duration FROM raw_calls"
    )
    for number, duration in calls.fetchall():
        if duration is not None:
            area_match = re.search("[0-9]{3}", number or "")
            durations[area_match[0] if area_match else ""].append(duration)
    rows = estimates.approx_duration_quantiles(spark, data_root / "sf0.1").collect()
    assert {row.source_area_code: row.n_rows for row in rows} == {
        area: len(group) for area, group in durations.items()
    }
    for row in rows:
        values = sorted(durations[row.source_area_code])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low_rank = bisect.bisect_left(values, value)
            high_rank = bisect.bisect_right(values, value)
            assert (
                low_rank < high_rank
                and high_rank >= (quantile - 0.005) * len(values)
                and low_rank <= (quantile + 0.005) * len(values)
            )


def assert_heavy_callers(result, calls):
    counts = dict(
        calls.filter("source_no IS NOT NULL").groupBy("source_no").count().collect()
    )
    n = sum(counts.values())
    estimated_counts = dict(result.collect())
    assert {
        caller for caller, count in counts.items() if count >= 0.002 * n
    } <= estimated_counts.keys()
    for caller, estimate in estimated_counts.items():
        assert (
            counts[caller] >= 0.001 * n and abs(counts[caller] - estimate) <= 0.001 * n
        )


def test_heavy_callers(spark, many_partitions, awkward_dir):
    assert_heavy_callers(
        estimates.approx_heavy_callers(spark, awkward_dir),
        InputReader(spark, awkward_dir).raw_calls(),
    )
    skewed_calls = spark.range(0, 400_000, 1, 9).selectExpr(
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 499 = 0 THEN 'just under' WHEN id % 331 = 0 THEN 'just over' "
        "WHEN id % 700 = 1 THEN 'too light' ELSE string(id) END AS source_no"
    )
    assert_heavy_callers(sketches.estimate_frequent_callers(skewed_calls), skewed_calls)
    assert sketches.estimate_frequent_callers(
        skewed_calls.selectExpr("nullif(source_no, source_no) AS source_no")
    ).isEmpty()


def test_clustering_converges_beats_flag_baseline_and_is_deterministic(
    spark, configure, awkward_dir
):
    clusters = collect_by_id(estimates.cluster_calls(spark, awkward_dir), "cluster")
    ids, values = load_features(awkward_dir, shared_sql.PAST_CALLS)
    assert clusters.keys() == set(ids) and set(clusters.values()) == set(range(8))
    scaled = values / values.std(axis=0, ddof=1)
    assignments = np.array([clusters[call_id] for call_id in ids])

    def compute_inertia(groups):
        return sum(
            ((scaled[groups == g] - scaled[groups == g].mean(axis=0)) ** 2).sum()
            for g in set(groups)
        )

    distances = np.array(
        [
            ((scaled - scaled[assignments == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(8)
        ]
    )
    assert (distances.argmin(axis=0) == assignments).mean() >= 0.99
    assert compute_inertia(assignments) < compute_inertia(
        values[:, 2] * 2 + values[:, 3]
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_by_id(estimates.cluster_calls(spark, awkward_dir), "cluster")
        == clusters
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 8])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct_points):
    rows = [
        (f"{i}-{copy}", 3**i, 12, 0, 0)
        for i in range(distinct_points)
        for copy in range(200 if i == 0 else 1)
    ]
    calls = make_df(spark, rows, POINTS_SCHEMA)
    assigned = (
        CallClusters.fit(calls)
        .assign(calls)
        .select("call_duration", "cluster")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster for row in assigned) == list(range(distinct_points))


def test_logistic_probabilities_match_l2_regularised_optimum(spark, awkward_dir):
    _, training = load_features(awkward_dir, shared_sql.TRAINING_CALLS, "scam_flag")
    stddevs = training[:, :4].std(axis=0, ddof=1)
    labels = training[:, 4]
    means = training[:, :4].mean(axis=0)

    def build_design_matrix(values):
        return np.column_stack(
            [np.ones(len(values)), (values[:, :4] - means) / stddevs]
        )

    def predict_proba(values, weights):
        return 1 / (1 + np.exp(-build_design_matrix(values) @ weights))

    weights = np.zeros(5)
    for _ in range(3000):
        loss_gradient = (
            build_design_matrix(training).T
            @ (predict_proba(training, weights) - labels)
            / len(labels)
        )
        weights -= loss_gradient + 0.01 * weights * [0, 1, 1, 1, 1]

    ids, new_features = load_features(awkward_dir, shared_sql.NEW_CALLS)
    predicted = collect_by_id(
        estimates.logistic_scam_model(spark, awkward_dir), "scam_probability"
    )
    assert [predicted.pop(call_id) for call_id in ids] == pytest.approx(
        predict_proba(new_features, weights), abs=1e-8
    )
    assert set(predicted.values()) == {None}


def test_logistic_model_requires_both_classes_and_handles_separable_data(spark):
    calls = make_df(
        spark,
        [(str(i), i, 12, 0, 0, int(i >= 10)) for i in range(20)],
        f"{POINTS_SCHEMA}, scam_flag int",
    )
    with pytest.raises(InsufficientCallsError):
        LogisticModel.fit(calls.filter("scam_flag = 1"))
    probabilities = collect_by_id(
        LogisticModel.fit(calls).predict(calls), "scam_probability"
    )
    assert (
        probabilities["0"] == pytest.approx(1 - probabilities["19"])
        and probabilities["0"] < 0.01
    )


def test_risk_model_beats_flag_baseline_on_unseen_calls(spark, data_root):
    data_dir = data_root / "sf0.01"
    risks = collect_by_id(
        estimates.learned_scam_risk(spark, data_dir), "scam_probability"
    )
    unseen = connect(data_dir).sql(
        f"""SELECT call_id, scam_flag, baseline FROM {shared_sql.NEW_CALLS} LEFT JOIN call_labels USING (call_id)
        JOIN (SELECT is_repeated, is_odd_hour, avg(scam_flag) AS baseline
            FROM {shared_sql.LABELLED_PAST_CALLS} GROUP BY ALL)
        USING (is_repeated, is_odd_hour) WHERE call_id NOT IN (SELECT call_id FROM raw_calls)"""
    )
    rows = unseen.fetchall()
    assert risks.keys() == {row[0] for row in rows} and all(
        0 <= risk <= 1 for risk in risks.values()
    )
    labelled = [row for row in rows if row[1] is not None]
    errors = np.array(
        [
            [risks[call_id] - label, baseline - label]
            for call_id, label, baseline in labelled
        ]
    )
    model_mse, baseline_mse = (errors**2).mean(axis=0)
    assert model_mse < baseline_mse
    assert (
        collect_by_id(estimates.learned_scam_risk(spark, data_dir), "scam_probability")
        == risks
    )


def test_risk_model_does_not_leak_labels_through_caller_features(spark):
    rng = random.Random(4)
    rows = [(str(i), 60, 12, 0, 0, str(i), rng.randint(0, 1)) for i in range(400)]
    calls = make_df(spark, rows, f"{POINTS_SCHEMA}, source_no string, scam_flag int")
    risks = collect_by_id(
        RiskModel.fit(calls).predict(calls.drop("scam_flag")), "scam_probability"
    )
    assert len(set(risks.values())) == 1
    single_class_predictions = RiskModel.fit(calls.filter("scam_flag = 0")).predict(
        calls.drop("scam_flag")
    )
    assert (
        max(collect_by_id(single_class_predictions, "scam_probability").values()) < 0.01
    )
