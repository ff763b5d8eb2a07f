"""Scalability tests for large, skewed tables: correctness across many partitions and physical plan checks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from callsieve.jobs.merging import FlaggedCalls
from callsieve.operators import joins, ordered
from callsieve.operators.campaigns import connected_components
from callsieve.operators.deliveries import filter_new_records
from callsieve.operators.features import build_call_features
from callsieve.operators.repeats import flag_repeats
from callsieve.plans import (
    callers,
    callers_sql,
    calls,
    calls_sql,
    evaluation,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
)
from callsieve.sources.tables import Table
from tests.compare import assert_matches_sql
from tests.rows import make_df


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (calls.number_calls, calls_sql.NUMBER_CALLS),
        (calls.previous_call_gaps, calls_sql.PREVIOUS_CALL_GAPS),
        (callers.overlapping_calls, callers_sql.OVERLAPPING_CALLS),
        (quality.daily_scope_misses, quality_sql.DAILY_SCOPE_MISSES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql_when_callers_span_range_partitions(
    spark, many_partitions, awkward_dir, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_row_index_balances_duplicates_across_partitions_and_stays_sequential(
    spark, many_partitions
):
    skewed_df = spark.range(0, 24_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 'copy', string(id)) AS call_id"
    )
    indexed_df = ordered.with_row_index(skewed_df, ["call_id"])
    rows = sorted(
        indexed_df.select(
            "row_index", "call_id", F.spark_partition_id().alias("task")
        ).collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 24_000 / 5
    assert [row.row_index for row in rows] == list(range(1, 24_001))
    assert [row.call_id for row in rows] == sorted(row.call_id for row in rows)


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    """Force every lookup to use a salted shuffle join, as it would for very large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)


def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    df = spark.range(100)
    for width, is_broadcast in ((10, True), (1000, False)):
        plan = get_final_plan(
            joins.lookup(df, df.withColumn("answer", F.lit("x" * width)), ["id"])
        )
        assert ("Broadcast" in plan) == is_broadcast
    assert (
        joins.lookup(
            df, df.withColumn("answer", F.lit(1)).filter("false"), ["id"]
        ).count()
        == 100
    )


def test_salted_join_balances_skewed_keys_and_preserves_results(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(0, 900_000, 1, 64).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 9000, 1)) AS key"
    )
    joined_df = joins.salted_join(
        skewed_df,
        spark.range(8000).selectExpr("int(id) AS key", "id + 1 AS answer"),
        ["key"],
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("answer"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 900_000 / 5
    expected = skewed_df.agg(
        F.count("*"), F.sum(F.when(F.col("key") < 8000, F.col("key") + 1))
    ).first()
    assert (
        sum(row[1] for row in partition_stats),
        sum(row[2] for row in partition_stats),
    ) == expected


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (scoring.score_calls, scoring_sql.SCORE_CALLS),
        (calls.merge_late_calls, calls_sql.MERGE_LATE_CALLS),
        (callers.repeat_chains, callers_sql.REPEAT_CHAINS),
        (callers.caller_velocity, callers_sql.CALLER_VELOCITY),
        (callers.linked_scam_callers, callers_sql.LINKED_SCAM_CALLERS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, nothing_is_small, awkward_dir, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_table_is_semi_joined_with_small_batch_before_shuffle(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_df, batch_df = (
        spark.range(*bounds).selectExpr("id AS call_id", "0 AS start_week")
        for bounds in ((1000,), (998, 1002))
    )
    append_table = Table(spark, tmp_path / "plain")
    keyed_table = FlaggedCalls(spark, tmp_path / "keyed")
    append_table.append(existing_df)
    for _ in range(2):
        keyed_table.upsert(existing_df)
    for result_df, expected_ids in (
        (filter_new_records(batch_df, append_table.read()), [1000, 1001]),
        (keyed_table.stored_rows(batch_df), [998, 999]),
    ):
        plan = get_final_plan(result_df)
        assert sorted(row.call_id for row in result_df.collect()) == expected_ids
        assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")


@pytest.mark.parametrize("step", [100, 0], ids=["over many slots", "in one second"])
def test_flag_repeats_splits_hot_caller_across_partitions(spark, many_partitions, step):
    is_hot_caller = "id % 3 = 0"
    calls_df = spark.range(0, 450_000, 1, 8).selectExpr(
        "string(id) AS call_id",
        f"if({is_hot_caller}, 'busy', string(id)) AS source_no",
        f"if({is_hot_caller}, id * {step}, id) AS start_second",
    )
    partition_stats_df = (
        flag_repeats(calls_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.expr("is_repeated = 'yes'")))
    )
    row_counts, repeat_counts = zip(*[row[1:] for row in partition_stats_df.collect()])
    assert max(row_counts) < 450_000 / 5 and (sum(row_counts), sum(repeat_counts)) == (
        450_000,
        149_999,
    )


def test_find_hot_keys_does_not_truncate_large_key_sets(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    df = spark.range(0, 1500 * 2000, 1, 4)
    assert joins.find_hot_keys(df, F.col("id") % 1500).count() == 1500


def test_knn_plan_avoids_cross_joins_python_udfs_and_single_partition_stages(
    spark, awkward_dir
):
    plan = get_final_plan(evaluation.cross_validate_k(spark, awkward_dir))
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )


def test_connected_components_handles_long_path_star_self_loop_and_cycle(spark):
    path_edges = [(f"p{i:04}", f"p{i + 1:04}") for i in range(300)]
    star_edges = [("hub", f"h{i}") for i in range(300)]
    edges = [*path_edges, *star_edges, ("loner", "loner"), ("x1", "x2"), ("x2", "x1")]
    random.Random(5).shuffle(edges)
    component_by_node = dict(
        connected_components(make_df(spark, edges, "a string, b string")).collect()
    )
    assert len(component_by_node) == 301 + 301 + 1 + 2
    assert (
        len({(node[0], component) for node, component in component_by_node.items()})
        == len(set(component_by_node.values()))
        == 4
    )
