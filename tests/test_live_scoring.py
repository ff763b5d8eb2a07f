"""Test that micro-batch cost scales with batch size, using the state store, prediction cache and compaction."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from callsieve import cli
from callsieve.functions.times import DAY
from callsieve.jobs.merging import FlaggedCalls
from callsieve.models.answers import CachedModel
from callsieve.models.knn import KnnModel
from callsieve.operators.deliveries import with_start_second
from callsieve.schemas import FEATURES
from callsieve.sources.compaction import CompactionPolicy, Compactor
from callsieve.sources.tables import KeyedTable, batch_token
from callsieve.streaming import relay, replay, runner, scoring
from callsieve.streaming.flagging import flag_stream, upsert_flagged_calls
from callsieve.streaming.memory import CallStateStore
from tests.feeds import (
    BatchFeed,
    CorruptedParquetFiles,
    fail,
    repeats,
    save_repeat_model,
)
from tests.rows import NOON, collect_by_id, make_delivery, make_df


def test_table_matches_batch_result_after_each_micro_batch(
    spark, tmp_path, monkeypatch
):
    """Cover calls near slot boundaries and out-of-order redeliveries that may change the caller or start time."""
    monkeypatch.setattr(relay, "_CLEARED_AFTER", 2)
    rng = random.Random(3)
    slot_start = NOON // 7201 * 7201
    start_times = [
        None,
        *[
            slot_start + slot * 7201 + offset
            for slot in range(4)
            for offset in (0, 1, 3600, 7199, 7200)
        ],
    ]
    callers, deliveries = [None, "", *map(str, range(120))], []
    for i in range(600):
        start = rng.choice(start_times)
        caller = rng.choice(callers)
        for ingest_offset in rng.sample(range(100), rng.choice([1, 1, 2, 3])):
            if rng.random() < 0.3:
                start = rng.choice(start_times)
                caller = rng.choice([caller, rng.choice(callers)])
            deliveries.append(
                make_delivery(
                    f"c{i}",
                    start,
                    NOON + ingest_offset,
                    caller=caller,
                    duration=ingest_offset % 2,
                )
            )
    deliveries = rng.sample(deliveries * 2, len(deliveries))

    feed = BatchFeed(spark, tmp_path / "inbox")
    table = FlaggedCalls(spark, tmp_path / "flagged")
    columns = (
        "call_id",
        "source_no",
        "start_second",
        "call_duration",
        "ingested_at AS arrival",
    )
    calls = with_start_second(feed.stream()).selectExpr(*columns)
    job = upsert_flagged_calls(
        calls,
        table,
        f"{tmp_path}/checkpoint",
        lambda df: df,
        CompactionPolicy(min_commits=1),
    )
    for i in range(4):
        feed.send(*deliveries[i::4])
        job.catch_up(2)
        received = [row for index, row in enumerate(deliveries) if index % 4 <= i]
        earliest_by_id = {
            row["call_id"]: row
            for row in sorted(
                received, key=lambda row: row["ingested_at"], reverse=True
            )
        }
        assert collect_by_id(table.read(), "call_duration", "is_repeated") == {
            call_id: (
                row["call_duration"],
                (
                    "yes"
                    if any(repeats(row, other) for other in earliest_by_id.values())
                    else "no"
                ),
            )
            for call_id, row in earliest_by_id.items()
        }
    assert (
        len(list(tmp_path.glob("checkpoint/notes/commit=*-append-*"))) == 2
        and len(table.commits.live()) == 1
    )


def test_large_batch_io_does_not_grow_with_history_density(spark, tmp_path):
    def generate_calls(*range_args):
        caller_expr = "string(id % 50000) AS source_no"
        start_expr = f"double({NOON} + id * 7919 % {7 * DAY}) AS start_time"
        return spark.range(*range_args).selectExpr(
            "string(id) AS call_id",
            caller_expr,
            start_expr,
            "localtimestamp() AS ingested_at",
        )

    def measure_batch_io(history_size: int) -> tuple[int, int]:
        """Return the input rows read and state rows updated by the batch and its follow-up state updates."""
        base_dir = tmp_path / str(history_size)
        feed = BatchFeed(spark, base_dir / "inbox")
        table = FlaggedCalls(spark, base_dir / "flagged")
        history = (
            with_start_second(generate_calls(history_size))
            .drop("start_time")
            .withColumn("is_repeated", F.lit("no"))
        )
        table.upsert(table.placed(history))
        with flag_stream(feed.stream(), table, f"{base_dir}/checkpoint").running(4) as (
            query,
        ):
            query.processAllAvailable()
            with CorruptedParquetFiles(base_dir / "flagged"), CorruptedParquetFiles(
                base_dir / "checkpoint/notes"
            ):
                feed.table.append(generate_calls(10**6, 10**6 + 50_000))
                query.processAllAvailable()
            progress = [
                p for p in query.recentProgress if p.batchId > 0 and p.numInputRows
            ]
        assert table.read().count() == history_size + 50_000
        return sum(p.numInputRows for p in progress), sum(
            p.stateOperators[0].numRowsUpdated for p in progress
        )

    sparse = measure_batch_io(20_000)
    dense = measure_batch_io(200_000)
    assert min(sparse) > 50_000 and dense == pytest.approx(sparse, rel=0.05)


def test_state_store_returns_only_requested_entries(spark, tmp_path, monkeypatch):
    original_recall = CallStateStore.recall
    entry_counts = []

    def spy_recall(state_store, batch):
        result = original_recall(state_store, batch)
        entry_counts.append(result.entries.count())
        return result

    monkeypatch.setattr(CallStateStore, "recall", spy_recall)
    feed = BatchFeed(spark, tmp_path / "inbox")
    table = FlaggedCalls(spark, tmp_path / "flagged")
    history_exprs = (
        "string(id) AS call_id",
        "string(id) AS source_no",
        f"{NOON}L AS start_second",
        "'no' AS is_repeated",
    )
    table.upsert(table.placed(spark.range(5000).selectExpr(*history_exprs)))
    feed.send(make_delivery("late", NOON - 1, caller="7"))
    flag_stream(feed.stream(), table, f"{tmp_path}/checkpoint").catch_up(2)
    assert entry_counts == [2, 0]
    assert collect_by_id(table.versions().filter("version > 0"), "is_repeated") == {
        "late": "no",
        "7": "yes",
    }


@pytest.mark.parametrize("played", [True, False])
def test_state_partition_count_scales_with_history_size(
    spark, tmp_path, monkeypatch, configure, played
):
    configure({"spark.sql.shuffle.partitions": "2"})
    for module in (replay, runner):
        monkeypatch.setattr(module, "ROWS_PER_STATE_PARTITION", 100, raising=False)
    expected_partitions = spark.sparkContext.defaultParallelism + 2
    table = FlaggedCalls(spark, tmp_path / "flagged")
    history_exprs = (
        "string(id) AS call_id",
        "string(id) AS source_no",
        f"{NOON}L AS start_second",
        "'no' AS is_repeated",
    )
    table.upsert(
        table.placed(spark.range(100 * expected_partitions).selectExpr(*history_exprs))
    )
    feed = replay.Replay(
        make_df(spark, [make_delivery("late", NOON - 1, caller="7")]),
        F.lit(0),
        tmp_path / "inbox",
        waves=1,
    )
    # The first job is never started, simulating a crash right after it stages the history for the state store.
    _, job = (
        flag_stream(feed.stream(), table, f"{tmp_path}/checkpoint") for _ in range(2)
    )
    if played:
        replay.run_replays(job, feed)
    else:
        feed.deliver(0)
        job.catch_up()
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == expected_partitions
    assert collect_by_id(table.versions().filter("version > 0"), "is_repeated") == {
        "late": "no",
        "7": "yes",
    }


def test_running_stream_switches_to_retrained_model(spark, tmp_path, monkeypatch):
    save_repeat_model(spark, tmp_path / "model")
    feed = BatchFeed(spark, tmp_path / "inbox")
    predictions = FlaggedCalls(spark, tmp_path / "predictions")
    history = make_df(
        spark,
        [
            make_delivery("b"),
            make_delivery("c", NOON + 9),
            make_delivery("x", caller="x", duration=99),
        ],
    )
    job = scoring.score_stream(
        feed.stream(),
        tmp_path / "model",
        predictions,
        f"{tmp_path}/checkpoint",
        history,
        follow_model=True,
    )
    with job.running(2) as (query,):
        save_repeat_model(spark, tmp_path / "model", scam_if_repeated=False)
        feed.send(make_delivery("a"))
        query.processAllAvailable()
        # Only the first model version has scored a 99-second call, but the second version's cache must be warm by now.
        monkeypatch.setattr(KnnModel, "votes", None)
        feed.send(make_delivery("y", caller="y", duration=99))
        query.processAllAvailable()
    expected_v0 = {"c": (1, 0), "x": (0, 0)}
    expected_v1 = {"a": (1, 1), "b": (0, 1), "y": (1, 1)}
    assert (
        collect_by_id(predictions.read(), "scam_flag", "model_version")
        == expected_v0 | expected_v1
    )


def test_stream_bootstraps_from_history_and_recovers_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    save_repeat_model(spark, tmp_path / "model")
    feed = BatchFeed(spark, tmp_path / "inbox")
    predictions = FlaggedCalls(spark, tmp_path / "predictions")
    history_rows = [
        make_delivery("old", NOON - 360 * DAY),
        make_delivery("b"),
        make_delivery("c", NOON + 9),
        make_delivery("untimed", None),
    ]

    def run_stream():
        history = make_df(spark, history_rows)
        job = scoring.score_stream(
            feed.stream(),
            tmp_path / "model",
            predictions,
            f"{tmp_path}/checkpoint",
            history,
        )
        # Scoring the history cached predictions for both flag values, so no batch should run a KNN search.
        monkeypatch.setattr(KnnModel, "votes", None)
        job.catch_up(2)

    run_stream()
    feed.send(
        make_delivery("a", NOON + 0.5),
        make_delivery("old", NOON + 1, ingested=0),
        make_delivery("x", caller="another"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(predictions, "upsert", fail)
        run_stream()
    run_stream()
    upserted = {"a": ("no", 0), "b": ("yes", 1), "x": ("no", 0)}
    unchanged = {"old": ("no", 0), "c": ("yes", 1), "untimed": ("no", None)}
    assert (
        collect_by_id(predictions.read(), "is_repeated", "scam_flag")
        == upserted | unchanged
    )
    assert (
        collect_by_id(
            predictions.versions().filter("version > 0"), "is_repeated", "scam_flag"
        )
        == upserted
    )


def test_each_model_version_has_its_own_prediction_cache(spark, tmp_path, monkeypatch):
    schema = f"call_id string, call_duration bigint, {', '.join(f'{name} int' for name in FEATURES[1:])}"
    calls = make_df(
        spark, [("a", 0, 3, 0, 1), ("b", 1200, 23, 1, 0), ("c", None, 12, 1, 0)], schema
    )
    save_repeat_model(spark, tmp_path / "model")
    model_v0 = CachedModel(spark, tmp_path / "model", tmp_path)
    assert collect_by_id(model_v0.predict(calls), "scam_flag") == {
        "a": 0,
        "b": 1,
        "c": None,
    }
    assert (
        model_v0.predict(calls.fillna(77)).count()
        == model_v0.answers.table.read().count()
        == 3
    )

    save_repeat_model(spark, tmp_path / "model", scam_if_repeated=False)
    CachedModel(spark, tmp_path / "model", tmp_path).prepare()
    monkeypatch.setattr(KnnModel, "votes", None)
    model_v1 = CachedModel(spark, tmp_path / "model", tmp_path)
    assert collect_by_id(model_v1.predict(calls), "scam_flag") == {
        "a": 1,
        "b": 0,
        "c": None,
    }


def test_cli_scores_history_then_new_deliveries(spark, tmp_path):
    save_repeat_model(spark, tmp_path / "model")
    make_df(spark, [make_delivery("b")]).write.parquet(str(tmp_path / "history"))
    make_df(spark, [make_delivery("a")]).write.parquet(str(tmp_path / "deliveries"))
    path_options = "history", "deliveries", "model", "predictions", "checkpoint"
    cli.main(
        [
            "score-arrivals",
            "--once",
            "--follow-model",
            *[f"--{name}={tmp_path / name}" for name in path_options],
        ],
        spark,
    )
    scored = FlaggedCalls(spark, tmp_path / "predictions").read()
    assert collect_by_id(scored, "scam_flag", "model_version") == {
        "a": (0, 0),
        "b": (1, 0),
    }


def test_compaction_bounds_commit_count_over_many_batches(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    compactor = Compactor(table, CompactionPolicy(min_commits=12))
    max_live_commits = 0
    for batch_id in range(200):
        table.upsert(
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                "id % 30 AS key", "id"
            ),
            batch_token("job", batch_id),
        )
        compactor.after_write()
        max_live_commits = max(max_live_commits, len(table.commits.live()))
    compactor.wait()
    assert max_live_commits <= 24 and len(table.commits.names()) <= 50
    assert table.commits.has(batch_token("job", 0))
    assert dict(table.read().collect()) == {
        batch_id % 30: batch_id for batch_id in range(200)
    }


def test_compaction_threshold_scales_with_table_size_and_errors_propagate(
    spark, tmp_path, monkeypatch
):
    assert [
        CompactionPolicy().allowed_commits(size) for size in (0, 2**38, 2**47)
    ] == [32, 256, 2048]
    table = KeyedTable(spark, tmp_path, ["id"])
    monkeypatch.setattr(table, "compact", fail)
    compactor = Compactor(table, CompactionPolicy(min_commits=1))
    with pytest.raises(RuntimeError, match="power cut"):
        for _ in range(3):
            table.upsert(spark.range(1))
            compactor.after_write()
