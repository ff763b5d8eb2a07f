import pytest

from callsieve import cli, schemas
from callsieve.jobs import merging
from callsieve.jobs.chain import TopicPipeline
from callsieve.models.knn import InsufficientCallsError
from callsieve.operators import joins
from callsieve.operators.quality import with_rule_violations
from callsieve.plans import scoring_sql
from callsieve.plans.shared import train_and_save_model
from callsieve.sources.inputs import InputReader
from callsieve.sources.tables import Table, open_table
from callsieve.sources.topics import FolderTopic
from tests.compare import assert_matches_sql
from tests.rows import NOON, collect_by_id, call, make_delivery, make_df, message


def test_merge_updates_flag_across_partition_boundary_and_is_idempotent(
    spark, tmp_path
):
    week_start = 2859 * 7 * 86_400
    table = merging.FlaggedCalls(spark, tmp_path)
    existing = [
        make_delivery("next", week_start + 7199),
        make_delivery("later", week_start + 20_000),
        make_delivery("untimed", None),
    ]
    merging.merge_calls(make_df(spark, existing), table)
    late_batch = make_df(
        spark,
        [make_delivery("late", week_start - 1), make_delivery("later", week_start)],
    )
    changes = collect_by_id(
        merging.merge_calls(late_batch, table), "action", "is_repeated"
    )
    assert changes == {"late": ("insert", "no"), "next": ("update", "yes")}
    assert merging.merge_calls(late_batch, table).isEmpty()
    assert collect_by_id(table.read(), "is_repeated") == {
        "late": "no",
        "next": "yes",
        "later": "no",
        "untimed": "no",
    }


def test_score_unscored_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    model = train_and_save_model(InputReader(spark, awkward_dir))
    predictions = merging.FlaggedCalls(spark, tmp_path)
    merging.score_unscored(
        make_df(spark, [make_delivery("stored")]), model, predictions
    )
    batch = make_df(
        spark, [make_delivery("before", NOON - 5), make_delivery("after", NOON + 7200)]
    )
    assert merging.score_unscored(batch, model, predictions).count() == 2
    assert merging.score_unscored(batch, model, predictions).isEmpty()
    assert collect_by_id(predictions.read(), "is_repeated") == {
        "before": "no",
        "stored": "no",
        "after": "yes",
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_score_unscored_materializes_once_and_prunes_columns(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_bytes
):
    model = train_and_save_model(InputReader(spark, awkward_dir))
    predictions = merging.FlaggedCalls(spark, tmp_path)
    staged_columns = []
    indexed_columns = []
    materialize = merging.materialize
    entries = merging.SlotIndexer.entries

    def spy_entries(indexer, flagged, columns, wanted):
        indexed_columns.extend(columns)
        return entries(indexer, flagged, columns, wanted)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        merging,
        "materialize",
        lambda df: staged_columns.append(df.columns) or materialize(df),
    )
    monkeypatch.setattr(merging.SlotIndexer, "entries", spy_entries)
    history = [
        make_delivery("b"),
        make_delivery("b", NOON + 9, NOON + 1, duration=2),
        make_delivery("d", NOON + 1),
        make_delivery(None),
    ]
    merging.score_unscored(make_df(spark, [*history, history[0]]), model, predictions)
    assert (
        len(staged_columns) == 1 and "call_duration_category" not in staged_columns[0]
    )
    start_times = {
        "a": NOON,
        "c": NOON,
        "e": NOON + 7201,
        "f": NOON + 14_402,
        "g": NOON + 14_403,
        "h": None,
    }
    merging.score_unscored(
        make_df(spark, [make_delivery(*item) for item in start_times.items()]),
        model,
        predictions,
    )
    assert indexed_columns == ["start_second", "call_id"]
    assert collect_by_id(predictions.read(), "is_repeated", "call_duration") == {
        call_id: ("yes" if call_id in "cdeg" else "no", 60) for call_id in "abcdefgh"
    }


def test_pipeline_recovers_from_failure_in_each_stage_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, tmp_path / "topic")
    topic.table.append(InputReader(spark, awkward_dir).messages())
    pipeline = TopicPipeline(spark, topic, tmp_path)
    for table in (pipeline.calls, pipeline.report, pipeline.predictions):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="division by zero"
        ):
            patch.setattr(table, "_write", lambda *_: 1 / 0)
            pipeline.run()
    pipeline.run()
    pipeline.run()
    pipeline.run()
    assert_matches_sql(
        pipeline.predictions.read(), scoring_sql.MESSAGES_TO_PREDICTIONS, awkward_dir
    )
    for output in ("calls", "model", "report", "predictions"):
        assert len(list((tmp_path / output).glob("commit=*"))) == 1


def test_out_of_range_start_time_is_quarantined(spark):
    start_times = {
        "milliseconds": NOON * 1000,
        "long ago": -1e18,
        "no number": float("nan"),
        "fine": NOON + 0.9,
    }
    validated = with_rule_violations(
        make_df(
            spark, [make_delivery(name, start) for name, start in start_times.items()]
        )
    )
    expected = [["starts_after_ingest"], ["too_late"], ["missing_field"], []]
    assert collect_by_id(validated, "broken_rules") == dict(zip(start_times, expected))


def test_pipeline_fails_on_insufficient_calls_and_recovers_when_more_arrive(
    spark, tmp_path
):
    topic = FolderTopic(spark, tmp_path / "topic")
    topic.table.append(
        make_df(
            spark, [message(i, call(str(i))) for i in range(4)], schemas.MESSAGE_SCHEMA
        )
    )
    pipeline = TopicPipeline(spark, topic, tmp_path)
    with pytest.raises(InsufficientCallsError):
        pipeline.run()
    assert not pipeline.predictions.exists()
    topic.table.append(make_df(spark, [message(4, call("4"))], schemas.MESSAGE_SCHEMA))
    pipeline.run()
    assert pipeline.predictions.read().count() == 5


def test_cli_runs_end_to_end_from_topic_to_dashboard(
    spark, data_root, tmp_path, capsys
):
    def run(command, **options):
        arguments = [command]
        for name, value in options.items():
            arguments += (
                [f"--{name}"] if value is True else [f"--{name}", str(tmp_path / value)]
            )
        cli.main(arguments, spark)

    data_dir = data_root / "sf0.001"
    run("publish", deliveries=data_dir / "raw_calls.parquet", topic="topic")
    run("check-topic", topic="topic", quarantine="rejects", strict=True)
    run(
        "ingest-topic",
        topic="topic",
        landed="landed",
        checkpoint="checkpoint",
        once=True,
    )
    run("load-landed", landed="landed", calls="calls")
    run("train", calls="calls", model="model", labels=data_dir / "call_labels.parquet")
    run("score", calls="calls", model="model", predictions="predictions")
    run("dashboard", predictions="predictions", views="views")
    assert "weighted avg" in capsys.readouterr().out
    overall = (
        open_table(spark, tmp_path / "views").read().filter("view = 'overall'").first()
    )
    assert overall.n_calls == InputReader(spark, data_dir).raw_calls().count()
    assert 0 < overall.n_flagged < overall.n_scored


def test_cli_trains_and_scores_through_connector(spark, data_root, tmp_path, capsys):
    calls_uri, predictions_uri = (
        f"connector://orc?path={tmp_path / name}&compression=zlib"
        for name in ("in", "out")
    )
    local_path = tmp_path / "local"
    model_path = tmp_path / "model"
    for command in (
        [
            "enrich",
            f"--deliveries={data_root / 'sf0.001' / 'raw_calls.parquet'}",
            f"--calls={local_path}",
        ],
        ["export", f"--table={local_path}", f"--to={calls_uri}"],
        ["evaluate", f"--calls={calls_uri}", "--k=3"],
        ["train", f"--calls={calls_uri}", f"--model={model_path}"],
        [
            "score",
            f"--calls={calls_uri}",
            f"--model={model_path}",
            f"--predictions={predictions_uri}",
        ],
    ):
        cli.main(command, spark)
    assert capsys.readouterr().out.count("accuracy") == 2
    scored = spark.read.orc(str(tmp_path / "out"))
    assert scored.dtypes == list(schemas.PREDICTION_COLUMNS.items())
    assert scored.count() == open_table(spark, local_path).read().count()


def test_cli_watch_calls_streams_from_deliveries_folder(spark, tmp_path):
    make_df(spark, [make_delivery(str(i), NOON + i) for i in range(5)]).write.parquet(
        str(tmp_path / "deliveries")
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("deliveries", "table", "home")
    ]
    cli.main(["watch-calls", "--measure=bursts", "--once", *path_args], spark)
    alerts = open_table(spark, tmp_path / "table").read().collect()
    assert sorted(alerts) == [
        ("415-555-0100", NOON - offset, 5) for offset in (5400, 3600, 1800, 0)
    ]


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    cli.main(["queries"])
    assert "count_by_call_id: How many rows" in capsys.readouterr().out
    arguments = [
        "query",
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path / "out"),
        "--name",
    ]
    cli.main([*arguments, "count_by_call_id"], spark)
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "call_id",
        "n_rows",
        "n_deliveries",
    ]
    with pytest.raises(SystemExit, match="no query named"):
        cli.main([*arguments, "nonsense"], spark)
