"""Check that incremental model updates match a full refit and that later runs do not reprocess old calls."""

import json
import random
import statistics

import pytest

from callsieve import cli, schemas
from callsieve.jobs.chain import TopicPipeline
from callsieve.jobs.file_chain import FilePipeline
from callsieve.jobs.scoring import train_and_report
from callsieve.models.summary import TrainingSummary
from callsieve.plans import scoring_sql
from callsieve.sources.inputs import InputReader
from callsieve.sources.topics import FolderTopic
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import CorruptedParquetFiles, fail
from tests.rows import NOON, collect_by_id, call, make_df

USABLE_CALLS_SCHEMA = """call_id string, call_duration bigint, hour_of_day int, is_repeated_numeric int, is_odd_hour_numeric int,
    scam_flag int"""


def assert_matches_fresh_fit(summary: TrainingSummary, rows: list[tuple]) -> None:
    rows_by_features = {
        row[1:5]: sorted(other for other in rows if other[1:5] == row[1:5])
        for row in rows
    }
    assert_same_rows(
        summary.voters().collect(),
        [row for group in rows_by_features.values() for row in group[: summary.k]],
    )
    scaling = summary.scaling()
    for feature, values in zip(schemas.FEATURES, list(zip(*rows))[1:]):
        assert scaling.deviations[feature] == pytest.approx(
            statistics.stdev(values), rel=1e-15
        )
        assert (scaling.n_calls, scaling.lowest[feature], scaling.highest[feature]) == (
            len(rows),
            min(values),
            max(values),
        )


def test_summary_matches_fresh_fit_after_inserts_updates_and_deletes(spark):
    rng = random.Random(5)

    def generate_rows(count: int) -> list[tuple]:
        ids = [rng.randrange(300) for _ in range(count)]
        return [(f"c{i:03}", rng.choice([10, 20, i]), 12, 0, 0, i % 2) for i in ids]

    outliers = [("x", 2**63 - 1, 3, 0, 1, 1), ("y", -(2**63), 23, 0, 0, 0)]
    rows = generate_rows(300) + outliers
    summary = TrainingSummary.of(
        make_df(spark, rows, USABLE_CALLS_SCHEMA), k=2
    ).stored()
    assert_matches_fresh_fit(summary, rows)
    # The first update fits within each feature vector's 12-row reserve. The second exhausts one, forcing a full scan.
    for num_updates, deleted, load_all_calls in (
        (8, outliers, fail),
        (40, [], lambda: make_df(spark, rows, USABLE_CALLS_SCHEMA)),
    ):
        outdated = sorted(row for row in rows if row[1] == 10 and not row[3])[
            :num_updates
        ]
        added = generate_rows(60) + [(*row[:3], 1, 0, 1) for row in outdated]
        for row in outdated + deleted:
            rows.remove(row)
        rows += added
        summary = summary.revised(
            make_df(spark, added, USABLE_CALLS_SCHEMA),
            make_df(spark, outdated + deleted, USABLE_CALLS_SCHEMA),
            load_all_calls,
        ).stored()
        assert_matches_fresh_fit(summary, rows)


def test_incremental_run_skips_old_calls_rewrites_few_rows_and_matches_full_run(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(spark, tmp_path / "topic")
    messages_df = InputReader(spark, awkward_dir).messages()
    pipeline = TopicPipeline(spark, topic, tmp_path)
    topic.table.append(messages_df.filter("pmod(message_id, 10) != 0"))
    pipeline.run()
    topic.table.append(messages_df.filter("pmod(message_id, 10) = 0"))
    with CorruptedParquetFiles(tmp_path / "calls"):
        pipeline.run()
    assert_matches_sql(
        pipeline.predictions.read(), scoring_sql.MESSAGES_TO_PREDICTIONS, awkward_dir
    )
    assert_same_rows(
        pipeline.report.read().collect(),
        train_and_report(pipeline.calls, tmp_path / "fresh").collect(),
    )
    for table in (pipeline.calls, pipeline.predictions):
        first_run_df = table.versions().filter("pmod(message_id, 10) != 0")
        assert (
            0
            < first_run_df.filter("version = 1").count()
            < first_run_df.filter("version = 0").count() / 10
        )


def test_interrupted_file_pipeline_recovers_and_matches_full_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files_df = InputReader(spark, awkward_dir).landing_files()
    pipeline = FilePipeline(spark, tmp_path)
    pipeline.run(files_df.filter("md5(file_name) < '6'"))
    for hash_bound, table in (("9", pipeline.predictions), ("c", pipeline.calls)):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(table, "upsert", fail)
            pipeline.run(files_df.filter(f"md5(file_name) < '{hash_bound}'"))
    with pytest.raises(FileNotFoundError, match="was stopped"):
        pipeline.run(files_df.limit(0))
    pipeline.run(files_df)
    commits_before_rerun = set(tmp_path.rglob("commit=*"))
    pipeline.run(files_df)
    assert set(tmp_path.rglob("commit=*")) == commits_before_rerun
    columns = "file_name", "element_no", "is_repeated", "scam_flag"
    sql = (
        f"SELECT {', '.join(columns)} FROM ({scoring_sql.UPDATE_MODEL_AND_PREDICTIONS})"
    )
    assert_matches_sql(pipeline.predictions.read().select(*columns), sql, awkward_dir)
    rejected_rows = (
        pipeline.quarantine.read().select("file_name", "element_no").collect()
    )
    assert len(rejected_rows) == len(set(rejected_rows)) > 0


def test_predictions_require_enough_training_calls_and_survive_early_compaction(
    spark, tmp_path
):
    def write_file_and_update(suffix: str, *calls: dict):
        (tmp_path / "files").mkdir(exist_ok=True)
        (tmp_path / "files" / f"calls_2024-10-{suffix}").write_text(json.dumps(calls))
        cli.main(
            ["update", f"--files={tmp_path / 'files'}", f"--home={tmp_path}"], spark
        )

    pipeline = FilePipeline(spark, tmp_path)
    write_file_and_update(
        "15_a", call("b"), call("c", NOON + 1), call(None, NOON + 9000)
    )
    assert set(collect_by_id(pipeline.predictions.read(), "scam_flag").values()) == {
        None
    }
    pipeline.load(
        make_df(
            spark,
            [("calls_2024-10-15_b", json.dumps([call("a")]))],
            schemas.LANDING_FILE_SCHEMA,
        )
    )
    pipeline.calls.compact()
    write_file_and_update("16_a", call("d", NOON + 2), call("e", NOON + 3))
    predictions_by_id = collect_by_id(
        pipeline.predictions.read(), "is_repeated", "scam_flag"
    )
    assert {
        call_id
        for call_id, (is_repeated, _) in predictions_by_id.items()
        if is_repeated == "no"
    } == {"a", "d", None}
    assert {scam_flag for _, scam_flag in predictions_by_id.values()} in (
        {0},
        {1},
    ) and pipeline.upkeep.train().scaling.n_calls == 5
