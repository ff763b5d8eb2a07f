from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from callsieve.sources.scratch import materialize, scratch_scope, shared_folder
from callsieve.sources.tables import (
    ConnectorTable,
    DailyTable,
    KeyedTable,
    Table,
    batch_token,
    open_table,
)
from tests.rows import make_df


def make_key_value_df(spark, **values):
    return make_df(spark, values.items(), "key string, value int")


def contents(table):
    return sorted(map(tuple, table.read().collect()))


def test_append_is_idempotent_per_token_and_replace_overwrites(spark, tmp_path):
    table = Table(spark, tmp_path / "with, comma")
    assert not table.exists()
    for token in ("one-1", "one-1", "one", None):
        table.append(make_key_value_df(spark, a=1), token)
    snapshot_df = table.read()
    table.replace(make_key_value_df(spark, b=2))
    table.append(make_key_value_df(spark, c=3))
    assert contents(table) == [("b", 2), ("c", 3)]
    assert snapshot_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "second")
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 3
    table.append(spark.range(2), "second")
    assert table.read().count() == 5


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_keyed_table_returns_latest_version_before_and_after_compaction(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"], partition_by="value")
    table.upsert(make_key_value_df(spark, a=1, b=1, c=1))
    table.upsert(
        make_key_value_df(spark, a=2), withdrawn=make_key_value_df(spark, a=1, c=1)
    )
    assert contents(table) == [("a", 2), ("b", 1)]
    assert table.has_withdrawals()
    open_table(spark, tmp_path).compact()
    assert not table.has_withdrawals()
    table.upsert(make_key_value_df(spark, b=3))
    assert contents(open_table(spark, tmp_path)) == [("a", 2), ("b", 3)]


def test_daily_table_overwrites_date_partitions(spark, tmp_path):
    monday, tuesday, wednesday = (date(2024, 10, day) for day in (14, 15, 16))
    table = DailyTable(spark, tmp_path)
    schema = "ingest_date date, value int"

    def make_files_df(*rows):
        return make_df(spark, rows, "file_name string, ingest_date date")

    table.write_days(
        make_df(
            spark, [(monday, 1), (monday, 2), (tuesday, 3), (wednesday, 4)], schema
        ),
        make_files_df(("x", monday)),
    )
    table.write_days(
        make_df(spark, [(monday, 5)], schema),
        make_files_df(("a", monday), ("b", tuesday)),
    )
    for _ in range(2):
        assert contents(open_table(spark, tmp_path)) == [(monday, 5), (wednesday, 4)]
        assert sorted(table.sources().collect()) == [("a", monday), ("b", tuesday)]
        assert table.days() == [monday, tuesday, wednesday]
        table.compact()
    table.write_days(
        make_df(spark, [], schema), make_files_df(("c", monday), ("d", wednesday))
    )
    assert contents(table) == []


def test_compaction_preserves_concurrent_writes_and_idempotency_tokens(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    for batch_id in range(3):
        table.upsert(
            make_key_value_df(spark, a=batch_id, b=batch_id),
            batch_token("stream", batch_id),
        )
    table.upsert(make_key_value_df(spark, c=0), "by-hand")

    def upsert_during_compaction(df):
        table.upsert(make_key_value_df(spark, a=9), batch_token("stream", 3))
        return df

    open_table(spark, tmp_path).compact(upsert_during_compaction)
    assert (
        table.commits.remove_own_superseded() == [] and len(table.commits.names()) == 2
    )
    for token in (
        batch_token("stream", 0),
        batch_token("stream", 2),
        batch_token("stream", 3),
        "by-hand",
    ):
        table.upsert(make_key_value_df(spark, replayed=1), token)
    table.upsert(make_key_value_df(spark, d=4), batch_token("stream", 4))
    assert contents(table) == [("a", 9), ("b", 2), ("c", 0), ("d", 4)]
    assert table.commits.description(table.commits.live()[0])["tokens"] == {
        "stream.batch": 2,
        "by-hand": 0,
    }


def test_live_commits_start_at_last_compaction(spark, tmp_path):
    commit_names = [
        f"commit={version:010d}-append-x" for version in (8, 99, 100, 109, 110, 1000)
    ]
    for name in (*commit_names, "commit=0000000099-compact-x"):
        (tmp_path / name).mkdir()
    commits = Table(spark, tmp_path).commits
    assert commits.live() == ["commit=0000000099-compact-x", *commit_names[2:]]
    assert (
        commits.remove_own_superseded()
        == [f"{tmp_path}/{name}" for name in commit_names[:2]]
        and len(commits.names()) == 7
    )


def test_connector_table_appends_using_configured_format(spark, tmp_path):
    table = ConnectorTable(spark, "orc", {"path": str(tmp_path / "table")})
    for _ in range(2):
        table.append(make_key_value_df(spark, a=1))
    assert contents(table) == [("a", 1), ("a", 1)]


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(shared_folder(spark).removeprefix("file:"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=spark_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
