"""Helpers for testing jobs that receive incremental input and are stopped and restarted."""

from pathlib import Path

from callsieve import schemas
from callsieve.models.knn import KnnModel
from callsieve.sources.tables import Table
from tests.rows import make_df


class BatchFeed:
    """A source table that a test appends to one batch at a time."""

    def __init__(self, spark, path, schema=schemas.DELIVERY_SCHEMA):
        self.table = Table(spark, path)
        self.schema = schema

    def send(self, *rows):
        self.table.append(make_df(self.table.spark, rows, self.schema))

    def stream(self):
        return self.table.read_stream(self.schema)


def fail(*_, **__):
    raise RuntimeError("power cut")


def save_repeat_model(spark, path, scam_if_repeated: bool = True) -> None:
    """Save a model whose prediction for a one-minute call at noon depends only on the repeat flag."""
    training_rows = [
        (f"t{i}", 60, 12, i % 2, 0, int(i % 2 == scam_if_repeated)) for i in range(10)
    ]
    columns = ", ".join(f"{name} int" for name in (*schemas.FEATURES, "scam_flag"))
    KnnModel.fit_to_save(
        make_df(spark, training_rows, f"call_id string, {columns}")
    ).save(path)


class CorruptedParquetFiles:
    """Context manager that temporarily zeroes out a directory's existing Parquet files, so reading them fails."""

    def __init__(self, directory: Path):
        self.contents = {
            path: path.read_bytes() for path in directory.rglob("*.parquet")
        }
        assert self.contents

    def __enter__(self):
        for path, content in self.contents.items():
            path.write_bytes(bytes(len(content)))

    def __exit__(self, *_):
        for path, content in self.contents.items():
            path.write_bytes(content)


def repeats(call: dict, other: dict) -> bool:
    """Return whether ``call`` is a repeat of ``other``. Reference implementation of the repeat rule."""
    if (
        None in (call["start_time"], other["start_time"])
        or call["source_no"] != other["source_no"]
    ):
        return False
    call_key, other_key = (
        (int(record["start_time"]), record["call_id"]) for record in (call, other)
    )
    return other_key < call_key and call_key[0] - other_key[0] <= 7200
