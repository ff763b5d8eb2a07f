"""Scratch storage for intermediate results, kept on the shared file system to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from callsieve.sources.folders import HadoopFolder


class _ScratchFolder(HadoopFolder):
    """A uniquely named scratch directory owned by this process."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{shared_folder(spark).rstrip('/')}/callsieve-{uuid.uuid4().hex}"
        )

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._path)


_current_scope: ContextVar[_ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_session_scratch: dict[tuple[str, str], _ScratchFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callsieve-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, scoped: bool = True) -> str:
    """Return a unique path, deleted on application exit or, if ``scoped``, when an enclosing ``scratch_scope`` exits."""
    parent = _current_scope.get() if scoped else None
    if parent is None:
        session_key = (spark.sparkContext.applicationId, shared_folder(spark))
        if session_key not in _session_scratch:
            _session_scratch[session_key] = _ScratchFolder(spark)
            _session_scratch[session_key].remove_at_exit()
        parent = _session_scratch[session_key]
    return f"{parent.path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running streams do not leak storage."""
    folder = _ScratchFolder(spark)
    reset_token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(reset_token)
        folder.remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and return a DataFrame that reads them back.

    This truncates the lineage and gives later steps column pruning and accurate size statistics for join planning.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, reader: SparkSession | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the ``aggregates`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        reader,
    )
    return materialized_df, observation.get
