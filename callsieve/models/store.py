"""Versioned model storage, with one directory per model. Saving appends a version and keeps earlier ones."""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsieve.sources.tables import CommitLog

_PARAMETERS_FILE = "_model.json"


def save_model(
    spark: SparkSession,
    path: str,
    parameters: dict,
    df: DataFrame | None = None,
    token: str | None = None,
) -> None:
    """Publish a new model version, unless one with this idempotency ``token`` already exists."""
    commit_log = CommitLog(spark, path)
    if commit_log.has(token):
        return
    with commit_log.publish("model", token) as staged:
        if df is not None:
            df.write.parquet(staged.path)
        schema = None if df is None else df.schema.jsonValue()
        staged.write_text(
            _PARAMETERS_FILE, json.dumps({"parameters": parameters, "schema": schema})
        )


def count_versions(spark: SparkSession, path: str) -> int:
    """Return the number of model versions saved at ``path``."""
    return len(CommitLog(spark, path).names())


def version_id(spark: SparkSession, path: str, version: int = -1) -> str:
    """Return a stable identifier for a saved version, for use as the key of data derived from it."""
    commit_log = CommitLog(spark, path)
    commit_name = commit_log.names()[version]
    return hashlib.sha256(
        (
            commit_name
            + commit_log.folder.read_text(f"{commit_name}/{_PARAMETERS_FILE}")
        ).encode()
    ).hexdigest()[:16]


def load_model(
    spark: SparkSession, path: str, version: int = -1
) -> tuple[dict, DataFrame | None]:
    """Load the parameters and data of a model version (zero-based; defaults to the latest)."""
    commit_log = CommitLog(spark, path)
    commit_names = commit_log.names()
    if not commit_names:
        raise FileNotFoundError(f"no model has been saved at {path}")
    version_dir = commit_log.folder.child(commit_names[version])
    metadata = json.loads(version_dir.read_text(_PARAMETERS_FILE))
    if metadata["schema"] is None:
        return metadata["parameters"], None
    return metadata["parameters"], spark.read.schema(
        StructType.fromJson(metadata["schema"])
    ).parquet(version_dir.path)
