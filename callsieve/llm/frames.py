"""Spark helpers shared by all corpus operators for reading documents and passing them to Python workers."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsieve.llm.arrays import CHUNK_BYTES
from callsieve.sources.folders import HadoopFolder
from callsieve.sources.scratch import scratch_path

# Join key for position-level results. The text hash (version) distinguishes rows with the same id but different text.
DOCUMENT_KEY = ("doc_id", "version")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def _key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(F.col("text").cast("string")).alias("version"),
    ]


def texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and the sanitized ``text``."""
    return docs.select(*_key(), sanitize_text().alias("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Add the document key and nest all input columns in a ``row`` struct to avoid clashes with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *_key())


def select_wrapped_text(rows: DataFrame) -> DataFrame:
    """Replace the ``row`` struct created by ``wrap_rows`` with its sanitized ``text``."""
    return rows.withColumn("text", sanitize_text("row.text")).drop("row")


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding ``columns`` and overwriting any fields of the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to keep Python worker memory low, unless a size is already configured.

    Call this at the job level. Operators do not modify the session configuration.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of all executors, including executors added later."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # If the package was imported from an archive, it was already distributed at job submission.
    if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = HadoopFolder(spark, scratch_path(spark, scoped=False))
    archive_name = f"{package_dir.name}-{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(archive_name, archive.getvalue())
    context.addPyFile(f"{folder.path}/{archive_name}")
    _shipped_app_ids.add(context.applicationId)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of equal-length NumPy arrays, Arrow arrays or lists."""
    ship_package_to_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(columns[field.name], field.type)
                for field in arrow_schema
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
