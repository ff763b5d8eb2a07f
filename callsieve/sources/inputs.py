"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve import schemas
from callsieve.sources.folders import HadoopFolder

# Sort order for rows with the same call ID and start second: ingest time, then storage position to break ties.
DELIVERY_ORDER = ("ingested_at", "position")

# Spark's input split size. A smaller table would be parsed on a single core unless it is repartitioned.
_SINGLE_TASK_MAX_BYTES = 128 * 2**20


def with_position(parquet_scan: DataFrame) -> DataFrame:
    """Add a ``position`` column that distinguishes duplicate rows and is stable across scans and retries."""
    position = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index")
    )
    return parquet_scan.withColumn("position", position)


class InputReader:
    """Reads ``<data_dir>/<table>.parquet`` (a file or folder) with the table's explicit schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data_dir}/{table}.parquet"
        )

    def _read_for_parsing(self, table: str, schema: str, unique_key: str) -> DataFrame:
        df = self._read(table, schema)
        if (
            HadoopFolder(self.spark, f"{self.data_dir}/{table}.parquet").size()
            > _SINGLE_TASK_MAX_BYTES
        ):
            return df
        return df.repartition(self.spark.sparkContext.defaultParallelism, unique_key)

    def raw_calls(self) -> DataFrame:
        """Read past calls, one row per delivery, parsed but not cleaned."""
        return self._read("raw_calls", schemas.DELIVERY_SCHEMA)

    def new_calls(self) -> DataFrame:
        """Read the calls to score or merge, delivered on the days after ``raw_calls``."""
        return self._read("new_calls", schemas.DELIVERY_SCHEMA)

    def labels(self) -> DataFrame:
        """Read the scam labels, at most one per call."""
        return self._read("call_labels", schemas.LABEL_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the call topic archive, one row per message."""
        return self._read_for_parsing(
            "call_messages", schemas.MESSAGE_SCHEMA, "message_id"
        )

    def landing_files(self) -> DataFrame:
        """Read the landing folder archive, one row per file."""
        return self._read_for_parsing(
            "landing_files", schemas.LANDING_FILE_SCHEMA, "file_name"
        )
