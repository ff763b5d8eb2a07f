"""Ingest stream output: accepted and quarantined records in a single file sink partitioned by ``outcome``."""

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.schemas import ACCEPTED, CALL_SCHEMA, CALL_FIELDS, REJECTED
from callsieve.sources.folders import HadoopFolder


class _LandedDataset:
    format: str
    schema: str
    partition_by: tuple[str, ...]
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.folder.create()

    def _rows(self, outcome: str, streaming: bool = False, **options) -> DataFrame:
        reader = self.spark.readStream if streaming else self.spark.read
        df = (
            reader.format(self.format)
            .schema(self.schema)
            .options(**self.options, **options)
            .load(self.folder.path)
        )
        return df.filter(F.col("outcome") == outcome)


class LandedMessages(_LandedDataset):
    """Topic records stored as JSON Lines, partitioned by outcome and ingest date."""

    format = "json"
    schema = f"""message_id bigint, received_at timestamp_ntz, {CALL_SCHEMA}, reason string, payload binary,
        outcome string, ingest_date date"""
    partition_by = ("outcome", "ingest_date")

    def records(self, streaming: bool = False, **options) -> DataFrame:
        """Read accepted calls, passing ``options`` to the reader. Filtering on ``ingest_date`` prunes partitions."""
        accepted_df = self._rows(ACCEPTED, streaming, **options)
        return accepted_df.select(
            "message_id", "received_at", "ingest_date", *CALL_FIELDS
        )

    def rejects(self) -> DataFrame:
        """Read quarantined messages with their original payloads."""
        return self._rows(REJECTED).select(
            "message_id", "received_at", "ingest_date", "reason", "payload"
        )

    def files(self) -> DataFrame:
        """List the ``ingest_date`` and ``file_name`` of each file of accepted records in the sink's metadata log."""
        matches = (
            re.search(f"/outcome={ACCEPTED}/ingest_date=(.+)/(.+)", path)
            for path in self.records().inputFiles()
        )
        rows = [
            (datetime.date.fromisoformat(match[1]), match[2])
            for match in matches
            if match
        ]
        return self.spark.createDataFrame(rows, "ingest_date date, file_name string")

    def records_by_file(self) -> DataFrame:
        """Read accepted calls with the ``file_name`` of the file that stores each one."""
        return self._rows(ACCEPTED).select(
            "ingest_date", "_metadata.file_name", "message_id", *CALL_FIELDS
        )


class LandedFiles(_LandedDataset):
    """Array elements from landing files stored as Parquet, partitioned by outcome."""

    format = "parquet"
    schema = f"ingest_date date, file_name string, element_no int, {CALL_SCHEMA}, reason string, text string, outcome string"
    partition_by = ("outcome",)

    def records(self) -> DataFrame:
        """Read accepted calls with their source file and position within it."""
        return self._rows(ACCEPTED).select(
            "ingest_date", "file_name", "element_no", *CALL_FIELDS
        )

    def rejects(self) -> DataFrame:
        """Read malformed files and elements with their raw text."""
        return self._rows(REJECTED).select(
            "ingest_date", "file_name", "element_no", "reason", "text"
        )
