"""Reader for a landing folder with one JSON array file per flush, named ``calls_<ingest date>_<time>``.

Files are read as ``file_name, body`` rows, the same schema as the landing folder archive.
"""

import datetime
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve import schemas
from callsieve.sources.folders import HadoopFolder

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _decode_files(binary_df: DataFrame) -> DataFrame:
    # Take the name from _metadata so that filters on it are evaluated before the file is opened.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return binary_df.select(
        file_name.alias("file_name"),
        F.coalesce(
            F.try_validate_utf8(F.col("content").cast("string")), F.lit("")
        ).alias("body"),
    )


class LandingFolder:
    """Reads each landing file as a single row.

    A file that is not valid UTF-8 gets an empty body, which marks it as malformed. Spark skips
    empty files and files whose names start with a dot or an underscore.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def read(self, ingest_dates: Iterable[datetime.date] | None = None) -> DataFrame:
        """Read the files for ``ingest_dates``, or all files. Files for other dates are neither opened nor indexed."""
        reader = self.spark.read.format("binaryFile")
        if ingest_dates is None:
            return _decode_files(reader.load(self.path))
        prefixes = [f"calls_{ingest_date.isoformat()}_" for ingest_date in ingest_dates]
        pattern = f"{{{','.join(prefixes)}}}*"
        paths = (
            HadoopFolder(self.spark, self.path).paths_named(pattern) if prefixes else []
        )
        if not paths:
            return self.spark.createDataFrame([], schemas.LANDING_FILE_SCHEMA)
        # Escape glob metacharacters, since Spark treats every path as a glob pattern.
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return _decode_files(
            reader.option("pathGlobFilter", pattern).load(escaped_paths)
        )

    def read_stream(self) -> DataFrame:
        """Stream files from the folder. Files must appear atomically (by rename or upload) and never change."""
        # With the default maxFileAge, Spark would ignore a restored file that is a week older than the newest one.
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("maxFileAge", "36500d")
        )
        return _decode_files(reader.load(self.path))
