"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many steps, so a larger codegen cache avoids repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Deduplicated feature vectors are small but compute-heavy, so keep small shuffles spread across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Python workers need a few dozen times a string batch's size in memory, so keep Arrow batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, using the launcher's master unless ``master`` is set."""
    builder = SparkSession.builder.appName("callsieve").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
