"""Cache predictions per classifier version, so that each feature point needs only one neighbour search.

There are only tens of thousands of common points. A stream soon caches them all, and then
scores each batch with a single join and no neighbour search.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.functions.calls import is_odd_hour
from callsieve.models.knn import KnnModel
from callsieve.models.store import count_versions, version_id
from callsieve.operators.joins import LookupTable, counted_lookup
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.compaction import Compactor
from callsieve.sources.tables import Table


class PredictionCache:
    """A table at ``path`` of ``scam_votes`` and ``scam_flag`` keyed by feature point. Supports one writer at a time.

    All models passed in must give the same predictions for the points they share.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)
        self._compactor = Compactor(self.table)
        self._n_points = self.table.read().count() if self.table.exists() else 0

    def learn(self, points_df: DataFrame, model: KnnModel) -> None:
        """Compute and store predictions for the points that are not cached yet. The points must be distinct."""
        table_exists = self.table.exists()
        cache_misses = LookupTable(
            points_df.join(self.table.read(), model.point, "anti")
            if table_exists
            else points_df
        )
        if cache_misses.row_count or not table_exists:
            self.table.append(model.votes(cache_misses.table))
            self._n_points += cache_misses.row_count
            self._compactor.after_write()
            self._compactor.wait()

    def predict(self, calls: DataFrame, model: KnnModel) -> DataFrame:
        """Return the same result as ``model.predict`` for materialised calls, using the cache."""
        self.learn(model.points_of(calls), model)
        return counted_lookup(
            calls.drop("scam_votes", "scam_flag"),
            self.table.read(),
            self._n_points,
            model.point,
        )


class CachedModel:
    """The latest model at ``model_path``, with a version-specific prediction cache under ``home``."""

    def __init__(self, spark: SparkSession, model_path: str, home: str):
        self.spark = spark
        self.model_path = model_path
        self.home = home
        self._load(count_versions(spark, model_path) - 1)

    def _load(self, version: int) -> None:
        self.version = version
        self.model = KnnModel.load(self.spark, self.model_path, version)
        self.answers = PredictionCache(
            self.spark,
            f"{self.home}/answers/{version_id(self.spark, self.model_path, version)}",
        )

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``scam_votes`` and ``scam_flag`` to materialised calls with features; null where a feature is missing."""
        return self.answers.predict(calls, self.model)

    def prepare(self, rules: EnrichmentRules = DEFAULT_RULES) -> None:
        """Warm the cache with every feature point up to the last duration category limit."""
        hour = (F.col("id") % 24).cast("int")
        grid_df = self.spark.range((rules.duration_categories[-1][0] + 1) * 48).select(
            F.expr("id DIV 48").alias("call_duration"),
            hour.alias("hour_of_day"),
            F.expr("int(id DIV 24 % 2)").alias("is_repeated_numeric"),
            is_odd_hour(hour, rules).cast("int").alias("is_odd_hour_numeric"),
        )
        self.answers.learn(grid_df, self.model)


class AutoReloadingModel(CachedModel):
    """A cached model that reloads when a new version is saved."""

    def predict(self, calls: DataFrame) -> DataFrame:
        """Score with the latest version and add its number as ``model_version``.

        A new version first warms its cache with all points cached by the previous one, in a single
        neighbour search, so a reload causes no extra cache misses in later batches.
        """
        if (
            latest_version := count_versions(self.spark, self.model_path) - 1
        ) != self.version:
            previous_cache = self.answers.table
            previous_point_cols = self.model.point
            self._load(latest_version)
            if previous_cache.exists() and previous_point_cols == self.model.point:
                self.answers.learn(
                    previous_cache.read().select(*previous_point_cols), self.model
                )
        return super().predict(calls).withColumn("model_version", F.lit(self.version))
