"""Join narrow lookup tables to wide rows without shuffling the wide side.

Small lookup tables are broadcast. For large ones, each task writes its wide rows to its own bucket in
shared storage, and only the lookup rows are shuffled to those buckets. Any number of joins therefore
costs one unshuffled copy of the wide rows, and hot keys cannot cause skew on that side.
"""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.operators.joins import LookupTable
from callsieve.sources.scratch import scratch_path


class StayingRows:
    """The wide, unshuffled side of a join. The column names ``origin``, ``finding`` and ``stays`` are reserved."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        self._buckets = min(
            int(rows.sparkSession.conf.get(conf_key)) for conf_key in conf_keys
        )

    @cached_property
    def stored(self) -> DataFrame:
        """The rows bucketed by ``origin``, their source partition id. Written on first access."""
        spark = self.rows.sparkSession
        table_name = f"staying_{uuid.uuid4().hex}"
        writer = self.rows.withColumn("origin", F.spark_partition_id()).write.bucketBy(
            self._buckets, "origin"
        )
        writer.saveAsTable(table_name, format="parquet", path=scratch_path(spark))
        # A scan can only get its bucket spec from the catalog. Once it is resolved, the entry can be dropped.
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        # A union would not recognise the partitioning of a column that is qualified with the table name.
        return bucketed_df.withColumn("origin", F.col("origin"))

    def with_columns(self, columns: dict[str, Column]) -> "StayingRows":
        """Return a copy with additional computed columns that reuses the stored rows."""
        extended = StayingRows(self.rows.withColumns(columns))
        extended.stored = self.stored.withColumns(columns)
        return extended

    def join(
        self, lookup_table: LookupTable, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Left, inner, semi or anti join the rows with a lookup table that has one row per join key."""
        if lookup_table.is_small:
            return lookup_table.attach(self.rows, on, how)
        return self.deliver(
            lookup_table.attach(
                self.stored.select("origin", *on).distinct(), on, "inner"
            ),
            on,
            how,
        )

    def deliver(
        self, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Like ``join``, for a lookup table that already has ``origin``, with one row per origin and join key.

        Spark would shuffle both sides of a join on more keys than the bucket columns. Instead, a union of
        co-partitioned tables preserves their partitioning, and a window then matches the rows for each key.
        """
        join_keys = ["origin", *on]
        value_cols = [name for name in lookup_df.columns if name not in join_keys]
        right_df = lookup_df.select(
            *join_keys,
            F.struct(F.lit(True).alias("stays"), *value_cols).alias("finding"),
        )
        left_df = self.stored.withColumn("stays", F.lit(True))
        union_df = right_df.repartition(self._buckets, "origin").unionByName(
            left_df, allowMissingColumns=True
        )
        matched_values = F.first("finding", ignorenulls=True).over(
            Window.partitionBy(*join_keys)
        )
        joined_df = union_df.withColumn("finding", matched_values).filter("stays")
        if how != "left":
            joined_df = joined_df.filter(F.isnull("finding") == (how == "anti"))
        right_cols = [
            F.col("finding")[name].alias(name)
            for name in value_cols
            if how in ("left", "inner")
        ]
        return joined_df.select(*self.rows.columns, *right_cols)
