"""Window functions for window partitions that are too large for a single task.

A standard window sends all rows of a key to one task, and adaptive query execution cannot split it.
Here the rows are range-partitioned into roughly equal sizes, regardless of key boundaries. The window
runs within each range, and one summary row per range propagates the result across range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.sources.scratch import materialize


def _with_range_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add ``range_id``, which increases with the sort order.

    The input partition id is the last sort key, so even identical rows can be split across ranges. Range
    boundaries are sampled and would differ between evaluations, so the result is materialized.
    """
    partitioned_df = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        *order_cols, "origin"
    )
    return materialize(
        partitioned_df.drop("origin").withColumn("range_id", F.spark_partition_id())
    )


def _repartition_by_range_id(df: DataFrame, partitioned_df: DataFrame) -> DataFrame:
    """Repartition directly by ``range_id``; hash partitioning would give some tasks several ranges. Each range is one file."""
    return df.repartitionById(max(len(partitioned_df.inputFiles()), 1), "range_id")


def with_running_total(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` ordered by ``order_cols``, including the current row."""
    partitioned_df = _with_range_id(df.withColumn(output_col, value), order_cols)
    prior_ranges_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per shuffle partition, regardless of input size.
    offsets_df = (
        partitioned_df.groupBy("range_id")
        .agg(F.sum(output_col).alias("range_total"))
        .select(
            "range_id",
            F.coalesce(F.sum("range_total").over(prior_ranges_window), F.lit(0)).alias(
                "carried"
            ),
        )
    )
    running_window = (
        Window.partitionBy("range_id")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _repartition_by_range_id(partitioned_df, partitioned_df)
        .withColumn(output_col, F.sum(output_col).over(running_window))
        .join(F.broadcast(offsets_df), "range_id")
        .withColumn(output_col, F.col(output_col) + F.col("carried"))
        .drop("range_id", "carried")
    )


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "row_index"
) -> DataFrame:
    """Add a gapless 1-based row number ordered by ``order_cols``. Tied rows get consecutive numbers."""
    return with_running_total(df, order_cols, F.lit(1), output_col)


def with_previous_row(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the preceding row with the same key, ordered by ``order_cols``.

    Null keys match each other. ``order_cols`` must be unique within a key.
    """
    partitioned_df = _with_range_id(df, [*key_cols, *order_cols])
    # Copy the last row of each range into the next range: one row per shuffle partition.
    boundary_df = (
        partitioned_df.groupBy("range_id")
        .agg(
            F.max_by(F.struct(*df.columns), F.struct(*key_cols, *order_cols)).alias(
                "last"
            )
        )
        .select(
            F.lead("range_id").over(Window.orderBy("range_id")).alias("range_id"),
            "last.*",
        )
        .withColumn("lent", F.lit(True))
    )
    key_window = Window.partitionBy("range_id", *key_cols).orderBy(*order_cols)
    return (
        _repartition_by_range_id(
            partitioned_df.unionByName(boundary_df, allowMissingColumns=True),
            partitioned_df,
        )
        .withColumn("previous", F.lag(F.struct(*value_cols)).over(key_window))
        .filter(F.col("lent").isNull())
        .drop("range_id", "lent")
    )
