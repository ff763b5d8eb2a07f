"""Shard assignment with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the number of shards, so there is no hash ring to store. When
a shard is added, each key either stays or moves to the new shard, and only a proportional share of keys moves.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.llm.frames import ship_package_to_workers, unwrap_rows
from callsieve.operators.ordered import with_row_index
from callsieve.sources.scratch import materialize

# The multiplier of the paper's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorised: iterates until every key has jumped past the last shard."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (
            2.0**31 / ((state >> np.uint64(33)) + 1.0)
        )
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def _stable_hash(key: Column) -> Column:
    """Hash the key as a string, so that widening its column type does not change its shard."""
    return F.xxhash64(key.cast("string"))


def _hash_to_shard(key_hash: Column, num_shards: int) -> Column:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return jump_hash_udf(key_hash)


def with_shard(
    df: DataFrame, num_shards: int, key_col: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a zero-based shard column without a shuffle. Rows with equal keys, including null, get the same shard."""
    ship_package_to_workers(df.sparkSession)
    return df.withColumn(name, _hash_to_shard(_stable_hash(F.col(key_col)), num_shards))


def assign_shards(df: DataFrame, num_shards: int, key_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous, zero-based index within its shard, ordered by key hash.

    The text is not inspected. Rows with equal keys, including null, get consecutive slots in one shard.
    Slots are numbered over evenly sized range partitions, so a shard can be much larger than a task.
    """
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.col(key_col).alias("key"),
        _stable_hash(F.col(key_col)).alias("hash"),
    )
    sharded_df = materialize(with_shard(keyed_df, num_shards, "key"))
    # The unpartitioned window is safe: its input has one row per shard.
    shard_offset = F.sum("count").over(Window.orderBy("shard")) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard")
        .count()
        .select("shard", shard_offset.alias("before"))
    )
    indexed_df = with_row_index(sharded_df, ["shard", "hash", "key"], "number").join(
        F.broadcast(offsets_df), "shard"
    )
    return unwrap_rows(
        indexed_df, shard=F.col("shard"), slot=F.col("number") - F.col("before") - 1
    )


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that change shard on resharding, with ``shard`` and ``new_shard`` columns."""
    sharded_df = with_shard(
        with_shard(df, num_shards, key_col), new_num_shards, key_col, "new_shard"
    )
    return sharded_df.filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write Parquet partitions ``shard=<n>`` to ``path``, which must not exist. Large shards are split across tasks."""
    with_shard(df, num_shards, key_col).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
