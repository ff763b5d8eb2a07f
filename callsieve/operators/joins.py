"""Skew-resistant joins between a large DataFrame and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from callsieve.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20

# Salt a key if it has roughly this many rows or more, and at least this share of all such keys' rows.
# The minimum share caps the number of hot keys at one million, few enough to broadcast.
HOT_KEY_ROWS = 100_000
_HOT_KEY_SHARE = 1e-6
SAMPLE_SHARE = 0.01
_SALTS = 1024

# Estimated overhead in bytes for a value's length word and padding, and for a row's hash table entry.
_VALUE_OVERHEAD = 16


def null_safe_key(text: Column) -> Column:
    """Build a null-safe join key, under which null matches only null."""
    return F.coalesce(F.concat(F.lit("="), text), F.lit(""))


def find_hot_keys(
    rows: DataFrame, key: Column, within: Column | None = None
) -> DataFrame | None:
    """Sample ``rows`` and return the hot values of the long-typed ``key`` as ``hot_key``, or None if there are none.

    If ``within`` is given, a key is hot only if it reaches the threshold within a single value of that column.
    """
    keys_df = rows.select(
        key.alias("hot_key"), (F.lit(0) if within is None else within).alias("within")
    )
    return hot_keys_in_sample(keys_df.sample(SAMPLE_SHARE, seed=0))


def hot_keys_in_sample(sample: DataFrame) -> DataFrame | None:
    """Like ``find_hot_keys``, given a ``SAMPLE_SHARE`` sample with ``hot_key`` and any additional grouping columns."""
    candidates_df = (
        sample.groupBy(*sample.columns)
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_SHARE)
    )
    if candidates_df.isEmpty():
        return None
    candidates_df = materialize(candidates_df)
    total_count = candidates_df.agg(F.sum("count")).first()[0] or 0
    return (
        candidates_df.filter(F.col("count") >= total_count * _HOT_KEY_SHARE)
        .select("hot_key")
        .distinct()
    )


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner, semi or anti shuffle join, salting the hot keys of ``rows`` to avoid skew.

    Hot keys are detected by sampling. Their rows are salted with the input partition id, which
    spreads even identical rows and is stable across retries, and the matching ``table`` rows are
    replicated for every salt. Sampling affects only load balancing, never the result.
    """
    # Cast to the same type on both sides so that equal values get equal hashes.
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in on]
    )
    hot_keys_df = find_hot_keys(rows, key_hash)
    if hot_keys_df is None:
        return rows.join(table, list(on), how)
    is_hot = F.col("hot_key").isNotNull()

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys_df), key_hash == F.col("hot_key"), "left")
            .withColumn("salt", salt)
            .drop("hot_key")
        )

    salted_df = with_salt(
        rows, F.when(is_hot, F.spark_partition_id() % _SALTS).otherwise(0)
    )
    replicated_df = with_salt(
        table, F.explode(F.sequence(F.lit(0), F.when(is_hot, _SALTS - 1).otherwise(0)))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


class LookupTable:
    """A materialized lookup table with one row per key, whose size is estimated as it is written.

    A small table is broadcast to avoid shuffling the other side. A large one uses a salted join.
    """

    def __init__(self, lookup_df: DataFrame):
        variable_width_cols = [
            name
            for name, dtype in lookup_df.dtypes
            if dtype in ("string", "binary") or "<" in dtype
        ]
        length_exprs = [
            f"coalesce(octet_length(string(`{name}`)), 0)"
            for name in variable_width_cols
        ]
        row_bytes_expr = " + ".join(
            [f"{_VALUE_OVERHEAD * (len(lookup_df.columns) + 1)}L", *length_exprs]
        )
        observation = Observation()
        metrics = F.expr(f"coalesce(sum({row_bytes_expr}), 0) AS size"), F.expr(
            "count(1) AS rows"
        )
        self.table = materialize(lookup_df.observe(observation, *metrics))
        self.row_count = observation.get["rows"]
        self.is_small = observation.get["size"] <= BROADCAST_BYTES

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table with a left, inner, semi or anti join."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, how)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have one row per key, through a single-use ``LookupTable``."""
    return LookupTable(lookup_df).attach(rows, on, how)


def counted_lookup(
    rows: DataFrame, table: DataFrame, n_rows: int, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup``, for a numeric table with at most ``n_rows`` rows, whose size need not be measured."""
    if n_rows * _VALUE_OVERHEAD * (len(table.columns) + 1) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)
