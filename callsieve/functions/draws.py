"""Deterministic, hash-based pseudorandom values.

Each value is a hash of the call ID, so it is stable across retries, repartitioning and new rows, and
identical for duplicates of a call. Each use case has its own salt, which keeps the values independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def hash_random_int(call_id: Column, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed integer in [0, 2**32)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), call_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_random_fraction(
    call_id: Column, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return hash_random_int(call_id, salt, seed) / float(2**32)
