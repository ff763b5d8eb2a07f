"""Real and synthetic scam labels, and deterministic train/test and cross-validation splits."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.functions.draws import (
    DEFAULT_SEED,
    hash_random_fraction,
    hash_random_int,
)


class ScamProbabilities(NamedTuple):
    """Probability of a synthetic scam label for each combination of the odd-hour and repeat flags."""

    both: float = 0.9
    odd_hour_only: float = 0.5
    repeated_only: float = 0.3
    neither: float = 0.15


DEFAULT_SCAM_PROBABILITIES = ScamProbabilities()


def sample_scam_outcomes(
    calls: DataFrame,
    probabilities: ScamProbabilities = DEFAULT_SCAM_PROBABILITIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the probability ``scam_chance`` and the sampled outcome ``is_scam`` to each enriched call."""
    is_repeated = F.col("is_repeated") == "yes"
    odd_hour_probability = F.when(is_repeated, probabilities.both).otherwise(
        probabilities.odd_hour_only
    )
    normal_hour_probability = F.when(
        is_repeated, probabilities.repeated_only
    ).otherwise(probabilities.neither)
    probability = F.when(F.col("is_odd_hour") == "yes", odd_hour_probability).otherwise(
        normal_hour_probability
    )
    random_value = hash_random_fraction(F.col("call_id"), "label", seed)
    return calls.withColumns(
        {"scam_chance": probability, "is_scam": random_value < probability}
    )


def generate_synthetic_labels(
    calls: DataFrame,
    probabilities: ScamProbabilities = DEFAULT_SCAM_PROBABILITIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a synthetic 0/1 ``scam_flag``, for use until real labels exist. It is null if the call id is null."""
    return (
        sample_scam_outcomes(calls, probabilities, seed)
        .withColumn("scam_flag", F.col("is_scam").cast("int"))
        .drop("is_scam")
    )


def with_labels(calls: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Add ``scam_flag`` and ``labelled_at`` to calls with unique ids; ``how="inner"`` keeps only labelled calls."""
    return calls.join(labels, "call_id", how)


def label_count_aggs() -> list[Column]:
    """Return aggregates that count all, labelled and scam calls in the output of ``with_labels``."""
    return [
        F.count("*").alias("n_calls"),
        F.count("scam_flag").alias("n_labelled"),
        F.count_if(F.col("scam_flag") == 1).alias("n_scam"),
    ]


def with_split(
    calls: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` (train or test) by hashing the call id, so duplicates land in the same split."""
    is_train = hash_random_fraction(F.col("call_id"), "split", seed) < train_fraction
    return calls.withColumn("split", F.when(is_train, "train").otherwise("test"))


def with_fold(
    calls: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 0 to ``n_folds - 1``, for cross-validation."""
    return calls.withColumn(
        "fold", (hash_random_int(F.col("call_id"), "fold", seed) % n_folds).cast("int")
    )
