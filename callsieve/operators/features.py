"""Build numeric model features from enriched calls."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.functions.calls import area_code, flag_to_int
from callsieve.operators.enrich import build_flagged_calls
from callsieve.operators.labels import with_labels
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.schemas import FEATURES

# Short feature names used in reports.
FEATURE_NAMES = dict(zip(FEATURES, ("duration", "hour", "repeated", "odd")))


def encode_flags(calls: DataFrame) -> DataFrame:
    """Add 1/0 encodings of the ``is_repeated`` and ``is_odd_hour`` yes/no flags."""
    return calls.withColumns(
        {
            f"{flag}_numeric": flag_to_int(F.col(flag))
            for flag in ("is_repeated", "is_odd_hour")
        }
    )


def with_area_number(
    calls: DataFrame, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``area_number``, the area code as an integer; null if the caller has none."""
    return calls.withColumn(
        "area_number", area_code(F.col("source_no"), rules).try_cast("int")
    )


def has_all_features(features: Sequence[str] = FEATURES) -> Column:
    """Return a predicate that is true when every feature is non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in features), F.lit(True))


def filter_complete_calls(
    calls: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the calls with no null features."""
    return calls.filter(has_all_features(features))


def build_call_features(
    deliveries: DataFrame, *columns: str, rules: EnrichmentRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per call with its flags, the four features and ``columns``. Features may be null."""
    return encode_flags(
        build_flagged_calls(deliveries, "call_duration", *columns, rules=rules)
    )


def build_labelled_features(
    deliveries: DataFrame,
    labels: DataFrame,
    *columns: str,
    rules: EnrichmentRules = DEFAULT_RULES,
) -> DataFrame:
    """Return labelled calls with no null features, for training. Flags are computed over all calls before filtering."""
    return filter_complete_calls(
        with_labels(
            build_call_features(deliveries, *columns, rules=rules), labels, "inner"
        )
    )


def assemble_features(
    calls: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble ``features`` into an MLlib vector column, dropping calls with null features."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        filter_complete_calls(calls, features)
    )
