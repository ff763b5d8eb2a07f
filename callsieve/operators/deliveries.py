"""Deduplication of call deliveries. A call may be delivered several times, and a delivery may have duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.functions.calls import to_yes_no
from callsieve.functions.times import to_whole_seconds
from callsieve.operators.joins import LookupTable, lookup
from callsieve.schemas import CALL_FIELDS


def deduplicate_deliveries(
    deliveries: DataFrame, order_by: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """Keep the first row for each call id, ordered by ``order_by``. Rows with a null id are dropped.

    Partial aggregation means each task shuffles at most one row per id, however many duplicates it reads.
    """
    non_key_columns = [name for name in deliveries.columns if name != "call_id"]
    return (
        deliveries.filter(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(F.min_by(F.struct(*non_key_columns), F.struct(*order_by)).alias("first"))
        .select("call_id", "first.*")
        .select(*deliveries.columns)
    )


def deduplicate_stored_deliveries(deliveries: DataFrame) -> DataFrame:
    """Apply ``deduplicate_deliveries`` with less shuffling, for input that is cheap to rescan.

    Id hashes are counted first. If the duplicated hashes can be broadcast, only their rows are shuffled.
    """
    hashed_deliveries = deliveries.filter(F.col("call_id").isNotNull()).withColumn(
        "id_hash", F.xxhash64("call_id")
    )
    duplicate_hashes = LookupTable(
        hashed_deliveries.groupBy("id_hash")
        .count()
        .filter("count > 1")
        .select("id_hash")
    )
    if not duplicate_hashes.is_small:
        return deduplicate_deliveries(deliveries)
    unique_rows, duplicate_candidates = (
        duplicate_hashes.attach(hashed_deliveries, ["id_hash"], how).select(
            *deliveries.columns
        )
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(deduplicate_deliveries(duplicate_candidates))


def with_start_second(calls: DataFrame) -> DataFrame:
    """Add ``start_second``, the start time in whole epoch seconds, used to order calls."""
    return calls.withColumn("start_second", to_whole_seconds(F.col("start_time")))


def select_distinct_calls(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Select ``call_id`` and ``columns``, which may include ``start_second``, from each call's first delivery.

    Only the required columns are read and shuffled.
    """
    required_columns = dict.fromkeys(["call_id", "ingested_at", *columns])
    return deduplicate_deliveries(
        with_start_second(deliveries).select(*required_columns)
    ).select("call_id", *columns)


def count_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count the rows and distinct ingestion times for each call id."""
    return deliveries.groupBy("call_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("ingested_at").alias("n_deliveries"),
    )


def flag_duplicate_ids(deliveries: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, set to "yes" on every row whose call id occurs more than once."""
    duplicate_ids = (
        deliveries.groupBy("call_id")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    joined = lookup(deliveries, duplicate_ids, ["call_id"])
    return joined.select(
        *deliveries.columns,
        to_yes_no(F.col("n_rows").isNotNull()).alias("is_duplicate")
    )


def find_conflicting_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per call and field whose value differs between deliveries, including null versus non-null.

    ``last_seen_at`` is the call's latest ingestion time. Comparing each field's minimum and maximum
    finds the conflicts in a single aggregation, without a self-join.
    """

    def field_name_if_conflicting(name: str) -> Column:
        return F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )

    conflicting_fields = F.array_compact(
        F.array(
            *[
                field_name_if_conflicting(name)
                for name in CALL_FIELDS
                if name != "call_id"
            ]
        )
    )
    calls = deliveries.groupBy("call_id").agg(
        conflicting_fields.alias("fields"), F.max("ingested_at").alias("last_seen_at")
    )
    return calls.select("call_id", F.explode("fields").alias("field"), "last_seen_at")


def anti_join_on_key(
    df: DataFrame, existing: DataFrame, key: str = "call_id"
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``existing``, which must have unique keys."""
    return df.join(existing.select(key), key, "left_anti").select(*df.columns)


def filter_new_records(
    batch: DataFrame, existing: DataFrame, key: str = "call_id"
) -> DataFrame:
    """Apply ``anti_join_on_key`` to a batch with unique keys. For a small batch, ``existing`` is scanned but not shuffled."""
    batch_keys = LookupTable(batch.select(key))
    return anti_join_on_key(
        batch,
        (
            batch_keys.attach(existing, [key], "left_semi")
            if batch_keys.is_small
            else existing
        ),
        key,
    )
