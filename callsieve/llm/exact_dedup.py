"""Exact deduplication using only DataFrame functions. Only texts with a duplicate hash are shuffled, and only once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.llm.frames import unwrap_rows, wrap_rows
from callsieve.llm.staying import StayingRows
from callsieve.operators.joins import LookupTable
from callsieve.sources.scratch import materialize


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("row.text").cast("string"), F.lit(""))


def _hash_documents(
    docs: DataFrame, keep: str, content_hash: Callable[[Column], Column]
) -> tuple[StayingRows, LookupTable]:
    """Return the wrapped rows with their text ``hash``, and a lookup table of hashes that occur more than once."""
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest"')
    hashed = wrap_rows(docs).select(
        "row", "doc_id", content_hash(_text_or_empty()).alias("hash")
    )
    return StayingRows(hashed), LookupTable(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )


def _with_duplicate_group(
    docs: DataFrame, keep: str, content_hash: Callable[[Column], Column]
) -> DataFrame:
    """Return the wrapped rows with a ``group`` struct of ``keep_id`` and ``size``, null if the text hash is unique."""
    hashed, duplicate_hashes = _hash_documents(docs, keep, content_hash)
    # Group by text for a byte-exact comparison. Only texts with a duplicate hash are shuffled, one per group and task.
    id_agg = F.min if keep == "smallest" else F.max
    text_groups = materialize(
        hashed.join(duplicate_hashes, ["hash"], "semi")
        .groupBy("hash", _text_or_empty().alias("text"))
        .agg(id_agg("doc_id").alias("keep_id"), F.count("*").alias("size"))
    )
    # A hash that maps to one text is a sufficient join key; carry the text only to resolve hash collisions.
    collisions = LookupTable(text_groups.groupBy("hash").count().filter("count > 1"))
    variant = F.struct(
        F.when(F.col("count").isNotNull(), F.col("text")).alias("collided"),
        "keep_id",
        "size",
    )
    by_hash = StayingRows(text_groups).join(collisions, ["hash"]).groupBy("hash")
    variants = by_hash.agg(F.collect_list(variant).alias("variants"))
    matching_variant = F.get(
        F.filter(
            "variants",
            lambda v: v["collided"].isNull() | (v["collided"] == _text_or_empty()),
        ),
        0,
    )
    return hashed.join(LookupTable(variants), ["hash"]).withColumn(
        "group", matching_variant
    )


def mark_exact_copies(
    docs: DataFrame,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Rows are grouped by a 128-bit hash of the text and then by the text itself, so hash collisions never
    merge different texts. Each group keeps its smallest ``doc_id``, or its largest with ``keep="largest"``.
    Null and empty texts are treated as equal. A row with a null id is kept only if all ids in its group are null.
    Rows with the same id and text all count towards ``group_size`` and get the same ``kept`` value.
    """
    keep_id = F.coalesce("group.keep_id", "doc_id")
    return unwrap_rows(
        _with_duplicate_group(docs, keep, content_hash),
        keep_id=keep_id,
        group_size=F.coalesce("group.size", F.lit(1)),
        kept=keep_id.eqNullSafe(F.col("doc_id")),
    )


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return exactly one row per text, chosen as in ``mark_exact_copies``. Ties on id are broken arbitrarily."""
    hashed, duplicate_hashes = _hash_documents(docs, keep, md5_bytes)
    # The text is already shuffled as the grouping key, so blank it in the row and preserve only whether it was null.
    row, doc_id = F.col("row"), F.col("doc_id")
    without_text = row.withField("text", F.left(row["text"].cast("string"), F.lit(0)))
    row_agg, non_null_priority = (
        (F.min_by, doc_id.isNull())
        if keep == "smallest"
        else (F.max_by, doc_id.isNotNull())
    )
    groups = hashed.join(duplicate_hashes, ["hash"], "semi").groupBy(
        "hash", _text_or_empty().alias("text")
    )
    selected = groups.agg(
        row_agg(without_text, F.struct(non_null_priority, doc_id)).alias("row")
    )
    deduplicated = selected.select(
        row.withField("text", F.concat(row["text"], "text")).alias("row")
    )
    return unwrap_rows(
        hashed.join(duplicate_hashes, ["hash"], "anti")
        .select("row")
        .unionByName(deduplicated)
    )
