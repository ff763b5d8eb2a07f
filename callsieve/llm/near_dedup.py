"""Detect near-duplicate documents with MinHash: fast similarity sketches, LSH banding and exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.llm.arrays import WordSpanHasher, to_list_array, split_batches
from callsieve.llm.frames import (
    map_batches,
    unwrap_rows,
    wrap_rows,
    select_wrapped_text,
)
from callsieve.llm.linking import group_similar
from callsieve.llm.minhash import (
    SKETCH_SCHEMA,
    Banding,
    build_shingle_sets,
    build_sketch_columns,
)
from callsieve.llm.staying import StayingRows
from callsieve.operators.joins import LookupTable
from callsieve.sources.scratch import materialize


def near_copy_groups(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    max_bands: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` per row.

    Each document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words``
    words, with A to Z lower-cased; a shorter text is one shingle. Two documents match if the Jaccard
    similarity of their full sets is at least ``min_percent``. Banding misses a pair exactly at the
    threshold with probability ``miss_chance``, or up to twice that in a bucket large enough to be
    rebanded. More similar pairs are missed far less often.

    Text that is null or has no words never matches. Rows that share an id are treated as one
    document and get the same result. Rows with a null id have a null component and are kept.
    """
    return _find_duplicate_groups(
        _to_node_rows(docs.select("doc_id", "text")),
        min_percent,
        shingle_words,
        miss_chance,
        max_bands,
    )


def _to_node_rows(docs: DataFrame) -> StayingRows:
    return StayingRows(wrap_rows(docs).select(F.col("doc_id").alias("node"), "row"))


def _find_duplicate_groups(
    docs: StayingRows,
    min_percent: int,
    shingle_words: int,
    miss_chance: float,
    max_bands: int,
) -> DataFrame:
    banding = Banding.tuned(min_percent / 100, miss_chance, max_bands)

    def shingle_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hasher = WordSpanHasher(batch["text"])
        return build_shingle_sets(
            hasher, hasher.offsets[:-1], np.diff(hasher.offsets), shingle_words
        )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches):
            yield {
                "node": batch["node"],
                **build_sketch_columns(*shingle_batch(batch), banding),
            }

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_batches(batches):
            elements, offsets = shingle_batch(batch)
            yield {
                "node": batch["node"],
                "shingles": to_list_array(elements.view(np.int64), offsets),
            }

    def load_shingles(nodes: LookupTable) -> DataFrame:
        candidate_docs = select_wrapped_text(docs.join(nodes, ["node"], "semi"))
        shingle_sets = map_batches(
            candidate_docs, compute_shingles, "node long, shingles array<long>"
        )
        return shingle_sets.filter(F.size("shingles") > 0).distinct()

    sketches = materialize(
        map_batches(
            select_wrapped_text(docs.rows),
            compute_sketches,
            f"node long, {SKETCH_SCHEMA}",
        )
    )
    return group_similar(sketches, load_shingles, min_percent, miss_chance).select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    max_bands: int = 32,
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group from ``near_copy_groups``. Kept rows are unchanged."""
    node_rows = _to_node_rows(docs)
    groups = _find_duplicate_groups(
        node_rows, min_percent, shingle_words, miss_chance, max_bands
    )
    duplicate_nodes = groups.filter(~F.col("kept")).selectExpr("doc_id AS node")
    return unwrap_rows(
        node_rows.join(LookupTable(duplicate_nodes.distinct()), ["node"], "anti")
    )
