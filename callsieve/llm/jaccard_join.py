"""Exact Jaccard similarity self-join on word n-grams, using the signatures from ``pigeonhole``.

Unlike MinHash, it produces no false negatives.

1. Count the segment subsets of each distinct set. A set with more unique subsets than a match could
   differ in has no match, which prunes most of a corpus without a join.
2. Index the subsets and one-deletion neighbourhoods of the remaining sets.
3. Allocate each set's probe steps to the shortest posting lists, so a very frequent subset, such as
   the empty one, is skipped in favour of two steps in a more selective segment.
4. Verify each set against its top candidates. This connects large near-duplicate clusters at linear cost.
5. Fully verify the probed posting lists that still span several components, in blocks of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    CHUNK_BYTES,
    WordSpanHasher,
    to_list_array,
    split_batches,
    flatten_lists,
    lengths_to_offsets,
    slice_by_size,
)
from callsieve.llm.components import connected_components
from callsieve.llm.frames import DOCUMENT_KEY, map_batches, texts
from callsieve.llm.linking import cluster_bucket_members, with_component
from callsieve.llm.minhash import build_shingle_sets
from callsieve.llm.pigeonhole import BAND_MASK, PartitionScheme
from callsieve.llm.staying import StayingRows
from callsieve.operators.joins import LookupTable, lookup, salted_join
from callsieve.sources.scratch import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_FINGERPRINT_SCHEMA = (
    "doc_id long, version int, size long, digest_high long, digest_low long"
)

# Each key has two posting lists: sets that match it with a whole subset, and sets that match it after one deletion.
_POSTING_LIST_KEY = ["key", "whole"]

_NUM_TOP_CANDIDATES = 2


class _ShingledCorpus:
    """Documents as sets of n-gram hashes, recomputed on each pass and never materialized for the whole corpus."""

    def __init__(self, docs: DataFrame, ngram_words: int, scheme: PartitionScheme):
        self.docs = StayingRows(texts(docs))
        self.ngram_words = ngram_words
        self.partition = scheme

    def summaries(self) -> DataFrame:
        """Return each row's set size, digest, ``bands`` and the ``steps`` needed to rule out a match in each band."""
        ngram_words = self.ngram_words
        scheme = self.partition

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for chunk, tokens, offsets in _iter_shingle_sets(batches, ngram_words):
                visits = scheme.visits(np.diff(offsets))
                row_offsets = lengths_to_offsets(
                    np.bincount(visits.owner, minlength=chunk.num_rows)
                )
                steps = scheme.steps_to_any(np.diff(offsets), visits)
                list_columns = {
                    "bands": to_list_array(visits.band, row_offsets),
                    "steps": to_list_array(steps, row_offsets),
                }
                yield {**_fingerprint_columns(chunk, tokens, offsets), **list_columns}

        schema = f"{_FINGERPRINT_SCHEMA}, bands array<long>, steps array<long>"
        return materialize(map_batches(self.docs.rows, summarize, schema))

    def private_subsets(self, left_out: LookupTable) -> DataFrame:
        """Count, per id and band, the segments whose subset is unique to one row, ignoring rows in ``left_out``."""
        ngram_words = self.ngram_words
        scheme = self.partition

        def compute_subset_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for chunk, tokens, offsets in _iter_shingle_sets(batches, ngram_words):
                visits = scheme.visits(np.diff(offsets))
                signatures = scheme.signatures(tokens, offsets, visits, whole=True)
                yield {
                    "key": signatures.key,
                    "doc_id": chunk["doc_id"].to_numpy()[
                        visits.owner[signatures.visit]
                    ],
                }

        rows = self.docs.join(left_out, DOCUMENT_KEY, "anti").filter(
            "doc_id IS NOT NULL"
        )
        keys = map_batches(rows, compute_subset_keys, "key long, doc_id long")
        key_counts = keys.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        )
        return (
            key_counts.filter("holders = 1")
            .groupBy("doc_id", F.col("key").bitwiseAND(BAND_MASK).alias("band"))
            .count()
        )

    def distinct_sets(self, doc_ids: LookupTable) -> DataFrame:
        """Materialize these documents' distinct ``shingles`` sets, each with its smallest ``doc_id`` and a ``node`` id."""
        ngram_words = self.ngram_words

        def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for chunk, tokens, offsets in _iter_shingle_sets(batches, ngram_words):
                yield {
                    **_fingerprint_columns(chunk, tokens, offsets),
                    "shingles": to_list_array(tokens.view(np.int64), offsets),
                }

        selected_docs = self.docs.join(doc_ids, ["doc_id"], "semi")
        sets = map_batches(
            selected_docs,
            compute_shingles,
            f"{_FINGERPRINT_SCHEMA}, shingles array<long>",
        ).filter("size > 0")
        aggregations = F.min("doc_id").alias("doc_id"), F.first("shingles").alias(
            "shingles"
        )
        deduplicated = sets.groupBy(*_DIGEST_COLUMNS, "size").agg(*aggregations)
        return materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], ngram_words: int
) -> Iterator[tuple]:
    for chunk in split_batches(batches):
        hasher = WordSpanHasher(chunk["text"])
        yield chunk, *build_shingle_sets(
            hasher, hasher.offsets[:-1], np.diff(hasher.offsets), ngram_words
        )


def _fingerprint_columns(
    chunk: pa.RecordBatch, tokens: np.ndarray, offsets: np.ndarray
) -> dict:
    set_slices = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(tokens[set_slice]) for set_slice in set_slices),
        np.int64,
    )
    key_columns = {name: chunk[name] for name in DOCUMENT_KEY}
    return {
        **key_columns,
        "size": np.diff(offsets),
        **dict(zip(_DIGEST_COLUMNS, (digests[0::2], digests[1::2]))),
    }


def _find_candidate_ids(
    summaries: DataFrame, unique_subset_counts: DataFrame
) -> LookupTable:
    """Return the ids of documents that cannot be pruned by their unique subset counts."""
    visits = summaries.selectExpr(
        "doc_id", "inline(arrays_zip(bands, steps)) AS (band, steps)"
    )
    required_steps = visits.groupBy("doc_id", "band").agg(
        F.max("steps").alias("steps"), F.count("*").alias("n_rows")
    )
    # Unique subset counts are summed across rows with the same id, so those rows cannot be safely pruned.
    candidates = required_steps.join(
        unique_subset_counts, ["doc_id", "band"], "left"
    ).filter("n_rows > 1 OR coalesce(count, 0) < steps")
    return LookupTable(candidates.select("doc_id").distinct())


def _build_signatures(
    sets: DataFrame, scheme: PartitionScheme, whole: bool
) -> DataFrame:
    """Return signature keys for each set's whole subsets, or their one-deletion neighbourhoods, in all its bands."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_range in slice_by_size(
                8 * pc.list_value_length(batch["shingles"]).to_numpy().astype(np.int64),
                CHUNK_BYTES,
            ):
                chunk = batch.slice(*row_range)
                tokens, offsets = flatten_lists(chunk["shingles"])
                visits = scheme.visits(np.diff(offsets))
                signatures = scheme.signatures(
                    tokens.view(np.uint64), offsets, visits, whole
                )
                yield {
                    **signatures._asdict(),
                    "node": chunk["node"].to_numpy()[visits.owner[signatures.visit]],
                    "is_home": visits.is_home[signatures.visit],
                    "spare_steps": scheme.spare_steps(np.diff(offsets), visits)[
                        signatures.visit
                    ],
                }

    schema = (
        "key long, node long, is_home boolean"
        + ", segment int, spare_steps int" * whole
    )
    return map_batches(sets.select("node", "shingles"), compute_signatures, schema)


def _build_signature_index(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Materialize the signatures that can produce a candidate pair, with the lengths of their key's two posting lists."""
    subsets = materialize(_build_signatures(sets, scheme, whole=True))
    # Deletions are numerous, so shuffle them once as narrow rows. Only those matching a subset matter; it supplies the segment.
    segments = subsets.select("key", "segment").distinct()
    deletions = materialize(
        salted_join(
            _build_signatures(sets, scheme, whole=False), segments, ["key"], "inner"
        )
    )
    signatures = subsets.withColumn("whole", F.lit(True)).unionByName(
        deletions.withColumn("whole", F.lit(False)), allowMissingColumns=True
    )
    key_stats = signatures.groupBy("key").agg(
        F.expr("count_if(is_home AND whole) AS n_whole"),
        F.expr("count_if(is_home AND NOT whole) AS n_deleted"),
        F.min("node").alias("first"),
        F.max("node").alias("last"),
    )
    shared_keys = key_stats.filter("first != last AND n_whole + n_deleted > 0").drop(
        "last"
    )
    return materialize(lookup(signatures, shared_keys, ["key"], "inner"))


def allocate_probes(index: DataFrame) -> DataFrame:
    """Return the posting lists of other sets that each ``node`` must probe, with the ``first`` node for each key.

    Step 1 of a segment finds sets with the same subset; step 2 finds those with one token added or
    removed. A step's cost is the total length of the lists read by it and the preceding step. Each set
    skips its ``spare_steps`` most expensive steps. Segments missing from the index have zero cost.
    """

    def make_probe(step: int, whole: bool, cost: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"), F.lit(whole).alias("whole"), cost.alias("cost")
        )

    exact_probe = make_probe(1, True, F.col("n_whole") - F.col("is_home").cast("long"))
    superset_probe = make_probe(2, False, F.col("n_deleted"))
    subset_probe = make_probe(2, True, F.col("n_whole"))
    candidate_probes = F.inline(
        F.when(F.col("whole"), F.array(exact_probe, superset_probe)).otherwise(
            F.array(subset_probe)
        )
    )
    band = F.col("key").bitwiseAND(BAND_MASK).alias("band")
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node", "band", "segment").orderBy("step")
    )
    band_window = Window.partitionBy("node", "band")
    cost_desc_window = band_window.orderBy(F.desc("price"), F.desc("step"), "segment")
    return (
        index.select(
            "node", band, "segment", "spare_steps", "key", "first", candidate_probes
        )
        .repartition("node")
        .withColumn("price", cumulative_cost)
        .withColumns(
            {
                "place": F.dense_rank().over(cost_desc_window),
                "spare_steps": F.max("spare_steps").over(band_window),
            }
        )
        .filter("place > spare_steps AND cost > 0")
        .select("node", *_POSTING_LIST_KEY, "step", "cost", "first")
    )


def _verify_top_candidates(
    probes: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges from each set to the most frequent ``first`` nodes of its probes, verified on the full sets."""
    candidate_counts = (
        probes.filter("node != first")
        .groupBy("node", F.col("first").alias("root"))
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "root")
    )
    pairs = materialize(
        candidate_counts.withColumn("place", rank)
        .filter(F.col("place") <= _NUM_TOP_CANDIDATES)
        .select("node", "root")
    )
    candidate_sets = sets.selectExpr(
        "node AS root", "size AS other_size", "shingles AS other"
    )
    set_pairs = salted_join(pairs, candidate_sets, ["root"], "inner").join(
        sets.select("node", "size", "shingles"), "node"
    )
    overlap = F.size(F.array_intersect("shingles", "other")).cast("long")
    meets_threshold = (100 + min_percent) * overlap >= min_percent * (
        F.col("size") + F.col("other_size")
    )
    return set_pairs.filter(meets_threshold).select("node", "root")


def _find_unresolved_lists(
    probes: DataFrame, index: DataFrame, sets: DataFrame, components: LookupTable
) -> DataFrame:
    """Return ``pivot``, ``node`` and ``size`` for sets that probe or belong to a probed list spanning several components.

    Posting lists are merged by their largest component, so a set is verified about once however many lists it is in.
    """
    postings = lookup(
        index.filter("is_home").select(*_POSTING_LIST_KEY, "node"),
        probes.select(*_POSTING_LIST_KEY).distinct(),
        _POSTING_LIST_KEY,
        "semi",
    )
    component_sizes = components.table.groupBy(
        F.col("parent").alias("component")
    ).count()
    members = lookup(
        with_component(
            postings.unionByName(probes.select(*_POSTING_LIST_KEY, "node")), components
        ),
        component_sizes,
        ["component"],
    )
    largest_component = F.max_by("component", F.struct("count", "component")).alias(
        "pivot"
    )
    list_stats = members.groupBy(*_POSTING_LIST_KEY).agg(
        largest_component, (F.min("component") != F.max("component")).alias("is_open")
    )
    merged = (
        lookup(
            members,
            list_stats.filter("is_open").drop("is_open"),
            _POSTING_LIST_KEY,
            "inner",
        )
        .select("pivot", "node")
        .distinct()
    )
    return materialize(merged.join(sets.select("node", "size"), "node"))


def jaccard_components(
    docs: DataFrame, min_percent: int = 80, ngram_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingle set holds the 64-bit hashes of its distinct n-grams of ``ngram_words`` words,
    with ASCII letters lowercased; a shorter text is a single n-gram. Two documents are linked if and
    only if the Jaccard similarity of their sets is at least ``min_percent``.

    Texts that are null or contain no words are never linked. Rows with the same id are each evaluated
    on their own text, so duplicate rows get the same result. Rows with a null id are excluded from
    matching and get a null component.
    """
    scheme = PartitionScheme(min_percent)
    corpus = _ShingledCorpus(docs, ngram_words, scheme)
    summaries = corpus.summaries()
    valid_summaries = summaries.filter("doc_id IS NOT NULL AND size > 0")
    digest_groups = valid_summaries.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("component_id"), F.max("doc_id").alias("last")
    )
    duplicate_digests = LookupTable(
        digest_groups.filter("component_id != last").drop("last")
    )
    duplicate_rows = duplicate_digests.attach(
        valid_summaries, _DIGEST_COLUMNS, "inner"
    ).filter("doc_id != component_id")
    duplicate_keys = LookupTable(duplicate_rows.select(*DOCUMENT_KEY).distinct())
    deduplicated = duplicate_keys.attach(valid_summaries, DOCUMENT_KEY, "anti")
    sets = corpus.distinct_sets(
        _find_candidate_ids(
            deduplicated, corpus.private_subsets(left_out=duplicate_keys)
        )
    )
    index = _build_signature_index(sets, scheme)
    probes = materialize(allocate_probes(index))
    components = connected_components(_verify_top_candidates(probes, sets, min_percent))
    unresolved_members = _find_unresolved_lists(probes, index, sets, components)
    if not unresolved_members.isEmpty():
        known_edges = components.table.withColumnRenamed("parent", "root")
        components = cluster_bucket_members(
            unresolved_members,
            sets.select("node", "shingles"),
            known_edges,
            min_percent,
        )

    node_components = with_component(
        sets.select("node", "doc_id", *_DIGEST_COLUMNS), components
    )
    component_ids = node_components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = (
        lookup(node_components, component_ids, ["component"])
        .select(*_DIGEST_COLUMNS, "component_id")
        .unionByName(duplicate_digests.table)
    )
    digest_components = assignments.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("component_id").alias("component_id")
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return lookup(summaries, digest_components, _DIGEST_COLUMNS).select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )
