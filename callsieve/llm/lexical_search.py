"""Ranked lexical search: exact BM25 top-k for a table of queries, using Block-Max MaxScore.

Each task builds inverted index shards from the texts it reads, so no text is shuffled.
A search aggregates document frequencies across shards, shuffles only the compressed posting lists of the
query terms, evaluates each shard against a block of queries and merges the top-k heaps. A term that
occurs in every document has one posting list per shard, so it does not become a hot key.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    to_list_array,
    to_bytes_list,
    split_batches,
    flatten_bytes,
    flatten_lists,
    group_batches,
    offsets_to_row_indices,
    run_start_mask,
)
from callsieve.llm.frames import map_batches, sanitize_text
from callsieve.llm.maxscore import Bm25, TopKHeap, IndexShard
from callsieve.llm.postings import (
    DOCUMENT_BITS,
    BLOCK_HEADER_DTYPE,
    pack_posting_lists,
    extract_terms,
)
from callsieve.operators.joins import LookupTable, lookup
from callsieve.sources.scratch import materialize

# A shard is flushed when it reaches this many postings or runs out of shard-local document ids.
SHARD_POSTINGS = 1_000_000

# Queries are evaluated in blocks of about this many terms.
QUERY_BLOCK_TERMS = 100_000

_SHARD_DOCUMENTS = 2**DOCUMENT_BITS
_TERM_SLOTS = 2**24

# Index schema. Each shard has one row per term, plus a metadata row with a null term that lists its documents.
_INDEX = (
    "shard long, term string, n_documents long, headers binary, blocks binary, "
    "n_terms long, doc_ids array<long>, lengths array<int>"
)


def _hash_term_slots(vocabulary: pa.Array) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(vocabulary)), np.uint64
    )
    return (hashes % np.uint64(_TERM_SLOTS)).view(np.int64)


class _TermCounts(NamedTuple):
    """Postings for a batch of documents; ``term`` indexes into ``vocabulary`` and ``document`` into ``doc_ids``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    vocabulary: pa.Array
    term: np.ndarray
    document: np.ndarray
    tf: np.ndarray


def _count_terms(chunk: pa.RecordBatch, wanted: np.ndarray | None) -> _TermCounts:
    terms = extract_terms(chunk["text"])
    lengths = np.diff(terms.offsets)
    has_terms = lengths > 0
    term_ids = terms.ids
    doc_indices = np.repeat(np.cumsum(has_terms) - 1, lengths)
    vocabulary = terms.vocabulary
    if wanted is not None:
        slots = _hash_term_slots(vocabulary)
        term_mask = (wanted[slots >> 6] >> (slots & 63) & 1).astype(bool)
        token_mask = term_mask[term_ids]
        term_ids = (np.cumsum(term_mask) - 1)[term_ids[token_mask]]
        doc_indices = doc_indices[token_mask]
        vocabulary = vocabulary.filter(term_mask)
    keys, tf = np.unique(
        term_ids.astype(np.int64) << DOCUMENT_BITS | doc_indices, return_counts=True
    )
    doc_ids = chunk["doc_id"].to_numpy()[has_terms]
    return _TermCounts(
        doc_ids, lengths[has_terms], vocabulary, *np.divmod(keys, _SHARD_DOCUMENTS), tf
    )


def _build_shard_rows(shard: int, term_counts: list[_TermCounts]) -> Iterator[dict]:
    def make_batch(size: int, **columns) -> dict:
        null_columns = dict.fromkeys(
            ("term", "headers", "blocks", "n_terms", "doc_ids", "lengths"),
            pa.nulls(size),
        )
        return {"shard": np.full(size, shard), **null_columns, **columns}

    doc_ids, lengths, vocabularies, local_term_ids, local_doc_indices, tf = zip(
        *term_counts
    )
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    term_offsets, doc_offsets = (
        np.cumsum([0, *map(len, arrays)]) for arrays in (vocabularies, doc_ids)
    )
    term_ids = encoded.indices.to_numpy()[
        np.concatenate(list(map(np.add, local_term_ids, term_offsets)))
    ]
    doc_indices = np.concatenate(list(map(np.add, local_doc_indices, doc_offsets)))
    doc_ids, lengths, tf = map(np.concatenate, (doc_ids, lengths, tf))
    list_offsets = np.array([0, len(doc_ids)])
    doc_columns = {
        "doc_ids": to_list_array(doc_ids, list_offsets),
        "lengths": to_list_array(lengths, list_offsets),
    }
    yield make_batch(
        1, n_documents=[len(doc_ids)], n_terms=[int(lengths.sum())], **doc_columns
    )
    if len(term_ids):
        order = np.argsort(term_ids.astype(np.int64) << DOCUMENT_BITS | doc_indices)
        posting_lists = pack_posting_lists(
            term_ids[order], doc_indices[order], tf[order], lengths
        )
        posting_columns = {
            "n_documents": posting_lists.n_documents,
            "headers": posting_lists.headers,
            "blocks": posting_lists.blocks,
        }
        yield make_batch(
            len(posting_lists.terms),
            term=encoded.dictionary.take(posting_lists.terms),
            **posting_columns,
        )


def _build_index(docs: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """Build the inverted index. If ``wanted``, a bitmap of term slots, is given, index only terms whose slot is set."""
    max_postings = SHARD_POSTINGS

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard = TaskContext.get().partitionId() << 32
        buffered_counts = []
        n_documents = 0
        n_postings = 0
        for chunk in split_batches(batches):
            for start in range(0, chunk.num_rows, _SHARD_DOCUMENTS):
                counts = _count_terms(
                    chunk.slice(start, _SHARD_DOCUMENTS),
                    wanted.value if wanted else None,
                )
                if (
                    n_postings >= max_postings
                    or n_documents + len(counts.doc_ids) > _SHARD_DOCUMENTS
                ):
                    yield from _build_shard_rows(shard, buffered_counts)
                    shard = shard + 1
                    buffered_counts = []
                    n_documents = 0
                    n_postings = 0
                buffered_counts.append(counts)
                n_documents = n_documents + len(counts.doc_ids)
                n_postings = n_postings + len(counts.tf)
        if buffered_counts:
            yield from _build_shard_rows(shard, buffered_counts)

    rows = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    return map_batches(rows, build_shards, _INDEX)


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    """Materialize one row per query and distinct term, with its hash ``slot`` and query term frequency (``repeats``)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches):
            terms = extract_terms(chunk["text"])
            yield {
                "item_id": chunk["item_id"].take(offsets_to_row_indices(terms.offsets)),
                "term": terms.vocabulary.take(terms.ids),
                "slot": _hash_term_slots(terms.vocabulary)[terms.ids],
            }

    rows = queries.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).filter("item_id IS NOT NULL")
    terms = map_batches(rows, tokenize, "item_id long, term string, slot long")
    return materialize(terms.groupBy(*terms.columns).agg(F.count("*").alias("repeats")))


def _search_shard(
    rows: pa.RecordBatch, scorer: Bm25, heaps: dict[int, TopKHeap], k: int
) -> None:
    """Run a block of queries on one shard. ``rows`` holds its metadata row, then the query terms' posting lists."""
    metadata = rows.slice(0, 1)
    posting_lists = rows.slice(1)
    if not posting_lists.num_rows:
        return
    header_bytes, header_offsets = flatten_bytes(posting_lists["headers"])
    doc_ids, lengths = (
        flatten_lists(metadata[name])[0] for name in ("doc_ids", "lengths")
    )
    block_bytes = flatten_bytes(posting_lists["blocks"])[0]
    shard = IndexShard(
        doc_ids,
        lengths,
        header_bytes.view(BLOCK_HEADER_DTYPE),
        header_offsets // BLOCK_HEADER_DTYPE.itemsize,
        block_bytes,
        scorer,
    )
    query_ids, offsets = flatten_lists(posting_lists["items"])
    order = np.argsort(query_ids)
    query_ids = query_ids[order]
    list_indices = offsets_to_row_indices(offsets)[order]
    weights = flatten_lists(posting_lists["weights"])[0][order]
    starts = np.flatnonzero(run_start_mask(query_ids)).tolist()
    for start, end in zip(starts, [*starts[1:], len(query_ids)]):
        shard.search(
            list_indices[start:end],
            weights[start:end],
            heaps.setdefault(int(query_ids[start]), TopKHeap(k)),
        )


def _search_index(
    index: DataFrame, query_terms: DataFrame, k: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be at least 1, k1_tenths at least 0 and b_percent from 0 to 100"
        )
    metadata = index.filter("term IS NULL")
    posting_lists = index.filter("term IS NOT NULL")
    n_documents, n_terms = metadata.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    scorer = Bm25(n_documents or 0, n_terms or 0, k1_tenths, b_percent)

    def evaluate_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for block_batches in group_batches(batches, "query_block"):
            # Reuse the heaps across shards so each shard starts from the score threshold reached so far.
            heaps: dict[int, TopKHeap] = {}
            for shard_batches in group_batches(block_batches, "shard"):
                _search_shard(pa.concat_batches(list(shard_batches)), scorer, heaps, k)
            if heaps:
                yield {
                    "item_id": np.repeat(
                        list(heaps), [len(heap.scores) for heap in heaps.values()]
                    ),
                    "doc_id": np.concatenate([heap.doc_ids for heap in heaps.values()]),
                    "score": np.concatenate([heap.scores for heap in heaps.values()]),
                }

    doc_frequencies = lookup(
        posting_lists.select("term", "n_documents"),
        query_terms.select("term").distinct(),
        ["term"],
        "semi",
    )
    idf_ratio = F.lit(2.0 * scorer.n_documents + 2) / (2 * F.sum("n_documents") + 1)
    idf_weights = (
        doc_frequencies.groupBy("term")
        .agg(F.floor(1000 * F.log(idf_ratio)).alias("weight"))
        .filter("weight > 0")
    )
    n_blocks = query_terms.count() // QUERY_BLOCK_TERMS + 1
    query_weights = F.collect_list(
        F.struct("item_id", (F.col("weight") * F.col("repeats")).alias("weight"))
    )
    queries_by_term = LookupTable(
        lookup(query_terms, idf_weights, ["term"], "inner")
        .groupBy(
            "term", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("query_block")
        )
        .agg(query_weights.alias("askers"))
        .selectExpr(
            "term", "query_block", "askers.item_id AS items", "askers.weight AS weights"
        )
    )
    all_query_blocks = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1))
    ).alias("query_block")
    search_input = metadata.select(
        all_query_blocks, "shard", "doc_ids", "lengths"
    ).unionByName(
        queries_by_term.attach(
            posting_lists.select("shard", "term", "headers", "blocks"),
            ["term"],
            "inner",
        ).drop("term"),
        allowMissingColumns=True,
    )
    partition_columns = "query_block", "shard"
    sorted_input = search_input.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, F.isnull("doc_ids")
    )
    # Spark also applies the rank limit before the shuffle, so a query's final merge reads at most k rows per task.
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    hits = map_batches(
        sorted_input, evaluate_queries, "item_id long, doc_id long, score long"
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


class LexicalIndex:
    """An inverted index of all terms in a corpus, stored as Parquet for repeated searches."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = spark.read.schema(_INDEX).parquet(str(path))

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "LexicalIndex":
        """Write the index to a new directory in a single pass, without a shuffle."""
        _build_index(docs).write.parquet(str(path))
        return cls(docs.sparkSession, path)

    def search(
        self, queries: DataFrame, k: int = 20, k1_tenths: int = 12, b_percent: int = 25
    ) -> DataFrame:
        """Search the indexed documents, returning the same results as ``search_documents``."""
        return _search_index(
            self.rows, _extract_query_terms(queries), k, k1_tenths, b_percent
        )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    k1_tenths: int = 12,
    b_percent: int = 25,
) -> DataFrame:
    """Return the top k documents per query (``item_id``, ``text``) as ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    A term is a sequence of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    Its weight is the IDF, ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, times its frequency in the query;
    ``Bm25`` defines a document's score per unit of weight. Only positive scores are returned, and ties
    are broken by ascending ``doc_id``. Every document is indexed, but only for the query terms.

    A null or empty text has no terms: such documents are excluded from the corpus statistics, and such
    queries return nothing. Rows with a null id are ignored. Documents with the same id are ranked
    separately, while queries with the same id are merged into one.
    """
    query_terms = _extract_query_terms(queries)
    # Broadcast a fixed-size bitmap of the terms to index; more queries only raise its false positive rate.
    bitmap_words = (
        query_terms.groupBy(F.expr("slot >> 6 AS word"))
        .agg(F.expr("bit_or(1L << int(slot & 63)) AS bits"))
        .toArrow()
    )
    term_bitmap = np.zeros(_TERM_SLOTS // 64, np.int64)
    term_bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    index = materialize(
        _build_index(docs, docs.sparkSession.sparkContext.broadcast(term_bitmap))
    )
    return _search_index(index, query_terms, k, k1_tenths, b_percent)
