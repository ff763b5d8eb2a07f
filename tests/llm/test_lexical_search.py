"""Test BM25 search against brute force, along with posting list compression and block pruning."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsieve.llm import lexical_search, queries, queries_sql
from callsieve.llm.arrays import flatten_bytes
from callsieve.llm.lexical_search import LexicalIndex, search_documents
from callsieve.llm.maxscore import Bm25, TopKHeap, IndexShard
from callsieve.llm.postings import BLOCK_HEADER_DTYPE, BlockReader, pack_posting_lists
from callsieve.operators import joins
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
)

QUERY_SCHEMA = "item_id long, text string"


def brute_force_search(doc_rows, query_rows, k: int) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercase_ascii(text)
        )

    term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in doc_rows
        if doc_id is not None and tokenize(text)
    ]
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    rows = []
    for item_id in {item_id for item_id, _ in query_rows} - {None}:
        scored = []
        for doc_id, tf in term_freqs:
            length_norm = 12 * (75 + 25 * tf.total() * len(term_freqs) // n_terms)
            score = sum(
                math.floor(
                    1000
                    * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
                for query_id, text in query_rows
                if query_id == item_id
                for term in tokenize(text)
            )
            scored += [(-score, doc_id)] * (score > 0)
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def random_postings(n_documents: int, n_terms: int):
    """Return a term-document frequency matrix (increasingly rare terms), document lengths and packed posting lists."""
    rng = np.random.default_rng(n_documents)
    lengths = rng.integers(20, 2000, n_documents)
    tf = rng.poisson(lengths * 0.02 * 0.8 ** np.arange(n_terms)[:, None])
    tf[:, -1] += 1
    lengths = lengths + tf.sum(axis=0)
    return tf, lengths, pack_posting_lists(*np.nonzero(tf), tf[tf > 0], lengths)


def test_blocks_round_trip_boundary_values():
    term_ids, doc_indices, tf = np.array(
        [(0, 0, 1), (0, 65535, 2**31 - 1), (3, 7, 1), *[(5, i, 1) for i in range(200)]]
    ).T
    postings = pack_posting_lists(term_ids, doc_indices, tf, np.full(65536, 2**31 - 1))
    headers = flatten_bytes(postings.headers)[0].view(BLOCK_HEADER_DTYPE)
    unpacked = BlockReader(headers, flatten_bytes(postings.blocks)[0]).unpack(
        np.arange(len(headers))
    )
    assert [values.tolist() for values in unpacked] == [
        doc_indices.tolist(),
        tf.tolist(),
    ]
    assert [len(encoded) for encoded in postings.blocks.to_pylist()] == [12, 0, 0]


@pytest.mark.parametrize(("k1_tenths", "b_percent"), [(12, 25), (20, 100), (0, 0)])
def test_impacts_do_not_exceed_block_maximum(k1_tenths, b_percent):
    _, lengths, postings = random_postings(3000, 30)
    headers = flatten_bytes(postings.headers)[0].view(BLOCK_HEADER_DTYPE)
    scorer = Bm25(3000, int(lengths.sum()), k1_tenths, b_percent)
    doc_indices, tf = BlockReader(headers, flatten_bytes(postings.blocks)[0]).unpack(
        np.arange(len(headers))
    )
    impacts = scorer.impacts(tf, scorer.damping(lengths)[doc_indices])
    assert (impacts <= np.repeat(scorer.block_maxima(headers), headers["count"])).all()


def test_shard_search_matches_exhaustive_search_and_skips_most_blocks():
    tf, lengths, postings = random_postings(60_000, 45)
    scorer = Bm25(60_000, int(lengths.sum()))
    rng = np.random.default_rng(0)
    doc_ids = rng.permutation(60_000)
    impacts = scorer.impacts(tf, scorer.damping(lengths))
    weights = (1000 * np.log(120_002 / (2 * postings.n_documents + 1))).astype(np.int64)
    headers, offsets = flatten_bytes(postings.headers)
    block_bytes = flatten_bytes(postings.blocks)[0]
    unpacked = []
    for query_length in [1, 2, 3, 5, 8, 20] * 4:
        shard = IndexShard(
            doc_ids,
            lengths,
            headers.view(BLOCK_HEADER_DTYPE),
            offsets // BLOCK_HEADER_DTYPE.itemsize,
            block_bytes,
            scorer,
        )
        query_terms = rng.choice(45, query_length, replace=False)
        heap = TopKHeap(10)
        shard.search(query_terms, weights[query_terms], heap)
        scores = weights[query_terms] @ impacts[query_terms]
        top_k = np.lexsort((doc_ids, -scores))[:10]
        assert (
            heap.doc_ids.tolist() == doc_ids[top_k].tolist()
            and heap.scores.tolist() == scores[top_k].tolist()
        )
        unpacked.append(shard.unpacked)
    assert np.concatenate(unpacked).mean() < 0.5


@pytest.fixture(scope="module")
def corpus():
    """Return document and query rows covering tied duplicates, edge-case and very long texts, and irregular IDs."""
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(300)]

    def make_text(n_words):
        return " ".join(
            rng.choices(vocabulary, [1 / (rank + 1) for rank in range(300)], k=n_words)
        )

    texts = (
        [make_text(rng.randint(1, 80)) for _ in range(900)]
        + [make_text(30)] * 60
        + EDGE_CASE_TEXTS
        + [make_text(400_000) + " needle"]
    )
    rng.shuffle(texts)
    doc_rows = [
        *enumerate(texts),
        (5, texts[5]),
        (6, "w299 same-id"),
        (None, "needle"),
        (-(2**63), "W299,w298"),
    ]
    query_texts = [make_text(rng.randint(1, 30)) for _ in range(12)]
    query_texts += [max(texts, key=texts.count), "Needle!", "absent", *EDGE_CASE_TEXTS]
    return doc_rows, [*enumerate(query_texts), (0, "w299 w299"), (None, "w1")]


def test_ranking_matches_brute_force(spark, corpus):
    doc_rows, query_rows = corpus
    docs, query_df = (
        df.withColumns(
            dict.fromkeys([*CLASHING_COLUMNS, "term", "rank"], F.lit("mine"))
        )
        for df in (
            documents(spark, doc_rows),
            spark.createDataFrame(query_rows, QUERY_SCHEMA),
        )
    )
    assert_same_rows(
        search_documents(docs, query_df).collect(),
        brute_force_search(doc_rows, query_rows, 20),
    )


def test_persisted_index_matches_brute_force_with_many_shards_and_query_blocks(
    spark, corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 100)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_TERMS", 60)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    doc_rows, query_rows = corpus
    LexicalIndex.build(documents(spark, doc_rows, partitions=6), tmp_path / "index")
    result = LexicalIndex(spark, tmp_path / "index").search(
        spark.createDataFrame(query_rows, QUERY_SCHEMA), k=7
    )
    assert_same_rows(result.collect(), brute_force_search(doc_rows, query_rows, 7))


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["word"]), ([None, "?!"], ["word"]), (["word"], [])]
)
def test_result_is_empty_when_documents_or_queries_have_no_terms(spark, texts, asked):
    query_df = spark.createDataFrame(list(enumerate(asked)), QUERY_SCHEMA).coalesce(1)
    result = search_documents(documents(spark, texts, 1), query_df)
    assert result.collect() == [] and result.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        queries.benchmark_matches(spark, data_dir),
        queries_sql.BENCHMARK_MATCHES,
        data_dir,
    )
