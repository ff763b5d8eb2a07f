"""Test the exact n-gram Jaccard similarity join and its signatures against brute force."""

import itertools
import random

import numpy as np
import pytest

from callsieve.llm import queries, queries_sql
from callsieve.llm.arrays import lengths_to_offsets
from callsieve.llm.jaccard_join import allocate_probes, jaccard_components
from callsieve.llm.pigeonhole import PartitionScheme
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_words,
    lowercase_ascii,
    generate_words,
    split_words,
)


def brute_force_components(doc_rows, min_percent: int, ngram_words: int) -> list[tuple]:
    def extract_ngrams(text):
        words = split_words(lowercase_ascii(text))
        return (
            {
                tuple(words[i : i + ngram_words])
                for i in range(max(len(words) - ngram_words + 1, 1))
            }
            if words
            else set()
        )

    ngram_sets = [extract_ngrams(text) for _, text in doc_rows]
    components = [{i} for i in range(len(doc_rows))]
    for a, b in itertools.combinations(
        [i for i, (doc_id, _) in enumerate(doc_rows) if doc_id is not None], 2
    ):
        overlap = len(ngram_sets[a] & ngram_sets[b])
        if (
            overlap
            and 100 * overlap
            >= min_percent * (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap)
            and b not in components[a]
        ):
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    doc_ids = [doc_id for doc_id, _ in doc_rows]
    return [
        (doc_id, len(ngram_sets[i]), min(doc_ids[j] for j in components[i]))
        for i, doc_id in enumerate(doc_ids)
    ]


def find_matching_segments(probes, probe_visit: int, indexed, index_visit: int) -> set:
    return set(
        probes.segment[
            (probes.visit == probe_visit)
            & np.isin(probes.key, indexed.key[indexed.visit == index_visit])
        ]
    )


@pytest.mark.parametrize("min_percent", [50, 80, 85, 100])
def test_similar_pair_shares_a_signature_under_any_probe_allocation(min_percent):
    scheme = PartitionScheme(min_percent)
    rng = np.random.default_rng(min_percent)
    for union_size in [*range(1, 140), *rng.integers(140, 3000, 60)]:
        n_differing = union_size + -union_size * min_percent // 100
        n_only_in_smaller = int(rng.integers(n_differing // 2 + 1))
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        token_sets = (
            tokens[: union_size - n_differing + n_only_in_smaller],
            tokens[n_only_in_smaller:],
        )
        sizes = np.array([len(token_set) for token_set in token_sets])
        visits = scheme.visits(sizes)
        (index_visit,) = np.flatnonzero((visits.owner == 0) & visits.is_home)
        (probe_visit,) = np.flatnonzero(
            (visits.owner == 1) & (visits.band == visits.band[index_visit])
        )
        signature_args = np.concatenate(token_sets), lengths_to_offsets(sizes), visits
        full_sigs = scheme.signatures(*signature_args, whole=True)
        deletion_sigs = scheme.signatures(*signature_args, whole=False)
        exact_matches = find_matching_segments(
            full_sigs, probe_visit, full_sigs, index_visit
        )
        deletion_matches = find_matching_segments(
            full_sigs, probe_visit, deletion_sigs, index_visit
        ) | find_matching_segments(deletion_sigs, probe_visit, full_sigs, index_visit)
        assert (
            2 * len(exact_matches) + len(deletion_matches)
            > scheme.spare_steps(sizes, visits)[probe_visit]
        )
        n_mismatched = scheme.segments[visits.band[index_visit]] - len(exact_matches)
        assert (
            n_mismatched
            < scheme.steps_to_any(sizes, visits)[[index_visit, probe_visit]].min()
        )


def test_probes_are_allocated_to_shortest_posting_lists(spark):
    schema = "segment int, key long, whole boolean, n_whole long, n_deleted long"
    signatures = [
        (0, 64, True, 9001, 0),
        (1, 128, True, 2, 5),
        (1, 192, False, 3, 0),
        (2, 256, True, 3, 700),
    ]
    index = spark.createDataFrame(signatures, schema).selectExpr(
        "*", "7L AS node", "true AS is_home", "1L AS first", "3 AS spare_steps"
    )
    probes = allocate_probes(index).select("key", "whole", "step", "cost").collect()
    assert_same_rows(
        probes,
        [(128, True, 1, 1), (128, False, 2, 5), (192, True, 2, 3), (256, True, 1, 2)],
    )


def test_components_match_brute_force(spark):
    rng, texts = random.Random(11), []
    for seed in range(40):
        words = generate_words(
            seed, rng.choice([4, 7, 11, 14, 21, 30, 44, 64, 95, 140, 400])
        )
        for _ in range(4):
            words = edit_words(words, rng.sample(range(len(words)), len(words) // 45))
            texts += [words, words[: round(len(words) * rng.uniform(0.8, 0.92))]]
    cluster_base = generate_words("crowd", 120)
    template = generate_words("template", 150)
    long_doc = generate_words("long", 190_000)
    texts += [
        edit_words(cluster_base, rng.sample(range(120), rng.randint(0, 3)), i)
        for i in range(300)
    ]
    texts += [
        template + generate_words(f"own {i}", rng.randint(5, 25)) for i in range(100)
    ]
    texts += [long_doc, long_doc[:165_000], long_doc[50_000:]]
    rng.shuffle(texts)
    doc_rows = list(
        enumerate(
            [
                *map(" ".join, texts),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                " ".join(cluster_base).upper(),
            ]
        )
    )
    doc_rows += [
        doc_rows[0],
        (1, doc_rows[2][1]),
        (None, doc_rows[3][1]),
        (-(2**63), doc_rows[4][1]),
    ]
    result = jaccard_components(
        documents(spark, doc_rows), min_percent=85, ngram_words=4
    )
    assert_same_rows(result.collect(), brute_force_components(doc_rows, 85, 4))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        queries.similar_documents(spark, data_dir),
        queries_sql.SIMILAR_DOCUMENTS,
        data_dir,
    )


def test_rejects_out_of_range_min_percent():
    with pytest.raises(ValueError, match="min_percent"):
        PartitionScheme(0)
