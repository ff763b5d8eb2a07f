"""Test language identification, quality filtering and sharding."""

import itertools
import math
import random
import statistics
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callsieve.llm import queries
from callsieve.llm.language import LanguageModel, infer_mixtures
from callsieve.llm.quality import fit_prior, extract_host, judge_quality
from callsieve.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    documents,
    generate_words,
    split_words,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi ru ne so".split(),
    "bb": "str ench ald orp ung".split(),
    "cc": "éo lui eau ça vè".split(),
}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 4)
    ]
    return LanguageModel.fit(
        spark.createDataFrame(
            [*rows, (None, "aa"), ("zzz", None), ("12", "dd")],
            "text string, lang string",
        )
    )


def test_identifies_languages_and_shares_in_mixed_texts(spark, model):
    texts = [
        generate_text("bb", 60),
        f"{generate_text('cc', 120)}\n{generate_text('aa', 80)}",
        f"{generate_text('aa', 200)} {generate_text('bb', 2)}",
    ]
    rows = collect_by_id(model.identify(documents(spark, texts)))
    assert [rows[doc_id].languages for doc_id in range(3)] == [
        ["bb"],
        ["cc", "aa"],
        ["aa"],
    ]
    assert rows[1].shares == pytest.approx([0.6, 0.4], abs=0.02) and rows[
        1
    ].score == pytest.approx(0.6, abs=0.02)
    assert rows[0].score == pytest.approx(1)


def reference_language_mixture(likelihood: np.ndarray) -> np.ndarray:
    """Run EM to convergence on each language subset and return the shares with the best penalized log-likelihood."""
    n_languages, n_spans = likelihood.shape
    fits = []
    for mask in list(itertools.product([0, 1], repeat=n_languages))[1:]:
        shares = np.array(mask) / sum(mask)
        prev_shares = 0
        while np.abs(shares - prev_shares).max() > 1e-10:
            prev_shares = shares
            shares = (shares[:, None] * likelihood / (shares @ likelihood)).mean(axis=1)
        fits.append(
            (
                np.log(shares @ likelihood).sum()
                - sum(mask) * (16 + math.log(n_spans) / 2),
                shares,
            )
        )
    return max(fits, key=lambda fit: fit[0])[1]


def test_shares_match_reference_em_over_all_language_subsets():
    rng = np.random.default_rng(4)
    doc_log_likelihoods = []
    for _ in range(60):
        span_languages = np.repeat(
            np.arange(5),
            rng.choice([0, 0, 0, 1, 25, 90], 5) + (np.arange(5) == rng.integers(5)),
        )
        log_likelihood = rng.normal(0, 1, (5, len(span_languages))) + 6 * (
            np.arange(5)[:, None] == span_languages
        )
        doc_log_likelihoods.append(log_likelihood - log_likelihood.max(axis=0))
    shares, _ = infer_mixtures(
        np.hstack(doc_log_likelihoods),
        np.array([doc.shape[1] for doc in doc_log_likelihoods]),
    )
    assert shares.T == pytest.approx(
        np.array(
            [reference_language_mixture(np.exp(doc)) for doc in doc_log_likelihoods]
        ),
        abs=1e-5,
    )
    assert set((shares > 0).sum(axis=0)) >= {1, 2, 3, 4}


def test_model_handles_hundreds_of_labels_five_language_texts_and_ties(spark):
    def make_text(lang_index: int, n_words: int) -> str:
        # Each synthetic language has its own alphabet of three ideographs.
        letters = [chr(0x4E00 + 67 * lang_index + offset) for offset in range(3)]
        rng = random.Random(n_words)
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n_words))

    rows = [(make_text(i, 150), f"l{i:03}") for i in range(300)] + [
        (make_text(7, 150), "twin")
    ]
    model = LanguageModel.fit(
        spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    )
    assert len(model.languages) == 301 and model.weights.nbytes <= 2**26
    docs = documents(
        spark,
        [" ".join(make_text(50 * i, 40 - 4 * i) for i in range(5)), make_text(7, 40)],
        1,
    )
    predictions = collect_by_id(model.identify(docs))
    assert predictions[0].languages == ["l000", "l050", "l100", "l150", "l200"]
    assert predictions[0].shares == pytest.approx(
        [count / 160 for count in (40, 36, 32, 28, 24)], abs=1e-3
    )
    assert (predictions[1].languages, predictions[1].score) == (
        ["l007"],
        pytest.approx(0.5),
    )
    assert model.keep_identified(docs).count() == 2


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_by_id(model.identify(documents(spark, EDGE_CASE_TEXTS)))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(char.isalpha() for char in text or "")
        assert rows[doc_id].lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < rows[doc_id].score <= 1 if has_letter else rows[doc_id].score == 0


def test_language_filter_keeps_requested_languages(spark, model):
    docs = documents(
        spark, [generate_text("aa", 30), generate_text("bb", 30), "404", None]
    )
    assert sorted(collect_by_id(model.keep_identified(docs))) == [0, 1]
    assert (
        model.keep_identified(docs, wanted=["bb"]).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_model_without_labels_predicts_undetermined(spark):
    docs = documents(spark, ["some words"])
    assert LanguageModel.fit(docs.limit(0)).identify(docs).first().lang_pred == "und"


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = collect_by_id(queries.languages(spark, data_dir))
    docs = collect_by_id(queries.read_documents(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        row.lang_pred == docs[doc_id].lang
        for doc_id, row in predictions.items()
        if row.held_out and row.lang_pred != "und"
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_brute_force(spark, data_root):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a b c a b c A B C d",
        "x x x x",
        "a b\na b\n\n \na b \n \na b",
        "a b",
        "c a b c",
    ]
    docs = queries.read_documents(spark, data_root / "sf0.001").unionByName(
        documents(spark, list(enumerate(edge_cases, 10**6)))
    )
    quality_by_id = collect_by_id(judge_quality(docs))
    for doc_id, doc in collect_by_id(docs).items():
        row = quality_by_id[doc_id]
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == brute_force_metrics(doc.text) and not (
            row.base_failed and row.kept
        )


def test_host_blocking_uses_smoothed_failure_rate(spark):
    counts_by_source = {
        "https://www.Spam.example/a": (2, 60),
        "unlucky": (0, 1),
        None: (1, 30),
    }
    counts_by_source |= {f"good{i}": (20, i % 4) for i in range(12)}
    clean_text = " ".join(generate_words(0, 80))
    texts = [
        (source, text)
        for source, (good, bad) in counts_by_source.items()
        for text in [clean_text] * good + ["short"] * bad
    ]
    docs = spark.createDataFrame(
        [
            (doc_id, text, "en", source, 0)
            for doc_id, (source, text) in enumerate(texts)
        ],
        SCHEMA,
    )
    rows = judge_quality(docs).collect()
    assert {row.host for row in rows if row.host_blocked} == {"spam.example"}
    assert sum(row.kept for row in rows) == 12 * 20 + 1

    host_counts = [
        (bad, good + bad) for source, (good, bad) in counts_by_source.items() if source
    ]
    rates = [bad / total for bad, total in host_counts]
    sampling_noise = statistics.mean(1 / total for _, total in host_counts)
    mean = statistics.mean(rates)
    prior_weight = max(
        (1 - sampling_noise)
        / (statistics.variance(rates) / (mean * (1 - mean)) - sampling_noise)
        - 1,
        2,
    )
    smoothed_rates = {row.host: row.host_failure_rate for row in rows if row.host}
    assert sorted(smoothed_rates.values()) == pytest.approx(
        sorted(
            (bad + mean * prior_weight) / (n + prior_weight) for bad, n in host_counts
        )
    )


def test_extract_host_maps_urls_and_subdomains_to_their_domain(spark):
    # All addresses are fictitious.
    expected = {
        "spam.example/a": "spam.example",
        " https://Spam.example/a b": "spam.example",
        "ftp://user@a.b.spam.example.:21?x=/y@z": "spam.example",
        "//www.spam.example#top": "spam.example",
        "spam.example:8080/a": "spam.example",
        "https://bücher.example/x": "bücher.example",
        "https://my_site.example/p1": "my_site.example",
        "http://news.paper.co.zz/": "paper.co.zz",
        "http://192.0.2.7:80/a": "192.0.2.7",
        "http://[2001:db8::1]:80/a": "[2001:db8::1]",
        "feed 7": "feed 7",
        "https:///a": None,
        "": None,
        None: None,
    }
    sources = spark.createDataFrame([(source,) for source in expected], "source string")
    assert (
        dict(sources.select("source", extract_host(F.col("source"))).collect())
        == expected
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    failures = rng.binomial(30, rng.beta(2, 8, 4000)).tolist()
    hosts = spark.createDataFrame(
        [(30, count) for count in failures], "documents long, failures long"
    )
    assert fit_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_is_balanced_and_moves_few_keys():
    keys = np.random.default_rng(0).integers(0, 2**64, 80_000, np.uint64)
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 41)
    assert before[:500].tolist() == [
        reference_jump_hash(int(key), 40) for key in keys[:500]
    ]
    assert np.ptp(np.bincount(before)) < 300 and set(after[before != after]) == {40}
    assert (before != after).mean() == pytest.approx(1 / 41, rel=0.1)


def test_slots_are_contiguous_and_shard_depends_only_on_key(
    spark, many_partitions, tmp_path
):
    docs = documents(
        spark,
        [
            *[(doc_id, "text") for doc_id in range(300)],
            *[(7, "again")] * 150,
            (None, None),
            (None, ""),
        ],
    )
    assignments = assign_shards(docs, 5).collect()
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(row.slot for row in assignments if row.shard == shard) == list(
            range(count)
        )
    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert len(assignments) == 452 and all(
        row.shard == shard_by_id[row.doc_id] for row in assignments
    )
    write_shards(docs.filter("doc_id % 2 = 0"), str(tmp_path / "out"), 5)
    assert all(
        row.shard == shard_by_id[row.doc_id]
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
    )
    assert {row.new_shard for row in find_rows_to_move(docs, 5, 6).collect()} == {5}


def test_shard_layout_query(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    layout = collect_by_id(queries.shard_layout(spark, data_dir))
    for doc_id, doc in collect_by_id(queries.read_documents(spark, data_dir)).items():
        row = layout[doc_id]
        text_bytes = (doc.text or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        ) and row.grown_shard in (row.shard, 40)
