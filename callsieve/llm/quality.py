"""Rule-based document quality filtering and host-level blocking.

Each host's failure rate is shrunk towards the mean across hosts using a fitted beta prior. As a result,
a few bad pages do not block a host, while a consistently failing host has all of its pages rejected,
including those that pass the rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    Words,
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    split_lines,
)
from callsieve.llm.frames import map_batches, sanitize_text
from callsieve.operators.joins import lookup
from callsieve.sources.scratch import materialize

_METRICS_SCHEMA = (
    "doc_id long, host string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, n_lines long"
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Common second-level labels under country-code TLDs, as in co.uk or com.au.
_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

# Bounds on the prior's weight, in documents. The minimum is a uniform prior's; the maximum is for identical hosts.
_PRIOR_WEIGHT_BOUNDS = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.7

    def base_failed(self) -> Column:
        """Return a predicate for documents that are too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def failed(self) -> Column:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Dictionary-encode keys as dense integer codes."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    n_trigrams = np.maximum(np.diff(words.offsets) - 2, 0)
    starts = concat_ranges(words.offsets[:-1], n_trigrams)
    vocab_size = len(words.vocabulary)
    bigrams = _factorize(
        (
            offsets_to_row_indices(lengths_to_offsets(n_trigrams)) * vocab_size
            + words.ids[starts]
        )
        * vocab_size
        + words.ids[starts + 1]
    )
    # A trigram can only repeat if its leading bigram does.
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams = _factorize(bigrams[is_repeated] * vocab_size + words.ids[starts + 2])
    starts = starts[np.bincount(trigrams)[trigrams] > 1]
    covered = np.zeros(len(words.ids), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return row_sums(covered, words.offsets)


def _count_lines(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, offsets = split_lines(text)
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (
        offsets_to_row_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    return row_sums(has_word, offsets), np.bincount(
        np.unique(keys[has_word]) // len(lines), minlength=len(text)
    )


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in split_batches(batches):
        words = Words.of(chunk["text"])
        vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
        n_lines, n_distinct_lines = _count_lines(chunk["text"])
        yield {
            "doc_id": chunk["doc_id"],
            "host": chunk["host"],
            "n_words": np.diff(words.offsets),
            "word_chars": row_sums(
                pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
            ),
            "n_symbols": row_sums(
                row_sums(_IS_SYMBOL[vocab_bytes], vocab_offsets)[words.ids],
                words.offsets,
            ),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": n_lines,
        }


def extract_host(source: Column) -> Column:
    """Extract the lowercase domain of a URL, or null if there is none. The URL may be malformed or lack a scheme.

    Subdomains are stripped, keeping the last two labels, or three for suffixes like ``co.uk``.
    IP addresses and single-label hostnames are kept whole.
    """
    url = F.lower(F.trim(source.cast("string")))
    authority = F.regexp_extract(
        url, r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#]*)", 1
    )
    host = F.regexp_replace(authority, r"\.?(:\d*)?$", "")
    suffix = rf"(?:{'|'.join(_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}|[^.\d][^.]*"
    domain = F.regexp_extract(host, rf"(?:^|\.)([^.]+\.(?:{suffix}))$", 1)
    return F.coalesce(F.nullif(domain, F.lit("")), F.nullif(host, F.lit("")))


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return ``(alpha, beta)``.

    Hosts are weighted equally regardless of size, and the sampling variance is subtracted.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if variance is None or not 0 < mean < 1 or mean_inverse_size == 1:
        return min_weight / 2, min_weight / 2
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    weight = (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def score_hosts(metrics: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``documents``, ``failures``, the smoothed ``host_failure_rate`` and ``host_blocked`` for each host."""
    counts = F.count("*").alias("documents"), F.count_if(rules.failed()).alias(
        "failures"
    )
    hosts = materialize(
        metrics.filter(F.col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    alpha, beta = fit_prior(hosts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return each row's metrics, ``base_failed``, ``failed`` (any rule), host failure rate and status, and ``kept``.

    A row is kept if it passes every rule and its host is not blocked. Null or empty text has no
    words and fails. A row without a source has no host and is evaluated on the rules alone. Rows
    with a null or duplicate ID are evaluated, and count towards their host, like any other.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        extract_host(F.col(source)).alias("host"),
        sanitize_text().alias("text"),
    )
    metrics = materialize(map_batches(input_df, _compute_metrics, _METRICS_SCHEMA))
    host_scores = score_hosts(metrics, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return lookup(metrics, host_scores, ["host"]).select(
        *metrics.columns,
        rules.base_failed().alias("base_failed"),
        rules.failed().alias("failed"),
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~rules.failed() & ~is_blocked).alias("kept"),
    )
