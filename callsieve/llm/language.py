"""Language identification by mixture inference (based on Lui, Lau and Baldwin, 2014).

A document is modelled as a mixture: each short span of words is drawn from one language, whose model gives
the likelihood of the span's byte n-grams. Expectation-maximization (EM) estimates the proportions, and
another language is added only if it improves the log-likelihood by more than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    CHUNK_BYTES,
    Words,
    to_list_array,
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from callsieve.llm.frames import (
    map_batches,
    ship_package_to_workers,
    release_memory,
    unwrap_rows,
    sanitize_text,
)

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_SMOOTHING = 0.01
_SPAN_WORDS = 4
# EM has converged for a document when no share changes by more than this.
_TOLERANCE = 1e-7
# The floor limits how much one span counts against a language; the penalty is the minimum gain for adding a language.
_MIN_LIKELIHOOD = 1e-6
_BASE_PENALTY = 16.0

# Each language has up to 2^16 n-gram buckets. Above 256 languages each gets fewer, capping the model at 64 MiB.
_BUCKET_BITS = 16
_MODEL_BITS = 24

# Language budget for scoring a full-size chunk of text; models with more languages use smaller chunks.
_LANGUAGES_PER_CHUNK = 16

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<string>, shares array<double>, certainty double"

# Digits and ASCII punctuation carry no language signal, so map them to spaces.
_LETTER_BYTE_MAP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint32,
)


def _extract_alphabetic_words(text: pa.Array) -> Words:
    words = Words.of(text)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.ids]
    return Words(
        words.ids[has_letter],
        lengths_to_offsets(has_letter)[words.offsets],
        words.vocabulary,
    )


def _hash_ngrams(
    vocabulary: pa.Array, bucket_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, per n-gram order, the bucket of the n-gram ending at each byte of the padded words, plus word offsets.

    N-grams that would cross into the previous word map to bucket 0.
    """
    lowered = pc.utf8_lower(vocabulary).cast(pa.string())
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", lowered, "", " "))
    letters = _LETTER_BYTE_MAP[data]
    position_in_word = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    buckets = []
    packed_ngrams = np.zeros(len(data), np.uint32)
    for lag in range(_MAX_NGRAM_ORDER):
        packed_ngrams |= np.roll(letters, lag) << np.uint32(8 * lag)
        hashed = (packed_ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - bucket_bits)
        buckets.append(np.where(position_in_word >= lag, hashed, 0).astype(np.intp))
    return buckets, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[dict]:
    totals: dict[str, np.ndarray] = {}
    for chunk in split_batches(batches):
        for lang in chunk["lang"].unique().to_pylist():
            words = _extract_alphabetic_words(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            buckets, offsets = _hash_ngrams(words.vocabulary, bucket_bits)
            frequencies = np.repeat(
                np.bincount(words.ids, minlength=len(words.vocabulary)),
                np.diff(offsets),
            )
            totals[lang] = totals.get(lang, 0) + sum(
                np.bincount(bucket_ids, frequencies, 2**bucket_bits)
                for bucket_ids in buckets
            )
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts[1:]) + 1
        yield {
            "lang": [lang] * len(nonzero_buckets),
            "bucket": nonzero_buckets,
            "uses": counts[nonzero_buckets].astype(np.int64),
        }


def estimate_shares(
    likelihood: np.ndarray, allowed: np.ndarray, span_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized EM until each document converges. Return the allowed languages' shares and the log-likelihoods."""
    shares = allowed / allowed.sum(axis=0)
    doc_log_likelihood = np.zeros(len(span_counts))
    active_docs = np.arange(len(span_counts))
    while len(active_docs):
        starts = lengths_to_offsets(span_counts)[:-1]
        joint = np.repeat(shares[:, active_docs], span_counts, axis=1) * likelihood
        marginal = joint.sum(axis=0)
        updated_shares = np.add.reduceat(joint / marginal, starts, axis=1) / span_counts
        unconverged = (
            np.abs(updated_shares - shares[:, active_docs]).max(axis=0) > _TOLERANCE
        )
        shares[:, active_docs] = updated_shares
        if not unconverged.all():
            doc_log_likelihood[active_docs] = np.add.reduceat(np.log(marginal), starts)
            likelihood = likelihood[:, np.repeat(unconverged, span_counts)]
            span_counts = span_counts[unconverged]
            active_docs = active_docs[unconverged]
    return shares, doc_log_likelihood


def infer_mixtures(
    log_likelihood: np.ndarray, span_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language shares (0 for unselected languages) and the probability of the selected set.

    ``log_likelihood`` has shape (languages, spans); ``span_counts`` gives the spans per document, at least one.
    Greedy selection starts from the best single language. The others are tried by descending share in the
    all-language mixture, as long as that mixture beats the current fit by more than the penalty.
    """
    offsets = lengths_to_offsets(span_counts)
    penalty = _BASE_PENALTY + np.log(span_counts) / 2
    likelihood = np.maximum(
        np.exp(log_likelihood - log_likelihood.max(axis=0)), np.float32(_MIN_LIKELIHOOD)
    )
    monolingual_scores = np.add.reduceat(
        np.log(likelihood), offsets[:-1], axis=1, dtype=np.float64
    )
    initial_language = monolingual_scores.argmax(axis=0)
    best_scores = monolingual_scores.max(axis=0)
    certainty = 1 / np.exp(monolingual_scores - best_scores).sum(axis=0)
    shares = (np.arange(len(monolingual_scores))[:, None] == initial_language).astype(
        np.float64
    )

    def fit_mixture(
        docs: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return estimate_shares(
            likelihood[:, concat_ranges(offsets[docs], span_counts[docs])],
            allowed,
            span_counts[docs],
        )

    def update_if_improved(
        docs: np.ndarray, language: np.ndarray, include: bool
    ) -> None:
        allowed = shares[:, docs] > 0
        allowed[language, np.arange(len(docs))] = include
        trial_shares, trial_scores = fit_mixture(docs, allowed)
        improved = (
            trial_scores - best_scores[docs] > (penalty if include else -penalty)[docs]
        )
        shares[:, docs[improved]], best_scores[docs[improved]] = (
            trial_shares[:, improved],
            trial_scores[improved],
        )

    # Span likelihoods are at most 1, so a document with a log-likelihood within the penalty of 0 cannot gain enough.
    docs = np.flatnonzero(-best_scores > penalty)
    unconstrained_shares, upper_bound = fit_mixture(
        docs, np.ones((len(monolingual_scores), len(docs)), bool)
    )
    for candidate in np.argsort(-unconstrained_shares, axis=0, kind="stable"):
        can_improve = (upper_bound - best_scores[docs] > penalty[docs]) & (
            shares[candidate, docs] == 0
        )
        if can_improve.any():
            update_if_improved(docs[can_improve], candidate[can_improve], include=True)
    # Try dropping the initial language, which may have been only a compromise between the true languages.
    multilingual_docs = np.flatnonzero((shares > 0).sum(axis=0) > 1)
    update_if_improved(
        multilingual_docs, initial_language[multilingual_docs], include=False
    )
    certainty[multilingual_docs] = 1
    return shares, certainty


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram model. ``weights`` holds log-likelihood ratios to the all-language mean, per language and bucket."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled_docs: DataFrame) -> "LanguageModel":
        """Fit the model on the n-gram counts of every ``text`` with a non-null ``lang``. Duplicate rows all count."""
        rows = labelled_docs.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        ).filter("lang IS NOT NULL")
        label_bits = (rows.select("lang").distinct().count() - 1).bit_length()
        bucket_bits = max(min(_BUCKET_BITS, _MODEL_BITS - label_bits), 1)
        count_ngrams = partial(_count_ngrams, bucket_bits=bucket_bits)
        partial_counts = map_batches(
            rows, count_ngrams, "lang string, bucket int, uses long"
        )
        table = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        languages = sorted(table["lang"].unique().to_pylist())
        counts = np.zeros((len(languages), 2**bucket_bits))
        if languages:
            language_indices = pc.index_in(
                table["lang"], pa.array(languages)
            ).to_numpy()
            counts[language_indices, table["bucket"].to_numpy()] = table["uses"]
        probabilities = counts / counts.sum(axis=1, keepdims=True)
        mean = probabilities.sum(axis=0) / max(len(languages), 1)
        # Unseen n-grams get a neutral ratio of 1. N-gram orders overlap, so divide weights by the number of orders.
        ratio = np.divide(
            probabilities, mean, out=np.ones_like(probabilities), where=mean > 0
        )
        return cls(
            languages,
            (np.log((1 - _SMOOTHING) * ratio + _SMOOTHING) / _MAX_NGRAM_ORDER).astype(
                np.float32
            ),
        )

    def _span_likelihoods(self, words: Words, span_starts: np.ndarray) -> np.ndarray:
        buckets, offsets = _hash_ngrams(
            words.vocabulary, self.weights.shape[1].bit_length() - 1
        )
        word_scores = (
            np.add.reduceat(
                sum(lang_weights[bucket_ids] for bucket_ids in buckets), offsets[:-1]
            )
            for lang_weights in self.weights
        )
        word_ids = words.ids.astype(np.intp)
        return np.array(
            [np.add.reduceat(scores[word_ids], span_starts) for scores in word_scores]
        )

    def _predict(self, text: pa.Array) -> pa.StructArray:
        words = _extract_alphabetic_words(text)
        span_counts = -(-np.diff(words.offsets) // _SPAN_WORDS)
        is_scorable = (span_counts > 0) & bool(self.languages)
        # Column 0 is the undetermined label, so the stable sort ranks it first when all shares are 0.
        shares = np.zeros((len(text), len(self.languages) + 1))
        certainty = np.zeros(len(text))
        if is_scorable.any():
            span_starts = np.repeat(
                words.offsets[:-1], span_counts
            ) + _SPAN_WORDS * concat_ranges(np.zeros_like(span_counts), span_counts)
            inferred_shares, certainty[is_scorable] = infer_mixtures(
                self._span_likelihoods(words, span_starts), span_counts[is_scorable]
            )
            shares[is_scorable, 1:] = inferred_shares.T
        ranking = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, ranking, axis=1)
        labels = pa.array([UNDETERMINED, *self.languages])
        is_present = shares > 0
        offsets = lengths_to_offsets(is_present.sum(axis=1))
        columns = {
            "lang_pred": labels.take(ranking[:, 0]),
            "score": pa.array(np.clip(certainty * shares[:, 0], 0, 1)),
            "languages": to_list_array(labels.take(ranking[is_present]), offsets),
            "shares": to_list_array(shares[is_present], offsets),
            "certainty": pa.array(certainty),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and the mixture columns ``languages``, ``shares`` and ``certainty``.

        Only the text is used, and the penalty alone determines the number of languages. The score is the
        dominant language's share times the certainty (the probability of the selected set). Texts that are
        null or contain no letters are labelled ``und`` with score 0, as are all texts if the model has no
        languages. Ties are broken by label sort order.
        """
        chunk_bytes = (
            CHUNK_BYTES // (len(self.languages) // _LANGUAGES_PER_CHUNK + 1) + 1
        )
        ship_package_to_workers(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for text in batches:
                row_ranges = slice_by_size(
                    pc.binary_length(text).to_numpy(), chunk_bytes
                )
                yield pa.concat_arrays(
                    [
                        broadcast_model.value._predict(text.slice(*row_range))
                        for row_range in row_ranges
                    ]
                )
            release_memory()

        # The UDF is marked nondeterministic only to stop the optimizer from evaluating it twice.
        rows = docs.select(
            F.struct("*").alias("row"),
            predict.asNondeterministic()(sanitize_text()).alias("found"),
        )
        return unwrap_rows(
            rows,
            **{
                name: F.col("found")[name]
                for name in rows.schema["found"].dataType.names
            }
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.3, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to rows where the total share of ``wanted`` languages (default: all) times certainty reaches ``min_score``."""
        predictions = self.identify(
            docs.select(F.struct("*").alias("original"), "text")
        )
        target_languages = self.languages if wanted is None else wanted
        target_shares = F.zip_with(
            "languages",
            "shares",
            lambda lang, share: F.when(lang.isin(target_languages), share).otherwise(0),
        )
        score = F.col("certainty") * F.aggregate(
            target_shares, F.lit(0.0), lambda total, share: total + share
        )
        return predictions.filter((score > 0) & (score >= min_score)).select(
            "original.*"
        )
