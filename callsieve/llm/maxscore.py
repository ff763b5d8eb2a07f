"""Block-Max MaxScore over one shard (Turtle and Flood, 1995; Chakrabarti, Chaudhuri and Ganti, 2011).

Posting lists whose combined upper bounds cannot beat the heap threshold are non-essential: only the
other lists generate candidates. Each candidate is checked against the maxima of the non-essential blocks
that could contain it, and a block is decompressed only if the candidate can still enter the top k. Documents
are scored in vectorised windows of increasing size, and the essential lists are recomputed after each window.
"""

from dataclasses import dataclass

import numpy as np

from callsieve.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from callsieve.llm.postings import DOCUMENT_BITS, BlockReader

_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH = 4

_FIXED_POINT_SCALE = 10**9


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point arithmetic, so scores do not depend on summation order.

    Attributes:
        n_documents: Number of documents in the corpus with at least one term.
        n_terms: Total number of term occurrences in those documents.
        k1_tenths: Term frequency saturation parameter k1, in tenths.
        b_percent: Document length normalisation parameter b, as a percentage.
    """

    n_documents: int
    n_terms: int
    k1_tenths: int = 12
    b_percent: int = 25

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalisation term, which is added to ``1000 * tf`` in the denominator."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * self.n_documents) // self.n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impacts(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight."""
        return _FIXED_POINT_SCALE * tf // (1000 * tf + damping)

    def block_maxima(self, headers: np.ndarray) -> np.ndarray:
        """Return an upper bound on each block's impacts. Rounding lowers the length normalisation factor by less than 1."""
        base_norm = 100 - self.b_percent - 1
        norm_per_length = self.b_percent * self.n_documents / self.n_terms
        min_norm_per_tf = (
            np.minimum(base_norm / headers["max_tf"], base_norm)
            + norm_per_length * headers["min_spacing"]
        )
        return (
            _FIXED_POINT_SCALE
            / (1000 + self.k1_tenths * np.maximum(min_norm_per_tf, 0))
        ).astype(np.int64) + 1


class TopKHeap:
    """The top k documents so far, in descending score order, with ties broken by the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.doc_ids, self.scores = np.zeros((2, 0), np.int64)

    @property
    def threshold(self) -> int:
        """The highest score that cannot enter the heap."""
        return int(self.scores[-1]) - 1 if len(self.scores) == self.k else 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_k = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_k], scores[top_k]


class IndexShard:
    """A subset of one shard's compressed posting lists. Decompressed blocks are cached across queries.

    A posting's *key* packs its list index and document index into one integer, so a single binary
    search covers all lists.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        headers: np.ndarray,
        block_offsets: np.ndarray,
        data: np.ndarray,
        scorer: Bm25,
    ):
        self.unpacked = np.zeros(len(headers), bool)
        self._doc_ids = doc_ids
        self._damping = scorer.damping(lengths)
        self._reader = BlockReader(headers, data)
        self._list_keys = offsets_to_row_indices(block_offsets) << DOCUMENT_BITS
        self._last_keys = self._list_keys + headers["last"]
        # Append a sentinel block that matches no key.
        self._first_keys = np.append(
            self._list_keys + headers["first"], np.iinfo(np.int64).max
        )
        self._block_maxima = np.append(scorer.block_maxima(headers), 0)
        self._list_maxima = np.maximum.reduceat(self._block_maxima, block_offsets[:-1])
        self._counts = headers["count"].astype(np.int64)
        self._posting_offsets = lengths_to_offsets(self._counts)
        # Until a block is decompressed, its last key is a placeholder for all its keys, which keeps the array sorted.
        self._keys = np.repeat(self._last_keys, self._counts)
        self._impacts = np.zeros(len(self._keys), np.int32)

    def search(self, list_ids: np.ndarray, weights: np.ndarray, heap: TopKHeap) -> None:
        """Update the heap with the top-scoring documents for a query over these lists. Weights must be positive."""
        upper_bounds = weights * self._list_maxima[list_ids]
        order = np.argsort(upper_bounds)
        list_keys = list_ids[order] << DOCUMENT_BITS
        weights = weights[order]
        cumulative_bounds = lengths_to_offsets(upper_bounds[order])
        start = 0
        end = _INITIAL_WINDOW_SIZE * (_WINDOW_GROWTH**2 if heap.threshold else 1)
        while start < len(self._doc_ids) and cumulative_bounds[-1] > (
            threshold := heap.threshold
        ):
            end = min(end, len(self._doc_ids))
            first_essential = np.searchsorted(cumulative_bounds, threshold, "right") - 1
            scores = self._sum_lists(
                list_keys[first_essential:], weights[first_essential:], start, end
            )
            candidates = np.flatnonzero(
                scores + cumulative_bounds[first_essential] > threshold
            )
            doc_indices, scores = self._complete(
                list_keys[:first_essential],
                weights[:first_essential],
                start + candidates,
                scores[candidates],
                threshold,
            )
            heap.offer(self._doc_ids[doc_indices], scores)
            start, end = end, end * _WINDOW_GROWTH

    def _unpack(self, blocks: np.ndarray) -> None:
        blocks = blocks[~self.unpacked[blocks]]
        if len(blocks):
            blocks = np.unique(blocks)
            doc_indices, tf = self._reader.unpack(blocks)
            positions = concat_ranges(
                self._posting_offsets[blocks], self._counts[blocks]
            )
            self._keys[positions] = (
                np.repeat(self._list_keys[blocks], self._counts[blocks]) + doc_indices
            )
            self._impacts[positions] = Bm25.impacts(tf, self._damping[doc_indices])
            self.unpacked[blocks] = True

    def _sum_lists(
        self, list_keys: np.ndarray, weights: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Return the partial score from the essential lists for each document in a window."""
        first = self._last_keys.searchsorted(list_keys + start)
        self._unpack(
            concat_ranges(first, self._first_keys.searchsorted(list_keys + end) - first)
        )
        first = self._keys.searchsorted(list_keys + start)
        counts = self._keys.searchsorted(list_keys + end) - first
        positions = concat_ranges(first, counts)
        scores = np.zeros(end - start, np.int64)
        window_indices = self._keys[positions] - np.repeat(list_keys + start, counts)
        np.add.at(
            scores,
            window_indices,
            np.repeat(weights, counts) * self._impacts[positions],
        )
        return scores

    def _complete(
        self,
        list_keys: np.ndarray,
        weights: np.ndarray,
        doc_indices: np.ndarray,
        scores: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the non-essential lists' contributions and return the candidates above the threshold with their scores."""
        keys = list_keys[:, None] + doc_indices
        blocks = self._last_keys.searchsorted(keys)
        block_bounds = np.where(
            self._first_keys[blocks] <= keys,
            weights[:, None] * self._block_maxima[blocks],
            0,
        )
        score_bounds = scores + block_bounds.sum(axis=0)
        candidates = np.flatnonzero(score_bounds > threshold)
        for row in reversed(range(len(list_keys))):
            if not len(candidates):
                break
            to_probe = candidates[block_bounds[row, candidates] > 0]
            self._unpack(blocks[row, to_probe])
            positions = self._keys.searchsorted(keys[row, to_probe])
            impacts = self._impacts[positions] * (
                self._keys[positions] == keys[row, to_probe]
            )
            score_bounds[to_probe] += (
                weights[row] * impacts - block_bounds[row, to_probe]
            )
            candidates = candidates[score_bounds[candidates] > threshold]
        return doc_indices[candidates], score_bounds[candidates]
