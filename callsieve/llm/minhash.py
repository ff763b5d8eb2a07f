"""Shingling, fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from callsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    WordSpanHasher,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    slice_by_size,
)

SKETCH_SCHEMA = "size long, digest_high long, digest_low long, bands array<long>"

_EMPTY_BIN = np.uint64(2**64 - 1)
_SETS_PER_BATCH = 4096


@dataclass(frozen=True)
class Banding:
    bands: int
    rows: int

    @classmethod
    def with_rows(cls, rows: int, similarity: float, miss_chance: float) -> "Banding":
        """Use the fewest bands of ``rows`` rows with a false negative rate of at most ``miss_chance`` at ``similarity``."""
        collision_probability = min(similarity**rows, 1 - miss_chance)
        return cls(
            math.ceil(math.log(miss_chance) / math.log1p(-collision_probability)), rows
        )

    @classmethod
    def tuned(cls, similarity: float, miss_chance: float, max_bands: int) -> "Banding":
        """Choose the most selective banding with a false negative rate of at most ``miss_chance`` at ``similarity``."""
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        for rows in range(8, 0, -1):
            banding = cls.with_rows(rows, similarity, miss_chance)
            if banding.bands <= max_bands:
                break
        return banding

    def miss_chance(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands


def build_shingle_sets(
    hasher: WordSpanHasher,
    starts: np.ndarray,
    word_counts: np.ndarray,
    shingle_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each word span, and the offsets of each set.

    A span of fewer than ``shingle_words`` words yields one shingle, and an empty span yields none.
    """
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    hashes = hasher.hashes(
        concat_ranges(starts, shingle_counts),
        np.repeat(np.minimum(word_counts, shingle_words), shingle_counts),
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes, offsets_to_row_indices(offsets))
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def compute_minhash_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return ``n_bins`` values per set; two sets match in each bin with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin and a value. A bin keeps its minimum value, and earlier
    rounds take precedence. A set is done once all its bins are filled, which takes one round for a large
    set. From round ``n_bins`` on, all elements are assigned to each bin in turn to fill any still empty.
    """
    signatures = np.full((len(offsets) - 1, n_bins), _EMPTY_BIN)
    sizes = np.diff(offsets)
    active_sets = np.flatnonzero(sizes)
    bin_offsets = offsets_to_row_indices(offsets) * n_bins
    round_bits = np.uint64((2 * n_bins).bit_length())
    for round_index in range(2 * n_bins):
        if not len(active_sets):
            break
        hashes = mix64(
            elements + np.uint64(GOLDEN_RATIO_64 * (round_index + 1) % 2**64)
        )
        bin_indices = (
            (hashes & np.uint64(2**32 - 1)) * np.uint64(n_bins) >> np.uint64(32)
        ).view(np.int64)
        values = (
            np.uint64(round_index) << np.uint64(64) - round_bits | hashes >> round_bits
        )
        np.minimum.at(
            signatures.reshape(-1),
            bin_offsets
            + (bin_indices if round_index < n_bins else round_index - n_bins),
            values,
        )
        has_empty_bin = signatures[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.all():
            element_mask = np.repeat(has_empty_bin, sizes[active_sets])
            elements = elements[element_mask]
            bin_offsets = bin_offsets[element_mask]
            active_sets = active_sets[has_empty_bin]
    return signatures


def build_sketch_columns(
    elements: np.ndarray, offsets: np.ndarray, banding: Banding
) -> dict:
    """Build the ``SKETCH_SCHEMA`` columns for each set: its size, a 128-bit digest and one hash per band."""
    band_hash_batches = []
    for start, length in slice_by_size(
        np.ones(len(offsets) - 1, np.int64), _SETS_PER_BATCH
    ):
        batch_offsets = offsets[start : start + length + 1]
        signatures = compute_minhash_signatures(
            elements[batch_offsets[0] : batch_offsets[-1]],
            batch_offsets - batch_offsets[0],
            banding.bands * banding.rows,
        )
        band_hashes = np.arange(banding.bands, dtype=np.uint64)
        for row in np.hsplit(signatures, banding.rows):
            band_hashes = mix64(band_hashes + row)
        band_hash_batches.append(band_hashes.ravel())
    set_spans = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(elements[span]) for span in set_spans), np.int64
    )
    band_offsets = np.arange(len(offsets)) * banding.bands
    return {
        "size": np.diff(offsets),
        "digest_high": digests[0::2],
        "digest_low": digests[1::2],
        "bands": to_list_array(
            np.concatenate([np.zeros(0, np.uint64), *band_hash_batches]).view(np.int64),
            band_offsets,
        ),
    }
