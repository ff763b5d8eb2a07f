"""Parity sketches (Mitzenmacher, Pagh and Pham, 2014), used as a candidate filter with no false negatives.

Each element flips one bit. Shared elements cancel out, so the Hamming distance between two sketches is
a lower bound on the size of their sets' symmetric difference. At two to four bits per element the bound
is close, and a sketch is at most 1/16 the size of its set. Widths are powers of two, so a wide sketch
can be XOR-folded into a narrower one.
"""

import numpy as np
import pyarrow as pa

from callsieve.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)

_ROWS_PER_BATCH = 512


def parity_sketches(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return one binary sketch for each set of 64-bit hashes."""
    sizes = np.diff(offsets)
    widths = 1 << np.maximum(np.frexp(2 * sizes - 1)[1], 6).astype(np.int64)
    bit_offsets = lengths_to_offsets(widths)
    flip_counts = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(
        flip_counts,
        np.repeat(bit_offsets[:-1], sizes) + (elements & np.repeat(widths - 1, sizes)),
        np.uint8(1),
    )
    return to_binary_array(np.packbits(flip_counts & 1), bit_offsets // 8)


def candidate_pair_mask(
    sketches: pa.Array, sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return a symmetric boolean matrix of candidate pairs. The sets must be sorted by size.

    Every pair with at least ``min_percent`` Jaccard similarity is marked; false positives are possible.
    """
    data, offsets = flatten_bytes(sketches)
    widths = np.diff(offsets)
    is_candidate = np.zeros((len(sizes),) * 2, bool)
    boundaries = np.append(np.flatnonzero(run_start_mask(widths)), len(sizes)).tolist()
    for start, end in zip(boundaries[:-1], boundaries[1:]):
        candidate_end = np.searchsorted(
            sizes, 100 * sizes[end - 1] // min_percent, "right"
        )
        reshaped = (
            data[offsets[i] : offsets[i + 1]].reshape(-1, widths[start])
            for i in range(start, candidate_end)
        )
        bits = np.unpackbits(
            [np.bitwise_xor.reduce(sketch) for sketch in reshaped], axis=1
        )
        # float32 represents integers exactly only up to 2^24.
        signs = 1 - 2 * bits.astype(np.float32 if bits.shape[1] < 2**24 else np.float64)
        for batch_start in range(start, end, _ROWS_PER_BATCH):
            batch_end = min(batch_start + _ROWS_PER_BATCH, end)
            distances = (
                signs.shape[1]
                - signs[batch_start - start : batch_end - start] @ signs.T
            ) / 2
            max_distances = (
                (sizes[batch_start:batch_end, None] + sizes[start:candidate_end])
                * (100 - min_percent)
                // (100 + min_percent)
            )
            is_candidate[batch_start:batch_end, start:candidate_end] = (
                distances <= max_distances
            )
    return is_candidate | is_candidate.T
