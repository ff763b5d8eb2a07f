"""Partition-based signatures for set similarity joins (Deng, Li, Wen and Feng, 2015).

Tokens are hash-partitioned into segments. Two similar sets differ in at most H tokens, and each such
token affects one segment. Allocate 0, 1 or 2 *steps* to each segment, H + 1 in total. By the pigeonhole
principle, some segment then has fewer differing tokens than steps. In that segment the two subsets are
either equal or differ by a single token deletion.

The number of segments must scale with set size, so sizes are bucketed into bands. A pair is compared in
the *home* band of its smaller set, the band containing that set's size. The larger set may therefore
also be assigned to bands below its own.
"""

import math
from typing import NamedTuple

import numpy as np

from callsieve.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# The low bits of a signature store its band.
BAND_MASK = 63

_FIRST_BAND = 8
_BAND_GROWTH = 1.5
_MAX_SET_SIZE = 2**31

# Each band gets this fraction of extra segments, plus two, beyond what its most distant pairs need,
# to leave some flexibility when allocating steps.
_SPARE_FRACTION = 1 / 8


class BandAssignments(NamedTuple):
    """One entry for each set and each band in which it may have a match."""

    owner: np.ndarray
    band: np.ndarray
    is_home: np.ndarray


class Signatures(NamedTuple):
    """Subset hashes; ``visit`` is an index into the ``BandAssignments``."""

    visit: np.ndarray
    segment: np.ndarray
    key: np.ndarray


class PartitionScheme:
    """Size bands and their segment counts for a Jaccard similarity threshold of ``min_percent``."""

    def __init__(self, min_percent: int):
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        self.min_percent = min_percent
        n_bands = math.ceil(math.log(_MAX_SET_SIZE / _FIRST_BAND, _BAND_GROWTH)) + 1
        self.largest = (_FIRST_BAND * _BAND_GROWTH ** np.arange(n_bands)).astype(
            np.int64
        )
        min_segments = (
            self._distance(self.largest, 100 * self.largest // min_percent) + 1
        )
        self.segments = (
            np.ceil(min_segments * (1 + _SPARE_FRACTION)).astype(np.int64) + 2
        )

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two matching sets of these sizes."""
        return (
            (size + other_size) * (100 - self.min_percent) // (100 + self.min_percent)
        )

    def visits(self, sizes: np.ndarray) -> BandAssignments:
        """Assign each non-empty set to every band from that of its smallest possible match to its home band."""
        home_band = np.searchsorted(self.largest, sizes)
        min_band = np.searchsorted(self.largest, -(-sizes * self.min_percent // 100))
        counts = np.where(sizes > 0, home_band - min_band + 1, 0)
        set_idx = offsets_to_row_indices(lengths_to_offsets(counts))
        band = concat_ranges(min_band, counts)
        return BandAssignments(set_idx, band, band == home_band[set_idx])

    def steps_to_any(
        self, sizes: np.ndarray, assignments: BandAssignments
    ) -> np.ndarray:
        """Return, per assignment, the maximum distance to any match in the band, plus one."""
        size = sizes[assignments.owner]
        max_match_size = np.where(
            assignments.is_home,
            100 * size // self.min_percent,
            self.largest[assignments.band],
        )
        return self._distance(size, max_match_size) + 1

    def spare_steps(
        self, sizes: np.ndarray, assignments: BandAssignments
    ) -> np.ndarray:
        """Return, per assignment, how many steps can be skipped without missing a match of equal or smaller size.

        Each segment provides two steps.
        """
        size = sizes[assignments.owner]
        required_steps = (
            self._distance(size, np.minimum(size, self.largest[assignments.band])) + 1
        )
        return 2 * self.segments[assignments.band] - required_steps

    def signatures(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        assignments: BandAssignments,
        whole: bool,
    ) -> Signatures:
        """Compute the signatures for each assignment.

        If ``whole`` is true, hash each segment's full subset, even if empty. Otherwise, hash each
        single-token deletion.
        """
        sizes = np.diff(offsets)[assignments.owner]
        n_segments = self.segments[assignments.band]
        slot_offsets = lengths_to_offsets(n_segments)
        assignment_idx = offsets_to_row_indices(slot_offsets)
        segment = np.arange(len(assignment_idx)) - slot_offsets[assignment_idx]
        band = assignments.band[assignment_idx]
        tokens = tokens[concat_ranges(offsets[assignments.owner], sizes)]
        token_segments = (tokens >> np.uint64(32)) * np.repeat(n_segments, sizes).view(
            np.uint64
        ) >> np.uint64(32)
        slot = np.repeat(slot_offsets[:-1], sizes) + token_segments.view(np.int64)
        # A subset is hashed by summing its tokens, so deleting a token is a subtraction.
        sums = mix64((band << 32 | segment + 1).view(np.uint64))
        np.add.at(sums, slot, tokens)
        if not whole:
            assignment_idx = assignment_idx[slot]
            segment = segment[slot]
            band = band[slot]
            sums = sums[slot] - tokens
        return Signatures(
            assignment_idx, segment, mix64(sums).view(np.int64) & ~BAND_MASK | band
        )
