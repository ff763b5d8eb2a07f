"""Posting lists stored as bit-packed blocks, each with a header that bounds its scores.

Document IDs are local to a shard and start at 0. A block holds up to ``BLOCK_POSTINGS`` postings for one
term as delta-encoded document IDs and term frequencies, using the minimum bit width for its largest values.
Headers do not depend on corpus statistics, so a shard is built in a single pass over its texts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from callsieve.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

BLOCK_POSTINGS = 64
DOCUMENT_BITS = 16

# ``min_spacing`` is the block's minimum ratio of document length to term frequency, rounded down.
BLOCK_HEADER_DTYPE = np.dtype(
    [
        ("first", "<u2"),
        ("last", "<u2"),
        ("count", "u1"),
        ("gap_bits", "u1"),
        ("tf_bits", "u1"),
        ("max_tf", "<u4"),
        ("min_spacing", "<u4"),
    ]
)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_BYTE_MAP = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def extract_terms(text: pa.Array) -> Words:
    """Tokenize text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_bytes(text)
    normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTE_MAP), np.uint8)
    return Words.of(to_binary_array(normalized, offsets).view(pa.large_string()))


class PackedPostingLists(NamedTuple):
    """The ID, document frequency, serialized headers and packed blocks of each term that occurs."""

    terms: np.ndarray
    n_documents: np.ndarray
    headers: pa.Array
    blocks: pa.Array


def block_offsets(headers: np.ndarray) -> np.ndarray:
    """Return the byte offsets of contiguously stored blocks."""
    width = headers["gap_bits"].astype(np.int64) + headers["tf_bits"]
    return lengths_to_offsets((headers["count"] * width + 7) // 8)


def _posting_bit_layout(
    headers: np.ndarray, byte_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bit offset, total bit width and gap bit width of each posting in the given blocks."""
    counts = headers["count"].astype(np.int64)
    gap_bits = np.repeat(headers["gap_bits"], counts).astype(np.int64)
    width = gap_bits + np.repeat(headers["tf_bits"], counts)
    return (
        np.repeat(8 * byte_starts, counts)
        + concat_ranges(np.zeros_like(counts), counts) * width,
        width,
        gap_bits,
    )


def pack_posting_lists(
    term_ids: np.ndarray, doc_ids: np.ndarray, tf: np.ndarray, doc_lengths: np.ndarray
) -> PackedPostingLists:
    """Compress one or more postings sorted by term and document. ``doc_lengths`` is each document's term count."""
    list_starts = np.flatnonzero(run_start_mask(term_ids))
    list_sizes = np.diff(list_starts, append=len(term_ids))
    block_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(list_sizes), list_sizes) % BLOCK_POSTINGS == 0
    )
    counts = np.diff(block_starts, append=len(term_ids))
    gaps = np.diff(doc_ids, prepend=0).astype(np.int64) - 1
    gaps[block_starts] = 0

    headers = np.zeros(len(block_starts), BLOCK_HEADER_DTYPE)
    headers["first"], headers["last"], headers["count"] = (
        doc_ids[block_starts],
        doc_ids[block_starts + counts - 1],
        counts,
    )
    headers["max_tf"] = np.maximum.reduceat(tf, block_starts)
    headers["min_spacing"] = np.minimum.reduceat(
        doc_lengths[doc_ids] // tf, block_starts
    )
    headers["gap_bits"] = np.frexp(np.maximum.reduceat(gaps, block_starts))[1]
    headers["tf_bits"] = np.frexp(headers["max_tf"] - 1)[1]

    byte_offsets = block_offsets(headers)
    bit_offsets, _, gap_bits = _posting_bit_layout(headers, byte_offsets[:-1])
    packed = (gaps | (tf - 1) << gap_bits).view(np.uint64)
    shift = (bit_offsets & 63).view(np.uint64)
    words = np.zeros(byte_offsets[-1] // 8 + 2, "<u8")
    np.add.at(words, bit_offsets >> 6, packed << shift)
    np.add.at(
        words, (bit_offsets >> 6) + 1, packed >> np.uint64(1) >> np.uint64(63) - shift
    )
    term_block_offsets = lengths_to_offsets(-(-list_sizes // BLOCK_POSTINGS))
    header_bytes = to_binary_array(
        headers.view(np.uint8), term_block_offsets * BLOCK_HEADER_DTYPE.itemsize
    )
    blocks = to_binary_array(words.view(np.uint8), byte_offsets[term_block_offsets])
    return PackedPostingLists(term_ids[list_starts], list_sizes, header_bytes, blocks)


class BlockReader:
    """Random-access decoder for blocks stored contiguously in ``data``."""

    def __init__(self, headers: np.ndarray, data: np.ndarray):
        self._headers = headers
        self._byte_offsets = block_offsets(headers)
        # Overlapping view of the 64-bit word starting at each byte offset.
        self._words = np.ndarray(
            len(data) + 1, "<i8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )

    def unpack(self, block_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the given blocks and return their concatenated document IDs and term frequencies."""
        headers = self._headers[block_indices]
        bit_offsets, width, gap_bits = _posting_bit_layout(
            headers, self._byte_offsets[block_indices]
        )
        packed = self._words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1
        prefix_sums = np.cumsum((packed & (1 << gap_bits) - 1) + 1)
        block_bases = prefix_sums[
            lengths_to_offsets(headers["count"].astype(np.int64))[:-1]
        ]
        return (
            prefix_sums + np.repeat(headers["first"] - block_bases, headers["count"]),
            (packed >> gap_bits) + 1,
        )
