"""NumPy and Arrow helpers for processing data within a single task.

Ragged arrays are stored as a flat array of values plus ``offsets``: row i is
``values[offsets[i]:offsets[i + 1]]``.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text processed per chunk. Intermediate arrays use a few dozen times as much memory.
CHUNK_BYTES = 2**20

# 2^64 divided by the golden ratio (an odd constant), and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's values into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_bytes_list(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for consecutive slices of about ``target_size`` each. Rows are never split."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (
        (start, end - start) for start, end in zip(starts, [*starts[1:], len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of data in ``column``."""
    for batch in batches:
        for start, length in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), CHUNK_BYTES
        ):
            yield batch.slice(start, length)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their combined size exceeds ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def group_batches(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each key. Rows must be sorted by the integer ``key_columns``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[name].to_numpy() for name in key_columns]
            starts = np.flatnonzero(run_start_mask(*key_arrays)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield tuple(column[start] for column in key_arrays), batch.slice(
                    start, end - start
                )

    for _, group in itertools.groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield (batch for _, batch in group)


def split_lines(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of lines and per-text offsets. An empty text has one empty line."""
    lines = pc.split_pattern(text, "\n")
    return lines.flatten(), lengths_to_offsets(pc.list_value_length(lines).to_numpy())


class Words(NamedTuple):
    """Texts split on ASCII whitespace, with words dictionary-encoded as indices into ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, text: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(text)
        encoded = parts.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(parts).to_numpy())
        ]
        return cls(ids[is_word], offsets, encoded.dictionary)


class WordSpanHasher:
    """Computes a 64-bit rolling hash of any span of consecutive words in constant time, ignoring ASCII case."""

    def __init__(self, text: pa.Array):
        words = Words.of(pc.ascii_lower(text))
        self.offsets = words.offsets
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_bytes_list(words.vocabulary)), np.uint64
        )[words.ids]
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes
            * np.cumprod(np.full(len(word_hashes), GOLDEN_RATIO_64, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(word_hashes), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )
