"""Byte-level BPE encoding with a finite-state transducer, and streaming decoding.

A transducer state holds the pending bytes: those read but not yet emitted as tokens. Regardless of
later input, the token covering the next byte must start at a position where the remaining pending
bytes are a prefix of a vocabulary token, and the tokens before that position are the encoding of the
preceding bytes. Tokens shared by all such candidate positions are final and are emitted. Lookahead is
therefore bounded by the vocabulary, not by the text. Transitions are compiled lazily from the merges.
"""

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    to_list_array,
    split_batches,
    flatten_bytes,
    flatten_lists,
    slice_by_size,
)
from callsieve.llm.frames import map_batches, ship_package_to_workers, texts
from callsieve.llm.tokenizer import SegmentEncoder

# The pre-tokenization pattern that the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COMPILED_STATES = 400_000
_DECODE_STEP = 2**14
_DECODE_CHUNK_IDS = 2**20

# Number of UTF-8 continuation bytes expected after each byte value; -1 marks a continuation byte.
_AWAITS = (
    [0] * 0x80 + [-1] * 0x40 + [0] * 2 + [1] * 0x1E + [2] * 0x10 + [3] * 5 + [0] * 11
)


def _class_ranges(character_class: str, characters: str) -> str:
    """Return regex ranges for the ``characters`` (sorted ascending) that ``tiktoken`` matches with ``character_class``."""
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    # An encoding skips input that its pattern does not match, so a round trip acts as a filter.
    filter_encoding = tiktoken.Encoding(
        "sieve",
        pat_str=character_class,
        mergeable_ranks=single_byte_ranks,
        special_tokens={},
    )
    code_points = np.frombuffer(
        filter_encoding.decode(filter_encoding.encode_ordinary(characters)).encode(
            "utf-32-le"
        ),
        "<u4",
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) != 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@cache
def _expand_split_pattern() -> str:
    """Expand the classes in ``SPLIT_PATTERN`` to explicit ranges, so ids do not depend on the regex engine's Unicode version."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    space, letter, number = (
        _class_ranges(name, characters) for name in (r"\s", r"\p{L}", r"\p{N}")
    )
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{space}{letter}{number}]",
        r"\p{L}": f"[{letter}]",
        r"\p{N}": f"[{number}]",
        r"\s": f"[{space}]",
        r"\S": f"[^{space}]",
    }
    return re.sub(
        "|".join(map(re.escape, expansions)),
        lambda match: expansions[match[0]],
        SPLIT_PATTERN,
    )


class _TransducerState(dict):
    """A state's cached transitions, mapping an input byte to the emitted token ids and the next state."""

    __slots__ = ("pending", "flushed")


class BpeTransducer(SegmentEncoder):
    """BPE encoder loaded from a ranks file with one base64-encoded token and its rank per line."""

    def __init__(self, ranks_file: str):
        super().__init__()
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        self._pattern = _expand_split_pattern()
        self._states: dict[bytes, _TransducerState] = {}

    @cached_property
    def _beginnings(self) -> frozenset[bytes]:
        return frozenset(
            token[:end] for token in self.ranks for end in range(len(token))
        )

    @cached_property
    def _split(self):
        return re.compile(self._pattern).findall

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id; null for unassigned ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _token_bytes(self) -> list[int]:
        return [len(token or b"") for token in self.tokens.to_pylist()]

    def _merge(self, text: bytes) -> tuple[int, ...]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
        get_rank = self.ranks.get
        unknown_rank = len(self._token_bytes)
        parts = [text[i : i + 1] for i in range(len(text))]
        pair_ranks = [
            get_rank(text[i : i + 2], unknown_rank) for i in range(len(text) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != unknown_rank:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], unknown_rank)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], unknown_rank)
        return tuple(map(get_rank, parts))

    def _state(self, pending: bytes) -> _TransducerState:
        state = self._states.get(pending)
        if state is None:
            state = self._states[pending] = _TransducerState()
            state.pending, state.flushed = pending, self._merge(pending)
        return state

    def _compile(
        self, state: _TransducerState, byte: int
    ) -> tuple[tuple[int, ...], _TransducerState]:
        buffer = state.pending + bytes((byte,))
        emitted = () if buffer in self._beginnings else self._merge(buffer)
        for pos in range(1, len(buffer)):
            if emitted and buffer[pos:] in self._beginnings:
                prefix_ids = self._state(buffer[:pos]).flushed
                while emitted != prefix_ids[: len(emitted)]:
                    emitted = emitted[:-1]
        state[byte] = transition = emitted, self._state(
            buffer[sum(map(self._token_bytes.__getitem__, emitted)) :]
        )
        return transition

    def transduce(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern. A match found in the vocabulary maps directly to its id."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, state = [], self._state(b"")
        for byte in piece:
            try:
                emitted, state = state[byte]
            except KeyError:
                if len(self._states) > _COMPILED_STATES:
                    self._forget()
                emitted, state = self._compile(state, byte)
            ids += emitted
        ids += state.flushed
        return ids

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states.clear()

    def encode_segments(self, segments: list[bytes]) -> list[bytes]:
        encoded = []
        for segment in segments:
            ids = array("I")
            for piece in self._split(segment.decode()):
                ids.fromlist(self.transduce(piece.encode()))
            encoded.append(ids.tobytes())
        return encoded


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers a multi-byte character split across tokens."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode all complete characters, replacing invalid bytes with U+FFFD."""
        data = self._held + data
        missing_bytes, boundary = 0, len(data)
        # A UTF-8 character is at most four bytes long, so an incomplete one starts within the last three.
        for i in range(max(len(data) - 3, 0), len(data)):
            if _AWAITS[data[i]] >= 0:
                missing_bytes, boundary = _AWAITS[data[i]], i
            elif missing_bytes:
                missing_bytes -= 1
        boundary = boundary if missing_bytes else len(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def close(self) -> str:
        remainder, self._held = self._held, b""
        return remainder.decode(errors="replace")


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode a stream of token bytes, yielding text as soon as its characters are complete."""
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.close()


def _decode(bpe: BpeTransducer, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(bpe.tokens)))
    data, byte_offsets = flatten_bytes(
        bpe.tokens.take(masked_ids).fill_null("�".encode())
    )
    decoded = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        chunk_starts = range(start, end, _DECODE_STEP)
        decoded.append(
            "".join(
                decode_stream(
                    data[
                        byte_offsets[i] : byte_offsets[min(i + _DECODE_STEP, end)]
                    ].tobytes()
                    for i in chunk_starts
                )
            )
        )
    return decoded


def _broadcast_transducer(rows: DataFrame, ranks_file: str) -> Broadcast:
    ship_package_to_workers(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(BpeTransducer(ranks_file))


def encode_texts(
    docs: DataFrame, ranks_file: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``; ``decode_again`` adds the round-tripped text as ``decoded``.

    Null or empty text produces no ids. No special tokens are used. Rows with a null or duplicate
    ``doc_id`` are encoded like any other.
    """
    bpe = _broadcast_transducer(docs, ranks_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches):
            ids, offsets = bpe.value.encode(chunk["text"])
            decoded = _decode(bpe.value, ids, offsets) if decode_again else None
            yield {
                "doc_id": chunk["doc_id"],
                "ids": to_list_array(ids.view(np.int32), offsets),
                "decoded": decoded,
            }

    schema = "doc_id long, ids array<int>" + ", decoded string" * decode_again
    return map_batches(texts(docs).select("doc_id", "text"), encode_batches, schema)


def decode_ids(rows: DataFrame, ranks_file: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null list decodes to an empty string. Null or unknown ids and invalid UTF-8 are replaced with U+FFFD.
    """
    bpe = _broadcast_transducer(rows, ranks_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start, length in slice_by_size(
                pc.list_value_length(batch["ids"]).to_numpy(), _DECODE_CHUNK_IDS
            ):
                chunk = batch.slice(start, length)
                yield {
                    "doc_id": chunk["doc_id"],
                    "text": _decode(bpe.value, *flatten_lists(chunk["ids"])),
                }

    ids = F.transform(
        F.coalesce(F.col("ids").cast("array<long>"), F.array()),
        lambda token_id: F.coalesce(token_id, F.lit(-1)),
    )
    return map_batches(
        rows.select(F.col("doc_id").cast("long"), ids.alias("ids")),
        decode_batches,
        "doc_id long, text string",
    )
