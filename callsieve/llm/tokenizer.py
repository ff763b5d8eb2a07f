"""Byte-level BPE tokenisers with a segment cache for fast corpus encoding.

The pre-tokenisation regex of these tokenisers always starts a new match at an ASCII whitespace character
followed by a visible character, and at a comma or full stop after a letter. Texts can therefore be split
at those positions into segments (roughly words), and each distinct segment only needs encoding once.
"""

import json
import os
from abc import ABC, abstractmethod
from copy import copy
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from callsieve.llm.arrays import (
    to_binary_array,
    to_bytes_list,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_SEGMENTS = 600_000
_BYTES_PER_ENCODE_CALL = 2**14

# UTF-8 lead bytes of the non-ASCII characters that may be whitespace.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_IS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


def _segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions at which the texts, separate or concatenated, can be safely split."""
    is_start = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    is_start[space_idx[_IS_VISIBLE[data[space_idx + 1]]]] = True
    # Do not split at a text's last byte: the byte after it belongs to another text.
    is_start[offsets[offsets > 0] - 1] = False
    before_punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[before_punct_idx[_IS_LETTER[data[before_punct_idx]]] + 1] = True
    return is_start


class SegmentEncoder(ABC):
    """Base class for encoding text columns. When it is broadcast, each Python worker reuses its cache across tasks."""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}

    def for_one_task(self) -> Self:
        """Return a copy with its own empty cache. Anything the copy loads or caches is freed with it."""
        encoder = copy(self)
        encoder._known = {}
        return encoder

    @abstractmethod
    def encode_segments(self, segments: list[bytes]) -> list[bytes]:
        """Return the token ids of each segment as ``TOKEN_ID_DTYPE`` bytes."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        data, offsets = flatten_bytes(texts)
        is_start = _segment_starts(data, offsets)
        is_start[offsets] = True
        segment_offsets = np.flatnonzero(is_start)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        distinct_segments = to_bytes_list(segments.dictionary)
        if len(self._known) > _MAX_CACHED_SEGMENTS:
            self._known.clear()
        token_ids = pa.array(
            list(map(self._known.get, distinct_segments)), pa.large_binary()
        )
        cache_misses = to_bytes_list(segments.dictionary.filter(token_ids.is_null()))
        new_ids = self.encode_segments(cache_misses)
        self._known.update(zip(cache_misses, new_ids))
        token_ids = pc.replace_with_mask(
            token_ids, token_ids.is_null(), pa.array(new_ids, pa.large_binary())
        )
        id_bytes, id_offsets = flatten_bytes(token_ids.take(segments.indices))
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(segment_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but append ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class JsonTokenizer(SegmentEncoder):
    """A byte-level BPE tokeniser loaded from a ``tokenizers`` JSON file. Special token strings are encoded as plain text."""

    def __init__(self, path: str):
        super().__init__()
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_non_special_tokens = any(
            not token["special"] for token in config["added_tokens"]
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_non_special_tokens
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokeniser")
        self.size = max(config["model"]["vocab"].values()) + 1

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary represents each byte as one character."""
        return np.array(
            [
                len(self._library.id_to_token(token_id) or "")
                for token_id in range(self.size)
            ]
        )

    def encode_segments(self, segments: list[bytes]) -> list[bytes]:
        """Encode the segments, concatenating them where that cannot change their ids, to reduce library calls."""
        if not segments:
            return []
        data, offsets = flatten_bytes(pa.array(segments, pa.large_binary()))
        is_batch_start = ~_segment_starts(data, offsets)[offsets[:-1]]
        is_batch_start[
            [
                start
                for start, _ in slice_by_size(np.diff(offsets), _BYTES_PER_ENCODE_CALL)
            ]
        ] = True
        batched_texts = to_bytes_list(
            to_binary_array(data, offsets[np.append(is_batch_start, True)])
        )
        ids = np.concatenate([self._call(text.decode()) for text in batched_texts])
        return to_bytes_list(
            to_binary_array(
                ids,
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
            )
        )

    def _call(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )
