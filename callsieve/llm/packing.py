"""Pack documents into training sequences of several context sizes.

Documents are hash-partitioned into pools of a few megabytes, and each pool is packed independently. A
document first fills whole sequences of the longest size, and its remainder goes to the shortest tier
that fits it. From the longest tier down, pieces are packed by best-fit decreasing, and gaps are filled
from the shorter tiers. Finally, sequences of similar attention cost are grouped into training steps.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    split_batches,
    group_batches,
    coalesce_batches,
    lengths_to_offsets,
    slice_by_size,
)
from callsieve.llm.frames import (
    DOCUMENT_KEY,
    map_batches,
    ship_package_to_workers,
    release_memory,
    texts,
)
from callsieve.llm.tokenizer import TOKEN_ID_DTYPE, JsonTokenizer

_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context int, step_id long, ids binary"
)

# Per-row overhead added to the text size, so that a pool of empty texts is also bounded.
_ROW_BYTES = 256

# Approximate maximum amount of text per task. A smaller corpus still gets a few tasks per core.
_TASK_BYTES = 96 * 2**20
_TASKS_PER_CORE = 4

# A task holds a whole pool in memory alongside its tokeniser, so text is encoded in small chunks.
_ENCODED_BYTES = 2**18


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def _total_length(pieces: Iterable[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _pack_best_fit(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Pack pieces by best-fit decreasing and return the sequences, fullest first."""
    sequences: list[list[Piece]] = []
    gaps: list[tuple[int, int]] = []
    for piece in sorted(pieces, reverse=True):
        best_fit = bisect_left(gaps, (piece.length, 0))
        gap, sequence_index = (
            gaps.pop(best_fit) if best_fit < len(gaps) else (size, len(sequences))
        )
        if sequence_index == len(sequences):
            sequences.append([])
        sequences[sequence_index].append(piece)
        insort(gaps, (gap - piece.length, sequence_index))
    return [sequences[sequence_index] for _, sequence_index in gaps]


def _take(unpacked: list[Piece], gap: int) -> Piece:
    """Pop the longest piece that fits the gap from a sorted list, or split a prefix off the shortest if none fits."""
    n_fitting = bisect_right(unpacked, gap, key=lambda piece: piece.length)
    if n_fitting:
        return unpacked.pop(n_fitting - 1)
    length, document, start = unpacked[0]
    unpacked[0] = Piece(length - gap, document, start + gap)
    return Piece(gap, document, start)


def plan_sequences(lengths: Sequence[int], tiers: Sequence[int]) -> list[list[Piece]]:
    """Pack documents of the given lengths into sequences. At most one sequence does not exactly match a tier size."""
    sizes = sorted(tiers, reverse=True)
    packed, unpacked = [], []
    for document, length in enumerate(lengths):
        remainder = length % sizes[0]
        packed += [
            [Piece(sizes[0], document, start)]
            for start in range(0, length - remainder, sizes[0])
        ]
        if remainder:
            unpacked.append(Piece(remainder, document, length - remainder))
    unpacked.sort()
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        n_shorter = bisect_right(unpacked, next_size, key=lambda piece: piece.length)
        unpacked, open_sequences = (
            unpacked[:n_shorter],
            _pack_best_fit(unpacked[n_shorter:], size)[::-1],
        )
        while open_sequences or (
            unpacked and (not next_size or unpacked[-1].length > next_size)
        ):
            sequence = open_sequences.pop() if open_sequences else []
            gap = size - _total_length(sequence)
            while gap and (unpacked or open_sequences):
                # Once the shorter tiers are exhausted, redistribute the pieces of this tier's emptiest sequence.
                unpacked = unpacked or sorted(open_sequences.pop(0))
                sequence.append(_take(unpacked, gap))
                gap -= sequence[-1].length
            packed.append(sequence)
    return packed


def plan_steps(
    sequences: list[list[Piece]], context_sizes: list[int], step_tokens: int
) -> list[int]:
    """Assign each sequence to a training step. Sequences in a step have the same context size and similar attention cost."""
    by_context = defaultdict(list)
    for sequence_index, (pieces, context_size) in enumerate(
        zip(sequences, context_sizes)
    ):
        by_context[context_size].append(
            (sum(piece.length**2 for piece in pieces), sequence_index)
        )
    steps, step = [0] * len(sequences), -1
    for context_size, sequence_costs in sorted(by_context.items()):
        for rank, (_, sequence_index) in enumerate(sorted(sequence_costs)):
            step += rank % (step_tokens // context_size) == 0
            steps[sequence_index] = step
    return steps


def _partition_into_pools(rows: DataFrame, pool_bytes: int) -> DataFrame:
    """Hash rows into pools, spread the pools evenly over enough partitions for the corpus, and sort by pool."""
    total_bytes = (
        rows.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    n_pools = math.ceil(total_bytes / pool_bytes)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_pools, max(math.ceil(total_bytes / _TASK_BYTES), _TASKS_PER_CORE * n_cores)
    )
    pooled_df = rows.withColumn(
        "pool", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(n_pools))
    )
    partitioned_df = pooled_df.repartitionById(
        n_tasks, (F.col("pool") % n_tasks).cast("int")
    )
    return partitioned_df.sortWithinPartitions("pool", *DOCUMENT_KEY)


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: JsonTokenizer, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all documents and the token count of each."""
    text = batch["text"]
    spans = slice_by_size(pc.binary_length(text).to_numpy(), _ENCODED_BYTES)
    encoded_chunks = [
        encoder.encode_documents(text.slice(*span), end_id) for span in spans
    ]
    return np.concatenate(
        [token_ids for token_ids, _ in encoded_chunks]
    ), np.concatenate([np.diff(offsets) for _, offsets in encoded_chunks])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    tiers: Sequence[int] = (256, 512, 1024),
    end_id: int = 0,
    step_tokens: int = 16_384,
    pool_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Tokenise every row, append ``end_id`` and return the pieces of the packed sequences.

    Columns: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``context`` (the sequence's padded size), ``step_id`` and ``ids``
    (little-endian 32-bit integers). Sequence and step ids are unique but not consecutive.

    Every token belongs to exactly one piece. If no piece fits a gap, one is split to fill it, so only one
    sequence per pool needs padding; it is padded to the longest tier. Null or empty text yields only
    ``end_id``. Rows with a null or duplicate id are packed like any other, once per occurrence.
    """
    if step_tokens < max(tiers):
        raise ValueError("a step must hold at least one sequence of the longest tier")
    ship_package_to_workers(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        JsonTokenizer(tokenizer_file)
    )

    def pack_batch(
        batch: pa.RecordBatch, base_id: int, encoder: JsonTokenizer
    ) -> Iterator[dict]:
        token_ids, doc_tokens = _tokenize_batch(batch, encoder, end_id)
        sequences = plan_sequences(doc_tokens.tolist(), tiers)
        context_sizes = [
            length if length in tiers else max(tiers)
            for length in map(_total_length, sequences)
        ]
        length, document, start = np.array(
            [piece for pieces in sequences for piece in pieces]
        ).T
        piece_counts = np.array([len(pieces) for pieces in sequences])
        piece_offsets = lengths_to_offsets(length)
        token_starts = lengths_to_offsets(doc_tokens)[document] + start
        piece_columns = {
            "doc_id": batch["doc_id"].take(document),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[document],
            "sequence_id": base_id + np.repeat(np.arange(len(sequences)), piece_counts),
            "offset": piece_offsets[:-1]
            - np.repeat(
                piece_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
            ),
            "context": np.repeat(context_sizes, piece_counts),
            "step_id": base_id
            + np.repeat(
                plan_steps(sequences, context_sizes, step_tokens), piece_counts
            ),
        }
        # Gather and emit token ids in small batches, so neither Python nor the JVM holds two copies of a pool's ids.
        for chunk_start, chunk_size in slice_by_size(
            length * TOKEN_ID_DTYPE.itemsize, CHUNK_BYTES
        ):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            chunk_token_ids = np.concatenate(
                [
                    token_ids[span]
                    for span in map(
                        slice, token_starts[chunk], token_starts[chunk] + length[chunk]
                    )
                ]
            )
            chunk_columns = {
                name: values[chunk] for name, values in piece_columns.items()
            }
            yield chunk_columns | {
                "ids": to_binary_array(
                    chunk_token_ids, lengths_to_offsets(length[chunk])
                )
            }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Workers are reused, so scope the cache to this task or it would keep growing alongside later tasks' pools.
        encoder = broadcast_tokenizer.value.for_one_task()
        for pool_batches in group_batches(batches, "pool"):
            id_offset = 0
            # A pool fits in one batch unless duplicates of a row have skewed it far beyond its target size.
            for batch in coalesce_batches(split_batches(pool_batches), 3 * pool_bytes):
                for pieces in pack_batch(
                    batch, (batch["pool"][0].as_py() << 32) + id_offset, encoder
                ):
                    id_offset += len(pieces["start"])
                    yield pieces
                del batch
                release_memory()

    return map_batches(
        _partition_into_pools(texts(docs), pool_bytes), pack_partition, _PIECES
    )
