"""Read and write a corpus as token ids in Stream VByte encoding (Lemire, Kurz and Rupp, 2018).

Ids are replaced by their frequency rank in the corpus, so that common tokens take one byte.
Each group of four ranks (a quad) shares a control byte that holds their byte lengths. Control bytes
and data bytes are stored separately, so a reader can decode by table lookup without branching per id.

A token directory holds three Parquet tables, so that Spark's commit protocol handles executor loss:

- ``tokens``: one row per document, with ``doc_id``, ``part``, ``offset`` within the part, ``n_tokens``,
  ``control`` and ``data``. Files, and rows within them, are in ascending ``doc_id`` order.
- ``ranks``: ``rank`` and ``token_id``.
- ``parts``: ``part`` and ``part_start``, the number of tokens before that part. Written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from callsieve.llm.frames import (
    DOCUMENT_KEY,
    map_batches,
    ship_package_to_workers,
    texts,
)
from callsieve.llm.tokenizer import TOKEN_ID_DTYPE, JsonTokenizer
from callsieve.sources.scratch import scratch_path, scratch_scope

_TOKEN_FILE_SCHEMA = (
    "doc_id long, part int, offset long, n_tokens long, control binary, data binary"
)

# Lookup tables by control byte: the byte lengths, offsets and bit masks of its four values, and their total length.
_VBYTE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_VBYTE_OFFSETS = (np.cumsum(_VBYTE_LENGTHS, axis=1) - _VBYTE_LENGTHS).astype(np.uint8)
_VBYTE_MASKS = ((1 << 8 * _VBYTE_LENGTHS) - 1).astype(TOKEN_ID_DTYPE)
_QUAD_BYTES = _VBYTE_LENGTHS.sum(axis=1)


def _quad_offsets(counts: np.ndarray) -> np.ndarray:
    return lengths_to_offsets((counts + 3) // 4)


def encode_vbyte(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row as control bytes and data bytes, zero-padded to a multiple of four values."""
    counts = np.diff(offsets)
    quad_offsets = _quad_offsets(counts)
    padded = np.insert(
        values.astype(TOKEN_ID_DTYPE), np.repeat(offsets[1:], -counts % 4), 0
    )
    extra_bytes = (
        (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = (
        extra_bytes[:, 0]
        | extra_bytes[:, 1] << 2
        | extra_bytes[:, 2] << 4
        | extra_bytes[:, 3] << 6
    )
    data = padded.view(np.uint8)[
        _VBYTE_MASKS.view(np.uint8).take(control, axis=0).ravel() != 0
    ]
    return to_binary_array(control, quad_offsets), to_binary_array(
        data, lengths_to_offsets(_QUAD_BYTES[control])[quad_offsets]
    )


def decode_vbyte(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all rows into one flat array. ``counts`` gives the number of values in each row."""
    control_bytes = flatten_bytes(control)[0]
    stream = np.append(flatten_bytes(data)[0], np.zeros(4, np.uint8))
    uint32_view = np.ndarray(len(stream) - 3, TOKEN_ID_DTYPE, stream, strides=(1,))
    value_offsets = lengths_to_offsets(_QUAD_BYTES[control_bytes])[
        :-1, None
    ] + _VBYTE_OFFSETS.take(control_bytes, axis=0)
    padded = (
        uint32_view[value_offsets] & _VBYTE_MASKS.take(control_bytes, axis=0)
    ).ravel()
    return np.delete(
        padded, concat_ranges(4 * _quad_offsets(counts)[:-1] + counts, -counts % 4)
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenise every row, append ``end_id`` and write the token directory ``path``, which must not exist.

    A null or empty text produces only ``end_id``. Rows with a null id come first, and rows that share
    an id are adjacent. Frequency ties are broken by token id. Until the ranks are computed, the ids
    are staged in scratch space using the smallest integer type that fits them.
    """
    spark = docs.sparkSession
    ship_package_to_workers(spark)
    tokenizer = JsonTokenizer(tokenizer_file)
    vocab_size = max(tokenizer.size, end_id + 1)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)
    staging_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches):
            ids, offsets = tokenizer_broadcast.value.encode_documents(
                chunk["text"], end_id
            )
            yield {
                **{name: chunk[name] for name in DOCUMENT_KEY},
                "ids": to_binary_array(ids.astype(staging_dtype), offsets),
            }

    def unpack_ids(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(chunk["ids"])
        return data.view(staging_dtype), offsets // staging_dtype.itemsize

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in split_batches(batches, "ids"):
            counts += np.bincount(unpack_ids(chunk)[0], minlength=vocab_size)
        yield {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens_written = 0
        for chunk in split_batches(batches, "ids"):
            ids, offsets = unpack_ids(chunk)
            control, data = encode_vbyte(id_to_rank[ids], offsets)
            position_cols = {
                "doc_id": chunk["doc_id"],
                "part": chunk["part"],
                "offset": tokens_written + offsets[:-1],
            }
            yield {
                **position_cols,
                "n_tokens": np.diff(offsets),
                "control": control,
                "data": data,
            }
            tokens_written += len(ids)

    with scratch_scope(spark):
        staging_path = scratch_path(spark)
        tokenized_df = map_batches(
            texts(docs), tokenize, "doc_id long, version int, ids binary"
        )
        tokenized_df.write.parquet(staging_path, compression="zstd")
        staged_df = spark.read.schema(tokenized_df.schema).parquet(staging_path)
        partial_counts_df = map_batches(
            staged_df.select("ids"), count_tokens, "token_id long, uses long"
        )
        # Safe to collect: at most one row per token in the vocabulary.
        token_counts = (
            partial_counts_df.groupBy("token_id")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        rank_to_id = token_counts.sort_by(
            [("uses", "descending"), ("token_id", "ascending")]
        )["token_id"].to_numpy()
        id_to_rank = np.zeros(vocab_size, TOKEN_ID_DTYPE)
        id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
        sorted_df = staged_df.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
            *DOCUMENT_KEY
        )
        encoded_df = map_batches(
            sorted_df.withColumn("part", F.spark_partition_id()),
            encode,
            _TOKEN_FILE_SCHEMA,
        )
        encoded_df.write.parquet(f"{path}/tokens", compression="zstd")
    ranks = pa.table({"rank": np.arange(len(rank_to_id)), "token_id": rank_to_id})
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{path}/ranks")
    # One row per shuffle partition, so the unpartitioned window is safe.
    part_totals_df = (
        spark.read.schema(_TOKEN_FILE_SCHEMA)
        .parquet(f"{path}/tokens")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("ids"))
    )
    part_start = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    part_totals_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
    rank_to_id = (
        spark.read.parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype(TOKEN_ID_DTYPE)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches, "data"):
            counts = chunk["n_tokens"].to_numpy()
            ids = to_binary_array(
                rank_to_id[decode_vbyte(chunk["control"], chunk["data"], counts)],
                lengths_to_offsets(counts),
            )
            yield {
                "doc_id": chunk["doc_id"],
                "start": chunk["start"],
                "n_tokens": counts,
                "ids": ids,
            }

    parts_df = F.broadcast(spark.read.parquet(f"{path}/parts"))
    tokens_df = (
        spark.read.schema(_TOKEN_FILE_SCHEMA)
        .parquet(f"{path}/tokens")
        .join(parts_df, "part")
    )
    encoded_df = tokens_df.select(
        "doc_id", F.expr("part_start + offset AS start"), "n_tokens", "control", "data"
    )
    return map_batches(
        encoded_df, decode, "doc_id long, start long, n_tokens long, ids binary"
    )
