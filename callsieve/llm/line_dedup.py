"""Remove lines that recur across documents, such as menus, footers and licence notices.

Two Bloom filters record which line hashes were seen once and which were seen again in another document.
Only lines that match the second filter are shuffled for an exact count.

These are blocked Bloom filters: a key sets four bits, one in each quarter of a single 64-bit word. They
are sized to the corpus and built in segments, so no task holds a whole filter. Line keys stay in their
source partition, and each segment sends back only the words of the second filter that the partition
touched and that can match a key. The response size scales with the duplicates, not the corpus.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    to_list_array,
    flatten_lists,
    group_batches,
    coalesce_batches,
    offsets_to_row_indices,
    run_start_mask,
)
from callsieve.llm.frames import (
    DOCUMENT_KEY,
    map_batches,
    texts,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from callsieve.llm.staying import StayingRows
from callsieve.operators.joins import LookupTable, lookup
from callsieve.sources.scratch import materialize

_MASK_HASH_SHIFTS = (0, 16, 32, 48)
_SEGMENT_WORDS = 2**15
_COALESCED_BATCH_BYTES = 16 * 2**20


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and SHA-256 key of each normalised line of at least ``min_chars`` characters."""
    text_df = texts(docs).filter(F.col("doc_id").isNotNull())
    lines = text_df.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    content = F.btrim("content", F.lit(string.whitespace))
    # lower() and translate() are equivalent on ASCII text, and lower() is many times faster.
    lowercased = F.when(
        F.octet_length(content) == F.length(content), F.lower(content)
    ).otherwise(F.translate(content, string.ascii_uppercase, string.ascii_lowercase))
    key = F.unhex(F.sha2(lowercased, 256)).alias("key")
    return lines.filter(F.length(content) >= min_chars).select(
        *DOCUMENT_KEY, "line", key
    )


def _bloom_filter_position(n_words: int) -> dict[str, Column]:
    """Return expressions for a key's ``word`` index in the filters and its bit ``mask``."""
    mask_expr = " | ".join(
        f"shiftleft(1L, {shift} + int(shiftright(xxhash64(key, 1), {shift}) & 15))"
        for shift in _MASK_HASH_SHIFTS
    )
    return {
        "word": F.pmod(F.xxhash64("key"), F.lit(n_words)),
        "mask": F.expr(mask_expr),
    }


def _build_bloom_filters(
    word: np.ndarray, mask: np.ndarray, doc_id: np.ndarray
) -> dict:
    """Build both filters in sparse form, one row per segment. Each key counts once per document."""
    order = np.lexsort((doc_id, mask, word))
    order = order[run_start_mask(word[order], mask[order], doc_id[order])]
    word = word[order]
    seen_once = mask[order]
    seen_twice = np.zeros(len(order), np.int64)
    # Segmented prefix scan with strides 1, 2, 4, ...; the last entry of each word holds the merged result.
    stride = 1
    while (same_word := word[stride:] == word[:-stride]).any():
        seen_twice[stride:] |= (
            seen_twice[:-stride] | (seen_once[:-stride] & seen_once[stride:])
        ) * same_word
        seen_once[stride:] |= seen_once[:-stride] * same_word
        stride *= 2
    is_last = np.roll(run_start_mask(word), -1)
    segment, position = np.divmod(word[is_last], _SEGMENT_WORDS)
    offsets = np.append(np.flatnonzero(run_start_mask(segment)), len(segment))
    list_columns = {
        "place": position.astype(np.int16),
        "once": seen_once[is_last],
        "twice": seen_twice[is_last],
    }
    return {
        "segment": segment[offsets[:-1]],
        **{
            name: to_list_array(values, offsets)
            for name, values in list_columns.items()
        },
    }


def _build_partial_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each batch's partial filters by segment, followed by probe rows holding only the word positions."""
    for origin_batches in group_batches(batches, "origin"):
        for batch in coalesce_batches(origin_batches, _COALESCED_BATCH_BYTES):
            partial_filters = _build_bloom_filters(
                *[batch[name].to_numpy() for name in ("word", "mask", "doc_id")]
            )
            nulls = pa.nulls(len(partial_filters["segment"]))
            origin = batch["origin"][0].as_py()
            yield {**partial_filters, "origin": np.full(len(nulls), -1)}
            yield {
                **partial_filters,
                "origin": np.full(len(nulls), origin),
                "once": nulls,
                "twice": nulls,
            }


def _merge_and_probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Merge each segment's partial filters, which must precede its probes, and yield probed words that can match a key."""
    for segment_batches in group_batches(batches, "segment"):
        seen_once, seen_twice = np.zeros((2, _SEGMENT_WORDS), np.int64)
        for batch in segment_batches:
            positions, offsets = flatten_lists(batch["place"])
            partial_once, partial_twice = (
                flatten_lists(batch[name])[0] for name in ("once", "twice")
            )
            origins = batch["origin"].to_numpy()
            n_partials = np.searchsorted(origins, 0)
            for span in map(slice, offsets[:n_partials], offsets[1:]):
                seen_twice[positions[span]] |= partial_twice[span] | (
                    seen_once[positions[span]] & partial_once[span]
                )
                seen_once[positions[span]] |= partial_once[span]
            probe_positions = positions[offsets[n_partials] :]
            probe_origins = origins[offsets_to_row_indices(offsets)][
                offsets[n_partials] :
            ]
            can_match = (
                seen_twice[probe_positions]
                .view(np.uint16)
                .reshape(-1, len(_MASK_HASH_SHIFTS))
                .all(axis=1)
            )
            word = batch["segment"][0].as_py() * _SEGMENT_WORDS + probe_positions[
                can_match
            ].astype(np.int64)
            yield {
                "origin": probe_origins[can_match],
                "word": word,
                "twice": seen_twice[probe_positions[can_match]],
            }


def find_candidate_duplicates(line_keys: DataFrame, bits_per_key: float) -> DataFrame:
    """Return lines that match the seen-twice filter: all cross-document duplicates plus a few false positives."""
    pinned_keys = StayingRows(line_keys)
    positioned_keys = pinned_keys.with_columns(
        _bloom_filter_position(int(pinned_keys.stored.count() * bits_per_key / 64) + 1)
    )
    partial_filters = map_batches(
        positioned_keys.stored.select("origin", "word", "mask", "doc_id"),
        _build_partial_filters,
        "segment long, origin int, place array<short>, once array<long>, twice array<long>",
    )
    by_segment = partial_filters.repartition("segment").sortWithinPartitions(
        "segment", "origin"
    )
    probe_results = map_batches(
        by_segment, _merge_and_probe_filters, "origin int, word long, twice long"
    )
    return (
        positioned_keys.deliver(probe_results, ["word"], "inner")
        .filter("twice & mask = mask")
        .select(*line_keys.columns)
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    keep: str = "smallest",
    bits_per_key: float = 32,
) -> DataFrame:
    """Remove repeated lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    A line's key is the line trimmed of ASCII whitespace, with A to Z lower-cased. A key of at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in the
    one with the smallest ``doc_id``, or the largest with ``keep="largest"``. Duplicates are confirmed
    by SHA-256; ``bits_per_key`` affects only the Bloom filter's false positive rate.

    Null text becomes one empty line. Rows that share an id count as one document. Rows with a null
    id are not counted and keep their lines.
    """
    if keep not in ("smallest", "largest") or min_documents < 2:
        raise ValueError(
            'keep must be "smallest" or "largest", and min_documents at least 2'
        )
    candidates = materialize(
        find_candidate_duplicates(_hash_lines(docs, min_chars), bits_per_key)
    )
    retained_doc_id = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    key_counts = candidates.groupBy("key").agg(
        F.count_distinct("doc_id").alias("documents"), retained_doc_id.alias("keeper")
    )
    duplicate_keys = key_counts.filter(F.col("documents") >= min_documents).select(
        "key", "keeper"
    )
    duplicate_lines = lookup(candidates, duplicate_keys, ["key"], "inner").filter(
        "doc_id != keeper"
    )
    dropped_by_doc = LookupTable(
        duplicate_lines.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("line").alias("dropped")
        )
    )
    joined_df = StayingRows(wrap_rows(docs)).join(dropped_by_doc, DOCUMENT_KEY)
    joined_df = joined_df.withColumn("lines", F.split(sanitize_text("row.text"), "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return unwrap_rows(
        joined_df,
        text=F.when(F.col("dropped").isNull(), sanitize_text("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )
