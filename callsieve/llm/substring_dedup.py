"""Substring deduplication: remove passages that already appear in an earlier document.

Paragraphs (the lines of a text) are matched by MinHash banding, verified by exact Jaccard similarity
and grouped into connected components. Each component is kept only in its first document.

This finds edited copies, but misses a passage pasted into the middle of a paragraph or across several,
because those paragraphs are not similar overall. A second pass therefore slides a window of the same
minimum length over each text, using a single MinHash as its band. Identical windows always collide,
adjacent windows tend to share a band, and only the colliding windows are then compared in full.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    WordSpanHasher,
    to_list_array,
    split_batches,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    split_lines,
)
from callsieve.llm.frames import (
    DOCUMENT_KEY,
    map_batches,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
    select_wrapped_text,
)
from callsieve.llm.linking import group_similar
from callsieve.llm.minhash import (
    SKETCH_SCHEMA,
    Banding,
    build_shingle_sets,
    build_sketch_columns,
)
from callsieve.llm.staying import StayingRows
from callsieve.operators.joins import (
    SAMPLE_SHARE,
    LookupTable,
    hot_keys_in_sample,
    lookup,
)
from callsieve.sources.scratch import materialize

_PLACE = "doc_id long, version int, start int, length int"
_MARKS = f"{_PLACE}, key long, seen_nearby boolean"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _build_span_columns(
    chunk: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, length: np.ndarray
) -> dict:
    return {
        **{name: chunk[name].take(row_idx) for name in DOCUMENT_KEY},
        "start": start,
        "length": length,
    }


def _flatten_spans(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of every span in the list columns ``starts`` and ``lengths``."""
    starts, offsets = flatten_lists(chunk["starts"])
    return (
        offsets_to_row_indices(offsets),
        starts.astype(np.int64),
        flatten_lists(chunk["lengths"])[0].astype(np.int64),
    )


def _collect_spans_by_document(spans_df: DataFrame, *col_names: str) -> DataFrame:
    """Return one row per document, with each named column collected into an array in sorted span order."""
    grouped_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct(*col_names))).alias("places")
    )
    return grouped_df.select(
        *DOCUMENT_KEY, *[F.col("places")[name].alias(f"{name}s") for name in col_names]
    )


def _select_texts(docs: StayingRows) -> DataFrame:
    return select_wrapped_text(docs.rows).filter(F.col("doc_id").isNotNull())


def _join_texts_with_spans(
    docs: StayingRows, spans_df: DataFrame, *col_names: str
) -> DataFrame:
    """Return the texts that have spans, each with its arrays from ``_collect_spans_by_document``."""
    return select_wrapped_text(
        docs.join(
            LookupTable(_collect_spans_by_document(spans_df, *col_names)),
            DOCUMENT_KEY,
            "inner",
        )
    )


def _find_near_duplicate_paragraphs(
    docs: StayingRows,
    min_words: int,
    min_percent: int,
    shingle_words: int,
    banding: Banding,
) -> DataFrame:
    """Return the word spans of paragraphs whose connected component first appears in an earlier document."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches):
            lines, offsets = split_lines(chunk["text"])
            hasher = WordSpanHasher(lines)
            long_lines = np.flatnonzero(np.diff(hasher.offsets) >= min_words)
            row_idx = offsets_to_row_indices(offsets)[long_lines]
            start = hasher.offsets[long_lines]
            length = np.diff(hasher.offsets)[long_lines]
            sketch_cols = build_sketch_columns(
                *build_shingle_sets(hasher, start, length, shingle_words), banding
            )
            yield {
                **_build_span_columns(
                    chunk, row_idx, start - hasher.offsets[offsets[row_idx]], length
                ),
                **sketch_cols,
            }

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches):
            hasher, (row_idx, start, length) = WordSpanHasher(
                chunk["text"]
            ), _flatten_spans(chunk)
            shingles, offsets = build_shingle_sets(
                hasher, hasher.offsets[row_idx] + start, length, shingle_words
            )
            yield {
                "node": chunk["nodes"].flatten(),
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }

    def load_shingles(nodes: LookupTable) -> DataFrame:
        candidates_df = _join_texts_with_spans(
            docs, nodes.attach(sketches_df, ["node"], "semi"), "start", "length", "node"
        )
        return map_batches(
            candidates_df, compute_shingles, "node long, shingles array<long>"
        )

    paragraphs_df = map_batches(
        _select_texts(docs), compute_sketches, f"{_PLACE}, {SKETCH_SCHEMA}"
    )
    sketches_df = materialize(
        paragraphs_df.withColumn("node", F.monotonically_increasing_id())
    )
    components_df = group_similar(
        sketches_df, load_shingles, min_percent, banding.miss_chance(min_percent / 100)
    )
    doc_range_df = components_df.groupBy("component").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    first_docs_df = doc_range_df.filter("keeper != last").select("component", "keeper")
    duplicates_df = lookup(components_df, first_docs_df, ["component"], "inner").filter(
        "doc_id != keeper"
    )
    return duplicates_df.select(*DOCUMENT_KEY, "start", "length")


def _build_hash_markers(
    hashes: np.ndarray, doc_ids: np.ndarray, flag_first: bool
) -> dict:
    """Find duplicate hashes within a chunk, so that a very common passage does not become a hot shuffle key.

    Only the first document in the chunk with a given hash uses it as its key. The others are flagged as
    seen and get salted keys. With ``flag_first``, the first document is also flagged if it has duplicates.
    """
    encoded = pa.array(hashes).dictionary_encode()
    hash_idx = encoded.indices.to_numpy()
    first_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, hash_idx, doc_ids)
    is_duplicate = doc_ids != first_doc_ids[hash_idx]
    seen = (
        np.bincount(hash_idx[is_duplicate], minlength=len(first_doc_ids))[hash_idx] > 0
        if flag_first
        else is_duplicate
    )
    salted_hashes = hashes ^ mix64(doc_ids.view(np.uint64) + np.uint64(1))
    return {
        "key": np.where(is_duplicate, salted_hashes, hashes).view(np.int64),
        "seen_nearby": seen,
    }


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _markers_with_doc_range(
    texts_df: DataFrame, marker_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]
) -> DataFrame:
    """Return the hash markers of the texts, each with the ``first`` and ``last`` document id that has its key.

    A passage that occurs in nearly every chunk would still overload one task. Such hot keys are detected
    from a sample of the texts, and their ids are computed by aggregation so their markers are not shuffled.
    """
    range_aggs = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    window_cols = {
        name: agg.over(Window.partitionBy("key")) for name, agg in range_aggs.items()
    }
    markers_df, sample_df = (
        map_batches(df, marker_fn, _MARKS)
        for df in (texts_df, texts_df.sample(SAMPLE_SHARE, seed=0))
    )
    hot_keys_df = hot_keys_in_sample(sample_df.selectExpr("key AS hot_key"))
    if hot_keys_df is None:
        return markers_df.withColumns(window_cols)
    markers_df, hot_keys_df = materialize(markers_df), F.broadcast(
        hot_keys_df.selectExpr("hot_key AS key")
    )
    unskewed_df, skewed_df = (
        markers_df.join(hot_keys_df, "key", how) for how in ("anti", "semi")
    )
    doc_range_df = skewed_df.groupBy("key").agg(
        *[agg.alias(name) for name, agg in range_aggs.items()]
    )
    return unskewed_df.withColumns(window_cols).unionByName(
        lookup(skewed_df, doc_range_df, ["key"])
    )


def _find_duplicate_windows(docs: StayingRows, window_size: int) -> DataFrame:
    """Return the span of every window of ``window_size`` words that also appears in an earlier document."""
    band_words = (window_size + 1) // 2

    def build_band_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches):
            hasher = WordSpanHasher(chunk["text"])
            window_counts = np.maximum(np.diff(hasher.offsets) - window_size + 1, 0)
            window_starts = concat_ranges(hasher.offsets[:-1], window_counts)
            row_idx = offsets_to_row_indices(lengths_to_offsets(window_counts))
            shingles = hasher.hashes(
                np.arange(hasher.offsets[-1] - band_words + 1), band_words
            )
            bands = _sliding_minimum(shingles, window_size - band_words + 1)[
                window_starts
            ]
            run_starts = np.flatnonzero(run_start_mask(bands, row_idx))
            row_idx = row_idx[run_starts]
            length = np.diff(run_starts, append=len(window_starts))
            markers = _build_hash_markers(
                bands[run_starts], chunk["doc_id"].to_numpy()[row_idx], flag_first=True
            )
            yield {
                **_build_span_columns(
                    chunk,
                    row_idx,
                    window_starts[run_starts] - hasher.offsets[row_idx],
                    length,
                ),
                **markers,
            }

    def build_window_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in split_batches(batches):
            hasher, (row_idx, start, length) = WordSpanHasher(
                chunk["text"]
            ), _flatten_spans(chunk)
            row_idx = np.repeat(row_idx, length)
            start = concat_ranges(start, length)
            hashes = hasher.hashes(hasher.offsets[row_idx] + start, window_size)
            markers = _build_hash_markers(
                hashes, chunk["doc_id"].to_numpy()[row_idx], flag_first=False
            )
            yield {
                **_build_span_columns(
                    chunk, row_idx, start, np.full(len(start), window_size)
                ),
                **markers,
            }

    collisions_df = _markers_with_doc_range(
        _select_texts(docs), build_band_markers
    ).filter("seen_nearby OR first != last")
    candidates_df = _join_texts_with_spans(docs, collisions_df, "start", "length")
    duplicates_df = _markers_with_doc_range(candidates_df, build_window_markers).filter(
        "seen_nearby OR first != doc_id"
    )
    return duplicates_df.select(*DOCUMENT_KEY, "start", "length")


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Merge each document's overlapping or adjacent spans. The spans must be sorted by start."""
    for batch in batches:
        row_idx, start, length = _flatten_spans(batch)
        # Offset each document past the previous one, so that one running maximum covers the whole batch.
        doc_offset = row_idx << 32
        max_end = np.maximum.accumulate(doc_offset + start + length)
        group_starts = np.flatnonzero(doc_offset + start > np.append(-1, max_end[:-1]))
        ends = (
            max_end[np.append(group_starts[1:], len(max_end)) - 1]
            - doc_offset[group_starts]
        )
        offsets = lengths_to_offsets(
            np.bincount(row_idx[group_starts], minlength=batch.num_rows)
        )
        span_cols = {
            "starts": to_list_array(start[group_starts], offsets),
            "ends": to_list_array(ends, offsets),
        }
        yield {**{name: batch[name] for name in DOCUMENT_KEY}, **span_cols}


def remove_word_ranges(text: str, starts: list[int], ends: list[int]) -> str:
    """Remove ascending word ranges from the text, keeping the whitespace on one side of each interior range."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    parts, cursor = [], 0
    for start, end in zip(starts, ends):
        left = word_spans[start - 1][1] if start else 0
        right = word_spans[end][0] if end < len(word_spans) else len(text)
        space_before = text[left : word_spans[start][0]]
        space_after = text[word_spans[end - 1][1] : right]
        is_interior = start > 0 and end < len(word_spans)
        parts += [
            text[cursor:left],
            (
                (
                    space_after
                    if "\n" in space_after and "\n" not in space_before
                    else space_before
                )
                if is_interior
                else ""
            ),
        ]
        cursor = right
    return "".join(parts) + text[cursor:]


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_percent: int = 80,
    shingle_words: int = 5,
    miss_chance: float = 1e-4,
    max_bands: int = 20,
) -> DataFrame:
    """Remove duplicate passages from each row's ``text``, and add ``removed`` and ``n_removed_words``.

    A duplicate passage has at least ``min_words`` words. It is either a paragraph linked, at ``min_percent``
    Jaccard similarity of word shingles, to one in a document with a smaller ``doc_id``, or a word sequence
    that also appears in such a document. Matching ignores ASCII case and whitespace, and word sequences
    are compared by 64-bit hash. ``removed`` lists the removed spans as ``start`` and ``end`` word indices.

    Texts without duplicate passages, including null texts, are returned unchanged. Repeats within a document
    are kept, and rows that share an id count as one document. Rows with a null id are excluded from matching.
    """
    wrapped_docs = StayingRows(wrap_rows(docs))
    banding = Banding.tuned(min_percent / 100, miss_chance, max_bands)
    paragraphs_df = _find_near_duplicate_paragraphs(
        wrapped_docs, min_words, min_percent, shingle_words, banding
    )
    spans_df = _collect_spans_by_document(
        paragraphs_df.unionByName(_find_duplicate_windows(wrapped_docs, min_words)),
        "start",
        "length",
    )
    merged_spans_df = map_batches(
        spans_df,
        _merge_spans,
        "doc_id long, version int, starts array<int>, ends array<int>",
    )

    @F.arrow_udf("string")
    def remove_spans_udf(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(text, starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [
                remove_word_ranges(value.as_py(), *bounds) if value.is_valid else None
                for value, *bounds in rows
            ],
            pa.string(),
        )

    affected_text = F.when(F.col("starts").isNotNull(), sanitize_text("row.text"))
    # Marked nondeterministic only so that a later filter on the text does not make Spark evaluate the UDF twice.
    deduplicated_text = remove_spans_udf.asNondeterministic()(
        affected_text, "starts", "ends"
    )
    joined_df = wrapped_docs.join(
        LookupTable(merged_spans_df), DOCUMENT_KEY
    ).withColumn("shortened", deduplicated_text)
    spans = F.zip_with(
        "starts",
        "ends",
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    removed = F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))
    n_removed_words = F.aggregate(
        removed,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    text = F.coalesce("shortened", F.col("row.text").cast("string"))
    return unwrap_rows(
        joined_df, text=text, removed=removed, n_removed_words=n_removed_words
    )
