"""Split oversized LSH buckets of shingle sets that share a template by re-banding their residuals.

Listing pages from one site collide in the bands of their shared template, although few are near-duplicates.
A set's *residual* (the ``rest`` column) is its symmetric difference with the template. Two residuals differ
in exactly the same elements as their sets do. For a near-duplicate pair, the number of such elements is at
most the sum of the two sets' tolerances, each a fixed fraction of the set's size. So if each residual is at
least twice its set's tolerance, the residuals of a near-duplicate pair have a Jaccard similarity of at least
1/3, while those of other pairs barely overlap.

This holds for any template, so estimating it from a small sample affects only cost, not correctness.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.llm.arrays import flatten_lists, slice_by_size
from callsieve.llm.frames import map_batches
from callsieve.llm.minhash import Banding, build_sketch_columns
from callsieve.operators.joins import LookupTable, lookup
from callsieve.sources.scratch import materialize

_RESIDUAL_SIMILARITY = 1 / 3
_BAND_ROWS = range(2, 7)
_TEMPLATE_SAMPLE_SIZE = 15
_BINS_PER_BATCH = 2**20
_MEMBER_COLUMNS = ("node", "size", "component", "slack")


def _choose_rows_per_band(num_blocks: Column, bandings: dict[int, Banding]) -> Column:
    """Return the rows per band for a bucket of ``num_blocks`` blocks, or null if all-pairs comparison is cheaper.

    More rows per band give smaller buckets but require more bands. The band count may grow with the square root of ``num_blocks``.
    """
    min_bands = bandings[_BAND_ROWS[0]].bands
    return F.greatest(
        *[
            F.when(num_blocks * min_bands >= banding.bands**2, rows_per_band)
            for rows_per_band, banding in bandings.items()
        ]
    )


def _with_residual_shingles(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add each member's residual as ``rest``. The template is the shingles found in a majority of the bucket's sample."""
    sample_rank = F.row_number().over(
        Window.partitionBy("pivot").orderBy(F.xxhash64("node"))
    )
    sampled_members = members.select(
        "pivot", "node", sample_rank.alias("place")
    ).filter(F.col("place") <= _TEMPLATE_SAMPLE_SIZE)
    sampled_shingles = sampled_members.join(shingles, "node").select(
        "pivot", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        sampled_shingles.groupBy("pivot", "shingle")
        .count()
        .filter(2 * F.col("count") > _TEMPLATE_SAMPLE_SIZE)
    )
    templates = majority_shingles.groupBy("pivot").agg(
        F.collect_list("shingle").alias("template")
    )
    member_shingles = members.join(
        shingles.withColumn("size", F.size("shingles").cast("long")), ["node", "size"]
    )
    template = F.coalesce("template", F.array())
    residual = F.concat(
        F.array_except("shingles", template), F.array_except(template, "shingles")
    )
    return lookup(member_shingles, templates, ["pivot"]).select(
        *members.columns, residual.alias("rest")
    )


def _buckets(members: DataFrame, bandings: dict[int, Banding]) -> DataFrame:
    """Return one row per member and residual band shared with another component, with the band hash as ``pivot``."""

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for rows_per_band, banding in bandings.items():
                subset = batch.filter(batch["band_rows"].to_numpy() == rows_per_band)
                for span in slice_by_size(
                    np.full(subset.num_rows, banding.bands * rows_per_band),
                    _BINS_PER_BATCH,
                ):
                    chunk = subset.slice(*span)
                    elements, offsets = flatten_lists(chunk["rest"])
                    bands = build_sketch_columns(
                        elements.view(np.uint64), offsets, banding
                    )["bands"]
                    yield {
                        **{name: chunk[name] for name in _MEMBER_COLUMNS},
                        "bands": bands,
                    }

    schema = ", ".join(
        [*[f"{name} long" for name in _MEMBER_COLUMNS], "bands array<long>"]
    )
    banded_df = materialize(map_batches(members, compute_bands, schema)).select(
        F.explode("bands").alias("pivot"), *_MEMBER_COLUMNS
    )
    bucket_flags = banded_df.groupBy("pivot").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    return lookup(
        banded_df, bucket_flags.filter("is_mixed").select("pivot"), ["pivot"], "semi"
    ).distinct()


def reband_buckets(
    members: DataFrame,
    shingles: DataFrame,
    load: Column,
    min_percent: int,
    false_negative_rate: float,
) -> DataFrame:
    """Regroup materialized members into buckets that are cheaper to compare but still co-locate near-duplicate pairs.

    ``members`` has ``pivot``, ``node``, ``size``, ``component`` and ``slack``. Two members of a bucket are
    compared unless both have negative slack, and ``load`` is the fraction of a block each one occupies.
    Members with a large residual are assigned to the buckets of their residual bands, which miss a
    near-duplicate pair with probability at most ``false_negative_rate``. They also stay in their original
    bucket with negative slack, where they are compared only with members too similar to the template to be banded.
    """
    bandings = {
        rows_per_band: Banding.with_rows(
            rows_per_band, _RESIDUAL_SIMILARITY, false_negative_rate
        )
        for rows_per_band in _BAND_ROWS
    }
    component_loads = (
        members.filter("slack >= 0")
        .groupBy("pivot", "component")
        .agg(F.sum(load).alias("load"))
    )
    bucket_loads = component_loads.groupBy("pivot").agg(
        (F.sum("load") - F.max("load")).alias("blocks")
    )
    large_buckets = LookupTable(
        bucket_loads.withColumn(
            "band_rows", _choose_rows_per_band(F.col("blocks"), bandings)
        ).dropna()
    )
    if not large_buckets.row_count:
        return members
    has_large_residual = (100 + min_percent) * F.size("rest").cast("long") > 2 * (
        100 - min_percent
    ) * F.col("size")
    residuals_df = _with_residual_shingles(
        large_buckets.attach(members, ["pivot"], "inner"), shingles
    )
    residuals_df = materialize(
        residuals_df.withColumn("stands_apart", has_large_residual)
    )
    unbanded_loads = residuals_df.groupBy("pivot", "blocks").agg(
        F.sum(load * F.expr("int(NOT stands_apart)")).alias("left")
    )
    buckets_to_split = LookupTable(
        unbanded_loads.filter("2 * left <= blocks").select("pivot")
    )
    split_members = buckets_to_split.attach(residuals_df, ["pivot"], "semi")
    original_buckets = split_members.withColumn(
        "slack", -F.col("stands_apart").cast("long")
    ).select("pivot", *_MEMBER_COLUMNS)
    residual_buckets = _buckets(
        split_members.filter("stands_apart")
        .select(*_MEMBER_COLUMNS, "band_rows", "rest")
        .distinct(),
        bandings,
    )
    return materialize(
        buckets_to_split.attach(members, ["pivot"], "anti")
        .unionByName(original_buckets)
        .unionByName(residual_buckets)
    )
