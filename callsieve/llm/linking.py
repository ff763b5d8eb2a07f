"""Cluster similar sets from their sketches, verifying every edge without materialising all pairs.

1. Identical sets are deduplicated to their smallest node.
2. Nodes that share a band form an LSH bucket. Buckets with the same smallest node (the pivot) are merged.
3. Each merged bucket is one comparison cell: a task intersects its sets exactly and emits only a spanning forest.
4. An oversized bucket is hash-partitioned twice into cells of bounded size, which connects large groups
   of near-duplicates at linear cost.
5. The shingles a member shares with other components bound its similarity to all of them. This rules out
   pages that only share a template without comparing them. Only unresolved members are compared, block by
   block, skipping pairs that are both in the bucket's largest component or both share too few shingles.
6. Where block comparisons would cost more than additional bands, ``crowds`` first splits the bucket by rebanding.

Every cell is first prefiltered with parity sketches of a few bits per shingle. Full sets are shuffled and
intersected only for members whose sketches allow a match with a member of another component.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.llm.arrays import (
    flatten_lists,
    group_batches,
    coalesce_batches,
    offsets_to_row_indices,
    run_start_mask,
)
from callsieve.llm.components import connected_components
from callsieve.llm.crowds import reband_buckets
from callsieve.llm.frames import map_batches
from callsieve.llm.parity import candidate_pair_mask, parity_sketches
from callsieve.operators.joins import LookupTable, lookup
from callsieve.sources.scratch import materialize

# Approximate block capacity in members or shingles, whichever is reached first. A cell holds one or two blocks.
BLOCK_MEMBERS = 512
BLOCK_SHINGLES = 400_000

# Capacity multiplier for blocks of parity sketches.
_SKETCH_BLOCKS = 4

_CELL = ("pivot", "row", "column")
_SLAB_COLUMNS = 4096
_LOT_BYTES = 2**17

# An oversized bucket has four kinds of member: 0 and 1 are outside its largest component, 2 and 3 inside,
# and only 1 and 2 have non-negative slack. Indexed by kind, the inclusive range of kinds to compare against.
_MEETS_FROM = [1, 0, 0, 1]
_MEETS_THROUGH = [2, 3, 1, 1]


def _intersection_sizes(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying the incidence matrix by its transpose."""
    order = np.argsort(elements, kind="stable")
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_index = offsets_to_row_indices(offsets)[order[is_shared]]
    column = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(offsets) - 1,) * 2, np.int64)
    chunk_offsets = np.append(
        np.flatnonzero(run_start_mask(column // _SLAB_COLUMNS)), len(column)
    )
    for start, end in zip(chunk_offsets[:-1], chunk_offsets[1:]):
        incidence = np.zeros(
            (len(overlaps), column[end - 1] - column[start] + 1), np.float32
        )
        incidence[set_index[start:end], column[start:end] - column[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def cluster_by_jaccard(
    elements: np.ndarray, offsets: np.ndarray, min_percent: int
) -> np.ndarray:
    """Label each set with the smallest index reachable over edges of at least ``min_percent`` Jaccard similarity."""
    sizes = np.diff(offsets)
    overlaps = _intersection_sizes(elements, offsets)
    return _label_components(
        100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    np.fill_diagonal(adjacency, True)
    while True:
        order = np.argsort(labels, kind="stable")
        min_labels = labels[order[adjacency.take(order, axis=1).argmax(axis=1)]]
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _verify(cells: DataFrame, shingles: DataFrame, min_percent: int) -> DataFrame:
    """Compare the sets in each cell by exact Jaccard similarity and return the edges of a spanning forest."""

    def build_spanning_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        nodes, roots = [], []
        for cell_batches in group_batches(batches, *_CELL):
            cell = pa.concat_batches(list(cell_batches))
            node = cell["node"].to_numpy()
            root = node[
                cluster_by_jaccard(*flatten_lists(cell["shingles"]), min_percent)
            ]
            nodes += node[node != root].tolist()
            roots += root[node != root].tolist()
            if len(nodes) > _SLAB_COLUMNS:
                yield {"node": nodes, "root": roots}
                nodes, roots = [], []
        yield {"node": nodes, "root": roots}

    cell_shingles = cells.select(*_CELL, "node").join(shingles, "node")
    return map_batches(
        cell_shingles.repartition(*_CELL).sortWithinPartitions(*_CELL, "node"),
        build_spanning_forests,
        "node long, root long",
    )


def _load() -> Column:
    """Return the fraction of a block that a member occupies, capped so that a second member always fits."""
    return F.greatest(
        F.lit(1 / BLOCK_MEMBERS), F.least(F.col("size") / BLOCK_SHINGLES, F.lit(0.5))
    )


def _find_candidate_buckets(distinct_sketches: DataFrame) -> DataFrame:
    """Return ``pivot``, ``node`` and ``size`` for the members of every bucket with more than one node."""
    node_bands = distinct_sketches.select(
        "node", "size", F.explode("bands").alias("band")
    )
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    candidate_buckets = buckets.filter("pivot != last").select("band", "pivot")
    return materialize(
        lookup(node_bands, candidate_buckets, ["band"], "inner")
        .select("pivot", "node", "size")
        .distinct()
    )


def with_component(rows: DataFrame, components: LookupTable) -> DataFrame:
    """Add the ``component`` of each row's ``node``, looked up in the result of ``connected_components``."""
    return (
        components.attach(rows, ["node"])
        .withColumn("component", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _compute_overlap_slack(shingles: DataFrame, min_percent: int) -> DataFrame:
    """Return ``node``, ``size`` and ``slack`` for sets that share enough shingles with other components to match.

    The overlap of two sets from different components is at most the mean of their shared shingle counts.
    Substituting this bound into the threshold shows that they can match only if their slacks sum to at least 0.
    """
    sized_sets = shingles.withColumn("size", F.size("shingles").cast("long"))
    occurrences = sized_sets.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    component_ranges = occurrences.groupBy("shingle").agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    )
    shared_shingles = lookup(
        occurrences,
        component_ranges.filter("first != last").select("shingle"),
        ["shingle"],
        "semi",
    )
    count, size = F.col("count"), F.col("size")
    candidates = (
        shared_shingles.groupBy("node", "size")
        .count()
        .filter(100 * count >= min_percent * size)
    )
    return candidates.select(
        "node",
        "size",
        ((100 + min_percent) * count - 2 * min_percent * size).alias("slack"),
    )


def _find_unresolved_members(
    oversized_members: DataFrame,
    shingles: DataFrame,
    components: LookupTable,
    min_percent: int,
) -> DataFrame:
    """Return the members, with their ``component``, whose slack allows a match with another component in their bucket."""
    slack = _compute_overlap_slack(
        with_component(shingles.join(oversized_members, "node", "semi"), components),
        min_percent,
    )
    members = materialize(
        with_component(
            lookup(oversized_members, slack, ["node", "size"], "inner"), components
        )
    )
    # Spark also applies the row number limit before the shuffle, so no task receives a whole oversized bucket.
    slack_rank = F.row_number().over(
        Window.partitionBy("pivot").orderBy(F.desc("slack"), "component")
    )
    top_slacks = (
        members.groupBy("pivot", "component")
        .agg(F.max("slack").alias("slack"))
        .withColumn("place", slack_rank)
        .filter("place <= 2")
        .groupBy("pivot")
        .agg(
            F.min_by("component", "place").alias("leader"),
            F.max("slack").alias("best"),
            F.min("slack").alias("next"),
        )
    )
    max_other_slack = F.when(
        F.col("component") == F.col("leader"), F.col("next")
    ).otherwise(F.col("best"))
    return (
        lookup(members, top_slacks, ["pivot"], "inner")
        .filter(F.col("slack") + max_other_slack >= 0)
        .select(*members.columns)
    )


def _build_comparison_cells(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Build cells covering every pair in a bucket, unless both are in its largest component or both have negative slack."""
    has_slack = F.col("slack") >= 0
    component_sizes = members.filter(has_slack).groupBy("pivot", "component").count()
    largest_components = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component"))["component"].alias("main")
    )
    in_largest = F.col("component") == F.col("main")
    kind = F.when(in_largest, F.when(has_slack, 2).otherwise(3)).otherwise(
        F.when(has_slack, 1).otherwise(0)
    )
    classified_members = lookup(
        members, largest_components, ["pivot"], "inner"
    ).withColumn("kind", kind)
    block_counts = [
        F.ceil(F.sum(F.when(F.col("kind") == kind_id, block_fraction).otherwise(0)))
        for kind_id in range(len(_MEETS_FROM))
    ]
    block_layout = classified_members.groupBy("pivot").agg(
        F.array(*accumulate(block_counts, initial=F.lit(0))).alias("first_blocks")
    )
    block_offsets = F.col("first_blocks")
    member_kind = F.col("kind")
    block = block_offsets[member_kind] + F.pmod(
        F.xxhash64("node"), block_offsets[member_kind + 1] - block_offsets[member_kind]
    )
    start = block_offsets[F.lit(_MEETS_FROM)[member_kind]]
    end = block_offsets[F.lit(_MEETS_THROUGH)[member_kind] + 1]
    return (
        lookup(classified_members, block_layout, ["pivot"], "inner")
        .filter(start < end)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(start, end - 1)).alias("other"),
        )
        .select(
            *members.columns,
            F.least("block", "other").alias("row"),
            F.greatest("block", "other").alias("column"),
        )
    )


def _compute_parity_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        elements, offsets = flatten_lists(batch["shingles"])
        yield {
            "node": batch["node"],
            "size": np.diff(offsets),
            "sketch": parity_sketches(elements, offsets),
        }


def _screen(cells: DataFrame, sketches: DataFrame, min_percent: int) -> DataFrame:
    """Keep members whose sketch allows a match with another component in their cell. Candidate pairs share a ``group``."""
    output_columns = (*_CELL, "node", "size", "component", "slack")

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_batches in group_batches(batches, *_CELL):
            cell = pa.concat_batches(list(cell_batches))
            node, size, component = (
                cell[name].to_numpy() for name in ("node", "size", "component")
            )
            pair_mask = candidate_pair_mask(cell["sketch"], size, min_percent) & (
                component[:, None] != component
            )
            if len(indices := np.flatnonzero(pair_mask.any(axis=1))):
                group = node[
                    indices[_label_components(pair_mask[np.ix_(indices, indices)])]
                ]
                yield cell.select(output_columns).take(indices).append_column(
                    "group", pa.array(group)
                )

    def filter_and_coalesce(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            dict(zip(batch.schema.names, batch.columns))
            for batch in coalesce_batches(filter_candidates(batches), _LOT_BYTES)
        )

    by_cell = (
        cells.join(sketches, ["node", "size"])
        .repartition(*_CELL)
        .sortWithinPartitions(*_CELL, "size", "node")
    )
    return materialize(
        map_batches(
            by_cell,
            filter_and_coalesce,
            ", ".join(f"{name} long" for name in (*output_columns, "group")),
        )
    )


def cluster_bucket_members(
    members: DataFrame,
    shingles: DataFrame,
    known_edges: DataFrame,
    min_percent: int,
    miss_chance: float = 0,
) -> LookupTable:
    """Return the ``connected_components`` of ``known_edges`` and all matches between members with the same pivot.

    Both tables must be materialised: ``members`` has ``pivot``, ``node`` and ``size``, and ``shingles`` has each node's set.
    Oversized buckets are rebanded only if a non-zero ``miss_chance`` allows false negatives.
    """
    sketches = materialize(
        map_batches(
            shingles, _compute_parity_sketches, "node long, size long, sketch binary"
        )
    )
    oversized_buckets = LookupTable(
        members.groupBy("pivot")
        .agg(F.ceil(F.sum(_load())).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    hash_round = F.explode(F.sequence(F.lit(0), F.least(n_blocks - 1, F.lit(1))))
    cells = oversized_buckets.attach(members, ["pivot"]).withColumn("row", hash_round)
    cells = cells.withColumn(
        "column", F.pmod(F.xxhash64("pivot", "row", "node"), n_blocks)
    ).drop("blocks")
    candidates = _screen(
        cells.withColumns({"component": F.col("node"), "slack": F.lit(0)}),
        sketches,
        min_percent,
    )
    components = connected_components(
        _verify(candidates, shingles, min_percent).unionByName(known_edges)
    )
    if not oversized_buckets.row_count:
        return components
    unresolved = materialize(
        _find_unresolved_members(
            oversized_buckets.attach(members, ["pivot"], "semi"),
            shingles,
            components,
            min_percent,
        )
    )
    if unresolved.isEmpty():
        return components
    sketch_block_fraction = _load() / _SKETCH_BLOCKS
    if miss_chance:
        unresolved = reband_buckets(
            unresolved, shingles, sketch_block_fraction, min_percent, miss_chance
        )
    candidates = _screen(
        _build_comparison_cells(unresolved, sketch_block_fraction),
        sketches,
        min_percent,
    )
    if candidates.isEmpty():
        return components
    regrouped = materialize(
        candidates.drop(*_CELL).withColumnRenamed("group", "pivot").distinct()
    )
    edges = _verify(
        materialize(_build_comparison_cells(regrouped, _load())), shingles, min_percent
    )
    return connected_components(
        edges.unionByName(components.table.withColumnRenamed("parent", "root"))
    )


def group_similar(
    sketches: DataFrame,
    load_shingles: Callable[[LookupTable], DataFrame],
    min_percent: int,
    miss_chance: float,
) -> DataFrame:
    """Cluster a materialised table of ``node`` and sketch columns, replacing each sketch with its ``component``.

    ``component`` is the smallest node reachable over similarity edges. Empty sets and null nodes never
    match. ``load_shingles`` returns ``node`` and ``shingles`` for the nodes in the table it is given.
    """
    digest_columns = ["digest_high", "digest_low"]
    is_valid = (F.col("size") > 0) & F.col("node").isNotNull()
    digest_groups = (
        sketches.filter(is_valid)
        .groupBy(*digest_columns)
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
    )
    exact_duplicates = LookupTable(
        digest_groups.filter("first != last").select(*digest_columns, "first")
    )
    with_canonical = exact_duplicates.attach(
        sketches.filter(is_valid), digest_columns
    ).withColumn("first", F.coalesce("first", "node"))

    members = _find_candidate_buckets(with_canonical.filter("node = first"))
    shingles = materialize(
        load_shingles(LookupTable(members.select("node").distinct()))
    )
    duplicate_edges = with_canonical.filter("node != first").select(
        "node", F.col("first").alias("root")
    )
    components = cluster_bucket_members(
        members, shingles, duplicate_edges, min_percent, miss_chance
    )
    return with_component(sketches.drop(*digest_columns, "bands"), components)
