"""Build a trie of conversation prefixes and compute the savings from training on each prefix only once.

Subtree totals use time-forward processing (Chiang et al., 1995): Spark sorts a shard's nodes by
descending depth, and each node pops its children's totals from a priority queue and pushes its own
for its parent. This avoids running a Spark job per level, regardless of conversation depth.

Shards must stay small under skew, even if a third of all conversations share a prefix. Nodes are therefore
grouped into tiers by the logarithm of their conversation count, and a shard is a connected component of one
tier. A shard has fewer than ``shard_width`` branches, because each holds a sizable fraction of its root's
conversations. Shard root totals are aggregated by parent and propagated to higher tiers.

A single conversation may also hold a third of all turns. Depths are therefore split into buckets (the
``stretch`` column), and no window or shard spans more than one. A second pass over the shard roots
propagates totals across bucket boundaries.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from callsieve.llm.arrays import to_list_array, to_bytes_list, run_start_mask
from callsieve.llm.frames import map_batches
from callsieve.llm.spilling import SpillingPriorityQueue
from callsieve.operators.joins import LookupTable, lookup
from callsieve.operators.ordered import with_row_index
from callsieve.sources.scratch import materialize, scratch_path

# A node is keyed by its minimum conversation ID and its depth.
NODE_KEY = ["conv_id", "depth"]

_HALVES = ["prefix_high", "prefix_low"]
_TURN_ORDER = ["is_turn", "turn", "role", "digest"]
_SUMS = ["n_leaves", "saved_bytes"]
_TOTALS = ["n_children", *_SUMS]
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, text_bytes long, is_shard_root boolean, "
    "n_children long, n_leaves long, saved_bytes long"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two materialized tables.

    Attributes:
        nodes: One row per node with ``conv_id`` (its minimum conversation ID), ``depth``, ``parent_conv_id``,
            ``n_convs``, ``text_bytes`` of its last turn and ``n_children``. ``n_leaves`` and ``saved_bytes``
            are totals over the node and its descendants; the latter is the duplicate text that need not be
            stored or recomputed for additional conversations.
        ends: One row per conversation (``member``) with the ``conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined IDs of conversations ending there.

        IDs are sorted and serialized in balanced range partitions. Only the hashing step, which cannot be
        parallelized, processes all of a node's chunks, and it does so sequentially.
        """
        sort_cols = [*NODE_KEY, "member"]
        sorted_ends = self.ends.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        chunks = map_batches(
            sorted_ends,
            _serialize_members,
            "conv_id long, depth long, member long, spelled string",
        )
        chunks_by_node = chunks.repartition(*NODE_KEY).sortWithinPartitions(*sort_cols)
        digests = map_batches(
            chunks_by_node, _hash_pieces, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, NODE_KEY, "left").fillna(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def _serialize_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(*[batch[name].to_numpy() for name in NODE_KEY])
        )
        members = to_list_array(
            batch["member"].cast(pa.string()), np.append(starts, batch.num_rows)
        )
        first_rows = {name: batch[name].take(starts) for name in batch.schema.names}
        yield {**first_rows, "spelled": pc.binary_join(members, ",")}


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def to_columns(completed: dict) -> dict:
        keys = {
            name: [node[i] for node in completed] for i, name in enumerate(NODE_KEY)
        }
        return {
            **keys,
            "ends_sha256": [digest.hexdigest() for digest in completed.values()],
        }

    digests = {}
    for batch in batches:
        for node, chunk in zip(
            zip(*[batch[name].to_pylist() for name in NODE_KEY]),
            to_bytes_list(batch["spelled"]),
        ):
            if node in digests:
                digests[node].update(b"," + chunk)
            else:
                digests[node] = hashlib.sha256(chunk)
        # The last node may continue in the next batch.
        pending = dict([digests.popitem()])
        yield to_columns(digests)
        digests = pending
    yield to_columns(digests)


def _turn_hash(salt: str) -> Column:
    return F.xxhash64(F.lit(salt), "depth", "digest")


def _hash_short_prefixes(rows: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("member").orderBy(*_TURN_ORDER)
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hash_cols = [
        F.bit_xor(_turn_hash(name)).over(running_window).alias(name) for name in _HALVES
    ]
    is_end = F.isnull(F.lead("depth").over(turn_window)).alias("is_end")
    numbered = rows.withColumn(
        "depth", F.row_number().over(turn_window).cast("long") - 1
    )
    return numbered.select("member", "depth", "text_bytes", is_end, *hash_cols)


def _hash_long_prefixes(rows: DataFrame, depth_bucket: Column) -> DataFrame:
    """Hash the prefixes of multi-bucket conversations, indexing rows by range partition and hashing per bucket."""
    indexed = materialize(with_row_index(rows, ["member", *_TURN_ORDER]))
    index_bounds = indexed.groupBy("member").agg(
        F.min("row_index").alias("first"), F.max("row_index").alias("last")
    )
    numbered = (
        lookup(indexed, index_bounds, ["member"])
        .selectExpr(
            "member",
            "row_index - first AS depth",
            "text_bytes",
            "row_index = last AS is_end",
            "digest",
        )
        .withColumn("stretch", depth_bucket)
    )
    preceding_window = (
        Window.partitionBy("member")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_hashes = numbered.groupBy("member", "stretch").agg(
        *[F.bit_xor(_turn_hash(name)).alias(name) for name in _HALVES]
    )
    preceding_hashes = bucket_hashes.withColumns(
        {name: F.bit_xor(name).over(preceding_window) for name in _HALVES}
    ).fillna(0, _HALVES)
    running_window = Window.partitionBy("member", "stretch").orderBy("depth")
    hash_cols = [
        F.bit_xor(_turn_hash(name))
        .over(running_window)
        .bitwiseXOR(F.col(name))
        .alias(name)
        for name in _HALVES
    ]
    return lookup(numbered, preceding_hashes, ["member", "stretch"]).select(
        "member", "depth", "text_bytes", "is_end", *hash_cols
    )


def _depth_bucket(stretch_turns: int) -> Column:
    return F.expr(f"depth DIV {stretch_turns}")


def _hash_prefixes(
    turns: DataFrame, conversations: DataFrame | None, stretch_turns: int
) -> DataFrame:
    """Return a 128-bit prefix hash for each conversation and depth, starting at 0, without shuffling any text."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    member = F.col("conv_id").cast("long").alias("member")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    text_bytes = F.octet_length(text).cast("long").alias("text_bytes")
    hashed_turns = turns.select(
        member, "turn", role.alias("role"), digest.alias("digest"), text_bytes
    )
    members = turns.select(member)
    long_convs = LookupTable(
        members.dropna()
        .groupBy("member")
        .count()
        .filter(F.col("count") >= stretch_turns)
        .drop("count")
    )
    if conversations is not None:
        members = members.unionByName(conversations.select(member))
    rows = hashed_turns.unionByName(
        members.distinct(), allowMissingColumns=True
    ).filter("member IS NOT NULL")
    rows = rows.withColumn("is_turn", F.isnotnull("digest")).fillna(0, ["text_bytes"])
    if not long_convs.row_count:
        return _hash_short_prefixes(rows)
    long_prefixes = _hash_long_prefixes(
        long_convs.attach(rows, ["member"], "semi"), _depth_bucket(stretch_turns)
    )
    return _hash_short_prefixes(
        long_convs.attach(rows, ["member"], "anti")
    ).unionByName(long_prefixes)


def _tier(n_convs: Column, shard_width: int) -> Column:
    """Return floor(log(n_convs)) in base ``shard_width``, using comparisons to avoid floating-point error."""
    powers = [
        shard_width**exponent
        for exponent in range(1, 63)
        if shard_width**exponent < 2**63
    ]
    return sum((n_convs >= power).cast("int") for power in powers)


def _assign_node_shards(
    prefixes: DataFrame, shard_width: int, stretch_turns: int
) -> DataFrame:
    """Add node, parent, tier and shard columns to the output of ``_hash_prefixes``.

    Only rows that represent a node or end a conversation are returned. ``is_cut`` marks nodes that are
    shard roots only because they start a depth bucket.
    """
    aggregates = F.min("member").alias("conv_id"), F.count("*").alias("n_convs")
    shared_prefixes = prefixes.groupBy(*_HALVES).agg(*aggregates).filter("n_convs > 1")
    # Replicate each bucket's last row into the next bucket, whose first row needs it as its parent.
    buckets = F.explode(
        F.sequence(
            _depth_bucket(stretch_turns), F.expr(f"(depth + 1) DIV {stretch_turns}")
        )
    )
    depth_window = Window.partitionBy("member", "stretch").orderBy("depth")
    stays_in_tier = F.lag("tier").over(depth_window).eqNullSafe(F.col("tier"))
    is_bucket_start = F.col("depth") % stretch_turns == 0
    return (
        lookup(prefixes, shared_prefixes, _HALVES)
        .drop(*_HALVES)
        .withColumns(
            {
                "conv_id": F.coalesce("conv_id", "member"),
                "n_convs": F.coalesce("n_convs", F.lit(1)),
            }
        )
        .withColumn("tier", _tier(F.col("n_convs"), shard_width))
        .withColumn("stretch", buckets)
        .withColumns(
            {
                "parent_conv_id": F.lag("conv_id").over(depth_window),
                "stays_in_tier": stays_in_tier,
            }
        )
        .withColumns(
            {
                "is_shard_root": is_bucket_start | ~F.col("stays_in_tier"),
                "is_cut": is_bucket_start & F.col("stays_in_tier"),
            }
        )
        .withColumn(
            "shard",
            F.last(
                F.when(F.col("is_shard_root"), F.col("conv_id")), ignorenulls=True
            ).over(depth_window),
        )
        .filter(F.col("stretch") == _depth_bucket(stretch_turns))
        .filter("member = conv_id OR is_end")
    )


def propagate_subtree_totals(
    batches: Iterator[pa.RecordBatch], queue: SpillingPriorityQueue
) -> Iterator[dict]:
    """Accumulate subtree totals from children to parents.

    Nodes must be sorted by descending depth, then ``conv_id``, and already include the totals from lower tiers.
    """
    input_cols = (
        "depth",
        "conv_id",
        "parent_conv_id",
        "is_shard_root",
        "n_convs",
        "text_bytes",
        *_TOTALS,
    )
    for batch in batches:
        totals = []
        for node in zip(*[batch[name].to_pylist() for name in input_cols]):
            (
                depth,
                conv_id,
                parent_id,
                is_shard_root,
                n_convs,
                text_bytes,
                n_children,
                n_leaves,
                saved_bytes,
            ) = node
            for _, _, child_leaves, child_saved_bytes in queue.pop_below(
                (-depth, conv_id + 1)
            ):
                n_children = n_children + 1
                n_leaves = n_leaves + child_leaves
                saved_bytes = saved_bytes + child_saved_bytes
            n_leaves = n_leaves + (n_children == 0)
            saved_bytes = saved_bytes + (n_convs - 1) * text_bytes
            if not is_shard_root:
                queue.push((1 - depth, parent_id, n_leaves, saved_bytes))
            totals.append((n_children, n_leaves, saved_bytes))
        yield {
            **dict(zip(batch.schema.names, batch.columns)),
            **dict(zip(_TOTALS, zip(*totals))),
        }


def _sweep(shards: DataFrame, queue_entries: int) -> DataFrame:
    """Compute subtree totals and materialize the nodes. All nodes of a shard must be in the same partition."""
    spill_dir = scratch_path(shards.sparkSession)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return propagate_subtree_totals(
            batches, SpillingPriorityQueue(queue_entries, spill_dir)
        )

    return materialize(
        map_batches(
            shards.sortWithinPartitions(F.desc("depth"), "conv_id"),
            process_partition,
            _NODES,
        )
    )


def _aggregate_shards(
    nodes: DataFrame, child_shards: list[DataFrame], queue_entries: int
) -> DataFrame:
    """Compute subtree totals for ``nodes``, including the totals of the shard roots in ``child_shards``."""
    if child_shards:
        root_dfs = [
            df.filter("is_shard_root").select("parent_conv_id", "depth", *_SUMS)
            for df in child_shards
        ]
        roots = reduce(DataFrame.unionByName, root_dfs)
        totals_by_parent = roots.groupBy(
            F.col("parent_conv_id").alias("conv_id"),
            (F.col("depth") - 1).alias("depth"),
        ).agg(
            F.count("*").alias("n_children"),
            *[F.sum(name).alias(name) for name in _SUMS],
        )
        nodes = nodes.join(totals_by_parent, NODE_KEY, "left").fillna(0, _TOTALS)
    else:
        nodes = nodes.withColumns(dict.fromkeys(_TOTALS, F.lit(0)))
    return _sweep(nodes.drop("is_cut").repartition("shard", "stretch"), queue_entries)


def _aggregate_split_subtrees(
    nodes: DataFrame,
    child_shards: list[DataFrame],
    stretch_turns: int,
    queue_entries: int,
) -> DataFrame:
    """Return a tier's ``is_cut`` shard roots with the totals of their full subtrees.

    Each shard beyond the first depth bucket is aggregated independently. Their roots form a tree with one level
    per bucket and at most one node per ``stretch_turns`` turns, which is then aggregated like a single shard.
    """
    deep_nodes = nodes.filter("stretch > 0")
    split_roots = nodes.filter("is_cut")
    partial_totals = _aggregate_shards(
        deep_nodes,
        [*child_shards, split_roots.withColumns(dict.fromkeys(_SUMS, F.lit(0)))],
        queue_entries,
    )
    parents = deep_nodes.selectExpr(
        "conv_id AS parent_conv_id", "depth + 1 AS depth", "shard"
    )
    roots = partial_totals.filter("is_shard_root").join(
        parents.filter(F.col("depth") % stretch_turns == 0),
        ["parent_conv_id", "depth"],
        "left",
    )
    tree_cols = {
        "depth": _depth_bucket(stretch_turns),
        "parent_conv_id": F.col("shard"),
        "is_shard_root": F.isnull("shard"),
    }
    # Each root's totals already include itself, so mark it as non-leaf and unshared to avoid double counting.
    tree = roots.withColumns({**tree_cols, "n_convs": F.lit(1), "n_children": F.lit(1)})
    totals = _sweep(tree.repartition(1), queue_entries).selectExpr(
        "conv_id", "depth AS stretch", *_SUMS
    )
    return split_roots.join(totals, ["conv_id", "stretch"])


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_width: int = 64,
    queue_entries: int = 250_000,
    stretch_turns: int = 2**16,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Each distinct prefix of turns, compared by a 128-bit hash of role and text, is a node; the root, at
    depth 0, is the empty prefix. A null role or text is treated as empty, and texts are hashed in full
    regardless of length. A null ``turn`` sorts first. Rows with the same ``turn``, including duplicates,
    count as separate turns and are ordered by role, then hash. Rows with a null ``conv_id`` are dropped,
    empty input produces no nodes, and other columns are never read.

    Args:
        conversations: Supplies the ``conv_id`` of conversations with no turns, which end at the root.
        shard_width: Growth factor between tiers. Affects the number of passes but not the result.
        queue_entries: Maximum number of queue entries a task keeps in memory. The rest spill to the shared
            scratch directory, which must then be accessible to Arrow.
        stretch_turns: Depth bucket size, i.e. how many turns of one conversation a task processes together.
            Does not affect the result.
    """
    if shard_width < 2 or min(queue_entries, stretch_turns) < 1:
        raise ValueError(
            "shard_width must be at least 2, and queue_entries and stretch_turns at least 1"
        )
    observation = Observation()
    sharded = _assign_node_shards(
        materialize(_hash_prefixes(turns, conversations, stretch_turns)),
        shard_width,
        stretch_turns,
    )
    cut_tiers = F.collect_set(F.when(F.col("is_cut"), F.col("tier"))).alias("cut_tiers")
    sharded = materialize(
        sharded.observe(observation, F.collect_set("tier").alias("tiers"), cut_tiers)
    )
    tier_results: list[DataFrame] = []
    for tier in sorted(observation.get["tiers"]) or [0]:
        nodes = sharded.filter(f"member = conv_id AND tier = {tier}").drop(
            "member", "is_end", "tier"
        )
        split_roots = (
            [
                _aggregate_split_subtrees(
                    nodes, tier_results, stretch_turns, queue_entries
                )
            ]
            if tier in observation.get["cut_tiers"]
            else []
        )
        tier_results.append(
            _aggregate_shards(nodes, tier_results + split_roots, queue_entries)
        )
    nodes = reduce(DataFrame.unionByName, tier_results).drop("is_shard_root")
    return PrefixTrie(nodes, sharded.filter("is_end").select(*NODE_KEY, "member"))
