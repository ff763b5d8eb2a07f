"""Scam campaign analysis: targeted numbers, groups of related callers, and backtests of blocking rules."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsieve.functions.ratios import divide_or_zero
from callsieve.functions.times import to_epoch_seconds
from callsieve.operators.joins import LookupTable, lookup
from callsieve.operators.labels import label_count_aggs
from callsieve.operators.metrics import aggregate_and_unpivot
from callsieve.sources.scratch import materialize


def _choose_leaders(edges: DataFrame, seed: int) -> LookupTable:
    """Map each ``node`` to a ``leader``: the lower of its minimum neighbour and that neighbour's minimum neighbour.

    Nodes are ordered by a seeded hash, so no node numbering can force worst-case behaviour. The second
    hop lets a hub and all its spokes converge on one leader in a single iteration.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS name), struct(b AS node, a AS name)))"
    )
    sort_key = F.struct(F.xxhash64(F.lit(seed), "name").alias("hash"), "name")
    min_neighbours = LookupTable(
        symmetric_edges.groupBy("node").agg(F.min(sort_key).alias("lowest"))
    )
    first_hop = min_neighbours.table.selectExpr(
        "node AS start", "lowest AS near", "lowest.name AS node"
    )
    return LookupTable(
        min_neighbours.attach(first_hop, ["node"]).selectExpr(
            "start AS node", "least(near, lowest).name AS leader"
        )
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: LookupTable) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving nodes without a leader unchanged."""
    joined = leaders.attach(df.withColumnRenamed(column, "node"), ["node"])
    relabelled = joined.withColumn(column, F.coalesce("leader", "node")).select(
        *df.columns
    )
    return relabelled if leaders.is_small else materialize(relabelled)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` id to every node (``member``) of the materialized, undirected edge list ``a, b``.

    Each iteration merges every node into a nearby leader. This removes a constant fraction of the nodes
    for any graph topology, so there are few iterations and each is cheaper than the last (randomised
    contraction; Bögeholz, Brand and Todor, ICDE 2020). Each iteration is materialized to truncate the lineage.
    """
    members = edges.select(F.explode(F.array("a", "b")).alias("member")).distinct()
    members = members.withColumn("component", F.col("member"))
    seeds = itertools.count()
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, next(seeds))
        members = _relabel_nodes(members, "component", leaders)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders), "b", leaders
        ).filter("a != b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    return members


def group_by_shared_targets(calls: DataFrame) -> DataFrame:
    """Group callers linked transitively by shared destinations, returning each caller's group id and size.

    The group id is the group's lowest number. Each caller of a destination is linked only to that
    destination's lowest caller, which connects them without generating all pairs. Calls with a null or
    empty number are ignored.
    """
    valid_calls = calls.filter(
        (F.col("source_no") != "") & (F.col("destination_number") != "")
    )
    caller_destinations = materialize(
        valid_calls.select("source_no", "destination_number").distinct()
    )
    hubs = caller_destinations.groupBy("destination_number").agg(
        F.min("source_no").alias("hub")
    )
    edges = (
        lookup(caller_destinations, hubs, ["destination_number"])
        .select("source_no", "hub")
        .distinct()
    )
    members = materialize(connected_components(materialize(edges.toDF("a", "b"))))
    groups = members.groupBy("component").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["component"]).select(
        F.col("member").alias("source_no"), "group_id", "group_size"
    )


def count_targets(labelled_calls: DataFrame) -> DataFrame:
    """Count calls, scam calls and distinct scam callers for each destination that received a scam call."""
    scam_caller = F.when(F.col("scam_flag") == 1, F.col("source_no"))
    return (
        labelled_calls.filter(F.col("destination_number") != "")
        .groupBy("destination_number")
        .agg(*label_count_aggs(), F.count_distinct(scam_caller).alias("n_scam_callers"))
        .filter("n_scam > 0")
    )


def backtest_blocking(
    labelled_calls: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Count the calls stopped by blocking a caller after its n-th scam label, for each n in ``thresholds``.

    A call is blocked if it started in a later second than that label arrived. ``labelled_calls`` is a
    materialized table of calls and their labels. Calls with no number or start time are never blocked.
    """
    label_window = Window.partitionBy("source_no").orderBy("labelled_at")
    scam_label_times = (
        labelled_calls.filter((F.col("scam_flag") == 1) & (F.col("source_no") != ""))
        .withColumn("strike", F.row_number().over(label_window))
        .filter(F.col("strike") <= max(thresholds))
        .groupBy("source_no")
        .agg(
            F.sort_array(F.collect_list(to_epoch_seconds(F.col("labelled_at")))).alias(
                "verdict_seconds"
            )
        )
    )
    is_scam = F.col("scam_flag") == 1

    def build_blocking_aggs(threshold: int) -> list[Column]:
        is_blocked = F.col("start_second") > F.get("verdict_seconds", threshold - 1)
        return [
            F.count_if(is_blocked).alias("n_stopped"),
            F.count_if(is_blocked & is_scam).alias("n_scam_stopped"),
            F.count_if(is_blocked & ~is_scam).alias("n_honest_stopped"),
            divide_or_zero(F.count_if(is_blocked & is_scam), F.count_if(is_scam)).alias(
                "scam_share_stopped"
            ),
        ]

    return aggregate_and_unpivot(
        lookup(labelled_calls, scam_label_times, ["source_no"]),
        "strikes",
        {n: build_blocking_aggs(n) for n in thresholds},
    )
