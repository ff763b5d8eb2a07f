"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from callsieve.operators.joins import LookupTable
from callsieve.sources.scratch import materialize

_EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> LookupTable:
    """Map each ``node`` to the smallest node of its component (``parent``), omitting the smallest nodes themselves.

    Each edge must point from a ``node`` to a smaller ``root``. In each iteration, every node takes its
    smallest root as its parent and then jumps to its grandparent, while its other roots are relinked to
    the parent. The edge count never grows, the number of iterations is logarithmic in the number of
    nodes, and each iteration is materialized.
    """
    edges = materialize(edges.select("node", "root"))
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    while True:
        parents = LookupTable(
            edges.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_partitions)
        )
        with_node_parent = parents.attach(edges, ["node"]).selectExpr(
            "node AS child", "parent AS least", "root"
        )
        with_both_parents = parents.attach(
            with_node_parent.withColumn("node", F.col("root")), ["node"]
        )
        root_parent = F.coalesce("parent", "root")
        is_parent_edge = F.col("root") == F.col("least")
        change_metrics = Observation()
        edges = materialize(
            with_both_parents.observe(
                change_metrics,
                F.count_if(~is_parent_edge | F.col("parent").isNotNull()).alias(
                    "links"
                ),
            )
            .select(
                F.when(is_parent_edge, F.col("child"))
                .otherwise(F.greatest(root_parent, "least"))
                .alias("node"),
                F.when(is_parent_edge, root_parent)
                .otherwise(F.least(root_parent, "least"))
                .alias("root"),
            )
            .filter("node != root")
        )
        if not change_metrics.get["links"]:
            return parents
