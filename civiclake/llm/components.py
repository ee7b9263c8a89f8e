"""Connected components by local contraction, without collecting nodes or edges to the driver."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.scratch import stage


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edge list to the representative node of its ``component``.

    Each iteration ranks the nodes randomly, merges every node into the lowest-ranked node within two hops, and
    contracts the graph. Stars and cliques converge in one iteration, and chains in a logarithmic number.
    Intermediate results are materialized in ``scratch_dir``.
    """
    edges = stage(input_edges.select("left", "right"), scratch_dir)
    labels = None
    for seed in itertools.count():
        symmetric_edges = edges.union(edges.select("right", "left"))
        one_hop_labels = stage(
            _find_min_rank_nodes(symmetric_edges, F.col("right"), seed), scratch_dir
        )
        labeled_edges = symmetric_edges.join(
            one_hop_labels.withColumnRenamed("node", "right"), "right"
        )
        two_hop_labels = stage(
            _find_min_rank_nodes(labeled_edges, F.col("component"), seed), scratch_dir
        )
        labels = (
            two_hop_labels
            if labels is None
            else stage(relabel(labels, "component", two_hop_labels), scratch_dir)
        )
        contracted = relabel(
            relabel(edges, "left", two_hop_labels), "right", two_hop_labels
        )
        edges = stage(
            contracted.filter(F.col("left") != F.col("right"))
            .select("left", "right")
            .distinct(),
            scratch_dir,
        )
        if edges.isEmpty():
            return labels


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Isolated nodes keep their own id."""
    joined = df.join(
        components.select(
            F.col("node").alias(column), F.col("component").alias("label")
        ),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("label", column)).drop("label")


def _find_min_rank_nodes(edges: DataFrame, candidate: Column, seed: int) -> DataFrame:
    """For each ``left`` node, return the lowest-ranked node among itself and its candidates."""
    candidates = edges.select(
        F.col("left").alias("node"),
        F.explode(F.array("left", candidate)).alias("choice"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice", F.xxhash64("choice", F.lit(seed))).alias("component")
    )
