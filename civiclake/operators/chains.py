"""Traversal of reference chains of any length. Each iteration joins and writes only the nodes that are still active."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.columns import union_all
from civiclake.scratch import checkpoint, scratch_folder, stage


def distance_to_broken_link(links: DataFrame) -> DataFrame:
    """Return the shortest distance to a broken link, counting that link, for every node that can reach one.

    ``links`` has ``node``, ``target`` and ``broken``; the result has ``node`` and ``distance``. A node
    may have any in-degree but should have a low out-degree.

    Chains of single-link nodes are compressed first, in a logarithmic number of iterations. Distances are
    then propagated backwards from the broken links through the branching nodes. Only nodes with incoming
    links take part; the rest, usually the majority, are resolved by one join at the end.
    """
    nodes = checkpoint(
        links.groupBy("node").agg(
            F.expr("any(broken) AS broken"),
            F.expr("if(any(broken), array(), collect_set(target)) AS targets"),
        )
    )
    edges = nodes.selectExpr(
        "node",
        "explode(targets) AS target",
        "1L AS hops",
        "size(targets) = 1 AS single",
    )
    broken_nodes = nodes.filter("broken").selectExpr("node", "1L AS distance")
    with scratch_folder(links.sparkSession) as scratch_dir:
        inner_edges = stage(
            edges.join(
                edges.selectExpr("target AS node").distinct(), "node", "left_semi"
            ),
            scratch_dir,
        )
        compressed_edges = _compress_paths(
            inner_edges.filter("single").drop("single"), scratch_dir
        )
        branch_edges = stage(
            _extend_edges(inner_edges.filter("NOT single"), compressed_edges),
            scratch_dir,
        )
        distances = (
            broken_nodes
            if branch_edges.isEmpty()
            else shortest_distances(broken_nodes, branch_edges, scratch_dir)
        )
        affected_nodes = checkpoint(
            distances.unionByName(_propagate_distances(distances, compressed_edges))
        )
    return (
        union_all([broken_nodes, _propagate_distances(affected_nodes, edges)])
        .groupBy("node")
        .agg(F.expr("int(min(distance)) AS distance"))
    )


def shortest_distances(
    sources: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Compute shortest distances by propagating the ``distance`` of each source ``node`` backwards along edges.

    ``edges`` has ``node``, ``target`` and ``hops``. Extra columns in ``sources`` identify independent searches.
    The result is backed by files in ``scratch_dir``.
    """
    keys = [name for name in sources.columns if name != "distance"]
    frontiers = [stage(sources, scratch_dir)]
    while not frontiers[-1].isEmpty():
        candidates = (
            _propagate_distances(frontiers[-1], edges)
            .groupBy(*keys)
            .agg(F.expr("min(distance) AS distance"))
        )
        known_distances = union_all(frontiers).toDF(
            *[f"known_{name}" for name in sources.columns]
        )
        not_improved = " AND ".join(
            [*(f"known_{name} = {name}" for name in keys), "known_distance <= distance"]
        )
        frontiers.append(
            stage(
                candidates.join(known_distances, F.expr(not_improved), "left_anti"),
                scratch_dir,
            )
        )
    return union_all(frontiers).groupBy(*keys).agg(F.expr("min(distance) AS distance"))


def _propagate_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
    predecessors = distances.withColumnRenamed("node", "target").join(edges, "target")
    return predecessors.withColumn(
        "distance", F.col("distance") + F.col("hops")
    ).select(*distances.columns)


def _compress_paths(chain_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Extend each edge to the end of its chain of single-link nodes (pointer jumping, Wyllie 1979).

    If an iteration resolves no edges, all remaining edges lead into cycles and are dropped.
    """
    resolved_edges = [chain_edges.limit(0)]
    active_edges = chain_edges
    while True:
        next_edges = union_all(
            [*resolved_edges, active_edges.withColumn("onward_moves", F.lit(True))]
        )
        extended_edges = stage(
            _extend_edges(active_edges, next_edges, "onward_moves"), scratch_dir
        )
        resolved_edges.append(
            extended_edges.filter("onward_moves IS NULL").drop("onward_moves")
        )
        active_edges = extended_edges.filter("onward_moves").drop("onward_moves")
        if extended_edges.select("onward_moves").distinct().count() < 2:
            return union_all(resolved_edges)


def _extend_edges(
    edges: DataFrame, next_edges: DataFrame, *extra_columns: str
) -> DataFrame:
    """Extend each edge with its target's outgoing edge, if any."""
    renamed_df = next_edges.selectExpr(
        "node AS target", "target AS further", "hops AS more", *extra_columns
    )
    return edges.join(renamed_df, "target", "left").selectExpr(
        "node",
        "coalesce(further, target) AS target",
        "hops + coalesce(more, 0) AS hops",
        *extra_columns,
    )
