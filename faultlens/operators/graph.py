"""Graph algorithms based on iterative joins. The number of iterations is logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node by an edge (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to a nearby
    representative with a low hash. Nodes with the same representative merge, so the graph shrinks geometrically.
    High-degree nodes are safe because neighbours are only aggregated, never collected into a list.
    """
    a, b = F.col("a"), F.col("b")
    mappings = []
    edges = edges.filter(a != b).select(a, b)
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        for side in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(side, "name"), side)
                .drop(side)
                .withColumnRenamed("name", side)
            )
        edges = materialize(
            edges.filter(a != b)
            .select(F.least(a, b), F.greatest(a, b))
            .toDF("a", "b")
            .distinct()
        )

    # Compose the mappings in reverse, from the most contracted graph back to the original.
    components = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        resolved = mapping.join(components.toDF("name", "later_name"), "name", "left")
        components = resolved.select("node", F.coalesce("later_name", "name"))
    return components.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour, or to that node's own lowest-hash neighbour if it hashes lower.

    The second hop contracts a whole star in one iteration, where a single hop would contract only half of it.
    """

    def node_hash(node: str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    adjacency = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    candidates = materialize(
        adjacency.groupBy("node").agg(
            F.min_by("neighbour", node_hash("neighbour")).alias("near")
        )
    )
    representative = F.when(
        node_hash("near") <= node_hash("far"), F.col("near")
    ).otherwise(F.col("far"))
    return candidates.join(candidates.toDF("near", "far"), "near").select(
        "node", representative.alias("name")
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for every (``node``, ``parent``) edge of a forest.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the distance.
    """
    ancestors = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).alias("depth"),
            F.lit(False).alias("settled"),
        )
    )
    while not ancestors.filter(~F.col("settled")).isEmpty():
        next_ancestors = ancestors.toDF(
            "root", "next_root", "next_depth", "next_settled"
        )
        ancestors = materialize(
            ancestors.join(next_ancestors, "root", "left").select(
                "node",
                F.coalesce("next_root", "root").alias("root"),
                (F.col("depth") + F.coalesce("next_depth", F.lit(0))).alias("depth"),
                F.coalesce("next_settled", F.lit(True)).alias("settled"),
            )
        )
    return ancestors.drop("settled")


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` on the paths beginning at ``start_nodes``. ``edges`` maps a node to its only successor.

    The paths must be disjoint and acyclic. Each iteration doubles both the visited prefix and the jump distance.
    """
    visited = materialize(start_nodes.toDF("node"))
    jumps = materialize(edges.toDF("node", "next"))
    while not (
        new_nodes := materialize(visited.join(jumps, "node").select("next"))
    ).isEmpty():
        visited = visited.union(new_nodes)
        jumps = materialize(
            jumps.toDF("node", "via").join(jumps.toDF("via", "next"), "via").drop("via")
        )
    return visited
