"""Connected components of an undirected graph, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b): one row (node, root) per node.

    Nodes are hashes, so their order is random.  Each round moves every node
    to its smallest neighbour and contracts the edges; the graph shrinks by a
    constant share a round whatever its shape.  The moves are then followed
    from the last round back to the first.  No node's neighbours are ever
    gathered: a round takes minima, which Spark combines before the shuffle.
    """
    edges = materialize(edges.where("a <> b").distinct(), "edges")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = materialize(
            both.groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "moves")
        moves.append(move)
        to_a = move.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        to_b = move.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        edges = materialize(
            edges.join(to_a, "a").join(to_b, "b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a <> b").distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = moves.pop()
    while moves:
        later = labels.select(F.col("node").alias("root"), F.col("root").alias("final"))
        labels = moves.pop().join(later, "root", "left").select(
            "node", F.coalesce("final", "root").alias("root"))
    return materialize(labels, "labels")
