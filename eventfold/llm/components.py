"""Connected components of a large graph given as edges, by alternating star operations.

Every step points a node's neighbours at the smallest one among them, so paths shorten until each component is one star
around its smallest node. A step is one aggregate and one equi-join; no component is gathered in one place, and nothing
but two numbers per step reaches the driver. Edges are written to the shared folder between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.texts import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of its neighbours and itself."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    met = edges.join(staged(least, "least-neighbours"), "a")
    if larger:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        # Each node keeps its own link to the smallest neighbour.
        out = met.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
    return out.where("a <> b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node it can reach.

    `edges` has two long columns a and b. Loops, repeated edges and edges with a null are ignored.
    """
    downward = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = staged(downward.distinct(), "edges")
    before = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if seen == before:
            break
        before = seen
        now = staged(_star(staged(_star(now, larger=True), "large-star"), larger=False), "small-star")
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
