"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blackbar.session import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of `edges` (a, b: long) that reaches a smaller one, `node` and `smallest`.

    Edges point from larger to smaller nodes. In each round a node keeps the edge to its smallest
    neighbour, hands its other edges on to that neighbour, and then points past it to where
    the neighbour itself points. Edges so turn into stars, in a number of rounds that grows with
    the logarithm of the longest path. Null ends and loops are ignored.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        parents = stored(edges.groupBy("a").agg(F.min("b").alias("parent")))
        up = parents.select(F.col("a").alias("parent"), F.col("parent").alias("above"))
        raised = parents.join(up, "parent", "left").select(
            "a", F.coalesce("above", "parent").alias("b"), F.col("above").isNotNull().alias("moved")
        )
        handed = (
            edges.join(parents, "a")
            .where("b <> parent")
            .select(F.greatest("b", "parent").alias("a"), F.least("b", "parent").alias("b"), F.lit(True).alias("moved"))
        )
        edges = stored(raised.unionAll(handed).groupBy("a", "b").agg(F.max("moved").alias("moved")))
        if edges.where("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        edges = edges.select("a", "b")
