"""Connected components of a graph that only Spark can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the same for all nodes of a component, for the nodes of ``edges`` (a, b).

    In each round every node joins its smallest neighbour and the edges are drawn anew between the
    joined nodes.  With random node numbers the rounds grow with the logarithm of the graph's size.
    """
    edges = stored(edges.filter("a != b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")), "joined-nodes")
        rounds.append(joined)
        start, end = joined.toDF("a", "new_a"), joined.toDF("b", "new_b")
        drawn = edges.join(start, "a").join(end, "b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = stored(drawn.filter("a != b").distinct(), "edges")
    if not rounds:
        return edges.toDF("node", "root")
    found = rounds.pop()
    while rounds:
        later = found.toDF("root", "last")
        found = stored(rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "component-nodes")
    return found
