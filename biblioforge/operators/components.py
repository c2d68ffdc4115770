"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioforge.session import written


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node of ``links`` (columns a and b).

    Each round lets every node follow its neighbour that comes first in a
    fixed random order, and whom that one follows in turn. The ends of the
    links then move to whom they follow. Only nodes that come before all their neighbours remain, so the
    graph shrinks by a constant factor each round, also when it is one long
    chain or one star. Rounds end when no link is left. Nodes linked only to
    themselves are their own component; links with a null end are ignored.
    """
    def one_way(links: DataFrame) -> DataFrame:
        return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    given = written(one_way(links.where("a is not null and b is not null")), "graph-links")
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    left, followed = given.where("a <> b"), nodes.withColumn("root", F.col("node"))
    while not left.isEmpty():
        order = F.struct(F.xxhash64("b").alias("place"), F.col("b").alias("node"))
        ends = left.union(left.select("b", "a"))
        leaders = (ends.groupBy("a").agg(F.min(order).alias("first"))
                   .where(F.col("first") < F.struct(F.xxhash64("a").alias("place"), F.col("a").alias("node")))
                   .select(F.col("a").alias("follower"), F.col("first.node").alias("leader")))
        beyond = leaders.select(F.col("follower").alias("middle"), F.col("leader").alias("further"))
        leaders = written(leaders.join(beyond, F.col("leader") == F.col("middle"), "left")
                          .select("follower", F.coalesce("further", "leader").alias("leader")), "graph-leaders")
        for end in ("a", "b"):
            left = (left.join(leaders, F.col(end) == F.col("follower"), "left")
                    .withColumn(end, F.coalesce("leader", end)).select("a", "b"))
        left = written(one_way(left.where("a <> b")), "graph-links")
        followed = (followed.join(leaders, F.col("root") == F.col("follower"), "left")
                    .select("node", F.coalesce("leader", "root").alias("root")))
    followed = written(followed, "graph-roots")
    smallest = followed.groupBy("root").agg(F.min("node").alias("label"))
    return followed.join(smallest, "root").select("node", "label")
