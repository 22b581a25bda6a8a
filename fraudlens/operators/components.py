"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.warehouse import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component of every node in `links` (columns a and b, of one type).

    Randomised contraction: in each round every node takes the neighbour, or itself, whose
    hash is smallest, nodes that took the same one become one node, and links inside it go. A
    round removes a constant share of the nodes, also of long chains. Minima are combined
    before each shuffle, so a node with very many links costs its task no more than others.
    `component` is one of the component's nodes; the links' order doesn't matter. Joins are merged,
    so that no round's nodes are gathered by Spark's driver for a broadcast.
    """
    links = stored(links.where("a != b").select("a", "b"))
    members = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("node"))
        taken = stored(
            links.select("a", order("b").alias("near")).union(links.select("b", order("a")))
            .groupBy(F.col("a").alias("old")).agg(F.min("near").alias("near"))
            .select("old", F.least("near", order("old")).getField("node").alias("new"))
        )
        links = stored(
            links.join(taken.select(F.col("old").alias("a"), F.col("new").alias("from")).hint("merge"), "a")
            .join(taken.select(F.col("old").alias("b"), F.col("new").alias("to")).hint("merge"), "b")
            .where(F.col("from") != F.col("to"))
            .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct()
        )
        members = stored(
            members.join(taken.hint("merge"), members["component"] == taken["old"], "left")
            .select("node", F.coalesce("new", "component").alias("component"))
        )
    return members
