"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewfunnel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a, b``) with its component: ``node, label``.

    The label is the component's smallest node.  Two steps alternate until the
    edges no longer change: every node hangs its larger neighbours on the
    smallest node it knows, then its smaller ones.  Components shrink to stars
    around their smallest node within a number of rounds that grows with the
    logarithm of their size, long chains included.  A node with very many
    neighbours is met by a grouped minimum, which combines before it shuffles.
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().transform(materialize)
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = large.transform(materialize)
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        hung = large.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smallest.select("a", F.col("least").alias("b")).union(hung).distinct().transform(materialize)
        check = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        found = links.agg(F.count(F.lit(1)), check).first()
        if found == state:
            break
        state = found
    return nodes.join(links.toDF("node", "label"), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
