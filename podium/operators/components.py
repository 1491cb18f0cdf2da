"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import stage


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    ``edges`` are (a, b) with a > b.  With ``larger``, a node's larger neighbours
    are linked; otherwise its smaller ones and the node.  Minima are combined
    before the shuffle, and the join back to the edges can be split where one
    node has very many.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = (both.groupBy("a").agg(F.min("b").alias("least"))
                 .select(F.col("a").alias("node"), F.least("a", "least").alias("least")))
        linked = (edges.select(F.col("b").alias("node"), F.col("a").alias("to")).join(least, "node")
                  .select(F.col("to").alias("a"), F.col("least").alias("b")))
    else:
        least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        linked = (edges.select(F.col("a").alias("node"), F.col("b").alias("to")).join(least, "node")
                  .select(F.col("to").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))
    return linked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; component is its smallest node.

    ``edges`` holds two columns of one orderable type in any direction;
    repeats, self-loops and rows with a null are allowed and add nothing.
    Larger and smaller neighbours are hooked to the smallest node in turn
    until no edge changes, so the number of rounds grows with the logarithm
    of the longest chain.  Each round is stored in the shared folder; only a
    count and a checksum reach the driver.
    """
    one, two = (F.col(c) for c in edges.columns)
    edges = stage(edges.filter(one != two).select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
                  .distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = stage(_hook(_hook(edges, larger=True), larger=False), "edges")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
