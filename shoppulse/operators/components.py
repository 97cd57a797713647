"""Connected components of a graph whose edges stay in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.sources.intermediate import stored

#: Fewer edges aren't worth a task and a file of their own.
EDGES_PER_FILE = 1 << 16


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b``.

    The component is the smallest node reachable.  Large-star and small-star
    steps alternate: the first links each node's larger neighbours to its
    smallest neighbour, the second its smaller ones, until every node hangs
    directly on its component's smallest node.  That takes about log(n) rounds
    for a component of n nodes.  Null ends and loops are ignored.
    """
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges = stored(edges, "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = F.min("v").over(Window.partitionBy("u"))
        small = large.withColumn("m", smallest).select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        # A round adds no edges, so the last count tells how many files are enough.
        edges = stored(small.select("e.*").where("u <> v").distinct().coalesce(-(-state[0] // EDGES_PER_FILE)), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
