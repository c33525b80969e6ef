"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rigwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of nodes, in any order and with repeats. Returns
    ``node`` and ``component``; nodes without a link to another are left out.
    Links are re-hung onto smaller neighbours until nothing changes, which takes
    about as many passes as the logarithm of the longest chain. No pass gathers
    a component in one place.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node != component").distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        low = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(low, "node").where("component != low").select(F.col("component").alias("node"), F.col("low").alias("component"))
        edges = materialize(small.unionByName(low.withColumnRenamed("low", "component")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
