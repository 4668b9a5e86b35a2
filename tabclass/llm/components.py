"""Connected components of a link table that may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component: (node, root).

    ``edges`` has long columns ``a`` and ``b``. Each round points every node
    at the smallest node seen among its neighbours, in turn for the larger and
    for the smaller neighbours, until only stars remain; the number of rounds
    grows with the logarithm of the longest path. Each round's links are
    checkpointed, so lost executors cost one round at most. A loop from a node
    to itself and repeated links change nothing.
    """
    links = reliable_checkpoint(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("root"), F.col("node")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = both.filter("root > node").join(lowest, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("x")
        ).select("x.*").filter("node <> root").distinct()
        links = reliable_checkpoint(small)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if now == state:
            return links
        state = now
