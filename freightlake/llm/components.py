"""Connected components of a large graph by alternating stars.

Each round links every node's larger neighbours, and then its smaller ones, to
the smallest of them. The edges stay as many or become fewer, and after a few
rounds (about the logarithm of the longest path) each node hangs on the
smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.tables import resettled, stored


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one root, which hangs on no other node."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("root", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes but the roots.

    Takes two integer columns, the ends of undirected links. Links with a null
    end and links of a node to itself say nothing.
    """
    a, b = links.columns
    edges = stored(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("root")).distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        wide = (both.join(resettled(lowest), "node").filter("root > node")
                .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = wide.groupBy("node").agg(F.min("root").alias("low"))
        near = wide.join(resettled(lowest), "node")
        edges = stored(near.filter("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
                       .union(near.select("node", "low")).distinct(), "links")
    return edges
