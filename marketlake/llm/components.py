"""Connected components of a table of links, by alternating star contractions.

Each pass points every node's larger, then its smaller neighbours at its
smallest neighbour, until all nodes of a component point at its smallest.
Passes are few (about the logarithm of the longest chain) and only join and
group links; no component is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each ``a`` at its smallest neighbour or itself."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = links.join(smallest, "a")
    if larger_only:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b"))
        )
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is its smallest node.

    ``links`` has the long columns ``a`` and ``b``; links to null or to the node
    itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = staged(_star(_star(both, True), False), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
