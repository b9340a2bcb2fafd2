"""Connected components of a table of links, by alternating star contractions.

Each step re-hangs links onto smaller nodes until every component is a star around its
smallest node. The links stay distributed; each step reads what the last one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _rehang(links: DataFrame, small: bool) -> DataFrame:
    """Hang the neighbours of each node onto the smallest of them: the larger
    neighbours, or (``small``) the smaller ones and the node itself."""
    if small:
        ways = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        ways = (links.select(F.col("a").alias("u"), F.col("b").alias("v"))
                .unionAll(links.select(F.col("b").alias("u"), F.col("a").alias("v"))))
    lowest = ways.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    # Written first, so that the join is one of plain shuffles, in which Spark can split the
    # many links of a hot node.
    lowest = materialize(lowest, "components")
    hung = ways.join(lowest, "u")
    if small:
        hung = (hung.select(F.col("v").alias("a"), F.col("low").alias("b"))
                .unionAll(lowest.select(F.col("u").alias("a"), F.col("low").alias("b"))))
    else:
        hung = hung.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    return hung.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that
    links lead to. Repeated links and links from a node to itself change nothing."""
    links = links.where("a != b").distinct()
    while True:
        links = materialize(_rehang(_rehang(links, small=False), small=True), "components")
        roots = (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                 .unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root"))))
        # Done when each node has one root and no root hangs on another.
        named = roots.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("last"))
        if named.where("root < last").isEmpty():
            return named.select("node", "root")
