"""Connected components of a graph whose links are too many for one machine.

Nodes are put in a random order. In each round every node points to the first
among itself and its neighbours, and links then join what their ends point to.
Links within one place vanish, so the graph shrinks by a constant factor a
round, whatever its shape. Rounds are stored in the shared folder, and the
driver only learns whether links are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long, any order, repeats allowed) to one row (node, component) per linked node.

    ``component`` is the same for connected nodes; it is not one of their ids.
    Links of a node to itself and links with a null end are ignored.
    """
    links = stored(links.filter("a != b").select("a", "b"), "given-links")
    # The hash of one long is reversible, so different nodes stay different.
    edges = stored(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = stored(nodes.select("node", F.xxhash64("node").alias("component")), "nodes")
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("at"), F.col("a").alias("near")),
                                              F.struct(F.col("b").alias("at"), F.col("a").alias("near")))).alias("e"))
        first = stored(ends.groupBy("e.at").agg(F.min("e.near").alias("first")), "first")
        to = {side: first.select(F.col("at").alias(side), F.col("first").alias(f"{side}_first")) for side in "ab"}
        edges = stored(edges.join(to["a"], "a").join(to["b"], "b").filter("a_first != b_first")
                       .select(F.least("a_first", "b_first").alias("a"), F.greatest("a_first", "b_first").alias("b"))
                       .distinct(), "links")
        moved = first.select(F.col("at").alias("component"), "first")
        found = stored(found.join(moved, "component", "left")
                       .select("node", F.coalesce("first", "component").alias("component")), "nodes")
    return found
