"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.lineage import cut


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node, named by the smallest node in it.

    ``links`` has two columns of the same orderable type; direction, repeats and links of a node
    with itself don't matter, and links with a null end are ignored.  Returns (node, component)
    for each node that has a link to another one; no links give no rows.

    Each round hangs the larger neighbours of every node on its smallest one, then does the same
    for the smaller neighbours, until every component is a star around its smallest node
    (Kiveris et al., Connected Components in MapReduce and Beyond, 2014).  A node with very many
    links is only ever a join key, never a group held by one task.
    """
    one, other = (F.col(name) for name in links.columns)
    edges = cut(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("component"))
                .where(one.isNotNull() & other.isNotNull() & (one != other)).distinct())
    state = None
    while True:
        both = edges.union(edges.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("nearest"))
        outward = (both.join(smallest, "node").where("component > node")
                   .select(F.col("component").alias("node"), F.least("node", "nearest").alias("component"))
                   .distinct())
        smallest = outward.groupBy("node").agg(F.min("component").alias("root"))
        inward = (outward.join(smallest, "node").where("component > root")
                  .select(F.col("component").alias("node"), F.col("root").alias("component")))
        edges = cut(inward.union(smallest.withColumnRenamed("root", "component")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
