"""Connected components as Spark joins.

Labels start as each node's smallest neighbour. In every round a node learns the
smallest label next to it, tells the node that its own label names, and then
takes the label of its new label. Whole labelled regions merge that way, so the
number of rounds grows with the logarithm of the longest chain, not with the
data. Lineage is cut with ``checkpoint()`` into the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.session import checkpoint_root


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the undirected ``links``; a component is its smallest node.

    Links with a null end are ignored; a node linked to itself is its own component.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node is not null and other is not null")
    both = ends.union(ends.select(F.col("other"), F.col("node"))).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    unknown = F.lit(None).cast(both.schema["node"].dataType)
    while True:
        near = both.join(labels.toDF("other", "component"), "other")
        told = labels.join(near.groupBy("node").agg(F.min("component").alias("lowest")), "node")
        # New labels come from aggregations only: Catalyst would carry the terms of nested expressions from round to round.
        own = F.struct("node", F.least("component", "lowest").alias("label"), F.col("component").alias("before"))
        named = F.struct(F.col("component").alias("node"), F.col("lowest").alias("label"), unknown.alias("before"))
        lowest = told.select(F.inline(F.array(own, named))).groupBy("node")
        lowest = lowest.agg(F.min("label").alias("label"), F.max("before").alias("before"))
        moved = lowest.join(labels.toDF("label", "component"), "label").select("node", "component", "before").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels


def connected_components(edges: DataFrame, node: str, attribute: str) -> DataFrame:
    """Component id (the smallest node of the component) for every node in ``edges``.

    ``edges`` holds (node, attribute) pairs; nodes that share an attribute value
    are linked, and nulls in ``attribute`` link nothing. Returns (node, component).
    """
    pairs = edges.select(F.col(node).alias("node"), F.col(attribute).alias("attr")).where("node is not null").distinct()
    # Each holder of a value is linked to the value's smallest holder.
    first = pairs.where("attr is not null").groupBy("attr").agg(F.min("node").alias("first"))
    found = link_components(pairs.join(first, "attr"), "node", "first")
    return pairs.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
