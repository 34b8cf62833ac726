"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges(a, b)`; a component is named by its smallest node.

    Each round gives a node the smallest label around it, then its label's own
    label, until nothing changes. Rounds are written to shared storage, so
    lineage stays short. Labels only ever get smaller, so the loop ends.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "graph-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "graph-labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        step = stored(step.join(above, "label", "left").select("node", "old", F.least("label", "above").alias("component")), "graph-labels")
        labels = step.select("node", "component")
        if step.filter("component <> old").isEmpty():
            return labels
