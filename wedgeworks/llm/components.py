"""Connected components of an edge table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to.

    Returns ``(node, label)`` for the nodes that have an edge; loops and repeated edges do no
    harm, and nodes may be of any type that can be ordered. Each round gives a node the smallest
    label among its neighbours and then the label of that label, so the rounds grow with the
    logarithm of a component's width. Every round is stored in the checkpoint folder.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("label")).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        hop = (labels.join(near, labels["node"] == near["a"])
               .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        new = (hop.join(up, "label", "left")
               .select("node", "old", F.least("label", F.coalesce("above", "label")).alias("label")).checkpoint())
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("node", "label")
        if not changed:
            return labels
