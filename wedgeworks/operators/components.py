"""Connected components by alternating star operations.

After Kiveris and others, "Connected Components in MapReduce and Beyond" (SoCC 2014). Every round
links the neighbours of each vertex to the least of them, first those above the vertex, then those
below it. Distances at least halve, so a chain of a million accounts needs about twenty rounds, and
nothing is ever joined on the label of a component, which most vertices may share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link all greater neighbours of a vertex to the least vertex among it and its neighbours."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the least of them; ``links`` lead from greater to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``links`` (a, b): the smallest vertex that it is connected to.

    Direction, repeated links and loops do not matter, but a vertex with nothing but a loop has no
    row. Each round is stored in the shared checkpoint folder.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Links change until all lead straight to the root; a hash of all of them shows it.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("vertex"), F.col("b").alias("component")))
