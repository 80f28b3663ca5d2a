"""Data-quality reports over a stored edge list: copies, loops, reciprocity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgeworks.operators.filters import stored_weights, weighted_edges
from wedgeworks.operators.wedges import undirected_pairs


def _zero():
    return F.lit(0).cast("bigint")


def edge_multiplicity_report(edges: DataFrame) -> DataFrame:
    """One row: rows, distinct ordered pairs, extra copies, self-loop rows, vertices and
    rows touching a negative id. All figures come from the copy-weighted pairs (one
    shuffle with map-side combining) plus one distinct count of ids."""
    spark = edges.sparkSession
    w = stored_weights(edges)
    src, dst, n = F.col("src"), F.col("dst"), F.col("w")
    per_pair = w.agg(
        F.coalesce(F.sum(n), _zero()).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_edges"),
        F.coalesce(F.sum(F.when(src == dst, n)), _zero()).alias("n_self_loop_rows"),
        F.coalesce(F.sum(F.when((src < 0) | (dst < 0), n)), _zero()).alias("n_negative_id_rows"),
    )
    n_vertices = (
        w.select(F.explode(F.array("src", "dst")).alias("v")).distinct().agg(F.count(F.lit(1))).scalar()
    )
    return per_pair.select(
        "n_rows", "n_distinct_edges",
        (F.col("n_rows") - F.col("n_distinct_edges")).alias("n_extra_copies"),
        "n_self_loop_rows",
        n_vertices.alias("n_vertices"),
        "n_negative_id_rows",
    )


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Ordered pairs stored more than once, with ``n_copies``."""
    return weighted_edges(edges).where(F.col("w") > 1).select("src", "dst", F.col("w").alias("n_copies"))


def reciprocity_rate(edges: DataFrame) -> DataFrame:
    """One row over the simple graph: edges, returned edges and their ratio.

    Both directions of a pair meet in one group of the unordered-pair aggregation, so no
    self-join is needed.
    """
    pairs = undirected_pairs(edges)
    fwd = (F.col("n_fwd") > 0).cast("bigint")
    bwd = (F.col("n_bwd") > 0).cast("bigint")
    totals = pairs.agg(
        F.coalesce(F.sum(fwd + bwd), _zero()).alias("n_edges"),
        F.coalesce(F.sum(F.lit(2) * fwd * bwd), _zero()).alias("n_reciprocated"),
    )
    return totals.select(
        "n_edges", "n_reciprocated",
        F.when(F.col("n_edges") > 0, F.col("n_reciprocated") / F.col("n_edges")).cast("double").alias("rate"),
    )
