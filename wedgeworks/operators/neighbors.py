"""Per-vertex views of an edge list: neighbour lists, degrees and mutual pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgeworks.operators.filters import weighted_edges
from wedgeworks.operators.wedges import undirected_pairs


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    """Each edge twice: as an in-row of ``dst`` and as an out-row of ``src``."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("vertex"), F.col("src").alias("in_nb"),
                         F.lit(None).cast("bigint").alias("out_nb")),
                F.struct(F.col("src").alias("vertex"), F.lit(None).cast("bigint").alias("in_nb"),
                         F.col("dst").alias("out_nb")),
            )
        ).alias("e")
    ).select("e.*")


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(src, neighbors)``: every stored out-edge's target, copies repeated.

    ``collect_list`` aggregates partially on the map side, so a vertex with a huge list is
    built from per-task pieces; only the final list of one vertex lives in one row.
    """
    return edges.groupBy("src").agg(F.collect_list("dst").alias("neighbors"))


def vertex_neighborhoods(edges: DataFrame) -> DataFrame:
    """``(vertex, in_neighbors, out_neighbors)`` for every id on an edge; empty, never null."""
    return (
        _endpoint_rows(edges)
        .groupBy("vertex")
        .agg(F.collect_list("in_nb").alias("in_neighbors"), F.collect_list("out_nb").alias("out_neighbors"))
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(vertex, in_degree, out_degree)``, copies counted, a missing side 0.

    Copies are pre-aggregated per ordered pair first, so the per-vertex aggregation sees
    one weighted row per distinct edge and endpoint.
    """
    rows = weighted_edges(edges).select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("vertex"), F.col("w").alias("i"), F.lit(0).cast("bigint").alias("o")),
                F.struct(F.col("src").alias("vertex"), F.lit(0).cast("bigint").alias("i"), F.col("w").alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    return rows.groupBy("vertex").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``(direction, degree, n_vertices)`` from a ``vertex_degrees`` result, zeros included."""
    stacked = degrees.select(
        F.explode(
            F.array(
                F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
                F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
            )
        ).alias("d")
    ).select("d.*")
    return stacked.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``(low_id, high_id)`` for every pair of distinct ids that follow each other."""
    return (
        undirected_pairs(edges)
        .where((F.col("n_fwd") > 0) & (F.col("n_bwd") > 0))
        .select(F.col("lo").alias("low_id"), F.col("hi").alias("high_id"))
    )
