"""Sending a value along all edges of its account, round after round, for iterative graph algorithms.

A celebrity has a large part of all edges. Each account's edges are therefore dealt in pieces of
bounded size once, before the first round; every round then sends a copy of the account's value to
each of its pieces, so the edges of one account meet their value in as many tasks as it has pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgeworks.operators.rounds import stored
from wedgeworks.operators.skew import shuffle_partitions

#: Edges of one account that a single task handles.
PIECE_EDGES = 100_000


def n_pieces(degree: str | Column, piece_edges: int | None = None) -> Column:
    """Number of pieces that ``degree`` edges of one account are dealt in."""
    return F.ceil((F.col(degree) if isinstance(degree, str) else degree) / F.lit(piece_edges or PIECE_EDGES)).cast("int")


def dealt_edges(edges: DataFrame, source: str, target: str, piece_edges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Edges as (source, piece, targets), kept for many rounds, and per source its ``degree`` and ``n_pieces``.

    ``edges`` should hold each edge once, without null targets. A piece is one row with the list of its targets,
    which takes about half the space of a row for each edge. Both results are stored in the shared folder; the
    edges are also cached in the layout that ``along`` joins on. Callers unpersist them when done.
    """
    pairs = edges.select(F.col(source).alias("source"), F.col(target).alias("target"))
    degrees = pairs.groupBy("source").agg(F.count(F.lit(1)).alias("degree")).select(
        F.col("source").alias("vertex"), "degree",
        n_pieces("degree", piece_edges).alias("n_pieces")).checkpoint()
    split = degrees.where("n_pieces > 1").select(F.col("vertex").alias("source"), "n_pieces")
    piece = F.pmod(F.xxhash64("target"), F.coalesce("n_pieces", F.lit(1))).cast("int")
    rows = pairs.join(split, "source", "left").select("source", piece.alias("piece"), "target")
    dealt = stored(rows.groupBy("source", "piece").agg(F.collect_list("target").alias("targets")))
    layout = dealt.repartition(shuffle_partitions(edges), "source", "piece").sortWithinPartitions("source", "piece")
    return layout.persist(), degrees


def along(dealt: DataFrame, values: DataFrame, *columns: str | Column) -> DataFrame:
    """Every edge with the ``columns`` of its source: rows (target, *columns).

    ``values`` has one row per ``vertex``, with its ``n_pieces`` from ``dealt_edges``; sources without
    a row send nothing.
    """
    copies = values.select(F.col("vertex").alias("source"), *columns, F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)).alias("piece"))
    met = dealt.join(copies, ["source", "piece"]).drop("source", "piece")
    return met.select(F.explode("targets").alias("target"), *(c for c in met.columns if c != "targets"))
