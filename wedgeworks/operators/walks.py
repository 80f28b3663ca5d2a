"""Two-hop walks and paths, and the joins that close them into cycles.

A walk is ``a -> b -> c``: a probe edge ``a -> b`` followed by a lookup edge ``b -> c``.
A path is a walk with ``a != c``. Its closing edge is ``c -> a``.

Every join runs on copy-weighted edges (one row per ordered pair, ``w`` copies), so
repeated rows never enlarge a join; a walk's weight is the product of its edges'
weights. Listing operators expand the weights back into copies only at the end.

Two physical strategies build walks:

- ``shuffle``: a sort-merge join on the middle vertex, with heavy middle vertices
  spread over several tasks (``split_skewed_join``).
- ``broadcast``: the lookup side is counted and, when it fits the byte budget, copied
  to every task; probing then needs no shuffle at all. Beyond the budget the shuffle
  strategy is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgeworks.operators.filters import expand_copies, max_copies, stored_weights, weighted_edges
from wedgeworks.operators.skew import DEFAULT_BROADCAST_BYTES, fits_broadcast, split_skewed_join
from wedgeworks.operators.wedges import closed_triples

# In-memory width of a replicated edge in hashed relations, with overhead: once as (src, dst, w)
# for the walks and once as (src, dst) for their closing edges.
REPLICATED_EDGE_BYTES = 112


def weighted_walks(probe_w: DataFrame, lookup_w: DataFrame | None = None, replicate: bool = False) -> DataFrame:
    """Walks over weighted edges: ``(src, mid, dst, w)`` with ``w = w(a,b) * w(b,c)``.

    ``replicate=True`` copies the lookup side to every task (the caller has checked its
    size); otherwise the join shuffles on the middle vertex and spreads heavy ones.
    """
    lookup_w = probe_w if lookup_w is None else lookup_w
    first = probe_w.select(F.col("src"), F.col("dst").alias("mid"), F.col("w").alias("_w1"))
    second = lookup_w.select(F.col("src").alias("_mid2"), F.col("dst"), F.col("w").alias("_w2"))
    if replicate:
        second = F.broadcast(second)
        joined = first.join(second, first["mid"] == second["_mid2"])
    else:
        joined = split_skewed_join(first, second, "mid", "_mid2")
    return joined.select("src", "mid", "dst", (F.col("_w1") * F.col("_w2")).alias("w"))


def replicable(lookup_w: DataFrame, strategy: str, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether a ``broadcast`` strategy may replicate ``lookup_w`` (checked by counting it)."""
    if strategy == "shuffle":
        return False
    if strategy != "broadcast":
        raise ValueError(f"unknown join strategy: {strategy!r}")
    return fits_broadcast(lookup_w, REPLICATED_EDGE_BYTES, max_bytes)


def two_hop_walks(edges: DataFrame, lookup: DataFrame | None = None, strategy: str = "shuffle",
                  max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """All walks ``a -> b -> c``, one row per pair of stored rows, round trips included.

    ``lookup`` defaults to ``edges``; with ``strategy="broadcast"`` it is the replicated
    side when it fits ``max_bytes``, and a shuffle join otherwise.
    """
    probe_w = stored_weights(edges)
    lookup_w = probe_w if lookup is None or lookup is edges else stored_weights(lookup)
    bound = max_copies(probe_w) * max_copies(lookup_w)
    walks = weighted_walks(probe_w, lookup_w, replicable(lookup_w, strategy, max_bytes))
    return expand_copies(walks, max_weight=bound)


def weighted_paths(edges: DataFrame) -> DataFrame:
    """Weighted two-hop walks with distinct endpoints."""
    return weighted_walks(weighted_edges(edges)).where(F.col("src") != F.col("dst"))


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """Two-hop paths: walks whose start and end differ, copies multiplying."""
    edges_w = stored_weights(edges)
    return expand_copies(weighted_paths(edges_w), max_weight=max_copies(edges_w) ** 2)


def close_weighted(paths_w: DataFrame, edges_w: DataFrame) -> DataFrame:
    """Join weighted paths to their closing edge ``dst -> src``; weights multiply."""
    closing = edges_w.select(F.col("src").alias("_csrc"), F.col("dst").alias("_cdst"), F.col("w").alias("_cw"))
    joined = paths_w.join(
        closing, (paths_w["dst"] == closing["_csrc"]) & (paths_w["src"] == closing["_cdst"]))
    return joined.select("src", "mid", "dst", (F.col("w") * F.col("_cw")).alias("w"))


def closed_paths(edges: DataFrame) -> DataFrame:
    """Paths closed by an edge back to their start, once per copy of that edge.

    They come from the graph's triangles, so open paths are never listed.
    """
    edges_w = stored_weights(edges)
    closed = closed_triples(edges_w).select("src", "mid", "dst", (F.col("w") * F.col("n_edges")).alias("w"))
    return expand_copies(closed, max_weight=max_copies(edges_w) ** 3)


def close_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Close listed paths ``(src, mid, dst)`` with ``edges``: each path once per copy of
    its closing edge ``dst -> src``; paths without one are dropped."""
    paths_w = paths.select("src", "mid", "dst", F.lit(1).cast("bigint").alias("w"))
    edges_w = stored_weights(edges)
    return expand_copies(close_weighted(paths_w, edges_w), max_weight=max_copies(edges_w))


def closing_pairs(lookup: DataFrame, replicate: bool) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of the lookup set, replicated when allowed."""
    pairs = lookup.select(F.col("src").alias("_csrc"), F.col("dst").alias("_cdst")).distinct()
    return F.broadcast(pairs) if replicate else pairs


def semi_close(walks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep each walk once if its closing edge is among ``pairs`` (a left semi join)."""
    return walks.join(
        pairs, (walks["dst"] == pairs["_csrc"]) & (walks["src"] == pairs["_cdst"]), "left_semi")


def closed_walks_weighted(edges_w: DataFrame, lookup_w: DataFrame, replicate: bool) -> DataFrame:
    """Weighted walks (probe then lookup edges) whose closing edge exists in the lookup."""
    return semi_close(weighted_walks(edges_w, lookup_w, replicate), closing_pairs(lookup_w, replicate))


def closed_walks_of(edges: DataFrame) -> DataFrame:
    """Walks of one graph whose closing edge exists in it, each kept once per copy of the walk."""
    edges_w = stored_weights(edges)
    return expand_copies(closed_triples(edges_w, round_trips=True).drop("n_edges"), max_weight=max_copies(edges_w) ** 2)


def closed_walks(walks: DataFrame, lookup: DataFrame, strategy: str = "broadcast",
                 max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Listed walks whose closing edge exists in ``lookup``, each kept once however many
    copies of that edge exist; copies of the walk itself stay."""
    lookup_w = stored_weights(lookup)
    return semi_close(walks, closing_pairs(lookup_w, replicable(lookup_w, strategy, max_bytes)))
