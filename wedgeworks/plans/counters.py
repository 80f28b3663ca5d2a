"""Raw cycle counters, triangle counts and the size reports that plan them.

With ``m(x, y)`` the stored copies of ``x -> y`` (after the id bound):

- ``count_closed_paths`` (reduce-side counter) = sum over ordered triples ``(a, b, c)``
  with ``a != c`` of ``m(a,b) m(b,c) m(c,a)``;
- ``count_closed_walks`` (replicated counter) = sum over all ``(a, b, c)`` of
  ``p(a,b) l(b,c) [l(c,a) > 0]``, probe copies ``p`` and lookup copies ``l``;
- ``count_triangles`` = directed 3-cycles over distinct ids of the simple graph.

None of them lists two-hop paths. The reduce-side counter splits its triples into those
over three distinct ids, which the degree-ordered enumeration finds once per undirected
triangle with all six directed copy counts, and those that pass through a self-loop
(``b = a`` or ``b = c``), which only involve mutual pairs and loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wedgeworks.operators.skew import DEFAULT_BROADCAST_BYTES
from wedgeworks.operators.walks import closed_walks_weighted, replicable, weighted_paths
from wedgeworks.operators.filters import filter_max_id, stored_weights, weighted_edges
from wedgeworks.operators.neighbors import vertex_degrees
from wedgeworks.operators.wedges import backward_cycle, closed_triples, forward_cycle, undirected_pairs, weighted_triangles


def _total(parts: list[DataFrame], name: str) -> DataFrame:
    """One row: the sum of the ``_part`` column over the union of ``parts`` (0 when empty)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(F.coalesce(F.sum("_part"), F.lit(0).cast("bigint")).alias(name))


def _split(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loop-free pairs and ``(v, n_loop)`` loops of an ``undirected_pairs`` result with loops."""
    pairs = table.where(F.col("lo") != F.col("hi")).select("lo", "hi", "n_fwd", "n_bwd")
    loops = table.where((F.col("lo") == F.col("hi")) & (F.col("n_loop") > 0)).select(
        F.col("lo").alias("v"), "n_loop")
    return pairs, loops


def _looped_mutual_ends(pairs: DataFrame, loops: DataFrame) -> DataFrame:
    """``(p, q, n_loop)`` per (mutual pair, endpoint with loops).

    ``p`` and ``q`` are the copies of the pair's two directions, ``n_loop`` the loops at
    that endpoint. Only endpoints with loops can contribute to the loop terms, so the
    pairs' endpoints are inner-joined with the (small) table of looped vertices.
    """
    mutual = pairs.where((F.col("n_fwd") > 0) & (F.col("n_bwd") > 0))
    ends = mutual.select(F.explode(F.array("lo", "hi")).alias("v"), F.col("n_fwd").alias("p"), F.col("n_bwd").alias("q"))
    return ends.join(loops, "v").select("p", "q", "n_loop")


def _with_pair_table(edges: DataFrame, loop_parts, triangle_part) -> DataFrame:
    """Sum the triangle part and the loop parts of a raw counter over one edge scan.

    Both come from one stored table of pairs and loops.
    """
    pairs, loops = _split(undirected_pairs(edges, keep_loops=True).checkpoint())
    tri = weighted_triangles(edges, pairs).select(triangle_part.alias("_part"))
    return _total([tri, _total(loop_parts(pairs, loops), "_part")], "_sum")


def count_closed_paths(edges: DataFrame, max_id: int | None = None) -> DataFrame:
    """Reduce-side counter: one row ``n_closed`` (edges first bounded by ``max_id`` if given).

    Triples over three distinct ids: each directed cycle over an undirected triangle is
    met in three rotations, so it adds ``3 * product of its copy counts``. Triples with
    ``b = a`` or ``b = c`` (a loop at one end of a mutual pair ``u <-> v``) add
    ``2 * m(u,v) * m(v,u) * (loops(u) + loops(v))``, summed per looped endpoint.
    64-bit arithmetic; overflow fails.
    """
    def loop_parts(pairs: DataFrame, loops: DataFrame) -> list[DataFrame]:
        return [_looped_mutual_ends(pairs, loops).select(
            (F.lit(2) * F.col("p") * F.col("q") * F.col("n_loop")).alias("_part"))]

    cycles = F.lit(3) * (F.col("n_xy") * F.col("n_yz") * F.col("n_zx") + F.col("n_xz") * F.col("n_zy") * F.col("n_yx"))
    total = _with_pair_table(filter_max_id(edges, max_id), loop_parts, cycles)
    return total.select(F.col("_sum").alias("n_closed"))


def _same_graph_closed_walks(edges: DataFrame) -> DataFrame:
    """Replicated counter when probe and lookup are the same edges, without walks.

    A directed cycle whose three edges exist with copy counts ``(r, s, t)`` adds
    ``rs + st + tr`` (each rotation counts its two walk edges and tests the closing one).
    A mutual pair with ``p, q`` copies adds ``pq + l(p + q)`` for each endpoint with
    ``l > 0`` loops; a loop alone adds ``loops^2``.
    """
    def rotations(a: Column, b: Column, c: Column) -> Column:
        exists = ((a > 0) & (b > 0) & (c > 0)).cast("bigint")
        return (a * b + b * c + c * a) * exists

    def loop_parts(pairs: DataFrame, loops: DataFrame) -> list[DataFrame]:
        p, q, n_loop = F.col("p"), F.col("q"), F.col("n_loop")
        ends = _looped_mutual_ends(pairs, loops).select((p * q + n_loop * (p + q)).alias("_part"))
        alone = loops.select((F.col("n_loop") * F.col("n_loop")).alias("_part"))
        return [ends, alone]

    cycles = (rotations(F.col("n_xy"), F.col("n_yz"), F.col("n_zx"))
              + rotations(F.col("n_xz"), F.col("n_zy"), F.col("n_yx")))
    return _with_pair_table(edges, loop_parts, cycles).select(F.col("_sum").alias("n_closed"))


def count_closed_walks(edges: DataFrame, lookup: DataFrame | None = None, max_id: int | None = None,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Replicated counter: one row ``n_closed`` (both sides bounded by ``max_id`` if given).

    When the lookup edges fit the broadcast budget (checked by counting them), every task
    probes a replicated copy: walks and closing tests run without a shuffle and only the
    final sum moves. Beyond the budget, the same-graph case takes the degree-ordered
    triangle plan and a separate lookup takes the skew-aware shuffle joins.
    """
    same = lookup is None
    edges_w = stored_weights(filter_max_id(edges, max_id))
    lookup_w = edges_w if same else stored_weights(filter_max_id(lookup, max_id))
    replicate = replicable(lookup_w, "broadcast", max_bytes)
    if same and not replicate:
        return _same_graph_closed_walks(edges_w)
    closed = closed_walks_weighted(edges_w, lookup_w, replicate)
    return closed.agg(F.coalesce(F.sum("w"), F.lit(0).cast("bigint")).alias("n_closed"))


def count_triangles(edges: DataFrame, max_id: int | None = None) -> DataFrame:
    """Directed triangles of the simple graph (loops and copies ignored): ``n_triangles``."""
    tri = weighted_triangles(filter_max_id(edges, max_id)).select(
        (forward_cycle().cast("bigint") + backward_cycle().cast("bigint")).alias("_part"))
    return _total([tri], "n_triangles")


def closing_pair_counts(edges: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Per endpoint pair ``(src=a, dst=c)``: paths from a to c, copies of ``c -> a``, product.

    ``paths`` are listed paths ``(src, mid, dst)``, e.g. read back from path files; they are
    aggregated per pair before the closing join. By default they are the two-hop paths of
    ``edges``; those that close are taken from the graph's triangles, so no others are built.
    """
    if paths is None:
        counted = closed_triples(edges).groupBy("src", "dst").agg(
            F.sum("w").alias("n_paths"), F.first("n_edges").alias("n_edges"))
    else:
        n_paths = paths.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_paths"))
        closing = weighted_edges(edges).select(
            F.col("src").alias("_csrc"), F.col("dst").alias("_cdst"), F.col("w").alias("n_edges"))
        counted = n_paths.join(closing, (n_paths["dst"] == closing["_csrc"]) & (n_paths["src"] == closing["_cdst"]))
    return counted.select("src", "dst", "n_paths", "n_edges", (F.col("n_paths") * F.col("n_edges")).alias("n_closed"))


def _round_trips_per_vertex(edges: DataFrame) -> DataFrame:
    """``(vertex, n_round)``: walks ``u -> v -> u`` through v, loops included (``loops^2``)."""
    pairs = undirected_pairs(edges, keep_loops=True)
    n_round = F.when(F.col("lo") == F.col("hi"), F.col("n_loop") * F.col("n_loop")).otherwise(F.col("n_fwd") * F.col("n_bwd"))
    trips = pairs.select(F.array_distinct(F.array("lo", "hi")).alias("ends"), n_round.alias("n_round")).where("n_round > 0")
    return trips.select(F.explode("ends").alias("vertex"), "n_round").groupBy("vertex").agg(F.sum("n_round").alias("n_round"))


def path_load_per_vertex(edges: DataFrame) -> DataFrame:
    """Per middle vertex: degrees, walks ``in * out`` and paths (walks minus round trips)."""
    edges = stored_weights(edges)
    load = vertex_degrees(edges).where((F.col("in_degree") > 0) & (F.col("out_degree") > 0))
    return (
        load.join(_round_trips_per_vertex(edges), "vertex", "left")
        .select(
            "vertex", "in_degree", "out_degree",
            (F.col("in_degree") * F.col("out_degree")).alias("n_walks"),
            (F.col("in_degree") * F.col("out_degree") - F.coalesce("n_round", F.lit(0).cast("bigint"))).alias("n_paths"),
        )
    )


def top_path_hubs(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` middle vertices with the most walks: ``(rank, vertex, n_walks, share)``.

    ``orderBy().limit()`` becomes a per-task top-k merged at the end, so only ``k`` rows
    per task move; ranks are numbered on those ``k`` rows.
    """
    load = path_load_per_vertex(edges)
    total = load.agg(F.sum(F.col("n_walks").cast("double"))).scalar()
    top = load.orderBy(F.col("n_walks").desc(), F.col("vertex").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_walks").desc(), F.col("vertex").asc())).cast("bigint"))
    return ranked.select("rank", "vertex", "n_walks", (F.col("n_walks").cast("double") / total).alias("share"))


def endpoint_pair_path_counts(edges: DataFrame) -> DataFrame:
    """Per ordered pair with a path: ``n_paths`` (copies multiply) and distinct middles.

    Weighted paths have one row per distinct ``(src, mid, dst)``, so the middle count is
    a plain count and the aggregation needs one shuffle.
    """
    return weighted_paths(stored_weights(edges)).groupBy("src", "dst").agg(
        F.sum("w").alias("n_paths"), F.count(F.lit(1)).alias("n_mids"))


def graph_size_stats(edges: DataFrame) -> DataFrame:
    """One row: kept edges, vertices, walks, paths and distinct path endpoint pairs.

    Walks and paths come from degrees and round trips. Distinct endpoint pairs need the
    walks over distinct edges (never over copies). Each figure is a scalar subquery, so
    the row is one lazy plan.
    """
    spark = edges.sparkSession
    edges = stored_weights(edges)
    degrees = vertex_degrees(edges)
    n_edges = edges.agg(F.coalesce(F.sum("w"), F.lit(0).cast("bigint"))).scalar()
    n_vertices = degrees.agg(F.count(F.lit(1))).scalar()
    n_walks = degrees.agg(F.coalesce(F.sum(F.col("in_degree") * F.col("out_degree")), F.lit(0).cast("bigint"))).scalar()
    n_round = _round_trips_per_vertex(edges).agg(F.coalesce(F.sum("n_round"), F.lit(0).cast("bigint"))).scalar()
    n_pairs = weighted_paths(edges).select("src", "dst").distinct().agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        n_edges.alias("n_edges"), n_vertices.alias("n_vertices"), n_walks.alias("n_walks"),
        (n_walks - n_round).alias("n_paths"), n_pairs.alias("n_path_pairs"))
