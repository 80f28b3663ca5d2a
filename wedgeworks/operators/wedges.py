"""Degree-ordered triangle enumeration (after Suri and Vassilvitskii, "Counting Triangles and
the Curse of the Last Reducer", WWW 2011), with wedges sent as lists.

Every triangle query runs on the undirected simple graph: one row per unordered pair
``{lo, hi}`` of distinct ids that has an edge in either direction, carrying the number
of stored copies of ``lo -> hi`` and of ``hi -> lo``. Each pair is oriented from the
endpoint of lower rank to the one of higher rank. Rank is (degree, id) for the accounts with
most links, which every task knows; all others come before them, by id. So orienting a pair
takes no shuffle, and a vertex still has at most about ``sqrt(2m)`` higher-ranked neighbours.

Each undirected triangle appears exactly once, as ``(x, y, z)`` with ``x < y < z`` in rank,
together with the six directed copy counts of its edges; the two directed 3-cycles over it are
``x -> y -> z -> x`` and ``x -> z -> y -> x``. It is found at ``y``: ``x`` sends each of its
higher-ranked neighbours ``y`` the list of those above ``y``, and what that list has in common
with the neighbours of ``y`` closes a triangle. A wedge thus costs one id of a list instead of a
row. A hub receives lists from many ``x``; they are dealt over pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wedgeworks.operators.messages import n_pieces

#: Accounts at most whose degrees are copied to every task.
RANKED_HUBS = 250_000


def undirected_pairs(edges: DataFrame, keep_loops: bool = False) -> DataFrame:
    """``(lo, hi, n_fwd, n_bwd)``: copies of ``lo -> hi`` and of ``hi -> lo``; loops dropped.

    With ``keep_loops=True`` a self-loop ``v -> v`` stays as the row ``(v, v)`` and an
    ``n_loop`` column counts its copies, so one pass over the edges serves both the pair
    and the loop terms of the raw counters. One aggregation with partial aggregation
    before the shuffle, so copies collapse on the map side. Copy-weighted edges (``w``)
    count with their weight.
    """
    rows = _pair_rows(edges, keep_loops)
    return rows.groupBy("lo", "hi").agg(*(F.sum(c).alias(c) for c in rows.columns if c not in ("lo", "hi")))


def _pair_rows(edges: DataFrame, keep_loops: bool = False) -> DataFrame:
    """The rows that ``undirected_pairs`` adds up: one per stored edge."""
    src, dst = F.col("src"), F.col("dst")
    copies = F.col("w") if "w" in edges.columns else F.lit(1).cast("bigint")

    def n(condition: Column) -> Column:
        return F.when(condition, copies).otherwise(F.lit(0).cast("bigint"))

    counts = [n(src < dst).alias("n_fwd"), n(src > dst).alias("n_bwd")]
    if keep_loops:
        counts.append(n(src == dst).alias("n_loop"))
    else:
        edges = edges.where(src != dst)
    return edges.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"), *counts)


def undirected_degrees(pairs: DataFrame) -> DataFrame:
    """``(v, deg)``: number of distinct neighbours in the undirected simple graph."""
    return (
        pairs.select(F.explode(F.array("lo", "hi")).alias("v"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("deg"))
    )


def _hubs(degrees: DataFrame, most: int) -> DataFrame:
    """The rows of ``degrees`` with the greatest degrees, ``most`` at most; equal degrees are in or out together."""
    # One row per distinct degree: they sum to twice the pairs at most, so there are few.
    sizes = degrees.groupBy("deg").agg(F.count(F.lit(1)).alias("n"))
    reached = sizes.select("deg", F.sum("n").over(Window.orderBy(F.desc("deg"))).alias("n"))
    return degrees.where(F.col("deg") >= reached.where(F.col("n") <= most).agg(F.min("deg")).scalar()).checkpoint()


def oriented_pairs(pairs: DataFrame, hubs: int = RANKED_HUBS) -> DataFrame:
    """Orient each pair from lower to higher rank: ``(u, v, n_uv, n_vu, d_u, d_v)``.

    ``n_uv`` counts stored copies of ``u -> v`` and ``n_vu`` of ``v -> u``. ``d_u`` and ``d_v`` are
    the degrees of the ``hubs`` accounts with most links, and 0 for all others. A pair may be given
    in several rows; they are oriented alike.
    """
    known = F.broadcast(_hubs(undirected_degrees(pairs), hubs))
    with_deg = (
        pairs.join(known.select(F.col("v").alias("lo"), F.col("deg").alias("d_lo")), "lo", "left")
        .join(known.select(F.col("v").alias("hi"), F.col("deg").alias("d_hi")), "hi", "left")
        .fillna(0, ["d_lo", "d_hi"])
    )
    lo_first = F.col("d_lo") <= F.col("d_hi")  # ties go to the smaller id, which is lo
    ends = {"u": ("lo", "hi"), "v": ("hi", "lo"), "n_uv": ("n_fwd", "n_bwd"), "n_vu": ("n_bwd", "n_fwd"),
            "d_u": ("d_lo", "d_hi"), "d_v": ("d_hi", "d_lo")}
    return with_deg.select(*(F.when(lo_first, F.col(a)).otherwise(F.col(b)).alias(c) for c, (a, b) in ends.items()))


def higher_neighbours(edges: DataFrame, pairs: DataFrame | None = None, counted: bool = False,
                      hubs: int = RANKED_HUBS) -> DataFrame:
    """``(u, d_u, near)``: per vertex its higher-ranked neighbours in order of rank, as structs (d_v, v, n_uv, n_vu).

    Each pair of linked accounts is in one list. ``pairs`` may pass a stored loop-free ``undirected_pairs``
    result already at hand. ``n_uv`` and ``n_vu`` are copy counts if ``counted``, else 1 or 0 in a single byte.
    """
    oriented = oriented_pairs(_pair_rows(edges) if pairs is None else pairs, hubs)
    counts = [(F.sum(c) if counted else F.max((F.col(c) > 0).cast("tinyint"))).alias(c) for c in ("n_uv", "n_vu")]
    # All rows of u come together at once, so that neither grouping shuffles again. The filter changes nothing, but
    # joins on u infer it: stated here, all uses of the result have one plan, and Spark shuffles the pairs once for all.
    return (oriented.where("u is not null").repartition("u").groupBy("u", "d_u", "v", "d_v").agg(*counts)
            .groupBy("u", "d_u").agg(F.sort_array(F.collect_list(F.struct("d_v", "v", "n_uv", "n_vu"))).alias("near")))


def weighted_triangles(edges: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Every undirected triangle once, with the copy counts of its six directed edges.

    Columns ``x, y, z`` (rank order) and ``n_xy, n_yx, n_yz, n_zy, n_xz, n_zx``.
    ``pairs`` is as for ``higher_neighbours``.
    """
    return closed_wedges(higher_neighbours(edges, pairs, counted=True))


def closed_wedges(near: DataFrame, keep_wedge: Callable[[Column, Column, Column], Column] | None = None,
                  piece_edges: int | None = None) -> DataFrame:
    """The triangles of a ``higher_neighbours`` result, with the columns of ``weighted_triangles``.

    ``keep_wedge`` drops wedges before they are sent: it gets ``x`` and, as structs (v, n_uv, n_vu)
    with ``u`` for ``x``, its neighbours ``y`` and ``z``. ``piece_edges`` is as for ``n_pieces``.
    """
    sent = near.select(F.col("u").alias("x"), "near", F.posexplode("near").alias("place", "e")).where("place + 1 < size(near)")
    rest = F.slice("near", F.col("place") + 2, F.size("near"))
    if keep_wedge is not None:
        rest = F.filter(rest, lambda z: keep_wedge(F.col("x"), F.col("e"), z))
    sent = sent.select("x", "e", rest.alias("rest")).where("size(rest) > 0").select(
        "x", F.col("e.v").alias("y"), F.pmod(F.xxhash64("x"), F.greatest(n_pieces("e.d_v", piece_edges), F.lit(1))).cast("int").alias("piece"),
        F.col("e.n_uv").alias("n_xy"), F.col("e.n_vu").alias("n_yx"),
        F.col("rest.v").alias("above_x"), F.col("rest.n_uv").alias("from_x"), F.col("rest.n_vu").alias("to_x"))
    met = near.select(
        F.col("u").alias("y"), F.explode(F.sequence(F.lit(0), F.greatest(n_pieces("d_u", piece_edges), F.lit(1)) - 1)).alias("piece"),
        F.col("near.v").alias("above_y"), F.col("near.n_uv").alias("from_y"), F.col("near.n_vu").alias("to_y"))

    def closed(z: Column) -> Column:
        at_x, at_y = (F.array_position(c, z).cast("int") - 1 for c in ("above_x", "above_y"))
        return F.struct(z.alias("z"), F.get("from_y", at_y).alias("n_yz"), F.get("to_y", at_y).alias("n_zy"),
                        F.get("from_x", at_x).alias("n_xz"), F.get("to_x", at_x).alias("n_zx"))

    found = sent.join(met, ["y", "piece"]).select(
        "x", "y", "n_xy", "n_yx", F.inline(F.transform(F.array_intersect("above_x", "above_y"), closed)))
    return found.select("x", "y", "z", "n_xy", "n_yx", "n_yz", "n_zy", "n_xz", "n_zx")


def on_cycle(_: Column, y: Column, z: Column) -> Column:
    """For ``keep_wedge``: whether a directed cycle may pass ``x`` between ``y`` and ``z``."""
    return ((y["n_uv"] > 0) & (z["n_vu"] > 0)) | ((y["n_vu"] > 0) & (z["n_uv"] > 0))


def forward_cycle() -> Column:
    """True when the directed cycle ``x -> y -> z -> x`` exists."""
    return (F.col("n_xy") > 0) & (F.col("n_yz") > 0) & (F.col("n_zx") > 0)


def backward_cycle() -> Column:
    """True when the directed cycle ``x -> z -> y -> x`` exists."""
    return (F.col("n_xz") > 0) & (F.col("n_zy") > 0) & (F.col("n_yx") > 0)


def closed_triples(edges: DataFrame, round_trips: bool = False) -> DataFrame:
    """Walks ``src -> mid -> dst`` whose closing edge ``dst -> src`` exists, without listing others.

    ``w`` is the number of copies of the walk, ``n_edges`` of its closing edge. Over three
    distinct ids these are the rotations of the directed triangles. The rest pass a self-loop
    at one end of a mutual pair. ``round_trips`` adds the walks that end where they start,
    which a loop there closes.
    """
    table = undirected_pairs(edges, keep_loops=True).checkpoint()
    pairs = table.where("lo != hi")
    loops = table.where("lo = hi and n_loop > 0").select(F.col("lo").alias("v"), "n_loop")

    def walk(a: str, b: str, c: str, first: str, second: str, closing: str) -> Column:
        n = [F.col(x) for x in (first, second, closing)]
        return F.when((n[0] > 0) & (n[1] > 0) & (n[2] > 0), F.struct(
            F.col(a).alias("src"), F.col(b).alias("mid"), F.col(c).alias("dst"),
            (n[0] * n[1]).alias("w"), n[2].alias("n_edges")))

    def listed(rows: DataFrame, walks: list[Column]) -> DataFrame:
        return rows.select(F.inline(F.filter(F.array(*walks), lambda x: x.isNotNull())))

    cycles = [walk(*ids, *(f"n_{a}{b}" for a, b in zip(ids, ids[1:] + ids[:1])))
              for ids in ("xyz", "yzx", "zxy", "xzy", "zyx", "yxz")]
    found = listed(weighted_triangles(edges, pairs), cycles)

    mutual = pairs.where("n_fwd > 0 and n_bwd > 0").select(F.explode(F.array(
        F.struct(F.col("lo").alias("v"), F.col("hi").alias("o"), F.col("n_fwd").alias("out"), F.col("n_bwd").alias("back")),
        F.struct(F.col("hi").alias("v"), F.col("lo").alias("o"), F.col("n_bwd").alias("out"), F.col("n_fwd").alias("back")))).alias("e")).select("e.*")
    looped = [walk("v", "v", "o", "n_loop", "out", "back"), walk("o", "v", "v", "back", "n_loop", "out")]
    if round_trips:
        looped.append(walk("v", "o", "v", "out", "back", "n_loop"))
        found = found.unionByName(listed(loops, [walk("v", "v", "v", "n_loop", "n_loop", "n_loop")]))
    return found.unionByName(listed(mutual.join(loops, "v"), looped))


def _from_smallest(p: Column, q: Column, r: Column) -> Column:
    """The cycle ``p -> q -> r -> p`` rotated to start at its smallest id."""
    low = F.least(p, q, r)
    return (
        F.when(low == p, F.struct(p.alias("v1"), q.alias("v2"), r.alias("v3")))
        .when(low == q, F.struct(q.alias("v1"), r.alias("v2"), p.alias("v3")))
        .otherwise(F.struct(r.alias("v1"), p.alias("v2"), q.alias("v3")))
    )


def directed_triangles(edges: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Every directed triangle of the simple graph once: ``(v1, v2, v3)`` with
    ``v1 -> v2 -> v3 -> v1`` and ``v1`` the smallest id. Copies and loops are ignored.
    ``near`` may pass the ``higher_neighbours`` of ``edges``."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    cycles = F.array(
        F.when(forward_cycle(), _from_smallest(x, y, z)),
        F.when(backward_cycle(), _from_smallest(x, z, y)),
    )
    return (
        closed_wedges(higher_neighbours(edges) if near is None else near, on_cycle)
        .select(F.explode(cycles).alias("t"))
        .where(F.col("t").isNotNull())
        .select("t.v1", "t.v2", "t.v3")
    )
