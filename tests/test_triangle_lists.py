"""Triangles found by sending lists of neighbours: any choice of hubs and pieces gives the same ones."""

import os

import pytest

from tests import brute
from tests.conftest import make_edges
from tests.test_random_graphs import random_graph
from wedgeworks.operators.wedges import closed_wedges, higher_neighbours, on_cycle, weighted_triangles
from wedgeworks.session import shared_dir


def bytes_below(spark):
    root = shared_dir(spark).removeprefix("file:")
    return {os.path.join(d, n): os.path.getsize(os.path.join(d, n)) for d, _, names in os.walk(root) for n in names}


@pytest.mark.parametrize("hubs", [0, 3, 1_000])
def test_hubs_and_pieces_change_no_triangle(spark, hubs):
    pairs = random_graph(5)
    near = higher_neighbours(make_edges(spark, pairs), hubs=hubs)
    found = closed_wedges(near, piece_edges=2).collect()
    linked = {frozenset(p) for p in pairs if p[0] != p[1]}
    ids = sorted({v for p in linked for v in p})
    expected = {frozenset((a, b, c)) for a in ids for b in ids for c in ids
                if a < b < c and {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= linked}
    assert len(found) == len(expected) and {frozenset((r.x, r.y, r.z)) for r in found} == expected
    simple = set(pairs)
    assert all((r[f"n_{a}{b}"] > 0) == ((r[a], r[b]) in simple) for r in found for a, b in ("xy", "yx", "yz", "zy", "xz", "zx"))
    cycles = [r for r in closed_wedges(near, on_cycle).collect()]
    assert sum((r.n_xy and r.n_yz and r.n_zx) + (r.n_xz and r.n_zy and r.n_yx) for r in cycles) == len(brute.triangles(pairs))


def test_copies_are_counted(spark):
    row = weighted_triangles(make_edges(spark, [(1, 2)] * 3 + [(2, 3)] * 200 + [(3, 1)])).first()
    assert sorted(row[c] for c in row.__fields__ if c.startswith("n_")) == [0, 0, 0, 1, 3, 200]
