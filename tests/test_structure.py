"""Influence and structure of whole graphs against plain-Python answers."""

import random
from collections import Counter

import numpy as np
import pytest
from wedgeworks.operators import messages
from wedgeworks.operators.components import connected_components


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    """Let every account with more than four edges count as a celebrity."""
    monkeypatch.setattr(messages, "PIECE_EDGES", 4)


def hub_graph():
    """One hub that a third follow, two chains into it and two accounts that follow nobody."""
    return [(i, 0) for i in range(1, 40)] + [(0, 1), (0, 2), (2, 41), (3, 42)] + [(100 + i, 101 + i) for i in range(9)] + [(109, 0)]


def exact_ranks(edges):
    """Ranks from the linear system that defines them."""
    links = {(a, b) for a, b in edges if a != b}
    ids = sorted({v for e in links for v in e})
    n, at = len(ids), {v: i for i, v in enumerate(ids)}
    out = Counter(a for a, _ in links)
    move = np.zeros((n, n))
    for a, b in links:
        move[at[b], at[a]] = 1 / out[a]
    for v in ids:
        if not out[v]:
            move[:, at[v]] = 1 / n
    ranks = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    return {v: (sum(b == v for _, b in links), ranks[at[v]]) for v in ids}


def peeled_cores(edges):
    """Core numbers by removing the account with the fewest neighbours left, again and again."""
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    cores, k, left = {}, 0, {v: set(x) for v, x in near.items()}
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        cores[v] = (len(near[v]), k)
        for u in left.pop(v):
            left[u].discard(v)
    return cores


def reachable(links, start):
    seen, todo = {start}, [start]
    while todo:
        v = todo.pop()
        todo += (new := {b for a, b in links if a == v} - seen)
        seen |= new
    return seen


def peeled_trusses(edges):
    """Truss numbers by removing links that lie on too few trios of what is left."""
    links = {(min(e), max(e)) for e in edges if e[0] != e[1]}

    def trios(left):
        near = {}
        for a, b in left:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
        return {(a, b): len(near[a] & near[b]) for a, b in left}

    first, left, k, found = trios(links), links, 2, {}
    while left:
        weak = {link for link, n in trios(left).items() if n < k - 1}
        found |= {link: (first[link], k) for link in weak}
        left = left - weak
        k += not weak
    return found


def test_components_of_chains_and_stars(spark):
    order = random.Random(3).sample(range(1000), 1000)
    chain = list(zip(order, order[1:]))
    links = chain + [(v, v + 1) for v in range(2000, 2300)] + [(5000, v) for v in range(5001, 5400)] + [(9999, 9999), (7, 7)]
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    found = {r.vertex: r.component for r in connected_components(frame).collect()}
    assert found == {v: 0 if v < 1000 else 2000 if v < 3000 else 5000 for a, b in links for v in (a, b) if v != 9999}
